SELECT run_id, table_id, count(*) AS reply_count,
       min(replied_at) AS started_at, max(replied_at) AS last_reply_at,
       count(main_step) - count(DISTINCT main_step) AS retries,
       CASE WHEN NOT bool_or(step = 'discovery') THEN 'discovery'
            WHEN NOT bool_or(step = 'description') THEN 'description'
            WHEN NOT bool_or(step = 'validation') THEN 'validation' END AS next_step,
       next_step IS NULL AS finished
FROM (SELECT DISTINCT *, if(step IN ('discovery', 'description', 'validation'), step, NULL) AS main_step
      FROM agent_replies)
GROUP BY run_id, table_id
