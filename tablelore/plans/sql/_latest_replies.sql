SELECT * FROM agent_replies
QUALIFY row_number() OVER (
    PARTITION BY run_id, table_id, step ORDER BY replied_at DESC, reply_id DESC) = 1
