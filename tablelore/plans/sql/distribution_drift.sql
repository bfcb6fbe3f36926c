-- uses: _move_cells
WITH shares AS (
    SELECT column_name, date_trunc('month', updated)::DATE AS month, cell,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name, month) AS share
    FROM _move_cells
    WHERE column_name IN ('move_status', 'billing_stage', 'svc_tier', 'cust_segment',
                          'origin_state', 'origin_city', 'dest_state')
    GROUP BY column_name, month, cell),
months AS (
    SELECT month AS month_start, lag(month) OVER (ORDER BY month) AS previous_month
    FROM (SELECT DISTINCT month FROM shares)
    QUALIFY previous_month IS NOT NULL),
compared AS (
    SELECT column_name, month_start, previous_month, cell,
           sum(if(month = month_start, share, 0)) AS now,
           sum(if(month = previous_month, share, 0)) AS earlier
    FROM months JOIN shares ON month IN (month_start, previous_month)
    GROUP BY ALL)
SELECT column_name, month_start, previous_month, sum(abs(now - earlier)) / 2 AS distance,
       count(*) FILTER (earlier = 0) AS new_values, count(*) FILTER (now = 0) AS lost_values
FROM compared
GROUP BY ALL
