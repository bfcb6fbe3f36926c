WITH counts AS (
    SELECT 'customer' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM customer) ON COLUMNS(*))
    UNION ALL SELECT 'supplier', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM supplier) ON COLUMNS(*))
    UNION ALL SELECT 'part', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM part) ON COLUMNS(*))
    UNION ALL SELECT 'orders', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM orders) ON COLUMNS(*))
    UNION ALL SELECT 'lineitem', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM lineitem) ON COLUMNS(*))
    UNION ALL SELECT 'events', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM events) ON COLUMNS(*)))
SELECT table_name, name AS column_name, value[1] AS total_rows, value[2] AS non_null_count,
       total_rows - non_null_count AS null_count, value[3] AS distinct_count,
       round(null_count * 10000 / nullif(total_rows, 0)) / 100 AS null_percentage,
       round(non_null_count * 10000 / nullif(total_rows, 0)) / 10000 AS non_null_ratio,
       round(distinct_count * 10000 / nullif(non_null_count, 0)) / 10000 AS cardinality_ratio
FROM counts
