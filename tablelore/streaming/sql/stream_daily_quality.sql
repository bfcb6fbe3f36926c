WITH delivered AS (
    SELECT updated_at::DATE AS event_day, loaded_at > updated_at + INTERVAL 168 HOURS AS is_late,
           COLUMNS(*) IS NULL
    FROM (SELECT DISTINCT * FROM moves))
SELECT event_day, column_name,
       count(*) FILTER (NOT is_late) AS total_rows,
       count(*) FILTER (is_late) AS late_rows,
       count(*) FILTER (is_missing AND NOT is_late) AS null_count,
       round(null_count * 10000 / nullif(total_rows, 0)) / 100 AS null_percentage,
       coalesce(null_percentage > 20, false) AS alert
FROM delivered UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE (event_day, is_late))))
GROUP BY event_day, column_name
