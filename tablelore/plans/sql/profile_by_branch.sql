-- uses: _move_cells
SELECT branch AS branch_id, column_name, count(*) AS total_rows, count(cell) AS non_null_count,
       count(DISTINCT cell) AS distinct_count,
       round((total_rows - non_null_count) * 10000 / total_rows) / 100 AS null_percentage,
       round(sum(count(*) - count(cell)) OVER whole * 10000 / sum(count(*)) OVER whole) / 100
           AS overall_null_percentage,
       CASE WHEN non_null_count = 0 THEN 'analysis_failed' WHEN null_percentage > 50 THEN 'poor'
            WHEN null_percentage > 20 THEN 'fair' ELSE 'good' END AS data_quality
FROM _move_cells
WHERE column_name <> 'branch_id'
GROUP BY branch, column_name
WINDOW whole AS (PARTITION BY column_name)
