-- uses: _move_cells
WITH dated AS (
    SELECT column_name, cell, date_trunc('month', loaded)::DATE AS load_month,
           min(load_month) OVER (PARTITION BY column_name, cell) AS first_month
    FROM _move_cells),
loads AS (
    SELECT load_month, column_name, count(*) AS added, count(cell) AS filled,
           count(DISTINCT cell) FILTER (load_month = first_month) AS new_values
    FROM dated GROUP BY ALL)
SELECT load_month, column_name,
       (sum(added) OVER so_far)::BIGINT AS total_rows,
       (sum(filled) OVER so_far)::BIGINT AS non_null_count,
       (sum(new_values) OVER so_far)::BIGINT AS distinct_count,
       new_values,
       round((total_rows - non_null_count) * 10000 / total_rows) / 100 AS null_percentage
FROM loads
WINDOW so_far AS (PARTITION BY column_name ORDER BY load_month)
