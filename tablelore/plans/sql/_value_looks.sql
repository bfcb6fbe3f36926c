-- uses: _cells, sample_hash
-- The look of each column's values, once over all rows and once over its table's sample.
SELECT table_id, ordinal_position, scope,
       count_if(regexp_full_match(cell_value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'))
           > 0.8 * count(*) AS has_numeric,
       count_if(regexp_matches(cell_value, '^\d{4}-\d{2}-\d{2}')) > 0.7 * count(*)
           OR count_if(regexp_matches(cell_value, '^\d{2}/\d{2}/\d{4}')) > 0.7 * count(*) AS has_dates,
       avg(length(cell_value)) BETWEEN 2 AND 10
           AND count(DISTINCT cell_value) < 0.3 * count(*) AS has_codes,
       round(sum(length(cell_value)) * 10 / count(*)) / 10 AS typical_length,
       CASE WHEN has_numeric THEN 'numeric' WHEN has_dates THEN 'temporal'
            WHEN has_codes THEN 'categorical_code'
            WHEN count(DISTINCT cell_value) <= 10 THEN 'categorical' ELSE 'text' END AS value_type
FROM (SELECT *, 'table' AS scope FROM _cells
      UNION ALL SELECT *, 'sample' FROM _cells SEMI JOIN sample_hash USING (row_id))
WHERE cell_value <> ''
GROUP BY table_id, ordinal_position, scope
