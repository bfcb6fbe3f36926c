-- uses: _move_cells
WITH counts AS (
    SELECT column_name, cell, count(*) AS frequency,
           column_name IN ('labor_hrs', 'distance_miles') AS is_double,
           column_name IN ('updated_at', 'loaded_at') AS is_time,
           column_name IN ('move_id', 'shipper_id', 'branch_id', 'crew_size', 'weight_lbs',
                           'hourly_rate', 'revenue_amt', 'claim_cost') AS is_exact_number
    FROM _move_cells WHERE cell IS NOT NULL GROUP BY column_name, cell)
SELECT column_name,
       row_number() OVER (
           PARTITION BY column_name
           ORDER BY frequency DESC, if(is_double, cell::DOUBLE, NULL),
                    if(is_exact_number, cell::DECIMAL(38, 2), NULL), cell)::INT AS value_rank,
       if(is_double OR is_time, NULL, cell) AS text_value,
       if(is_double, cell::DOUBLE, NULL) AS double_value,
       if(is_time, cell::TIMESTAMP, NULL) AS time_value,
       frequency,
       round(frequency * 10000 / (SELECT count(*) FROM moves)) / 100 AS percentage
FROM counts
QUALIFY value_rank <= 20
