WITH measured AS (
    SELECT * FROM (
        SELECT row_number() OVER () AS row_no,
               COLUMNS(['crew_size', 'weight_lbs', 'labor_hrs', 'distance_miles', 'hourly_rate',
                        'revenue_amt', 'claim_cost'])::DOUBLE
        FROM moves)
    UNPIVOT INCLUDE NULLS (amount FOR name IN (COLUMNS(* EXCLUDE (row_no))))),
points AS (
    SELECT a.name AS column_a, b.name AS column_b,
           if(isfinite(a.amount) AND isfinite(b.amount), a.amount, NULL) AS x,
           if(x IS NULL, NULL, b.amount) AS y
    FROM measured a JOIN measured b ON a.row_no = b.row_no AND a.name < b.name),
ranked AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
    FROM points
    WINDOW by_x AS (PARTITION BY column_a, column_b ORDER BY x),
           by_y AS (PARTITION BY column_a, column_b ORDER BY y))
SELECT column_a, column_b, count(x) AS pair_count,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation,
       if(correlation IS NULL, NULL, corr(rank_x, rank_y) FILTER (x IS NOT NULL)) AS rank_correlation
FROM ranked
GROUP BY column_a, column_b
