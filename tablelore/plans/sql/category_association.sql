WITH labelled AS (
    SELECT row_no, name, label FROM (SELECT row_number() OVER () AS row_no, * FROM moves)
    UNPIVOT INCLUDE NULLS (label FOR name IN (
        move_status, billing_stage, svc_tier, cust_segment, origin_state, origin_city, dest_state))),
met AS (
    SELECT x.name AS column_a, y.name AS column_b, x.label AS a, y.label AS b, count(*) AS seen
    FROM labelled x JOIN labelled y ON x.row_no = y.row_no AND x.name <> y.name
    GROUP BY ALL),
counts AS (FROM met WHERE a IS NOT NULL AND b IS NOT NULL),
by_a AS (SELECT column_a, column_b, a, sum(seen) AS of_a, max(seen) AS top FROM counts GROUP BY ALL),
by_b AS (SELECT column_a, column_b, b, sum(seen) AS of_b FROM counts GROUP BY ALL),
totals AS (
    SELECT column_a, column_b, sum(of_a) AS n, sum(top) / sum(of_a) AS determination
    FROM by_a GROUP BY ALL),
tested AS (
    SELECT column_a, column_b, n, determination,
           sum((coalesce(seen, 0) - of_a * of_b / n) ^ 2 / (of_a * of_b / n)) AS chi_squared,
           least(count(DISTINCT a), count(DISTINCT b)) AS k
    FROM totals NATURAL JOIN by_a NATURAL JOIN by_b NATURAL LEFT JOIN counts
    GROUP BY ALL)
SELECT column_a, column_b, coalesce(n, 0)::BIGINT AS pair_count,
       sqrt(chi_squared / (n * nullif(k - 1, 0))) AS cramers_v, determination
FROM (SELECT DISTINCT column_a, column_b FROM met) NATURAL LEFT JOIN tested
