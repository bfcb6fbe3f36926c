WITH dated AS (FROM moves WHERE svc_dt IS NOT NULL),
buckets AS (
    SELECT grain, bucket::INT AS bucket, count(*) AS move_count,
           count(*) / count(DISTINCT svc_dt)
               / (SELECT count(*) / count(DISTINCT svc_dt) FROM dated) AS volume_index,
           avg(revenue_amt) AS mean_revenue,
           avg(revenue_amt) / (SELECT nullif(avg(revenue_amt), 0) FROM dated) AS revenue_index
    FROM (SELECT *, 'month' AS grain, month(svc_dt) AS bucket FROM dated
          UNION ALL SELECT *, 'weekday', isodow(svc_dt) FROM dated)
    GROUP BY grain, bucket)
SELECT *,
       row_number() OVER (PARTITION BY grain ORDER BY volume_index DESC, bucket) = 1 AS is_peak,
       row_number() OVER (PARTITION BY grain ORDER BY volume_index, bucket) = 1 AS is_trough
FROM buckets
