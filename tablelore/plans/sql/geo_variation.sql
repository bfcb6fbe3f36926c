WITH placed AS (
    SELECT coalesce(region_name, 'unknown') AS region_name, coalesce(state_cd, 'unknown') AS state_cd,
           revenue_amt
    FROM moves LEFT JOIN branches USING (branch_id))
SELECT geo_level, region_name, state_cd, count(*) AS move_count,
       count(*) / (SELECT count(*) FROM moves) AS move_share,
       avg(revenue_amt) AS mean_revenue, stddev_samp(revenue_amt) AS revenue_stddev,
       avg(revenue_amt) / (SELECT nullif(avg(revenue_amt), 0) FROM moves) AS revenue_ratio
FROM (SELECT 'state' AS geo_level, * FROM placed
      UNION ALL SELECT 'region', region_name, '', revenue_amt FROM placed)
GROUP BY geo_level, region_name, state_cd
