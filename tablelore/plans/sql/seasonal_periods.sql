WITH daily AS (
    SELECT branch_id, svc_dt, count(*) AS volume
    FROM moves WHERE branch_id IS NOT NULL AND svc_dt IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT unnest(generate_series(min(svc_dt), max(svc_dt), INTERVAL 1 DAY))::DATE AS svc_dt FROM daily),
series AS (
    SELECT branch_id, svc_dt,
           coalesce(volume, 0) - avg(coalesce(volume, 0)) OVER (PARTITION BY branch_id) AS deviation
    FROM (FROM (SELECT DISTINCT branch_id FROM daily), calendar) NATURAL LEFT JOIN daily)
SELECT a.branch_id, lag_days, count(*)::INT AS day_count,
       sum(a.deviation * b.deviation) / nullif(sum(a.deviation ^ 2), 0) AS autocorrelation
FROM (SELECT *, unnest([7, 30, 91, 364]) AS lag_days FROM series) a
LEFT JOIN series b ON b.branch_id = a.branch_id AND b.svc_dt = a.svc_dt + lag_days
GROUP BY ALL
