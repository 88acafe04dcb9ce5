WITH h AS (SELECT DISTINCT * FROM station_hourly WHERE x IS NOT NULL),
pairs AS (SELECT a.station_id, a.hour_ts, a.x, ln(1 + b.x) AS v
          FROM h a JOIN h b ON a.station_id = b.station_id AND a.dow = b.dow AND a.hour = b.hour
           AND b.hour_ts < a.hour_ts AND b.hour_ts >= a.hour_ts - INTERVAL 364 DAY),
r AS (SELECT station_id, hour_ts, x, count(*) AS n, median(v) AS m, greatest(mad(v), 0.05) AS s
      FROM pairs GROUP BY ALL HAVING count(*) >= 40),
rs AS (SELECT station_id, hour_ts, x, n, m, s, (ln(1 + x) - m) / s AS z_mad FROM r)
,
cs AS (SELECT * FROM rs WHERE hour_ts >= TIMESTAMPTZ '2026-01-05 00:00:00+00' AND hour_ts < TIMESTAMPTZ '2027-01-04 00:00:00+00'),
thr AS (SELECT station_id, count(*) AS n_scores, quantile_cont(z_mad, 0.01) AS lo, quantile_cont(z_mad, 0.99) AS hi
        FROM cs GROUP BY station_id)

SELECT cs.station_id, cs.hour_ts, cs.x, cs.z_mad,
       CASE WHEN cs.z_mad > thr.hi THEN 'high' ELSE 'low' END AS flag,
       CASE WHEN cs.z_mad > thr.hi THEN thr.hi ELSE thr.lo END AS threshold
FROM cs JOIN thr USING (station_id)
WHERE (cs.z_mad > thr.hi OR cs.z_mad < thr.lo)
  AND cs.hour_ts >= TIMESTAMPTZ '2026-12-07 00:00:00+00' AND cs.hour_ts < TIMESTAMPTZ '2027-01-04 00:00:00+00'
