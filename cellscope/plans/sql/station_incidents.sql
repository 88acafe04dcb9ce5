WITH h AS (SELECT DISTINCT * FROM station_hourly WHERE x IS NOT NULL),
pairs AS (SELECT a.station_id, a.hour_ts, a.x, ln(1 + b.x) AS v
          FROM h a JOIN h b ON a.station_id = b.station_id AND a.dow = b.dow AND a.hour = b.hour
           AND b.hour_ts < a.hour_ts AND b.hour_ts >= a.hour_ts - INTERVAL 364 DAY),
r AS (SELECT station_id, hour_ts, x, count(*) AS n, median(v) AS m, greatest(mad(v), 0.05) AS s
      FROM pairs GROUP BY ALL HAVING count(*) >= 40),
cs AS (SELECT station_id, hour_ts, x, m, (ln(1 + x) - m) / s AS z FROM r
       WHERE hour_ts >= TIMESTAMPTZ '2026-01-05 00:00:00+00' AND hour_ts < TIMESTAMPTZ '2027-01-04 00:00:00+00'),
thr AS (SELECT station_id, quantile_cont(z, 0.01) AS lo, quantile_cont(z, 0.99) AS hi FROM cs GROUP BY station_id),
hours AS (SELECT station_id, t.hour_ts FROM (SELECT DISTINCT station_id FROM station_hourly),
          range(TIMESTAMPTZ '2026-12-07 00:00:00+00', TIMESTAMPTZ '2027-01-04 00:00:00+00', INTERVAL 1 HOUR) AS t(hour_ts)),
st AS (SELECT hours.station_id, hours.hour_ts, cs.z, cs.x - (exp(cs.m) - 1) AS d,
              CASE WHEN h.x IS NULL THEN 'silent' WHEN cs.z - thr.hi > 1e-9 THEN 'high' WHEN thr.lo - cs.z > 1e-9 THEN 'low' ELSE 'none' END AS state
       FROM hours LEFT JOIN h USING (station_id, hour_ts) LEFT JOIN cs USING (station_id, hour_ts) LEFT JOIN thr USING (station_id)),
ch AS (SELECT *, CASE WHEN state = lag(state) OVER w THEN 0 ELSE 1 END AS new FROM st WINDOW w AS (PARTITION BY station_id ORDER BY hour_ts)),
ru AS (SELECT *, sum(new) OVER (PARTITION BY station_id ORDER BY hour_ts) AS run FROM ch)
SELECT station_id, min(hour_ts) AS start_ts, max(hour_ts) + INTERVAL 1 HOUR AS end_ts, any_value(state) AS state, count(*) AS n_hours,
       CASE any_value(state) WHEN 'high' THEN max(z) WHEN 'low' THEN min(z) END AS peak_z,
       CASE WHEN any_value(state) <> 'silent' THEN sum(d) END AS delta
FROM ru WHERE state <> 'none' GROUP BY station_id, run
