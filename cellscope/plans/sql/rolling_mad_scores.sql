WITH h AS (SELECT DISTINCT * FROM station_hourly WHERE x IS NOT NULL),
pairs AS (SELECT a.station_id, a.hour_ts, a.x, ln(1 + b.x) AS v
          FROM h a JOIN h b ON a.station_id = b.station_id AND a.dow = b.dow AND a.hour = b.hour
           AND b.hour_ts < a.hour_ts AND b.hour_ts >= a.hour_ts - INTERVAL 364 DAY),
r AS (SELECT station_id, hour_ts, x, count(*) AS n, median(v) AS m, greatest(mad(v), 0.05) AS s
      FROM pairs GROUP BY ALL HAVING count(*) >= 40),
rs AS (SELECT station_id, hour_ts, x, n, m, s, (ln(1 + x) - m) / s AS z_mad FROM r)
SELECT * FROM rs
