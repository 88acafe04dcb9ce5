WITH h AS (SELECT DISTINCT * FROM station_hourly),
b AS (SELECT station_id, dow, hour, count(*) AS n, median(ln(1 + x)) AS m, mad(ln(1 + x)) AS mad
      FROM h
      WHERE x IS NOT NULL AND hour_ts >= TIMESTAMPTZ '2026-12-28 00:00:00+00' - INTERVAL 364 DAY
        AND hour_ts < TIMESTAMPTZ '2026-12-28 00:00:00+00'
      GROUP BY ALL)
,
sc AS (SELECT h.station_id, h.hour_ts, h.x, b.m, greatest(b.mad, 0.05) AS s
       FROM h JOIN b USING (station_id, dow, hour)
       WHERE b.n >= 40 AND h.x IS NOT NULL
         AND h.hour_ts >= TIMESTAMPTZ '2026-12-28 00:00:00+00' AND h.hour_ts < TIMESTAMPTZ '2027-01-04 00:00:00+00')

SELECT station_id, hour_ts, x AS x_new, exp(m) - 1 AS x_base, x - (exp(m) - 1) AS delta,
       (1 + x) / exp(m) AS ratio, (ln(1 + x) - m) / s AS z_mad
FROM sc
