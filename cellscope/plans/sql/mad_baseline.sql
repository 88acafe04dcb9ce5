WITH h AS (SELECT DISTINCT * FROM station_hourly),
b AS (SELECT station_id, dow, hour, count(*) AS n, median(ln(1 + x)) AS m, mad(ln(1 + x)) AS mad
      FROM h
      WHERE x IS NOT NULL AND hour_ts >= TIMESTAMPTZ '2026-12-28 00:00:00+00' - INTERVAL 364 DAY
        AND hour_ts < TIMESTAMPTZ '2026-12-28 00:00:00+00'
      GROUP BY ALL)

SELECT station_id, dow, hour, n, m, mad, greatest(mad, 0.05) AS s,
       CASE WHEN n >= 40 THEN 'ok' ELSE 'insufficient_history' END AS status
FROM b
