WITH h AS (SELECT DISTINCT station_id, hour_ts, x FROM station_hourly WHERE x > 0)
SELECT station_id, hour_ts, CAST(k AS BIGINT) AS k FROM h, range(0, h.x) AS t(k)
