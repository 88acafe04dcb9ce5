WITH g AS (SELECT code, lac, cellid, date_trunc('hour', timestamp) AS hour_ts, count(DISTINCT identificator) AS x
           FROM gprs_data GROUP BY ALL)
SELECT s.id AS station_id, g.hour_ts, CAST(isodow(g.hour_ts) AS INTEGER) AS dow, CAST(hour(g.hour_ts) AS INTEGER) AS hour,
       s.lat, s.lon, g.x
FROM g JOIN base_stations s ON s.code = g.code AND s.lac = g.lac AND s.cellid = g.cellid
