WITH p AS (SELECT DISTINCT ON (event_id) * FROM positions),
pr AS (SELECT DISTINCT imsi, cgi, to_timestamp(floor(epoch(ts) / 900) * 900) AS time_bin FROM p),
ok AS (SELECT cgi, time_bin FROM pr GROUP BY ALL HAVING count(*) <= 200),
kp AS (SELECT pr.* FROM pr JOIN ok USING (cgi, time_bin)),
nb AS (SELECT x.id AS i, y.id AS j FROM base_stations x, base_stations y
       WHERE x.lat IS NOT NULL AND y.lat IS NOT NULL AND x.lon IS NOT NULL AND y.lon IS NOT NULL
         AND sqrt(pow((x.lat - y.lat) * 111.32, 2) + pow((x.lon - y.lon) * 62.65, 2)) <= 1.0)
SELECT DISTINCT x.imsi AS a, y.imsi AS b, x.time_bin FROM kp x JOIN kp y ON x.time_bin = y.time_bin AND x.imsi < y.imsi
WHERE x.cgi = y.cgi OR EXISTS (SELECT 1 FROM nb WHERE nb.i = x.cgi AND nb.j = y.cgi)
