WITH p AS (SELECT DISTINCT ON (event_id) * FROM positions),
pr AS (SELECT DISTINCT imsi, cgi, to_timestamp(floor(epoch(ts) / 900) * 900) AS time_bin FROM p),
ok AS (SELECT cgi, time_bin FROM pr GROUP BY ALL HAVING count(*) <= 200),
kp AS (SELECT pr.* FROM pr JOIN ok USING (cgi, time_bin)),
cl AS (SELECT x.imsi AS a, y.imsi AS b, x.cgi, x.time_bin FROM kp x JOIN kp y ON x.cgi = y.cgi AND x.time_bin = y.time_bin AND x.imsi < y.imsi)

SELECT a, b, count(DISTINCT cgi) AS n_cells, count(DISTINCT CAST(time_bin AS DATE)) AS n_days FROM cl GROUP BY a, b
HAVING count(DISTINCT cgi) >= 2 AND count(DISTINCT CAST(time_bin AS DATE)) >= 2
