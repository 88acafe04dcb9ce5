WITH pr AS (SELECT DISTINCT imsi, cgi, to_timestamp(floor(epoch(ts) / 900) * 900) AS time_bin FROM positions),
ok AS (SELECT cgi, time_bin FROM pr GROUP BY ALL HAVING count(*) <= 200),
kp AS (SELECT pr.* FROM pr JOIN ok USING (cgi, time_bin)),
s AS (SELECT imsi FROM positions GROUP BY imsi HAVING min(ts) >= TIMESTAMPTZ '2026-12-21 00:00:00+00')
SELECT x.imsi AS seed, y.imsi AS companion, count(*) AS n_meetings, count(DISTINCT x.cgi) AS n_cells,
       count(DISTINCT CAST(x.time_bin AS DATE)) AS n_days,
       count(DISTINCT x.cgi) >= 2 AND count(DISTINCT CAST(x.time_bin AS DATE)) >= 2 AS together
FROM kp x JOIN s ON s.imsi = x.imsi JOIN kp y ON x.cgi = y.cgi AND x.time_bin = y.time_bin AND x.imsi <> y.imsi GROUP BY ALL
