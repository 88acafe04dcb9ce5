WITH c AS (SELECT DISTINCT ON (conn_id) * FROM connections),
g AS (SELECT DISTINCT imsi, lower(apn) AS apn, to_timestamp(floor(epoch(ts) / 900) * 900) AS time_bin FROM c WHERE type = 'GPRS' AND apn IS NOT NULL),
ok AS (SELECT apn, time_bin FROM g GROUP BY ALL HAVING count(*) <= 200),
k AS (SELECT g.* FROM g JOIN ok USING (apn, time_bin))
SELECT x.imsi AS a, y.imsi AS b, x.apn, count(*) AS n_bins FROM k x JOIN k y ON x.apn = y.apn AND x.time_bin = y.time_bin AND x.imsi < y.imsi
GROUP BY ALL HAVING count(*) >= 2
