WITH c AS (SELECT DISTINCT ON (conn_id) * FROM connections),
g AS (SELECT imsi, lower(apn) AS apn, ts FROM c WHERE type = 'GPRS' AND apn IS NOT NULL),
hist AS (SELECT * FROM g WHERE ts < TIMESTAMPTZ '2026-12-21 00:00:00+00'),
cur AS (SELECT imsi, apn, count(*) AS n_current FROM g WHERE ts >= TIMESTAMPTZ '2026-12-21 00:00:00+00' GROUP BY ALL),
tot AS (SELECT imsi, count(*) AS ht FROM c WHERE type = 'GPRS' AND ts < TIMESTAMPTZ '2026-12-21 00:00:00+00' GROUP BY imsi),
per AS (SELECT imsi, apn, count(*) AS h FROM hist GROUP BY ALL)
SELECT cur.imsi, cur.apn, cur.n_current, coalesce(per.h, 0) / tot.ht AS hist_share
FROM cur JOIN tot USING (imsi) LEFT JOIN per USING (imsi, apn)
WHERE coalesce(per.h, 0) / tot.ht < 0.01
