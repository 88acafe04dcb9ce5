WITH c AS (SELECT DISTINCT ON (conn_id) * FROM connections),
p AS (SELECT DISTINCT ON (event_id) * FROM positions),
m AS (SELECT c.conn_id, arg_max(p.event_id, (p.ts, p.event_id)) AS eid
      FROM c JOIN p ON p.imsi = c.imsi AND p.ts <= c.ts AND p.ts >= c.ts - INTERVAL 60 MINUTE GROUP BY c.conn_id),
pl AS (SELECT c.*, p.cgi, p.lac AS plac FROM c JOIN m USING (conn_id) JOIN p ON p.event_id = m.eid)
,
hn AS (SELECT imsi, cgi, count(*) AS n FROM p WHERE (hour(ts) >= 22 OR hour(ts) < 6) GROUP BY ALL),
h AS (SELECT imsi, arg_min(cgi, (-n, cgi)) AS home_cgi FROM hn GROUP BY imsi)
SELECT pl.conn_id, pl.imsi, pl.cgi,
       CASE WHEN pl.cgi = h.home_cgi THEN 'home'
            WHEN NOT EXISTS (SELECT 1 FROM hn WHERE hn.imsi = pl.imsi AND hn.cgi = pl.cgi) THEN 'never_night'
            ELSE 'other' END AS kind
FROM pl LEFT JOIN h USING (imsi) WHERE pl.type = 'GPRS'
