WITH c AS (SELECT DISTINCT ON (conn_id) * FROM connections),
p AS (SELECT DISTINCT ON (event_id) * FROM positions),
m AS (SELECT c.conn_id, arg_max(p.event_id, (p.ts, p.event_id)) AS eid
      FROM c JOIN p ON p.imsi = c.imsi AND p.ts <= c.ts AND p.ts >= c.ts - INTERVAL 60 MINUTE GROUP BY c.conn_id),
pl AS (SELECT c.*, p.cgi, p.lac AS plac FROM c JOIN m USING (conn_id) JOIN p ON p.event_id = m.eid)
,
k AS (SELECT imsi, cgi, row_number() OVER (PARTITION BY imsi ORDER BY count(*) DESC, cgi) AS r FROM p GROUP BY imsi, cgi)
SELECT conn_id, imsi, ts, type, cgi FROM pl
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.imsi = pl.imsi AND k.cgi = pl.cgi AND k.r <= 3)
