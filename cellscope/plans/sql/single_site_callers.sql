WITH c AS (SELECT DISTINCT ON (conn_id) * FROM connections),
p AS (SELECT DISTINCT ON (event_id) * FROM positions),
m AS (SELECT c.conn_id, arg_max(p.event_id, (p.ts, p.event_id)) AS eid
      FROM c JOIN p ON p.imsi = c.imsi AND p.ts <= c.ts AND p.ts >= c.ts - INTERVAL 60 MINUTE GROUP BY c.conn_id),
pl AS (SELECT c.*, p.cgi, p.lac AS plac FROM c JOIN m USING (conn_id) JOIN p ON p.event_id = m.eid)
,
d AS (SELECT imsi, CAST(ts AS DATE) AS day, count(*) AS n_calls, min(cgi) AS cgi FROM pl WHERE type = 'GSM'
      GROUP BY ALL HAVING count(*) >= 2 AND count(DISTINCT cgi) = 1),
o AS (SELECT cgi, CAST(ts AS DATE) AS day, count(DISTINCT imsi) AS n_imsi FROM p GROUP BY ALL)
SELECT d.imsi, d.day, d.cgi, d.n_calls, o.n_imsi FROM d JOIN o USING (cgi, day) WHERE o.n_imsi >= 20
