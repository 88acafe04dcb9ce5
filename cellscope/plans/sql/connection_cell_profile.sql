WITH c AS (SELECT DISTINCT ON (conn_id) * FROM connections),
p AS (SELECT DISTINCT ON (event_id) * FROM positions),
m AS (SELECT c.conn_id, arg_max(p.event_id, (p.ts, p.event_id)) AS eid
      FROM c JOIN p ON p.imsi = c.imsi AND p.ts <= c.ts AND p.ts >= c.ts - INTERVAL 60 MINUTE GROUP BY c.conn_id),
pl AS (SELECT c.*, p.cgi, p.lac AS plac FROM c JOIN m USING (conn_id) JOIN p ON p.event_id = m.eid)
,
cc AS (SELECT imsi, cgi, count(*) / sum(count(*)) OVER (PARTITION BY imsi) AS conn_share FROM pl GROUP BY imsi, cgi),
tt AS (SELECT imsi, cgi, count(*) / sum(count(*)) OVER (PARTITION BY imsi) AS trace_share FROM p GROUP BY imsi, cgi)
SELECT coalesce(cc.imsi, tt.imsi) AS imsi, coalesce(cc.cgi, tt.cgi) AS cgi,
       coalesce(conn_share, 0) AS conn_share, coalesce(trace_share, 0) AS trace_share
FROM cc FULL JOIN tt ON cc.imsi = tt.imsi AND cc.cgi = tt.cgi
