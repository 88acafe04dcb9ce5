WITH c AS (SELECT DISTINCT ON (conn_id) conn_id, imsi, ts, type FROM connections),
p AS (SELECT DISTINCT ON (event_id) * FROM positions),
m AS (SELECT c.conn_id, any_value(c.imsi) AS imsi, any_value(c.type) AS type, arg_max(p.cgi, (p.ts, p.event_id)) AS cgi
      FROM c JOIN p ON p.imsi = c.imsi AND p.ts <= c.ts AND p.ts >= c.ts - INTERVAL 60 MINUTE
      GROUP BY c.conn_id)
SELECT imsi AS src, cgi AS dst, type, count(*) AS n FROM m GROUP BY ALL
