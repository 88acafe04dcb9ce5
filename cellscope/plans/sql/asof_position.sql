WITH c AS (SELECT DISTINCT ON (conn_id) conn_id, imsi, ts, type FROM connections),
p AS (SELECT DISTINCT ON (event_id) * FROM positions),
m AS (SELECT c.conn_id, arg_max(p.event_id, (p.ts, p.event_id)) AS eid
      FROM c JOIN p ON p.imsi = c.imsi AND p.ts <= c.ts AND p.ts >= c.ts - INTERVAL 60 MINUTE
      GROUP BY c.conn_id)
SELECT c.conn_id, c.imsi, c.ts, c.type, p.event_id AS pos_event_id, p.ts AS pos_ts, p.cgi, p.lat, p.lon
FROM c LEFT JOIN m USING (conn_id) LEFT JOIN p ON p.event_id = m.eid
