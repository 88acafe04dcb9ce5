WITH c AS (SELECT DISTINCT ON (conn_id) * FROM connections),
p AS (SELECT DISTINCT ON (event_id) * FROM positions),
bm AS (SELECT c.conn_id, arg_max(p.event_id, (p.ts, p.event_id)) AS eid
       FROM c JOIN p ON p.imsi = c.imsi AND p.ts <= c.ts AND p.ts >= c.ts - INTERVAL 60 MINUTE GROUP BY c.conn_id),
am AS (SELECT c.conn_id, arg_min(p.event_id, (p.ts, p.event_id)) AS eid
       FROM c JOIN p ON p.imsi = c.imsi AND p.ts >= c.ts AND p.ts <= c.ts + INTERVAL 60 MINUTE GROUP BY c.conn_id),
j AS (SELECT c.conn_id, c.imsi, b.lat AS blat, b.lon AS blon, b.ts AS bts, a.lat AS alat, a.lon AS alon, a.ts AS ats,
             (b.event_id IS NULL OR a.event_id IS NULL OR b.lat IS NULL OR b.lon IS NULL OR a.lat IS NULL OR a.lon IS NULL) AS hole
      FROM c LEFT JOIN bm USING (conn_id) LEFT JOIN p b ON b.event_id = bm.eid
             LEFT JOIN am ON am.conn_id = c.conn_id LEFT JOIN p a ON a.event_id = am.eid),
k AS (SELECT *, sqrt(pow((blat - alat) * 111.32, 2) + pow((blon - alon) * 62.65, 2)) AS km0,
             (epoch_us(ats) - epoch_us(bts)) / 3.6e9 AS h0 FROM j)
SELECT conn_id, imsi,
       CASE WHEN hole THEN 'hole' WHEN km0 > 200 * h0 THEN 'teleport' ELSE 'ok' END AS kind,
       CASE WHEN NOT hole THEN km0 END AS km, CASE WHEN NOT hole THEN h0 END AS hours
FROM k
