WITH c AS (SELECT DISTINCT ON (conn_id) * FROM connections),
p AS (SELECT DISTINCT ON (event_id) * FROM positions),
m AS (SELECT c.conn_id, arg_max(p.event_id, (p.ts, p.event_id)) AS eid
      FROM c JOIN p ON p.imsi = c.imsi AND p.ts <= c.ts AND p.ts >= c.ts - INTERVAL 60 MINUTE GROUP BY c.conn_id),
pl AS (SELECT c.*, p.cgi, p.lac AS plac FROM c JOIN m USING (conn_id) JOIN p ON p.event_id = m.eid)
,
kl AS (SELECT DISTINCT imsi, lac FROM p WHERE ts < TIMESTAMPTZ '2026-12-21 00:00:00+00'),
ka AS (SELECT DISTINCT imsi, lower(apn) AS apn FROM c WHERE type = 'GPRS' AND apn IS NOT NULL AND ts < TIMESTAMPTZ '2026-12-21 00:00:00+00'),
f AS (SELECT * FROM pl WHERE type = 'GPRS' AND ts >= TIMESTAMPTZ '2026-12-21 00:00:00+00'
      AND NOT EXISTS (SELECT 1 FROM kl WHERE kl.imsi = pl.imsi AND kl.lac = pl.plac)
      AND NOT EXISTS (SELECT 1 FROM ka WHERE ka.imsi = pl.imsi AND ka.apn = lower(pl.apn)))
SELECT imsi, date_trunc('hour', ts) AS window_start, count(*) AS n_sessions FROM f GROUP BY ALL HAVING count(*) >= 3
