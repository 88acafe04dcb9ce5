WITH p AS (SELECT DISTINCT ON (event_id) * FROM positions),
b AS (SELECT * FROM p WHERE ts < TIMESTAMPTZ '2026-12-21 00:00:00+00'),
a AS (SELECT * FROM p WHERE ts >= TIMESTAMPTZ '2026-12-21 00:00:00+00'),
old AS (SELECT DISTINCT imsi FROM b WHERE imsi NOT IN (SELECT imsi FROM a)),
new AS (SELECT DISTINCT imsi FROM a WHERE imsi NOT IN (SELECT imsi FROM b)),
no AS (SELECT DISTINCT imsi, cgi FROM b WHERE (hour(ts) >= 22 OR hour(ts) < 6) AND imsi IN (SELECT imsi FROM old)),
nn AS (SELECT DISTINCT imsi, cgi FROM a WHERE (hour(ts) >= 22 OR hour(ts) < 6) AND imsi IN (SELECT imsi FROM new)),
so AS (SELECT imsi, count(*) AS k FROM no GROUP BY imsi),
sn AS (SELECT imsi, count(*) AS k FROM nn GROUP BY imsi),
sh AS (SELECT no.imsi AS old, nn.imsi AS new, count(*) AS shared FROM no JOIN nn USING (cgi) GROUP BY ALL)
SELECT sh.old, sh.new, sh.shared, sh.shared / (so.k + sn.k - sh.shared) AS jaccard
FROM sh JOIN so ON so.imsi = sh.old JOIN sn ON sn.imsi = sh.new
WHERE sh.shared / (so.k + sn.k - sh.shared) >= 0.6
