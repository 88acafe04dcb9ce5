WITH c AS (SELECT DISTINCT ON (conn_id) * FROM connections),
g AS (SELECT * FROM c WHERE type = 'GSM'),
e AS (SELECT imsi AS src, peer AS dst, count(*) AS n_calls, CAST(coalesce(sum(duration_s), 0) AS BIGINT) AS duration_s
      FROM g WHERE peer IS NOT NULL AND peer <> imsi GROUP BY ALL),
old AS (SELECT imsi AS id FROM g WHERE ts < TIMESTAMPTZ '2026-12-21 00:00:00+00'
        UNION SELECT peer FROM g WHERE ts < TIMESTAMPTZ '2026-12-21 00:00:00+00' AND peer IS NOT NULL),
s AS (SELECT DISTINCT imsi AS seed FROM g WHERE imsi NOT IN (SELECT id FROM old)),
m AS (SELECT seed, seed AS id FROM s
      UNION SELECT s.seed, a.dst FROM s JOIN e a ON a.src = s.seed JOIN e b ON b.src = a.dst AND b.dst = a.src)
SELECT x.seed, e.src, e.dst, e.n_calls, e.duration_s
FROM e JOIN m x ON x.id = e.src JOIN m y ON y.id = e.dst AND y.seed = x.seed
