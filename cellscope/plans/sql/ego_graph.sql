WITH c AS (SELECT DISTINCT ON (conn_id) * FROM connections),
e AS (SELECT imsi AS src, peer AS dst, count(*) AS n_calls, CAST(coalesce(sum(duration_s), 0) AS BIGINT) AS duration_s
      FROM c WHERE type = 'GSM' AND peer IS NOT NULL AND peer <> imsi GROUP BY ALL),
v AS (SELECT imsi AS id FROM c WHERE type = 'GSM' UNION SELECT peer FROM c WHERE type = 'GSM' AND peer IS NOT NULL),
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e),
tri AS (SELECT x.a AS t1, x.b AS t2, y.b AS t3 FROM u x JOIN u y ON x.a = y.a AND x.b < y.b JOIN u z ON z.a = x.b AND z.b = y.b),
tc AS (SELECT id, count(*) AS cnt FROM (SELECT t1 AS id FROM tri UNION ALL SELECT t2 FROM tri UNION ALL SELECT t3 FROM tri) GROUP BY id),
deg AS (SELECT id, count(*) AS d FROM (SELECT a AS id FROM u UNION ALL SELECT b FROM u) GROUP BY id)
,
h1 AS (SELECT x.dst AS id FROM e x JOIN e y ON x.dst = y.src AND y.dst = x.src WHERE x.src = 999010000000001),
lm AS (SELECT x.src, x.dst FROM e x JOIN e y ON x.src = y.dst AND x.dst = y.src WHERE x.duration_s >= 60 AND y.duration_s >= 60),
h2 AS (SELECT DISTINCT lm.dst AS id FROM lm JOIN h1 ON lm.src = h1.id
       WHERE lm.dst NOT IN (SELECT id FROM h1) AND lm.dst <> 999010000000001),
vs AS (SELECT 999010000000001 AS id WHERE EXISTS (SELECT 1 FROM h1) UNION SELECT id FROM h1 UNION SELECT id FROM h2),
eg AS (SELECT e.* FROM e WHERE src IN (SELECT id FROM vs) AND dst IN (SELECT id FROM vs))
SELECT * FROM eg
