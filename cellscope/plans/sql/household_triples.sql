WITH c AS (SELECT DISTINCT ON (conn_id) * FROM connections),
e AS (SELECT imsi AS src, peer AS dst, count(*) AS n_calls, CAST(coalesce(sum(duration_s), 0) AS BIGINT) AS duration_s
      FROM c WHERE type = 'GSM' AND peer IS NOT NULL AND peer <> imsi GROUP BY ALL),
v AS (SELECT imsi AS id FROM c WHERE type = 'GSM' UNION SELECT peer FROM c WHERE type = 'GSM' AND peer IS NOT NULL),
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e),
tri AS (SELECT x.a AS t1, x.b AS t2, y.b AS t3 FROM u x JOIN u y ON x.a = y.a AND x.b < y.b JOIN u z ON z.a = x.b AND z.b = y.b),
tc AS (SELECT id, count(*) AS cnt FROM (SELECT t1 AS id FROM tri UNION ALL SELECT t2 FROM tri UNION ALL SELECT t3 FROM tri) GROUP BY id),
deg AS (SELECT id, count(*) AS d FROM (SELECT a AS id FROM u UNION ALL SELECT b FROM u) GROUP BY id)
,
m AS (SELECT x.src AS a, x.dst AS b FROM e x JOIN e y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst),
t AS (SELECT x.a, x.b, y.b AS c FROM m x JOIN m y ON x.a = y.a AND x.b < y.b JOIN m z ON z.a = x.b AND z.b = y.b),
p AS (SELECT DISTINCT ON (event_id) * FROM positions),
n AS (SELECT DISTINCT imsi, cgi FROM p WHERE (hour(ts) >= 22 OR hour(ts) < 6))
SELECT t.a, t.b, t.c, count(*) AS shared FROM t
JOIN n na ON na.imsi = t.a JOIN n nb ON nb.imsi = t.b AND nb.cgi = na.cgi JOIN n nc ON nc.imsi = t.c AND nc.cgi = na.cgi
GROUP BY ALL
