WITH sc AS (
WITH c AS (SELECT DISTINCT ON (conn_id) * FROM connections),
  e AS (SELECT imsi AS src, peer AS dst, count(*) AS n_calls, CAST(coalesce(sum(duration_s), 0) AS BIGINT) AS duration_s
        FROM c WHERE type = 'GSM' AND peer IS NOT NULL AND peer <> imsi GROUP BY ALL),
  v AS (SELECT imsi AS id FROM c WHERE type = 'GSM' UNION SELECT peer FROM c WHERE type = 'GSM' AND peer IS NOT NULL),
  u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e),
  tri AS (SELECT x.a AS t1, x.b AS t2, y.b AS t3 FROM u x JOIN u y ON x.a = y.a AND x.b < y.b JOIN u z ON z.a = x.b AND z.b = y.b),
  tc AS (SELECT id, count(*) AS cnt FROM (SELECT t1 AS id FROM tri UNION ALL SELECT t2 FROM tri UNION ALL SELECT t3 FROM tri) GROUP BY id),
  deg AS (SELECT id, count(*) AS d FROM (SELECT a AS id FROM u UNION ALL SELECT b FROM u) GROUP BY id)
  ,
  s AS (SELECT v.id, CAST(coalesce(deg.d, 0) AS BIGINT) AS degree, CAST(coalesce(tc.cnt, 0) AS BIGINT) AS triangles
        FROM v LEFT JOIN deg USING (id) LEFT JOIN tc USING (id)),
  k AS (SELECT *, CASE WHEN degree >= 2 THEN 2.0 * triangles / (degree * (degree - 1)) END AS coefficient FROM s)
  SELECT id, degree, triangles, coefficient,
         CASE WHEN degree >= 20 AND coefficient <= 0.01 THEN 'star'
              WHEN degree >= 3 AND coefficient >= 0.5 THEN 'circle' ELSE 'other' END AS kind
  FROM k
),
c AS (SELECT DISTINCT ON (conn_id) * FROM connections),
p AS (SELECT DISTINCT ON (event_id) * FROM positions),
m AS (SELECT c.conn_id, any_value(c.imsi) AS imsi, arg_max(p.cgi, (p.ts, p.event_id)) AS cgi
      FROM c JOIN p ON p.imsi = c.imsi AND p.ts <= c.ts AND p.ts >= c.ts - INTERVAL 60 MINUTE
      WHERE c.imsi IN (SELECT id FROM sc WHERE kind = 'star')
      GROUP BY c.conn_id),
k AS (SELECT imsi, cgi, count(*) AS n FROM m GROUP BY ALL),
d AS (SELECT imsi, arg_min(cgi, (-n, cgi)) AS cgi, max(n) AS n_on_cell FROM k GROUP BY imsi),
o AS (SELECT cgi, count(DISTINCT imsi) AS n_imsi FROM p GROUP BY cgi)
SELECT d.imsi, d.cgi, d.n_on_cell, o.n_imsi FROM d JOIN o USING (cgi) WHERE o.n_imsi >= 50
