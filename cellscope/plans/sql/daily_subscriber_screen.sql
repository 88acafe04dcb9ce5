WITH c AS (SELECT DISTINCT ON (conn_id) *, CAST(ts AS DATE) AS day FROM connections),
e AS (SELECT day, imsi AS s, peer AS d, count(*) AS n FROM c WHERE type = 'GSM' AND peer IS NOT NULL AND peer <> imsi GROUP BY ALL),
u AS (SELECT day, s AS x, d AS y FROM e UNION SELECT day, d, s FROM e),
t AS (SELECT a.day, a.x AS imsi, count(*) AS n_triangles FROM u a JOIN u b ON a.day = b.day AND a.x = b.x AND a.y < b.y
      JOIN u c ON c.day = a.day AND c.x = a.y AND c.y = b.y GROUP BY ALL),
o AS (SELECT day, s AS imsi, sum(n) AS n_calls, count(*) AS n_callees FROM e GROUP BY ALL),
i AS (SELECT day, d AS imsi, count(*) AS n_callers FROM e GROUP BY ALL),
m AS (SELECT a.day, a.s AS imsi, count(*) AS n_mutual FROM e a JOIN e b ON a.day = b.day AND a.s = b.d AND a.d = b.s GROUP BY ALL),
g AS (SELECT day, imsi, count(*) AS n_sessions, sum(bytes) AS bytes, count(DISTINCT lower(apn)) AS n_apns FROM c WHERE type = 'GPRS' GROUP BY ALL),
f AS (SELECT imsi, lower(apn) AS apn, min(day) AS day FROM c WHERE type = 'GPRS' AND apn IS NOT NULL GROUP BY ALL),
w AS (SELECT day, imsi, count(*) AS n_new_apns FROM f GROUP BY ALL),
k AS (SELECT DISTINCT day, imsi FROM c)
SELECT day, imsi, CAST(coalesce(n_calls, 0) AS BIGINT) AS n_calls, coalesce(n_callees, 0) AS n_callees, coalesce(n_callers, 0) AS n_callers,
       coalesce(n_mutual, 0) AS n_mutual, coalesce(n_triangles, 0) AS n_triangles, coalesce(n_sessions, 0) AS n_sessions,
       CAST(coalesce(bytes, 0) AS BIGINT) AS bytes, coalesce(n_apns, 0) AS n_apns, coalesce(n_new_apns, 0) AS n_new_apns
FROM k LEFT JOIN o USING (day, imsi) LEFT JOIN i USING (day, imsi) LEFT JOIN m USING (day, imsi) LEFT JOIN t USING (day, imsi)
LEFT JOIN g USING (day, imsi) LEFT JOIN w USING (day, imsi)
