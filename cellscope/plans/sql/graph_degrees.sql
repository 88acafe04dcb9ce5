WITH c AS (SELECT DISTINCT ON (conn_id) * FROM connections),
e AS (SELECT imsi AS src, peer AS dst, count(*) AS n_calls, CAST(coalesce(sum(duration_s), 0) AS BIGINT) AS duration_s
      FROM c WHERE type = 'GSM' AND peer IS NOT NULL AND peer <> imsi GROUP BY ALL),
v AS (SELECT imsi AS id FROM c WHERE type = 'GSM' UNION SELECT peer FROM c WHERE type = 'GSM' AND peer IS NOT NULL)

SELECT v.id, CAST(coalesce(i.n, 0) + coalesce(o.n, 0) AS BIGINT) AS degree,
       CAST(coalesce(i.n, 0) AS BIGINT) AS in_degree, CAST(coalesce(o.n, 0) AS BIGINT) AS out_degree
FROM v LEFT JOIN (SELECT dst AS id, count(*) AS n FROM e GROUP BY dst) i USING (id)
       LEFT JOIN (SELECT src AS id, count(*) AS n FROM e GROUP BY src) o USING (id)
