WITH c AS (SELECT DISTINCT ON (conn_id) * FROM connections),
e AS (SELECT imsi AS src, peer AS dst, count(*) AS n_calls, CAST(coalesce(sum(duration_s), 0) AS BIGINT) AS duration_s
      FROM c WHERE type = 'GSM' AND peer IS NOT NULL AND peer <> imsi GROUP BY ALL),
v AS (SELECT imsi AS id FROM c WHERE type = 'GSM' UNION SELECT peer FROM c WHERE type = 'GSM' AND peer IS NOT NULL)
SELECT * FROM e
