WITH c AS (SELECT DISTINCT ON (conn_id) * FROM connections)
SELECT imsi AS src, lower(apn) AS dst, count(*) AS sessions, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM c WHERE type = 'GPRS' AND apn IS NOT NULL GROUP BY ALL
