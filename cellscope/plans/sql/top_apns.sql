WITH c AS (SELECT DISTINCT ON (conn_id) * FROM connections),
a AS (SELECT imsi, lower(apn) AS apn, count(*) AS sessions, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
      FROM c WHERE type = 'GPRS' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY imsi ORDER BY sessions DESC, bytes DESC, apn) AS rank FROM a)
SELECT imsi, CAST(rank AS INTEGER) AS rank, apn, sessions, bytes FROM r WHERE rank <= 3
