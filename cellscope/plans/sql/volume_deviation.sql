WITH c AS (SELECT DISTINCT ON (conn_id) * FROM connections),
d AS (SELECT imsi, CAST(ts AS DATE) AS day, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
      FROM c WHERE type = 'GPRS' GROUP BY ALL),
b AS (SELECT imsi, count(*) AS n_hist, median(ln(1 + bytes)) AS m, greatest(mad(ln(1 + bytes)), 0.05) AS s
      FROM d WHERE day < DATE '2026-12-21' GROUP BY imsi HAVING count(*) >= 5)
SELECT d.imsi, d.day, d.bytes, b.n_hist, b.m, b.s, (ln(1 + d.bytes) - b.m) / b.s AS z
FROM d JOIN b USING (imsi) WHERE d.day >= DATE '2026-12-21'
