WITH d AS (SELECT CAST(timestamp AS DATE) AS day, code, lac, cellid, count(*) AS n_gprs, count(DISTINCT identificator) AS uniq_ident
           FROM gprs_data GROUP BY ALL),
l AS (SELECT s.id, d.day, CAST(date_trunc('week', d.day) AS DATE) AS week_start, d.n_gprs, d.uniq_ident
      FROM d JOIN base_stations s USING (code, lac, cellid))
SELECT *, CAST(sum(n_gprs) OVER w AS BIGINT) AS week_n_gprs, n_gprs / sum(n_gprs) OVER w AS share
FROM l WINDOW w AS (PARTITION BY id, week_start)
