SELECT code, lac, cellid, count(*) AS gprs_rows, count(DISTINCT identificator) AS uniq_ident
FROM gprs_data GROUP BY code, lac, cellid
ORDER BY gprs_rows DESC, code, lac, cellid LIMIT 15
