SELECT s.id, s.lat, s.lon, g.n_gprs, g.uniq_ident
FROM (SELECT code, lac, cellid, count(*) AS n_gprs, count(DISTINCT identificator) AS uniq_ident
      FROM gprs_data
      WHERE timestamp >= TIMESTAMPTZ '2026-12-21 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-12-22 00:00:00+00'
      GROUP BY code, lac, cellid) g
JOIN base_stations s ON s.code = g.code AND s.lac = g.lac AND s.cellid = g.cellid
