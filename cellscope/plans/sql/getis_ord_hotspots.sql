WITH g AS (SELECT code, lac, cellid, count(*) AS n FROM gprs_data
           WHERE timestamp >= TIMESTAMPTZ '2026-12-21 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-12-22 00:00:00+00' GROUP BY ALL),
st AS (SELECT * FROM base_stations WHERE lat IS NOT NULL AND lon IS NOT NULL),
xs AS (SELECT st.id, st.lat, st.lon, CAST(coalesce(sum(g.n), 0) AS BIGINT) AS x
       FROM st LEFT JOIN g ON g.code = st.code AND g.lac = st.lac AND g.cellid = st.cellid GROUP BY st.id, st.lat, st.lon),
mom AS (SELECT count(*) AS n, avg(x) AS xbar, stddev_pop(x) AS s FROM xs),
nb AS (SELECT a.id, count(*) AS w, sum(b.x) AS sx FROM xs a JOIN xs b
       ON sqrt(pow((a.lat - b.lat) * 111.32, 2) + pow((a.lon - b.lon) * 62.65, 2)) <= 1.0 GROUP BY a.id)
SELECT xs.id, nb.w AS neighbors, xs.x,
       CASE WHEN mom.s * sqrt((mom.n * nb.w - nb.w * nb.w) / (mom.n - 1)) <> 0
            THEN (nb.sx - mom.xbar * nb.w) / (mom.s * sqrt((mom.n * nb.w - nb.w * nb.w) / (mom.n - 1))) END AS gi_z
FROM xs JOIN nb USING (id), mom
