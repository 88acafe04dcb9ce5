WITH p AS (SELECT DISTINCT ON (event_id) * FROM positions),
c AS (SELECT cgi, count(DISTINCT imsi) AS n_imsi, count(*) AS n_events FROM p GROUP BY cgi)
SELECT cgi, n_imsi, n_events,
       CAST(row_number() OVER (ORDER BY n_imsi DESC, n_events DESC, cgi) AS INTEGER) AS rank
FROM c ORDER BY rank LIMIT 20
