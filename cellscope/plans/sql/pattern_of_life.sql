WITH p AS (SELECT DISTINCT ON (event_id) * FROM positions),
k AS (SELECT imsi, CAST(isodow(ts) AS INTEGER) AS dow, CAST(hour(ts) AS INTEGER) AS hour, cgi, count(*) AS n FROM p GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY imsi, dow, hour ORDER BY n DESC, cgi) AS rank FROM k)
SELECT imsi, dow, hour, CAST(rank AS INTEGER) AS rank, cgi, n FROM r WHERE rank <= 3
