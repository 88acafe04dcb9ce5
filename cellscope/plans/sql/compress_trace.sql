WITH p AS (SELECT DISTINCT ON (event_id) * FROM positions),
o AS (SELECT imsi, ts, event_id, cgi,
             CASE WHEN lag(cgi) OVER (PARTITION BY imsi ORDER BY ts, event_id) = cgi THEN 0 ELSE 1 END AS nw FROM p),
s AS (SELECT *, sum(nw) OVER (PARTITION BY imsi ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS seq FROM o)
SELECT imsi, CAST(seq AS BIGINT) AS seq, any_value(cgi) AS cgi, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n
FROM s GROUP BY imsi, seq
