WITH p AS (SELECT DISTINCT ON (event_id) * FROM positions),
pr AS (SELECT DISTINCT imsi, cgi, to_timestamp(floor(epoch(ts) / 900) * 900) AS time_bin FROM p)
SELECT cgi, time_bin, count(*) AS n, list_sort(list(imsi)) AS members FROM pr GROUP BY ALL HAVING count(*) BETWEEN 3 AND 200
