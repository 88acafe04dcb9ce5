WITH p AS (SELECT DISTINCT ON (event_id) * FROM positions),
n AS (SELECT imsi, list_sort(list(DISTINCT cgi)) AS cells FROM p WHERE hour(ts) >= 22 OR hour(ts) < 6 GROUP BY imsi)
SELECT cells, list_sort(list(imsi)) AS members, count(*) AS n_members FROM n GROUP BY cells HAVING count(*) >= 2
