WITH p AS (SELECT DISTINCT ON (event_id) * FROM positions),
f AS (SELECT imsi, cgi, (hour(ts) >= 22 OR hour(ts) < 6) AS night,
             (isodow(ts) <= 5 AND hour(ts) >= 9 AND hour(ts) < 18) AS office FROM p),
hn AS (SELECT imsi, cgi, count(*) AS n FROM f WHERE night GROUP BY ALL),
wo AS (SELECT imsi, cgi, count(*) AS n FROM f WHERE office GROUP BY ALL),
h AS (SELECT imsi, arg_min(cgi, (-n, cgi)) AS home_cgi FROM hn GROUP BY imsi),
w AS (SELECT imsi, arg_min(cgi, (-n, cgi)) AS work_cgi FROM wo GROUP BY imsi),
t AS (SELECT imsi, count(*) FILTER (WHERE night) AS n_night, count(*) FILTER (WHERE office) AS n_office FROM f GROUP BY imsi)
SELECT t.imsi, h.home_cgi, w.work_cgi, t.n_night, t.n_office FROM t LEFT JOIN h USING (imsi) LEFT JOIN w USING (imsi)
