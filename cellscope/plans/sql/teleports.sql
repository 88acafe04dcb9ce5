WITH p AS (SELECT DISTINCT ON (event_id) * FROM positions),
q AS (SELECT imsi, event_id, cgi, ts, lat, lon,
             lag(event_id) OVER w AS pe, lag(cgi) OVER w AS pc, lag(ts) OVER w AS pt, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
      FROM p WHERE lat IS NOT NULL AND lon IS NOT NULL
      WINDOW w AS (PARTITION BY imsi ORDER BY ts, event_id)),
k AS (SELECT imsi, pe AS from_event_id, event_id AS to_event_id, pc AS from_cgi, cgi AS to_cgi,
             sqrt(pow((lat - plat) * 111.32, 2) + pow((lon - plon) * 62.65, 2)) AS km,
             (epoch_us(ts) - epoch_us(pt)) / 3.6e9 AS hours
      FROM q WHERE pe IS NOT NULL AND pc <> cgi)
SELECT * FROM k WHERE km > 200 * hours
