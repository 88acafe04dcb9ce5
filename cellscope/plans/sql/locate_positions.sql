WITH p AS (SELECT DISTINCT ON (event_id) * FROM positions)
SELECT p.event_id, p.imsi, p.ts, p.cgi, s.lat AS st_lat, s.lon AS st_lon FROM p LEFT JOIN base_stations s ON s.id = p.cgi
