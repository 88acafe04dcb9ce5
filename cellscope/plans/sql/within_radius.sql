WITH p AS (SELECT DISTINCT ON (event_id) * FROM positions)
SELECT p.event_id, p.imsi, z.zone_id FROM p, zones z
WHERE z.kind = 'circle' AND p.lat IS NOT NULL AND p.lon IS NOT NULL
  AND sqrt(pow((p.lat - z.center_lat) * 111.32, 2) + pow((p.lon - z.center_lon) * 62.65, 2)) <= z.radius_km
