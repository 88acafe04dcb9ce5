SELECT s.id, z.zone_id, sqrt(pow((s.lat - z.center_lat) * 111.32, 2) + pow((s.lon - z.center_lon) * 62.65, 2)) AS dist_km
FROM base_stations s, zones z WHERE z.kind = 'circle' AND s.lat IS NOT NULL AND s.lon IS NOT NULL
