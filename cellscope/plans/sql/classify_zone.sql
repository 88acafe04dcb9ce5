WITH d AS (SELECT s.id, z.zone_id, z.name, z.priority,
                  sqrt(pow((s.lat - z.center_lat) * 111.32, 2) + pow((s.lon - z.center_lon) * 62.65, 2)) AS dist_km, z.radius_km
           FROM base_stations s, zones z WHERE z.kind = 'circle' AND s.lat IS NOT NULL AND s.lon IS NOT NULL),
hit AS (SELECT id, arg_min(zone_id, (priority, zone_id)) AS zone_id, arg_min(name, (priority, zone_id)) AS zone
        FROM d WHERE dist_km < radius_km GROUP BY id)
SELECT s.id, hit.zone_id, coalesce(hit.zone, 'elsewhere') AS zone
FROM base_stations s LEFT JOIN hit USING (id) WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
