WITH p AS (SELECT DISTINCT imsi, date_trunc('hour', ts) AS hour_ts, lat, lon FROM positions WHERE lat IS NOT NULL AND lon IS NOT NULL),
xy AS (SELECT DISTINCT lat, lon FROM p),
sides AS (SELECT zone_id, polygon[i] AS a, polygon[i % len(polygon) + 1] AS b
          FROM (SELECT zone_id, polygon, unnest(range(1, len(polygon) + 1)) AS i FROM zones WHERE kind = 'polygon')),
inside AS (SELECT zone_id, lat, lon FROM xy JOIN zones ON kind = 'circle'
             AND sqrt(((lat - center_lat) * 111.32) ** 2 + ((lon - center_lon) * 62.65) ** 2) <= radius_km
           UNION ALL SELECT zone_id, lat, lon FROM xy JOIN sides ON (a.lat > xy.lat) <> (b.lat > xy.lat)
             AND xy.lon < a.lon + (xy.lat - a.lat) * (b.lon - a.lon) / (b.lat - a.lat)
           GROUP BY ALL HAVING count(*) % 2 = 1),
v AS (SELECT DISTINCT zone_id, hour_ts, imsi FROM p JOIN inside USING (lat, lon)),
n AS (SELECT DISTINCT zone_id, imsi, 1 AS night FROM v WHERE hour(hour_ts) >= 22 OR hour(hour_ts) < 6)
SELECT zone_id, hour_ts, any_value(name) AS name, count(*) AS n_imsi, count(night) AS n_overnight
FROM v LEFT JOIN n USING (zone_id, imsi) JOIN zones USING (zone_id) GROUP BY zone_id, hour_ts
