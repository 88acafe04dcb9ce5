SELECT id, lat, lon, code, lac, cellid FROM base_stations
