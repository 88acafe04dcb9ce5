SELECT id, CAST(code AS VARCHAR) || '-' || lpad(CAST(lac AS VARCHAR), 5, '0') || '-' || lpad(CAST(cellid AS VARCHAR), 5, '0') AS cell_key
FROM base_stations
