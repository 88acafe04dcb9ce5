WITH p AS (SELECT DISTINCT ON (event_id) * FROM positions)
SELECT event_id, imsi, CAST(ts AS DATE) AS day, CAST(isodow(ts) AS INTEGER) AS dow,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(floor(epoch(ts) / 900) AS BIGINT) AS time_bin,
       hour(ts) >= 22 OR hour(ts) < 6 AS is_night,
       isodow(ts) <= 5 AND hour(ts) >= 9 AND hour(ts) < 18 AS is_office
FROM p
