WITH c AS (SELECT DISTINCT ON (conn_id) * FROM connections),
p AS (SELECT DISTINCT ON (event_id) * FROM positions),
items AS (
  SELECT imsi, 'peer' AS kind, CAST(peer AS VARCHAR) AS item, ts FROM c WHERE type = 'GSM' AND peer IS NOT NULL AND peer <> imsi
  UNION ALL SELECT imsi, 'apn', lower(apn), ts FROM c WHERE type = 'GPRS' AND apn IS NOT NULL
  UNION ALL SELECT imsi, 'night_cell', CAST(cgi AS VARCHAR), ts FROM p WHERE hour(ts) >= 22 OR hour(ts) < 6)
SELECT DISTINCT imsi, kind, item FROM items WHERE ts >= TIMESTAMPTZ '2026-12-21 00:00:00+00' AND ts < TIMESTAMPTZ '2027-01-04 00:00:00+00'
EXCEPT
SELECT DISTINCT imsi, kind, item FROM items WHERE ts >= TIMESTAMPTZ '2026-12-07 00:00:00+00' AND ts < TIMESTAMPTZ '2026-12-21 00:00:00+00'
