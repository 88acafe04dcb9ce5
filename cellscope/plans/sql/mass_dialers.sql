WITH c AS (SELECT DISTINCT ON (conn_id) * FROM connections),
g AS (SELECT * FROM c WHERE type = 'GSM' AND peer IS NOT NULL AND peer <> imsi),
n AS (SELECT DISTINCT imsi, peer FROM g WHERE hour(ts) >= 22 OR hour(ts) < 6),
b AS (SELECT DISTINCT peer AS imsi, imsi AS peer FROM g),
agg AS (SELECT n.imsi, count(*) AS n_peers_night, count(b.imsi) AS n_call_back
        FROM n LEFT JOIN b ON n.imsi = b.imsi AND n.peer = b.peer GROUP BY n.imsi)
SELECT imsi, n_peers_night, n_call_back, n_call_back / n_peers_night AS ratio
FROM agg WHERE n_peers_night >= 50 AND n_call_back / n_peers_night <= 0.1
