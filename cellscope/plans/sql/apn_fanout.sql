WITH c AS (SELECT DISTINCT ON (conn_id) * FROM connections)
SELECT imsi, date_trunc('hour', ts) AS window_start, count(DISTINCT lower(apn)) AS n_apns, count(*) AS n_sessions
FROM c WHERE type = 'GPRS' GROUP BY ALL HAVING count(DISTINCT lower(apn)) >= 5
