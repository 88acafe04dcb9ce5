WITH c AS (SELECT DISTINCT ON (conn_id) conn_id, imsi, ts, duration_s FROM connections WHERE type = 'GSM' AND duration_s > 0),
p AS (SELECT DISTINCT ON (event_id) * FROM positions),
m AS (SELECT c.conn_id, any_value(epoch_us(c.ts)) AS s_us, any_value(epoch_us(c.ts) + c.duration_s * 1000000) AS e_us,
             arg_max(p.cgi, (p.ts, p.event_id)) AS cgi
      FROM c JOIN p ON p.imsi = c.imsi AND p.ts <= c.ts AND p.ts >= c.ts - INTERVAL 60 MINUTE GROUP BY c.conn_id),
h AS (SELECT cgi, slot, sum(least(e_us, (slot + 1) * 3600000000) - greatest(s_us, slot * 3600000000)) AS us
      FROM m, range(s_us // 3600000000, (e_us - 1) // 3600000000 + 1) AS t(slot) GROUP BY ALL)
SELECT cgi, CAST(to_timestamp(slot * 3600) AS DATE) AS day, to_timestamp(slot * 3600) AS busy_hour, us / 1e6 AS busy_s, us / 1e6 / 3600 AS erlang
FROM h QUALIFY row_number() OVER (PARTITION BY cgi, slot // 24 ORDER BY us DESC, slot) = 1
