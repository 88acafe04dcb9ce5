WITH c AS (SELECT DISTINCT ON (conn_id) conn_id, imsi, ts, duration_s FROM connections WHERE type = 'GSM' AND duration_s > 0),
p AS (SELECT DISTINCT ON (event_id) * FROM positions),
m AS (SELECT c.conn_id, any_value(epoch_us(c.ts)) AS s_us, any_value(epoch_us(c.ts) + c.duration_s * 1000000) AS e_us,
             arg_max(p.cgi, (p.ts, p.event_id)) AS cgi
      FROM c JOIN p ON p.imsi = c.imsi AND p.ts <= c.ts AND p.ts >= c.ts - INTERVAL 60 MINUTE
      GROUP BY c.conn_id),
s AS (SELECT cgi, s_us, e_us, slot FROM m, range(CAST(floor(s_us / 900000000) AS BIGINT), CAST(floor((e_us - 1) / 900000000) AS BIGINT) + 1) AS t(slot))
SELECT cgi, to_timestamp(slot * 900) AS slot_start,
       sum((least(e_us, (slot + 1) * 900000000) - greatest(s_us, slot * 900000000)) / 1e6) AS busy_s,
       sum((least(e_us, (slot + 1) * 900000000) - greatest(s_us, slot * 900000000)) / 1e6) / 900 AS erlang
FROM s GROUP BY cgi, slot
