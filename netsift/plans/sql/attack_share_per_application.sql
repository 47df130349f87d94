-- Flows, mean and maximum source fan-out per normalised application name and label.
WITH f AS (SELECT DISTINCT flow_id, src_ip, dst_ip, src_port, dst_port, protocol, application_name,
                  bidirectional_first_seen_ms AS t, bidirectional_last_seen_ms AS ls FROM flow_records),
t AS (SELECT * FROM attack_intervals
      WHERE src_port IS NOT NULL AND dst_port IS NOT NULL AND protocol IS NOT NULL
        AND first_timestamp_ms IS NOT NULL AND last_timestamp_ms IS NOT NULL
        AND first_timestamp_ms <= last_timestamp_ms),
x AS (
  SELECT a.flow_id, lower(trim(a.application_name)) AS app,
         CASE WHEN EXISTS (SELECT 1 FROM t WHERE t.src_port = a.src_port AND t.dst_port = a.dst_port
                           AND t.protocol = a.protocol AND t.first_timestamp_ms <= a.ls
                           AND t.last_timestamp_ms >= a.t) THEN 1 ELSE 0 END AS label,
         (SELECT count(DISTINCT g.dst_ip) FROM f g
          WHERE g.src_ip = a.src_ip AND g.t BETWEEN a.t - 5000 AND a.t + 5000) AS fan_out_src
  FROM f a)
SELECT app, label, count(*) AS flows, avg(fan_out_src) AS mean_fan_out_src, max(fan_out_src) AS max_fan_out_src
FROM x GROUP BY app, label
