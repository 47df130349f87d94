WITH flows AS (
    SELECT DISTINCT flow_id, src_ip, dst_ip, src_port, dst_port, protocol,
           bidirectional_first_seen_ms AS s, bidirectional_last_seen_ms AS e
    FROM flow_records
), truth AS (
    SELECT * FROM attack_intervals
    WHERE src_port IS NOT NULL AND dst_port IS NOT NULL AND protocol IS NOT NULL
      AND first_timestamp_ms <= last_timestamp_ms
), pairs AS (
    SELECT t.truth_id,
           f.src_port = t.src_port AND f.dst_port = t.dst_port AS straight,
           f.src_port = t.dst_port AND f.dst_port = t.src_port AS swapped,
           (t.src_ip IS NULL OR t.src_ip = f.src_ip) AND (t.dst_ip IS NULL OR t.dst_ip = f.dst_ip) AS same_ips
    FROM truth t JOIN flows f
      ON f.protocol = t.protocol AND t.first_timestamp_ms <= f.e AND t.last_timestamp_ms >= f.s
     AND ((f.src_port = t.src_port AND f.dst_port = t.dst_port) OR (f.src_port = t.dst_port AND f.dst_port = t.src_port))
)
SELECT t.truth_id, lower(trim(t.attack_type)) AS attack_type,
       count(*) FILTER (straight) AS flows,
       count(*) FILTER (straight AND same_ips) AS flows_same_ips,
       count(*) FILTER (swapped) AS reversed_flows
FROM truth t LEFT JOIN pairs USING (truth_id)
GROUP BY ALL
