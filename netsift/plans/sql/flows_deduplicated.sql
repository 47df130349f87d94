-- One row per flow id of the exported flow records (repeated exports are identical copies).
SELECT flow_id, capture_id, src_ip, dst_ip, src_port, dst_port, protocol, application_name,
       bidirectional_packets, bidirectional_bytes, bidirectional_first_seen_ms, bidirectional_last_seen_ms
FROM (SELECT DISTINCT flow_id, capture_id, src_ip, dst_ip, src_port, dst_port, protocol, application_name,
             bidirectional_packets, bidirectional_bytes, bidirectional_first_seen_ms, bidirectional_last_seen_ms
      FROM flow_records)
