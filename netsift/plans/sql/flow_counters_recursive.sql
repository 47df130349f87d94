-- Packets, bytes, first and last seen, and packets per direction of every assembled flow.
WITH x AS (
  SELECT * FROM ( __FLOW_ASSIGNMENT__ )),
firsts AS (SELECT capture_id, packet_no AS first_packet_no, src_ip AS f_ip, src_port AS f_port FROM x)
SELECT x.capture_id, x.first_packet_no, count(*) AS bidirectional_packets, sum(size) AS bidirectional_bytes,
       min(ts_ms) AS bidirectional_first_seen_ms, max(ts_ms) AS bidirectional_last_seen_ms,
       sum(CASE WHEN x.src_ip = f.f_ip AND x.src_port = f.f_port THEN 1 ELSE 0 END) AS src2dst_packets,
       sum(CASE WHEN x.src_ip = f.f_ip AND x.src_port = f.f_port THEN 0 ELSE 1 END) AS dst2src_packets
FROM x JOIN firsts f USING (capture_id, first_packet_no)
GROUP BY x.capture_id, x.first_packet_no
