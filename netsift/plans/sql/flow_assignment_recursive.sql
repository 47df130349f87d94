-- Packets of listed .pcap captures, one row per (capture_id, packet_no), each assigned to its flow by
-- walking every key's packets in (ts_ms, packet_no) order: a packet opens a new flow 60 s after the
-- previous packet or 120 s after the flow's first packet.
WITH cap AS (SELECT capture_id FROM captures WHERE file_name LIKE '%.pcap'),
p AS (SELECT capture_id, packet_no, any_value(epoch_us(ts) // 1000) AS ts_ms, any_value(src_ip) AS src_ip,
             any_value(dst_ip) AS dst_ip, any_value(protocol) AS protocol,
             any_value(coalesce(src_port, 0)) AS src_port, any_value(coalesce(dst_port, 0)) AS dst_port,
             any_value(size) AS size
      FROM packets
      WHERE capture_id IN (SELECT capture_id FROM cap) AND eth_type IN (2048, 34525)
        AND src_ip IS NOT NULL AND dst_ip IS NOT NULL AND protocol IS NOT NULL
      GROUP BY capture_id, packet_no),
k AS (SELECT *, (src_ip < dst_ip OR (src_ip = dst_ip AND src_port <= dst_port)) AS lo_is_src FROM p),
k2 AS (SELECT *, CASE WHEN lo_is_src THEN src_ip ELSE dst_ip END AS a_ip,
              CASE WHEN lo_is_src THEN src_port ELSE dst_port END AS a_port,
              CASE WHEN lo_is_src THEN dst_ip ELSE src_ip END AS b_ip,
              CASE WHEN lo_is_src THEN dst_port ELSE src_port END AS b_port FROM k),
r AS (SELECT *, row_number() OVER (PARTITION BY capture_id, protocol, a_ip, a_port, b_ip, b_port
                                   ORDER BY ts_ms, packet_no) AS rn FROM k2),
walk AS (
  SELECT * FROM (
  WITH RECURSIVE rec(capture_id, protocol, a_ip, a_port, b_ip, b_port, rn, ts_ms, flow_first, flow_pn) AS (
    SELECT capture_id, protocol, a_ip, a_port, b_ip, b_port, rn, ts_ms, ts_ms, packet_no FROM r WHERE rn = 1
    UNION ALL
    SELECT r.capture_id, r.protocol, r.a_ip, r.a_port, r.b_ip, r.b_port, r.rn, r.ts_ms,
           CASE WHEN r.ts_ms - rec.ts_ms >= 60000 OR r.ts_ms - rec.flow_first >= 120000 THEN r.ts_ms ELSE rec.flow_first END,
           CASE WHEN r.ts_ms - rec.ts_ms >= 60000 OR r.ts_ms - rec.flow_first >= 120000 THEN r.packet_no ELSE rec.flow_pn END
    FROM rec JOIN r ON r.capture_id = rec.capture_id AND r.protocol = rec.protocol AND r.a_ip = rec.a_ip
                   AND r.a_port = rec.a_port AND r.b_ip = rec.b_ip AND r.b_port = rec.b_port AND r.rn = rec.rn + 1)
  SELECT * FROM rec))
SELECT r.*, walk.flow_pn AS first_packet_no
FROM r JOIN walk USING (capture_id, protocol, a_ip, a_port, b_ip, b_port, rn)
