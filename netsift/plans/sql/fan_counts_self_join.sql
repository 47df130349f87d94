-- Fan counts by brute force: for each flow, distinct peers among flows starting within 5 s either side.
WITH f AS (SELECT DISTINCT flow_id, src_ip, dst_ip, bidirectional_first_seen_ms AS t FROM flow_records)
SELECT a.flow_id,
  (SELECT count(DISTINCT g.dst_ip) FROM f g WHERE g.src_ip = a.src_ip AND g.t BETWEEN a.t - 5000 AND a.t + 5000) AS fan_out_src,
  (SELECT count(DISTINCT g.src_ip) FROM f g WHERE g.dst_ip = a.src_ip AND g.t BETWEEN a.t - 5000 AND a.t + 5000) AS fan_in_src,
  (SELECT count(DISTINCT g.src_ip) FROM f g WHERE g.dst_ip = a.dst_ip AND g.t BETWEEN a.t - 5000 AND a.t + 5000) AS fan_in_dst,
  (SELECT count(DISTINCT g.dst_ip) FROM f g WHERE g.src_ip = a.dst_ip AND g.t BETWEEN a.t - 5000 AND a.t + 5000) AS fan_out_dst
FROM f a
