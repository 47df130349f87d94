-- Label 1 when a valid truth row with the same ports and protocol overlaps the flow's lifetime.
WITH f AS (SELECT DISTINCT flow_id, src_port, dst_port, protocol,
                  bidirectional_first_seen_ms AS fs, bidirectional_last_seen_ms AS ls FROM flow_records),
t AS (SELECT * FROM attack_intervals
      WHERE src_port IS NOT NULL AND dst_port IS NOT NULL AND protocol IS NOT NULL
        AND first_timestamp_ms IS NOT NULL AND last_timestamp_ms IS NOT NULL
        AND first_timestamp_ms <= last_timestamp_ms)
SELECT flow_id,
       CASE WHEN EXISTS (SELECT 1 FROM t WHERE t.src_port = f.src_port AND t.dst_port = f.dst_port
                         AND t.protocol = f.protocol AND t.first_timestamp_ms <= f.ls
                         AND t.last_timestamp_ms >= f.fs) THEN 1 ELSE 0 END AS label
FROM f
