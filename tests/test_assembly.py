from flow_checks import duck, sql_file

from netsift.operators.assembly import assign_flows, flow_piat, flow_table
from netsift.plans.capture_queries import PacketPreparation

PACKET_SCHEMA = ("capture_id long, packet_no long, ts_ms long, src_ip string, dst_ip string, protocol int, "
                 "src_port int, dst_port int, size int")


def test_idle_and_active_timeouts(spark):
    secs = [0, 50, 100, 130, 180, 230, 245, 305]
    rows = [(1, i + 1, s * 1000, "10.0.0.1", "10.0.0.2", 6, 1000, 80, 60) for i, s in enumerate(secs)]
    flows = flow_table(assign_flows(spark.createDataFrame(rows, PACKET_SCHEMA))).orderBy("first_packet_no").collect()
    assert [(f.first_packet_no, f.bidirectional_packets) for f in flows] == [(1, 3), (4, 4), (8, 1)]


def test_long_session_spans_batches(spark):
    # One packet a second for nine hours: one flow in two minutes, however the rows are dealt into batches.
    rows = spark.range(32_400).selectExpr(
        "1L AS capture_id", "id + 1 AS packet_no", "id * 1000 AS ts_ms", "'10.0.0.1' AS src_ip", "'10.0.0.2' AS dst_ip",
        "6 AS protocol", "1000 AS src_port", "80 AS dst_port", "60 AS size")
    flows = flow_table(assign_flows(rows)).groupBy("bidirectional_packets").count().collect()
    assert flows == [(120, 270)]


def test_one_packet_flow_statistics(spark):
    rows = [(1, 1, 5, "10.0.0.1", "10.0.0.2", 17, 5353, 53, 60)]
    assigned = assign_flows(spark.createDataFrame(rows, PACKET_SCHEMA))
    f = flow_table(assigned).first()
    assert (f.bidirectional_mean_ps, f.src2dst_mean_ps) == (60.0, 60.0)
    assert (f.bidirectional_stddev_ps, f.src2dst_stddev_ps, f.dst2src_mean_ps, f.dst2src_stddev_ps) == (0, 0, 0, 0)
    p = flow_piat(assigned).first()
    assert all(p[c] == 0.0 for c in p.asDict() if c.endswith("_ms"))


def test_direction_follows_first_sender(spark):
    rows = [(1, 1, 0, "10.0.0.9", "10.0.0.2", 6, 80, 1000, 100), (1, 2, 10, "10.0.0.2", "10.0.0.9", 6, 1000, 80, 40),
            (1, 3, 30, "10.0.0.9", "10.0.0.2", 6, 80, 1000, 200)]
    assigned = assign_flows(spark.createDataFrame(rows, PACKET_SCHEMA))
    f = flow_table(assigned).first()
    assert (f.src_ip, f.src_port, f.src2dst_packets, f.dst2src_packets) == ("10.0.0.9", 80, 2, 1)
    assert f.src2dst_mean_ps == 150.0 and f.dst2src_mean_ps == 40.0
    p = flow_piat(assigned).first()
    assert p.bidirectional_mean_piat_ms == 15.0 and p.src2dst_mean_piat_ms == 30.0 and p.dst2src_mean_piat_ms == 0.0


def test_matches_recursive_walk_and_conserves_packets(spark, small_dir):
    prep = PacketPreparation(spark, small_dir)
    got = prep.flows.toPandas()
    sql = sql_file("flow_counters_recursive").replace("__FLOW_ASSIGNMENT__", sql_file("flow_assignment_recursive"))
    exp = duck(small_dir).execute(sql).df()
    key = ["capture_id", "first_packet_no"]
    cols = key + ["bidirectional_packets", "bidirectional_bytes", "bidirectional_first_seen_ms",
                  "bidirectional_last_seen_ms", "src2dst_packets", "dst2src_packets"]
    g = got[cols].sort_values(key).reset_index(drop=True).astype("int64")
    e = exp[cols].sort_values(key).reset_index(drop=True).astype("int64")
    assert (g.values == e.values).all()
    assert got.bidirectional_packets.sum() == prep.packets.count()


def test_split_plan_equals_plain_plan(spark, small_dir):
    packets = PacketPreparation(spark, small_dir).packets
    plain = assign_flows(packets)
    split = assign_flows(packets, bucket_ms=30_000, max_key_rows=1)
    cols = ["capture_id", "packet_no", "_flow_start"]
    assert plain.select(cols).exceptAll(split.select(cols)).count() == 0
    a = flow_piat(plain)
    b = flow_piat(plain, bucket_ms=5_000, max_flow_rows=1)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cuts_are_found_without_joining_them_to_the_packets(spark, capsys):
    # A packet every 10 s, so that the flow is cut every 120 s.
    rows = [(1, i, i * 10_000, "10.0.0.1", "10.0.0.2", 1000, 80, 6, 60) for i in range(30)]
    schema = "capture_id long, packet_no long, ts_ms long, src_ip string, dst_ip string, src_port int, dst_port int, protocol int, size int"
    assigned = assign_flows(spark.createDataFrame(rows, schema))
    found = {r.packet_no: (r._flow_start, r.src_ip, r.dst_port) for r in assigned.collect()}
    assert found == {i: (i // 12 * 120_000, "10.0.0.1", 80) for i in range(30)}
    assigned.explain()
    assert "LeftOuter" not in capsys.readouterr().out
