from flow_checks import assert_frames_equal, duck, sql_file

from netsift.operators.fan import fan_metrics, host_daily_fan_out
from netsift.plans.flow_queries import load_flows


def test_hand_computed_window(spark):
    # Five flows between made-up hosts A..D at 0, 5000, 5001, 5000 and 10000 ms.
    rows = [(1, "A", "B", 0), (2, "A", "C", 5000), (3, "A", "D", 5001), (4, "B", "A", 5000), (5, "A", "C", 10000)]
    flows = spark.createDataFrame(rows, "flow_id long, src_ip string, dst_ip string, bidirectional_first_seen_ms long")
    got = {r.flow_id: (r.fan_out_src, r.fan_in_src, r.fan_in_dst, r.fan_out_dst) for r in fan_metrics(flows).collect()}
    assert got == {1: (2, 1, 1, 1), 2: (3, 1, 1, 0), 3: (2, 1, 1, 0), 4: (1, 1, 1, 3), 5: (2, 1, 1, 0)}


def test_split_plan_does_not_change_counts(spark, small_dir):
    flows = load_flows(spark, small_dir)
    a = fan_metrics(flows)
    b = fan_metrics(flows, bucket_ms=1_000, max_host_rows=1)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_matches_brute_force_self_join(spark, small_dir):
    got = fan_metrics(load_flows(spark, small_dir)).toPandas()
    exp = duck(small_dir).execute(sql_file("fan_counts_self_join")).df()
    assert_frames_equal(got, exp, ["flow_id"])
    assert (got.fan_out_src >= 1).all() and (got.fan_in_dst >= 1).all()


def test_odd_tables(spark, odd_dir):
    got = fan_metrics(load_flows(spark, odd_dir)).toPandas()
    exp = duck(odd_dir).execute(sql_file("fan_counts_self_join")).df()
    assert_frames_equal(got, exp, ["flow_id"])


def test_daily_fan_out_counts_each_destination_once(spark):
    day = 86_400_000
    rows = [("a", "x", 5), ("a", "x", 9), ("a", "y", day - 1), ("a", "y", day), ("a", None, 7), (None, "x", 7)]
    flows = spark.createDataFrame(rows, "src_ip string, dst_ip string, bidirectional_first_seen_ms long")
    found = {(r.src_ip, str(r.day)): (r.distinct_dst, r.flows) for r in host_daily_fan_out(flows).collect()}
    assert found == {("a", "1970-01-01"): (2, 4), ("a", "1970-01-02"): (1, 1), (None, "1970-01-01"): (1, 1)}


def test_rows_of_a_host_are_gathered_once(spark, capsys):
    flows = spark.createDataFrame([(1, "a", "b", 0), (2, "a", "c", 1)], "flow_id long, src_ip string, dst_ip string, bidirectional_first_seen_ms long")
    fan_metrics(flows).explain()
    gathered = [line.split("hashpartitioning(")[1] for line in capsys.readouterr().out.splitlines() if "hashpartitioning(host" in line]
    assert gathered and not any("time" in keys for keys in gathered)
