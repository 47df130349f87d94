from flow_checks import assert_frames_equal, duck, sql_file

from netsift.operators.labeling import label_flows, truth_coverage
from netsift.plans.flow_queries import load_flows, load_truth

FLOW_SCHEMA = ("flow_id long, src_ip string, dst_ip string, src_port int, dst_port int, protocol int, "
               "bidirectional_first_seen_ms long, bidirectional_last_seen_ms long")
TRUTH_SCHEMA = ("src_ip string, dst_ip string, src_port int, dst_port int, protocol int, "
                "first_timestamp_ms long, last_timestamp_ms long")


def test_bounds_keys_and_duplicates(spark):
    flows = spark.createDataFrame(
        [(1, "a", "b", 10, 20, 6, 100, 200), (2, "a", "b", 20, 10, 6, 100, 200), (3, "c", "d", 10, 20, 6, 100, 200),
         (4, "a", "b", 11, 20, 6, 100, 200)], FLOW_SCHEMA)
    truth = spark.createDataFrame(
        [("a", "b", 10, 20, 6, 200, 300), ("x", None, 10, 20, 6, 150, 160), ("a", "b", 11, 20, 6, 201, 300)],
        TRUTH_SCHEMA)
    got = {r.flow_id: r.label for r in label_flows(flows, truth).collect()}
    # Inclusive bound, swapped ports never match, other IPs still match, [201, 300] misses [100, 200].
    assert got == {1: 1, 2: 0, 3: 1, 4: 0}
    with_ips = {r.flow_id: r.label for r in label_flows(flows, truth, match_ips=True).collect()}
    assert with_ips == {1: 1, 2: 0, 3: 0, 4: 0}


def test_hourly_sweep_gives_the_same_labels(spark, small_dir):
    flows, truth = load_flows(spark, small_dir), load_truth(spark, small_dir)
    for match_ips in (False, True):
        plain, hourly = (label_flows(flows, truth, match_ips, max_rows=n) for n in (2_000_000, 0))
        assert plain.exceptAll(hourly).count() == 0 and plain.filter("label = 1").count() > 0


def test_coverage_of_one_interval(spark):
    flows = spark.createDataFrame(
        [(1, "a", "b", 10, 20, 6, 100, 200), (2, "a", "b", 10, 20, 6, 301, 400), (3, "x", "b", 10, 20, 6, 300, 300),
         (4, "b", "a", 20, 10, 6, 0, 1000), (5, "a", "b", 10, 20, 6, 290, 210), (6, "a", "b", 10, 20, 6, 301, 250),
         (7, "a", "b", 5, 5, 6, 0, 1)], FLOW_SCHEMA)
    truth = spark.createDataFrame(
        [("a", None, 10, 20, 6, 200, 300, 1, "scan"), ("a", "b", 5, 5, 6, 1, 2, 2, None), ("a", "b", 9, 9, 6, 1, 2, 3, "scan")],
        TRUTH_SCHEMA + ", truth_id long, attack_type string")
    for max_rows in (1000, 0):
        got = {r.truth_id: tuple(r)[1:] for r in truth_coverage(truth, flows, max_rows).collect()}
        # Flow 5 ends before it begins, but inside the interval; flow 6 begins after the interval.
        assert got == {1: ("scan", 3, 2, 1), 2: (None, 1, 1, 1), 3: ("scan", 0, 0, 0)}


def test_coverage_matches_a_join(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        got = truth_coverage(load_truth(spark, folder), load_flows(spark, folder)).toPandas()
        assert_frames_equal(got, duck(folder).execute(sql_file("truth_coverage_join")).df(), ["truth_id"])
        assert (got.flows_same_ips <= got.flows).all()


def test_odd_tables_one_row_per_flow(spark, odd_dir):
    got = label_flows(load_flows(spark, odd_dir), load_truth(spark, odd_dir)).toPandas()
    assert got.flow_id.is_unique
    assert_frames_equal(got, duck(odd_dir).execute(sql_file("labels_exists")).df(), ["flow_id"])
