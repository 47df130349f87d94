"""Operators of the preparation, reporting and storage steps, on a few rows made by hand."""

import pytest
from pyspark.sql import functions as F
from netsift.operators.assembly import tag_application
from netsift.operators.encoding import add_categories, add_duration, one_hot
from netsift.operators.features import model_feature_columns
from netsift.operators.metrics import best_config, grid_pivot, summarize_folds, top_error_groups
from netsift.operators.splits import class_balance, split_sizes
from netsift.plans.capture_queries import flows_per_capture
from netsift.plans.prepare import FlowPreparation, final_feature_table
from netsift.schemas import DERIVED_FEATURES, ONE_HOT_COLUMNS, STANDARDIZED_COLUMNS
from netsift.sources.flows import drop_identifiers, publish_feature_store, scan_feature_store


def test_duration_may_be_negative(spark):
    flows = spark.createDataFrame([(1, 100, 350), (2, 100, 90)], "flow_id int, bidirectional_first_seen_ms long, bidirectional_last_seen_ms long")
    assert [r.bidirectional_duration_ms for r in add_duration(flows).orderBy("flow_id").collect()] == [250, -10]


def test_one_hot_sets_one_column_per_category(spark):
    rows = [("10.0.0.1", "224.0.0.5", 53, 60000, 17), ("fe80::1", "192.168.0.1", 1024, 0, 47)]
    flows = one_hot(add_categories(spark.createDataFrame(rows, "src_ip string, dst_ip string, src_port int, dst_port int, protocol int")))
    v4, v6 = ({c for c in ONE_HOT_COLUMNS if r[c]} for r in flows.orderBy(F.desc("protocol_17")).collect())
    assert v4 == {"src_ip_class_Class A", "dst_ip_class_Class D (multicast)", "protocol_17", "src_port_class_WellKnown", "dst_port_class_Dynamic"}
    # An IPv6 address has no class, and a protocol outside the list is in bucket 0.
    assert v6 == {"dst_ip_class_Class C", "protocol_0", "src_port_class_Registered", "dst_port_class_WellKnown"}


def test_model_columns_are_doubles_without_gaps(spark):
    df = spark.createDataFrame([(None, True, 3), (1.5, False, None)], "z_fan_in_src double, protocol_6 boolean, potential_scan int")
    got = df.select(*model_feature_columns(df, ["fan_in_src", "protocol_6", "potential_scan"]))
    assert {kind for _, kind in got.dtypes} == {"double"}
    assert {tuple(r) for r in got.collect()} == {(0.0, 1.0, 3.0), (1.5, 0.0, 0.0)}


def test_application_by_destination_port_first(spark):
    catalog = spark.createDataFrame([(1, 6, 80, "HTTP"), (2, 6, 25, "SMTP"), (3, 17, 53, "DNS")], "entry_id int, protocol int, port int, application_name string")
    flows = spark.createDataFrame([(1, 6, 25, 80), (2, 6, 25, 999), (3, 6, 53, 53), (4, 17, 999, 53)], "id int, protocol int, src_port int, dst_port int")
    for limit in (100, 0):
        assert {r.id: r.application_name for r in tag_application(flows, catalog, limit).collect()} == {1: "HTTP", 2: "SMTP", 3: "Unknown", 4: "DNS"}


def test_listed_captures_without_flows_count_zero(spark):
    captures = spark.createDataFrame([(1, "a.pcap"), (2, "b.pcap"), (3, "c.PCAP")], "capture_id long, file_name string").withColumn("sensor", F.lit("s"))
    flows = spark.createDataFrame([(1,), (1,), (3,)], "capture_id long")
    assert {tuple(r) for r in flows_per_capture(flows, captures).collect()} == {(1, 2), (2, 0)}


def test_class_and_split_counts(spark):
    df = spark.createDataFrame([(0, "train", 0), (0, "train", 1), (1, "test", 1), (0, "test", 1)], "label int, split string, fold int")
    assert {tuple(r) for r in class_balance(df).collect()} == {("all", 0, 3), ("all", 1, 1), ("train", 0, 2), ("test", 0, 1), ("test", 1, 1)}
    assert {tuple(r) for r in split_sizes(df).collect()} == {(0, 1, 0), (1, 3, 1)}


def test_folds_are_summarized_with_population_deviation(spark):
    folds = spark.createDataFrame([(1, 0.5, None), (1, 1.0, 0.7), (2, 0.2, None)], "k int, f1 double, auc double")
    got = {(r.k, r.metric): (r["mean"], r["std"]) for r in summarize_folds(folds, ["k"], ["f1", "auc"]).collect()}
    assert got == {(1, "f1"): (0.75, 0.25), (1, "auc"): (0.7, 0.0), (2, "f1"): (0.2, 0.0), (2, "auc"): (None, None)}


def test_grid_as_a_matrix_and_its_best_cell(spark):
    grid = spark.createDataFrame([(1, 0.1, 100, 0.5), (2, 0.1, 200, 0.9), (3, 0.2, 100, 0.9)], "config_id int, contamination double, trees int, f1 double")
    assert [tuple(r) for r in grid_pivot(grid, "contamination", "trees", "f1", [100, 200]).collect()] == [(0.1, 0.5, 0.9), (0.2, 0.9, None)]
    assert best_config(grid, "f1").first().config_id == 2


def test_published_features_are_replaced_and_pruned_by_application(spark, tmp_path):
    schema = ("flow_id long, application_name string, src_ip string, dst_ip string, src_port int, dst_port int, "
              "bidirectional_first_seen_ms long, bidirectional_last_seen_ms long, label int")
    old, new = ([(i, app, "a", "b", 1, 2, 3, 4, i % 2) for i, app in rows] for rows in ([(9, "DNS")], [(1, " Http"), (2, None), (3, "HTTP")]))
    store = str(tmp_path / "store")
    for rows in (old, new):
        publish_feature_store(spark.createDataFrame(rows, schema), store)
    found = scan_feature_store(spark, store)
    assert set(found.columns) == {"flow_id", "application_name", "label", "app"} and set(drop_identifiers(found).columns) == set(found.columns)
    assert {(r.flow_id, r.application_name, r.app) for r in found.collect()} == {(1, " Http", "http"), (2, None, "unknown"), (3, "HTTP", "http")}
    assert {r.flow_id for r in scan_feature_store(spark, store, "HTTP ").collect()} == {1, 3}


def test_final_table_holds_every_column_once(spark, small_dir):
    prep = FlowPreparation(spark, small_dir)
    final = final_feature_table(prep)
    assert len(final.columns) == len(set(final.columns)) == 72
    assert {*STANDARDIZED_COLUMNS, *ONE_HOT_COLUMNS, *DERIVED_FEATURES, "label"} <= set(final.columns)
    assert final.count() == prep.raw.count()
    for column in ("bidirectional_bytes", "fan_out_src"):
        mean, deviation = final.agg(F.avg(column), F.stddev_pop(column)).first()
        assert mean == pytest.approx(0, abs=1e-9) and deviation == pytest.approx(1)


def test_splits_reach_wide_rows_that_were_not_stored_before(spark, small_dir, tmp_path):
    plain = FlowPreparation(spark, small_dir, str(tmp_path / "plain")).labeled
    dealt = FlowPreparation(spark, small_dir, str(tmp_path / "dealt"), keep_stages=False, folds=True).labeled
    assert dealt.columns == [*plain.columns, "split", "fold"]
    rows = dealt.drop("split", "fold")
    assert rows.count() == plain.count() and rows.exceptAll(plain).count() == 0
    assert sorted(p.name for p in (tmp_path / "dealt").iterdir()) == ["endpoints", "labeled"]
