from pyspark.sql import functions as F

from netsift.schemas import FLOW_CORE_SCHEMA, FLOW_RECORD_SCHEMA
from netsift.sources.flows import (
    merge_flow_batches,
    normalize_flows,
    profile_columns,
    read_merged_flows,
    read_stage,
    scan_application,
    write_stage,
)
from netsift.sources.tables import read_table
from netsift.sources.truth import quarantine_ground_truth, read_ground_truth
from netsift.sources.captures import scan_capture_files


def test_normalize_flows_drops_copies(spark, odd_dir):
    records = read_table(spark, odd_dir, "flow_records")
    flows = normalize_flows(records)
    assert flows.count() == records.select("flow_id").distinct().count()


def test_scan_application_is_case_and_space_insensitive(spark):
    df = spark.createDataFrame([(1, "HTTP"), (2, " http "), (3, "HTTP.Web"), (4, None), (5, "Http")],
                               "flow_id long, application_name string")
    assert sorted(r.flow_id for r in scan_application(df, " Http ").collect()) == [1, 2, 5]


def test_profile_counts(spark, odd_dir):
    records = read_table(spark, odd_dir, "flow_records")
    prof = {r.column_name: r for r in profile_columns(records).collect()}
    assert len(prof) == 25 and prof["flow_id"].data_type == "bigint"
    assert prof["application_name"].non_null == records.filter(F.col("application_name").isNotNull()).count()


def test_ground_truth_quarantine(spark):
    rows = [(1, None, None, 1, 2, 6, 10, 20, " SYN_flood "), (2, None, None, None, 2, 6, 10, 20, "x"),
            (3, None, None, 1, 2, 6, 30, 20, "y")]
    truth = spark.createDataFrame(rows, "truth_id long, src_ip string, dst_ip string, src_port int, dst_port int, "
                                        "protocol int, first_timestamp_ms long, last_timestamp_ms long, attack_type string")
    valid, rejected = read_ground_truth(truth)
    assert [r.attack_type for r in valid.collect()] == ["syn_flood"] and rejected.count() == 2


def test_stage_round_trip_replaces(spark, tmp_path, small_dir):
    flows = normalize_flows(read_table(spark, small_dir, "flow_records")).select(*FLOW_CORE_SCHEMA.fieldNames())
    path = str(tmp_path / "stage")
    write_stage(flows, path)
    write_stage(flows, path)
    back = read_stage(spark, path, FLOW_CORE_SCHEMA)
    assert back.schema == flows.schema
    assert back.exceptAll(flows).count() == 0 and flows.exceptAll(back).count() == 0


def test_merged_batches_are_kept_once(spark, tmp_path, odd_dir):
    records = read_table(spark, odd_dir, "flow_records")
    table, hour = str(tmp_path / "merged"), F.date_trunc("hour", "exported_at")
    early = F.col("exported_at") < records.agg(F.timestamp_seconds(F.expr("percentile(unix_seconds(exported_at), 0.5)"))).first()[0]
    for delivery in (records.filter(~early), records, records):
        merge_flow_batches(delivery, table, hour)
    stored = spark.read.parquet(table)
    merged = read_merged_flows(spark, table, FLOW_RECORD_SCHEMA)
    assert merged.count() == records.select("flow_id").distinct().count()
    # Only the hour that the first delivery cut in two is stored twice.
    assert stored.select("run").distinct().count() == 2
    assert stored.groupBy(hour).agg(F.count_distinct("run").alias("runs")).filter("runs > 1").count() <= 1


def test_batches_with_equal_rows_are_told_apart(spark, tmp_path):
    for flows in ([1, 2, 2], [1, 3, 3], [2, 1, 2]):
        merge_flow_batches(spark.createDataFrame([(i,) for i in flows], "flow_id long"), str(tmp_path / "t"), F.lit("hour 1"))
    assert sorted(r.flow_id for r in spark.read.parquet(str(tmp_path / "t")).collect()) == [1, 1, 2, 2, 3, 3]


def test_capture_listing_is_exact_suffix(spark):
    caps = spark.createDataFrame([(1, "a/x.pcap", "s"), (2, "a/x.PCAP", "s"), (3, "a/x.pcapng", "s"),
                                  (4, "a/x.pcap.gz", "s"), (5, "a/x_notes.txt", "s")],
                                 "capture_id long, file_name string, sensor string")
    assert [r.capture_id for r in scan_capture_files(caps).collect()] == [1]


def test_quarantine_keeps_the_counts(spark, tmp_path, odd_dir):
    truth = read_table(spark, odd_dir, "attack_intervals")
    valid = quarantine_ground_truth(truth, str(tmp_path / "q")).count()
    counts = spark.read.parquet(str(tmp_path / "q" / "counts")).collect()
    assert counts == [(valid, truth.count() - valid)] and spark.read.parquet(str(tmp_path / "q" / "rows")).count() == truth.count() - valid
