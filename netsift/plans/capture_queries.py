"""Capture and packet jobs: capture listing, packet normalisation, flow assembly, extraction.

The typed packet table and the per-packet flow assignment are written as
stages so that each statistic reads them from Parquet.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.operators.assembly import FLOW_KEY, assign_flows, flow_piat, flow_table, raw_flows, tag_application
from netsift.operators.fan import add_fan_metrics
from netsift.operators.labeling import add_labels
from netsift.plans.flow_queries import load_truth
from netsift.session import checkpoint_root, materialize, work_path, write_compact
from netsift.sources.captures import (
    capture_ingest_quality,
    normalize_packets,
    scan_capture_files,
    write_quarantine,
)
from netsift.sources.runs import new_run, record_run, recorded_batches, write_run
from netsift.sources.tables import read_table


class PacketPreparation:
    """Normalised packets and their flow assignment for one table folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, work_dir: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.work_dir = (work_dir or work_path(spark, "extract")).rstrip("/")

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        return write_compact(df, f"{self.work_dir}/{name}")

    @cached_property
    def captures(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "captures")

    @cached_property
    def packet_records(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "packets")

    @cached_property
    def packets(self) -> DataFrame:
        """Typed IP packets; set-aside frames and their counts go to ``quarantine``."""
        write_quarantine(self.packet_records, self.captures, f"{self.work_dir}/quarantine")
        return self.stage("packets", normalize_packets(self.packet_records, self.captures))

    @cached_property
    def assigned(self) -> DataFrame:
        return self.stage("assigned", assign_flows(self.packets))

    @cached_property
    def flows(self) -> DataFrame:
        return flow_table(self.assigned)

    @cached_property
    def catalog(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "port_catalog")

    @cached_property
    def raw(self) -> DataFrame:
        return self.stage("raw", raw_flows(self.assigned, self.catalog))


def scan_capture_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_capture_files(read_table(spark, tables_dir, "captures"))


def normalize_packets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed IP packet table (written), with non-IP and address-less frames quarantined."""
    return PacketPreparation(spark, tables_dir).packets


def capture_ingest_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = PacketPreparation(spark, tables_dir)
    return capture_ingest_quality(prep.packet_records, prep.captures)


def flow_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bidirectional flows cut with a 60 s idle and a 120 s active timeout."""
    return PacketPreparation(spark, tables_dir).flows.select(
        "capture_id", "first_packet_no", "src_ip", "dst_ip", "src_port", "dst_port", "protocol",
        "bidirectional_first_seen_ms", "bidirectional_last_seen_ms",
    )


def flow_counters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PacketPreparation(spark, tables_dir).flows.select(
        *FLOW_KEY, "bidirectional_packets", "bidirectional_bytes", "bidirectional_first_seen_ms",
        "bidirectional_last_seen_ms", "src2dst_packets", "dst2src_packets",
    )


def flow_size_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PacketPreparation(spark, tables_dir).flows.select(
        *FLOW_KEY, "bidirectional_mean_ps", "bidirectional_stddev_ps", "src2dst_mean_ps", "src2dst_stddev_ps",
        "dst2src_mean_ps", "dst2src_stddev_ps",
    )


def flow_piat_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow_piat(PacketPreparation(spark, tables_dir).assigned)


def tag_application_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = PacketPreparation(spark, tables_dir)
    return tag_application(prep.flows, prep.catalog).select(*FLOW_KEY, "application_name")


def flows_per_capture(flows: DataFrame, captures: DataFrame) -> DataFrame:
    """Flows per listed capture file, 0 when none."""
    counts = flows.groupBy("capture_id").agg(F.count(F.lit(1)).alias("flows"))
    return scan_capture_files(captures).select("capture_id").join(counts, "capture_id", "left").select(
        "capture_id", F.coalesce(F.col("flows"), F.lit(0)).cast("bigint").alias("flows")
    )


def flows_per_capture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = PacketPreparation(spark, tables_dir)
    return flows_per_capture(prep.flows, prep.captures)


def extract_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole extraction: capture files to the 22-field raw flow table with ids (raw stage written)."""
    return PacketPreparation(spark, tables_dir).raw


def label_captured_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures to labeled flows in one job; writes the raw, the enriched and the labeled stage."""
    prep = PacketPreparation(spark, tables_dir)
    enriched = prep.stage("enriched", add_fan_metrics(prep.raw))
    labeled = prep.stage("labeled", add_labels(enriched, load_truth(spark, tables_dir)))
    known = [c for c in prep.raw.columns if c != "flow_id"]
    return labeled.select(*known, "fan_out_src", "fan_in_src", "fan_in_dst", "fan_out_dst", "label")


_CAPTURES = "capture_id long"


def incremental_capture_ingest(
    spark: SparkSession, tables_dir: str, out_dir: str, max_captures: int | None = None
) -> DataFrame:
    """Ingest the listed captures not yet recorded in ``out_dir``, all in one run.

    A run writes the typed packets and the assembled flows of its captures and then records them, so
    the input is read once however many captures are new.  A run that stops before that leaves no
    trace for readers, and the next one takes its captures again: none is counted twice or lost.
    ``max_captures`` ends a run after the first ones by id.  Returns per recorded capture the packets and flows ingested.
    """
    out_dir = out_dir.rstrip("/")
    captures = read_table(spark, tables_dir, "captures")
    known = recorded_batches(spark, out_dir, _CAPTURES)
    todo = scan_capture_files(captures).select("capture_id").join(known, "capture_id", "left_anti")
    if max_captures is not None:
        todo = todo.orderBy("capture_id").limit(max_captures)
    todo = materialize(todo, "new_captures")
    if not todo.isEmpty():
        run = new_run()
        chosen = read_table(spark, tables_dir, "packets").join(todo, "capture_id", "left_semi")
        packets = write_run(normalize_packets(chosen, captures), f"{out_dir}/packets", run)
        write_run(flow_table(assign_flows(packets)), f"{out_dir}/flows", run)
        record_run(todo, out_dir, run)
    return ingested_counts(spark, out_dir)


def ingested_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Packets and flows per recorded capture, read only from recorded runs."""
    recorded = recorded_batches(spark, out_dir, _CAPTURES)
    if recorded.isEmpty():
        return recorded.selectExpr("capture_id", "0L AS packets", "0L AS flows")
    for name in ("packets", "flows"):
        rows = spark.read.parquet(f"{out_dir}/{name}").groupBy("capture_id", "run").agg(F.count(F.lit(1)).alias(name))
        recorded = recorded.join(rows, ["capture_id", "run"], "left")
    return recorded.select("capture_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("packets", "flows")])


def incremental_capture_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every capture of ``tables_dir`` not yet ingested; the output folder is stable per table folder."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return incremental_capture_ingest(spark, tables_dir, f"{checkpoint_root(spark)}/netsift/captures/{tag}")
