"""Structured Streaming jobs over exported flow records arriving as Parquet files.

Every job is restartable from its checkpoint folder:

* re-exported records (identical rows of one flow) are dropped with
  ``dropDuplicatesWithinWatermark`` keyed by flow id; the dedupe state lives in
  the checkpoint, so a copy arriving after a restart is still dropped;
* ``foreachBatch`` sinks write each micro-batch to its own ``batch_id=<n>``
  folder once, so a batch replayed after a crash finds its completed output
  and adds nothing;
* the alert job uses the exactly-once Parquet file sink.

The event-time watermark allows records up to ``lateness`` behind the newest
flow start seen, which must cover the exporter's worst delay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netsift.models.forest import forest_predictions
from netsift.models.statistics import add_model_features, load_statistics
from netsift.operators.fan import fan_metrics
from netsift.operators.features import model_feature_columns
from netsift.operators.labeling import label_flows
from netsift.schemas import FLOW_RECORD_SCHEMA
from netsift.session import materialize
from netsift.sources.flows import normalize_flows
from netsift.sources.versions import write_once

DEFAULT_LATENESS = "7 hours"

# What a flow's label is found from.
_LABELED_BY = ["flow_id", "src_port", "dst_port", "protocol", "bidirectional_first_seen_ms", "bidirectional_last_seen_ms"]


def flow_record_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flow records as they land, read with the fixed record schema."""
    reader = spark.readStream.schema(FLOW_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def with_event_time(records: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Adds ``event_ts`` (flow start) with a watermark, and drops re-exported copies."""
    timed = records.withColumn("event_ts", F.timestamp_millis("bidirectional_first_seen_ms"))
    return timed.withWatermark("event_ts", lateness).dropDuplicatesWithinWatermark(["flow_id"])


def _batch_writer(out_path: str, transform):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Each use of the batch itself would read the arrived files and the deduplication state anew.
        batch = materialize(batch, "stream_batch")
        write_once(transform(batch), f"{out_path.rstrip('/')}/batch_id={batch_id}")

    return write


def _start(stream: DataFrame, writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_label_stream(
    spark: SparkSession,
    landing_path: str,
    load_truth: Callable[[SparkSession], DataFrame],
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    lateness: str = DEFAULT_LATENESS,
) -> StreamingQuery:
    """Label arriving flow records against the (static) ground truth.

    ``load_truth`` reads the truth table in the micro-batch's own session, so
    the existence join is planned within one session.
    """
    records = with_event_time(flow_record_stream(spark, landing_path), lateness).select(*_LABELED_BY)

    def label(batch: DataFrame) -> DataFrame:
        return label_flows(batch, load_truth(batch.sparkSession))

    return _start(records, _batch_writer(out_path, label), checkpoint, available_now)


def start_fan_alert_stream(
    spark: SparkSession,
    landing_path: str,
    out_path: str,
    checkpoint: str,
    min_destinations: int = 20,
    window: str = "1 minute",
    available_now: bool = True,
    lateness: str = DEFAULT_LATENESS,
) -> StreamingQuery:
    """Source hosts contacting at least ``min_destinations`` distinct destinations in a tumbling window.

    Two chained windowed aggregations: flows per (window, source, destination),
    then destinations and flows per (window, source).  Windows are emitted
    once the watermark passes them, so late records within ``lateness`` are
    counted; state older than the watermark is dropped.
    """
    records = with_event_time(flow_record_stream(spark, landing_path), lateness)
    pairs = records.groupBy(F.window("event_ts", window), "src_ip", "dst_ip").agg(F.count(F.lit(1)).alias("n"))
    per_source = pairs.groupBy(F.window(F.window_time("window"), window).alias("w"), "src_ip").agg(
        F.count(F.lit(1)).alias("distinct_dst"), F.sum("n").alias("flows")
    )
    alerts = per_source.filter(F.col("distinct_dst") >= min_destinations).select(
        "src_ip",
        F.col("w.start").alias("window_start"),
        F.col("distinct_dst").cast("bigint"),
        F.col("flows").cast("bigint"),
    )
    w = (
        alerts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_score_stream(
    spark: SparkSession,
    landing_path: str,
    load_known: Callable[[SparkSession], DataFrame],
    statistics_path: str,
    model_path: str,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    lateness: str = DEFAULT_LATENESS,
    window_s: int = 10,
) -> StreamingQuery:
    """Score arriving flows with a saved forest and the statistics stored with it, both loaded once.

    Fan counts also need the flows around a new one.  ``load_known`` gives the flows known so far, which
    may include the new ones; only those within the fan window of the micro-batch are read.
    No arriving flow is dropped, whether it is known or not.
    """
    model, statistics = PipelineModel.load(model_path), load_statistics(spark, statistics_path)
    records = with_event_time(flow_record_stream(spark, landing_path), lateness)

    def score(batch: DataFrame) -> DataFrame:
        arrived = normalize_flows(batch)
        first = F.col("bidirectional_first_seen_ms")
        span = arrived.agg(F.min(first).alias("first"), F.max(first).alias("last")).first()
        reach = window_s * 1000 // 2
        near = load_known(batch.sparkSession).select(arrived.columns)
        near = near.filter(first.between((span["first"] or 0) - reach, (span["last"] or 0) + reach))
        fans = fan_metrics(near.unionByName(arrived).dropDuplicates(["flow_id"]), window_s, of=arrived)
        features = add_model_features(arrived.join(fans, "flow_id"), statistics)
        return forest_predictions(model, features.select("flow_id", *model_feature_columns(features)), ["flow_id"])

    return _start(records, _batch_writer(out_path, score), checkpoint, available_now)


def read_batches(spark: SparkSession, out_path: str) -> DataFrame:
    """All rows written by a ``foreachBatch`` job (the batch folder column dropped)."""
    return spark.read.parquet(out_path).drop("batch_id")
