"""Capture files and decoded packet headers.

Only files whose name ends exactly in ``.pcap`` hold classic captures.  The
packet table is normalised to typed IP packets; frames flow assembly cannot
use (non-IP, or without addresses or protocol) are set aside with a count per
capture, and replayed rows (same capture and packet number) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.operators.prefix import bucketed_running_max

IP_ETH_TYPES = (2048, 34525)


def scan_capture_files(captures: DataFrame) -> DataFrame:
    """Captures whose file name ends exactly in '.pcap' (case-sensitive, untrimmed)."""
    return captures.filter(F.col("file_name").endswith(".pcap")).select("capture_id", "file_name", "sensor")


def usable_frame(packets: DataFrame | None = None) -> Column:
    """IPv4 or IPv6 frames with both addresses and a protocol."""
    return (
        F.col("eth_type").isin(*IP_ETH_TYPES)
        & F.col("src_ip").isNotNull()
        & F.col("dst_ip").isNotNull()
        & F.col("protocol").isNotNull()
    )


def epoch_ms(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp, rounded down (exact integer arithmetic)."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return ((micros - F.pmod(micros, F.lit(1000))) / F.lit(1000)).cast("bigint")


def listed_packets(packets: DataFrame, captures: DataFrame) -> DataFrame:
    """Packet rows of listed capture files (the capture list is small and broadcast by size)."""
    return packets.join(scan_capture_files(captures).select("capture_id"), "capture_id", "left_semi")


def normalize_packets(packets: DataFrame, captures: DataFrame) -> DataFrame:
    """Typed IP packets: one row per (capture_id, packet_no), ports 0 where absent."""
    kept = listed_packets(packets, captures).filter(usable_frame())
    return kept.dropDuplicates(["capture_id", "packet_no"]).select(
        "capture_id",
        "packet_no",
        epoch_ms("ts").alias("ts_ms"),
        "src_ip",
        "dst_ip",
        "protocol",
        F.coalesce("src_port", F.lit(0)).cast("int").alias("src_port"),
        F.coalesce("dst_port", F.lit(0)).cast("int").alias("dst_port"),
        "size",
    )


def quarantined_frames(packets: DataFrame, captures: DataFrame) -> DataFrame:
    """Distinct frames that are not usable IP packets, with the reason."""
    rejected = listed_packets(packets, captures).filter(~usable_frame() | usable_frame().isNull())
    reason = F.when(~F.col("eth_type").isin(*IP_ETH_TYPES), "non_ip").otherwise("missing_address_or_protocol")
    return rejected.dropDuplicates(["capture_id", "packet_no"]).withColumn("reason", reason)


def write_quarantine(packets: DataFrame, captures: DataFrame, path: str) -> DataFrame:
    """Write the set-aside frames under ``path/frames`` and their counts per capture under ``path/counts``."""
    frames = quarantined_frames(packets, captures)
    frames.write.mode("errorifexists").parquet(f"{path}/frames")
    stored = packets.sparkSession.read.parquet(f"{path}/frames")
    counts = stored.groupBy("capture_id", "reason").agg(F.count(F.lit(1)).alias("frames"))
    counts.write.mode("errorifexists").parquet(f"{path}/counts")
    return packets.sparkSession.read.parquet(f"{path}/counts")


def capture_ingest_quality(packets: DataFrame, captures: DataFrame, bucket_rows: int = 65536) -> DataFrame:
    """Per listed capture: rows read, replayed duplicates, skipped frames, late packets, time span.

    A packet is late when its time is earlier than that of some packet with a
    smaller packet number in the same capture: the running maximum of earlier
    times is computed per packet-number bucket, so a large capture is spread
    over many tasks.
    """
    listed = scan_capture_files(captures).select("capture_id")
    rows = listed_packets(packets, captures)
    raw_counts = rows.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    distinct = rows.dropDuplicates(["capture_id", "packet_no"]).withColumn(
        "_usable", F.coalesce(usable_frame(), F.lit(False))
    )
    staged = distinct.select(
        "capture_id", "packet_no", "_usable", F.unix_micros("ts").alias("_us"),
        F.floor(F.col("packet_no") / F.lit(bucket_rows)).cast("bigint").alias("_pb"),
    )
    with_prior = bucketed_running_max(staged, ["capture_id"], "_pb", ["packet_no"], "_us", "_prior_us", inclusive=False)
    per_capture = with_prior.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(~F.col("_usable")).alias("skipped_frames"),
        F.count_if(F.col("_us") < F.col("_prior_us")).alias("late_packets"),
    )
    out = listed.join(raw_counts, "capture_id", "left").join(per_capture, "capture_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "capture_id",
        F.coalesce(F.col("rows"), zero).cast("bigint").alias("rows"),
        F.coalesce(F.col("rows") - F.col("_distinct"), zero).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.col("skipped_frames"), zero).cast("bigint").alias("skipped_frames"),
        F.coalesce(F.col("late_packets"), zero).cast("bigint").alias("late_packets"),
        "first_ts",
        "last_ts",
    )
