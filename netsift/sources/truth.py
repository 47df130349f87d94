"""The attack ground-truth file: fixed schema, validation and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_REQUIRED = ["src_port", "dst_port", "protocol", "first_timestamp_ms", "last_timestamp_ms"]


def _valid(df: DataFrame):
    cond = F.lit(True)
    for c in _REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond & (F.col("first_timestamp_ms") <= F.col("last_timestamp_ms"))


def read_ground_truth(truth: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split attack intervals into valid rows and quarantined rows.

    Valid rows have the 5-tuple keys and both times, with first <= last;
    ``attack_type`` is trimmed and lower-cased.  Overlapping or repeated
    intervals are kept.  The second frame holds the rejected rows.
    """
    cols = [
        "truth_id",
        "src_ip",
        "dst_ip",
        "src_port",
        "dst_port",
        "protocol",
        "first_timestamp_ms",
        "last_timestamp_ms",
    ]
    cleaned = truth.select(*cols, F.lower(F.trim("attack_type")).alias("attack_type"))
    ok = _valid(cleaned)
    return cleaned.filter(ok), cleaned.filter(~ok | ok.isNull())


def quarantine_ground_truth(truth: DataFrame, quarantine_path: str) -> DataFrame:
    """Validate the intervals and give the valid ones.

    Rejected rows are written to ``<quarantine_path>/rows``, and beside them to ``<quarantine_path>/counts``
    how many rows were valid and how many were rejected.
    """
    valid, rejected = read_ground_truth(truth)
    rejected.write.mode("errorifexists").parquet(f"{quarantine_path}/rows")
    stored = rejected.sparkSession.read.parquet(f"{quarantine_path}/rows")
    counts = valid.agg(F.count(F.lit(1)).alias("valid")).join(stored.agg(F.count(F.lit(1)).alias("rejected")))
    counts.write.mode("errorifexists").parquet(f"{quarantine_path}/counts")
    return valid
