"""Helpers for tables of long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.session import materialize

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT, _BATCH_BYTES = f"{64 << 20}b", f"{4 << 20}b"


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts`` unchanged, in a session that sends at most about 4 MB at once to Python.

    Ten thousand long texts in one batch would take much of an executor's memory.  A setting other than Spark's default stays.
    """
    conf = texts.sparkSession.conf
    if conf.get(_BATCH_SETTING) == _DEFAULT:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return texts


def number_rows(texts: DataFrame) -> DataFrame:
    """``texts`` with a column ``_row`` that differs in every row, written once so that it never changes.

    A doc_id may be null or stand in several rows; this number tells them apart.
    """
    return materialize(texts.withColumn("_row", F.monotonically_increasing_id()), "rows")


def join_by_id(texts: DataFrame, ids: DataFrame, how: str, most_sent: int = 1_000_000, key: str = "doc_id") -> DataFrame:
    """Semi or anti join of texts with a table of doc_ids, or of another ``key``.

    Up to ``most_sent`` ids, some 8 MB, go to every task, so that the texts needn't move; more are joined by a shuffle.
    """
    ids = materialize(ids.select(key).distinct(), "ids")
    return texts.join(F.broadcast(ids) if ids.count() <= most_sent else ids, key, how).select(texts.columns)
