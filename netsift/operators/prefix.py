"""Ordered scans that stay parallel when one key is hot.

A window ``partitionBy(key).orderBy(t)`` sends every row of a key to one task.
When a key may hold a large share of all rows, these helpers split it by a
bucket column that is monotone in the ordering (a time bucket, a hash prefix,
a range bucket): the scan runs per (key, bucket), and a small per-bucket table
supplies what earlier buckets contribute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names):
    return [F.col(n) for n in names]


# Keys with at most this many rows are scanned with a plain per-key window.
DEFAULT_MAX_ROWS = 2_000_000


def fits_one_task(df: DataFrame, partition_cols: list[str], max_rows: int) -> bool:
    """True when no key holds more than ``max_rows`` rows (one small aggregation)."""
    if max_rows <= 0:
        return False
    grouped = df.groupBy(*partition_cols) if partition_cols else df.groupBy()
    busiest = grouped.count().agg(F.max("count")).first()[0] or 0
    return busiest <= max_rows


def _window(partition_cols):
    return Window.partitionBy(*_cols(partition_cols)) if partition_cols else Window.partitionBy()


def _join_buckets(df: DataFrame, per_bucket: DataFrame, keys: list[str]) -> DataFrame:
    """Attach a per-bucket table to the rows; rows whose key is null keep theirs."""
    named = per_bucket.withColumnsRenamed({k: f"_key_{k}" for k in keys})
    match = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return df.join(named, match).drop(*[f"_key_{k}" for k in keys])


def bucketed_running_sum(
    df: DataFrame,
    partition_cols: list[str],
    bucket_col: str,
    order_cols: list[str | Column],
    value_col: str | list[str],
    out_col: str | list[str],
    max_rows: int = DEFAULT_MAX_ROWS,
) -> DataFrame:
    """Inclusive running sums of value columns in (bucket, order) order within a key.

    Equal to ``sum(value).over(partitionBy(key).orderBy(bucket, order).rowsBetween(
    unboundedPreceding, currentRow))``; a key with more than ``max_rows`` rows is
    never sorted in one task.
    """
    values = [value_col] if isinstance(value_col, str) else list(value_col)
    outs = [out_col] if isinstance(out_col, str) else list(out_col)
    if fits_one_task(df, partition_cols, max_rows):
        w = _window(partition_cols).orderBy(bucket_col, *order_cols).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumns({o: F.sum(v).over(w) for v, o in zip(values, outs)})
    per_bucket = df.groupBy(*partition_cols, bucket_col).agg(
        *[F.sum(v).alias(f"_bucket_sum{i}") for i, v in enumerate(values)]
    )
    before = Window.partitionBy(*_cols(partition_cols)).orderBy(bucket_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_bucket.select(
        *partition_cols,
        bucket_col,
        *[
            F.coalesce(F.sum(f"_bucket_sum{i}").over(before), F.lit(0)).alias(f"_offset{i}")
            for i in range(len(values))
        ],
    )
    within = (
        Window.partitionBy(*_cols(partition_cols), F.col(bucket_col))
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = _join_buckets(df, offsets, [*partition_cols, bucket_col]).withColumns(
        {o: F.col(f"_offset{i}") + F.sum(v).over(within) for i, (v, o) in enumerate(zip(values, outs))}
    )
    return out.drop(*[f"_offset{i}" for i in range(len(values))])


def add_range_bucket(
    df: DataFrame, column: str, out_col: str, buckets: int = 1024, rel_err: float = 1e-3
) -> DataFrame:
    """Add a bucket index monotone in ``column``, from approximate quantile boundaries.

    Only the boundaries (at most ``buckets`` numbers) reach the driver; rows are
    placed by ML's ``Bucketizer``, a binary search in the JVM.
    """
    from pyspark.ml.feature import Bucketizer

    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted({float(v) for v in df.approxQuantile(column, probs, rel_err) if v is not None and v == v})
    # Without any value there is nothing to cut, but the bucketizer needs one boundary.
    splits = [float("-inf"), *(cuts or [0.0]), float("inf")]
    tmp = f"_{out_col}_input"
    bucketizer = Bucketizer(splits=splits, inputCol=tmp, outputCol=out_col, handleInvalid="keep")
    staged = df.withColumn(tmp, F.col(column).cast("double"))
    return bucketizer.transform(staged).withColumn(out_col, F.col(out_col).cast("int")).drop(tmp)


def bucketed_rank(
    df: DataFrame,
    partition_cols: list[str],
    bucket_col: str,
    order_cols: list[str | Column],
    out_col: str,
    max_rows: int = DEFAULT_MAX_ROWS,
    few_keys: bool = False,
) -> DataFrame:
    """1-based row number in (bucket, order) order within a key, computed per bucket
    when a key has more than ``max_rows`` rows.

    ``order_cols`` must break all ties inside a bucket for the rank to be deterministic.
    With ``few_keys`` the row counts of all buckets are sent to every task, so that the rows move only once.
    """
    if fits_one_task(df, partition_cols, max_rows):
        w = _window(partition_cols).orderBy(bucket_col, *order_cols)
        return df.withColumn(out_col, F.row_number().over(w).cast("bigint"))
    per_bucket = df.groupBy(*partition_cols, bucket_col).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.partitionBy(*_cols(partition_cols)).orderBy(bucket_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_bucket.select(
        *partition_cols,
        bucket_col,
        F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy(*_cols(partition_cols), F.col(bucket_col)).orderBy(*order_cols)
    return (
        _join_buckets(df, F.broadcast(offsets) if few_keys else offsets, [*partition_cols, bucket_col])
        .withColumn(out_col, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_offset")
    )


def bucketed_lag(
    df: DataFrame,
    partition_cols: list[str],
    bucket_col: str,
    order_col: str,
    out_col: str,
    tie_breakers: list[str] | None = None,
    max_rows: int = DEFAULT_MAX_ROWS,
) -> DataFrame:
    """Previous value of ``order_col`` within a key (null for the first row).

    For a key with more than ``max_rows`` rows, the first row of a bucket takes
    the largest value of the nearest earlier non-empty bucket.  Tied order
    values give a previous value equal to the current one.
    """
    if fits_one_task(df, partition_cols, max_rows):
        w = _window(partition_cols).orderBy(bucket_col, order_col, *(tie_breakers or []))
        return df.withColumn(out_col, F.lag(order_col).over(w))
    per_bucket = df.groupBy(*partition_cols, bucket_col).agg(F.max(order_col).alias("_bucket_max"))
    by_bucket = Window.partitionBy(*_cols(partition_cols)).orderBy(bucket_col)
    prev_bucket = per_bucket.select(
        *partition_cols, bucket_col, F.lag("_bucket_max").over(by_bucket).alias("_prev_bucket_max")
    )
    within = Window.partitionBy(*_cols(partition_cols), F.col(bucket_col)).orderBy(order_col, *(tie_breakers or []))
    return (
        _join_buckets(df, prev_bucket, [*partition_cols, bucket_col])
        .withColumn(out_col, F.coalesce(F.lag(order_col).over(within), F.col("_prev_bucket_max")))
        .drop("_prev_bucket_max")
    )


def hash_bucket(text: Column, hex_digits: int = 3) -> Column:
    """Integer value of the first hex digits of a hex string; monotone in the string order."""
    return F.conv(F.substring(text, 1, hex_digits), 16, 10).cast("int")


def bucketed_running_max(
    df: DataFrame,
    partition_cols: list[str],
    bucket_col: str,
    order_cols: list[str | Column],
    value_col: str | Column,
    out_col: str,
    inclusive: bool = True,
    max_rows: int = DEFAULT_MAX_ROWS,
) -> DataFrame:
    """Running maximum of ``value_col`` in (bucket, order) order within a key.

    With ``inclusive=False`` the current row is left out (maximum over strictly
    earlier rows; null for the first).  Nulls are ignored.  Keys with more than
    ``max_rows`` rows are scanned per bucket.
    """
    value = F.col(value_col) if isinstance(value_col, str) else value_col
    staged = df.withColumn("_rm_v", value)
    if fits_one_task(df, partition_cols, max_rows):
        w = _window(partition_cols).orderBy(bucket_col, *order_cols).rowsBetween(
            Window.unboundedPreceding, Window.currentRow if inclusive else -1
        )
        return staged.withColumn(out_col, F.max("_rm_v").over(w)).drop("_rm_v")
    per_bucket = staged.groupBy(*partition_cols, bucket_col).agg(F.max("_rm_v").alias("_bucket_max"))
    before = Window.partitionBy(*_cols(partition_cols)).orderBy(bucket_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_bucket.select(*partition_cols, bucket_col, F.max("_bucket_max").over(before).alias("_prior_max"))
    end = Window.currentRow if inclusive else -1
    within = (
        Window.partitionBy(*_cols(partition_cols), F.col(bucket_col))
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, end)
    )
    return (
        _join_buckets(staged, offsets, [*partition_cols, bucket_col])
        .withColumn(out_col, F.greatest(F.col("_prior_max"), F.max("_rm_v").over(within)))
        .drop("_prior_max", "_rm_v")
    )
