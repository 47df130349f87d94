"""Deterministic stratified splits and folds.

Rows are ordered within each class by the MD5 of ``'<seed>:<flow_id>'``, so a
split depends only on the set of flows, never on partitioning or input order.
A global rank per class would put a whole class in one task; instead the rank
is computed per hash-prefix bucket (uniform by construction) and offset by the
row counts of earlier buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.operators.prefix import add_range_bucket, bucketed_rank, hash_bucket

# Classes with more rows than this are ranked bucket by bucket, so that the result isn't left in one partition for each class.
_CLASS_ROWS = 100_000


def _class_sizes(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("_class_rows"))


def shuffled_rank(df: DataFrame, seed: int = 42, label: str = "label", key: str = "flow_id") -> DataFrame:
    """``df`` plus ``_rank`` (1-based position within its class in seeded hash order) and ``_class_rows``."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    # As bytes the hash has the same order as in hex, and half the size.
    staged = df.withColumns({"_h": F.unhex(h), "_hb": hash_bucket(h, 3)})
    ranked = bucketed_rank(staged, [label], "_hb", ["_h", key], "_rank", max_rows=_CLASS_ROWS, few_keys=True)
    return ranked.join(F.broadcast(_class_sizes(df, label)), label).drop("_h", "_hb")


def stratified_split(
    df: DataFrame, test: float = 0.2, seed: int = 42, label: str = "label", key: str = "flow_id"
) -> DataFrame:
    """``df`` plus ``split``: the first round(test * n) rows of each class are 'test'."""
    ranked = shuffled_rank(df, seed, label, key)
    cut = F.round(F.col("_class_rows") * F.lit(test))
    return ranked.withColumn("split", F.when(F.col("_rank") <= cut, "test").otherwise("train")).drop(
        "_rank", "_class_rows"
    )


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 42, label: str = "label", key: str = "flow_id") -> DataFrame:
    """``df`` plus ``fold``: position r within the class (seeded order) gives fold (r - 1) mod k."""
    ranked = shuffled_rank(df, seed, label, key)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank", "_class_rows")


def split_and_folds(
    df: DataFrame, test: float = 0.2, k: int = 5, seed: int = 42, label: str = "label", key: str = "flow_id"
) -> DataFrame:
    """Both ``split`` and ``fold`` from one ranking pass."""
    ranked = shuffled_rank(df, seed, label, key)
    cut = F.round(F.col("_class_rows") * F.lit(test))
    return ranked.withColumns(
        {
            "split": F.when(F.col("_rank") <= cut, "test").otherwise("train"),
            "fold": ((F.col("_rank") - 1) % k).cast("int"),
        }
    ).drop("_rank", "_class_rows")


def contiguous_fold(rank0, n, k: int):
    """Fold of 0-based position ``rank0`` when n rows are cut into k runs, larger runs first."""
    q = F.floor(n / k)
    rem = n % k
    big = rem * (q + 1)
    return F.when(rank0 < big, F.floor(rank0 / (q + 1))).otherwise(rem + F.floor(F.try_divide(rank0 - big, q))).cast("int")


def ordered_folds(df: DataFrame, k: int = 5, label: str = "label", key: str = "flow_id") -> DataFrame:
    """``df`` plus ``fold``: each class in key order cut into k contiguous runs."""
    staged = add_range_bucket(df, key, "_kb")
    ranked = bucketed_rank(staged, [label], "_kb", [key], "_rank")
    ranked = ranked.join(F.broadcast(_class_sizes(df, label)), label)
    return ranked.withColumn("fold", contiguous_fold(F.col("_rank") - 1, F.col("_class_rows"), k)).drop(
        "_rank", "_class_rows", "_kb"
    )


def within_split_folds(
    df: DataFrame, k: int = 5, seed: int = 42, label: str = "label", key: str = "flow_id"
) -> DataFrame:
    """Folds of the rows given (e.g. one application's training rows), in seeded order per class."""
    return stratified_folds(df, k, seed, label, key)


def class_balance(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label over all rows ('all') and within each split."""
    by_split = df.groupBy(F.col("split").alias("scope"), label).agg(F.count(F.lit(1)).alias("flows"))
    overall = df.groupBy(F.lit("all").alias("scope"), label).agg(F.count(F.lit(1)).alias("flows"))
    return overall.unionByName(by_split).select("scope", F.col(label).alias("label"), F.col("flows").cast("bigint"))


def split_sizes(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows and positives per fold."""
    return df.groupBy("fold").agg(
        F.count(F.lit(1)).cast("bigint").alias("flows"),
        F.coalesce(F.sum(label), F.lit(0)).cast("bigint").alias("positives"),
    )
