"""Encoders and scalers: duration, one-hot indicators, z-scores, minimum shift, label codes.

Fitted state (means, deviations, minima, category codes) is tiny and is
returned to the driver as plain Python values, then applied as literals, so
the apply step is a single projection that Catalyst constant-folds.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.functions.columns import ip_class, port_class, protocol_bucket
from netsift.schemas import IP_CLASSES, PORT_CLASSES, PROTOCOL_BUCKETS


def add_duration(df: DataFrame) -> DataFrame:
    """``bidirectional_duration_ms`` = last seen - first seen (negative after a clock step)."""
    return df.withColumn(
        "bidirectional_duration_ms",
        (F.col("bidirectional_last_seen_ms") - F.col("bidirectional_first_seen_ms")).cast("bigint"),
    )


def add_categories(df: DataFrame) -> DataFrame:
    """IP classes, port classes and the protocol bucket as columns."""
    return df.withColumns(
        {
            "src_ip_class": ip_class("src_ip"),
            "dst_ip_class": ip_class("dst_ip"),
            "src_port_class": port_class("src_port"),
            "dst_port_class": port_class("dst_port"),
            "protocol_bucket": protocol_bucket("protocol"),
        }
    )


def one_hot(df: DataFrame) -> DataFrame:
    """One boolean column per fixed category value; 'Unknown' leaves all of them false.

    Needs :func:`add_categories` columns. Names follow ``<column>_<value>``.
    """
    cols = {}
    for side in ("src", "dst"):
        for c in IP_CLASSES:
            cols[f"{side}_ip_class_{c}"] = F.col(f"{side}_ip_class") == F.lit(c)
    for p in PROTOCOL_BUCKETS:
        cols[f"protocol_{p}"] = F.col("protocol_bucket") == F.lit(p)
    for side in ("src", "dst"):
        for c in PORT_CLASSES:
            cols[f"{side}_port_class_{c}"] = F.col(f"{side}_port_class") == F.lit(c)
    return df.withColumns(cols)


def fit_moments(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population deviation of each column over its non-null values, one scan."""
    row = df.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)],
    ).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def zscore_expr(c: str, mean: float | None, std: float | None):
    """(x - mean) / std; 0 when the deviation is 0; null for null x."""
    x = F.col(c).cast("double")
    if mean is None or std is None or std == 0:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(float(mean))) / F.lit(float(std))


def apply_moments(df: DataFrame, moments: dict, prefix: str = "") -> DataFrame:
    """Z-score columns with fitted moments, in place or into ``prefix + name``."""
    return df.withColumns({prefix + c: zscore_expr(c, m, s) for c, (m, s) in moments.items()})


def standardize(df: DataFrame, cols: list[str], prefix: str = "") -> DataFrame:
    """Z-score ``cols`` with statistics of ``df`` itself (population deviation)."""
    return apply_moments(df, fit_moments(df, cols), prefix)


def fit_minimums(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    row = df.agg(*[F.min(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(cols)}


def shift_nonnegative(df: DataFrame, minimums: dict[str, float | None]) -> DataFrame:
    """max(x - min, 0) per column with fitted minima; null stays null."""
    out = {}
    for c, m in minimums.items():
        x = F.col(c).cast("double")
        shifted = x if m is None else x - F.lit(float(m))
        out[c] = F.when(x.isNotNull(), F.greatest(shifted, F.lit(0.0)))
    return df.withColumns(out)


def fit_label_codes(train: DataFrame, column: str, output: str) -> StringIndexerModel:
    """Codes 0..n-1 for the sorted distinct values of the training rows; unseen values get n."""
    return StringIndexer(
        inputCol=column, outputCol=output, stringOrderType="alphabetAsc", handleInvalid="keep"
    ).fit(train)


def encode_labels(df: DataFrame, model: StringIndexerModel) -> DataFrame:
    out = model.getOutputCol()
    return model.transform(df).withColumn(out, F.col(out).cast("int"))


def label_coding(spark: SparkSession, model: StringIndexerModel) -> DataFrame:
    """The fitted coding as a table (code, name), to be stored and joined by later jobs."""
    return spark.createDataFrame(list(enumerate(model.labels)), "code int, name string")


def decode_labels(df: DataFrame, coding: DataFrame, column: str, output: str) -> DataFrame:
    """``df`` with the name of each code in ``column``; a code that the coding lacks gives null."""
    names = coding.select(F.col("code").alias("_code"), F.col("name").alias(output))
    return df.join(names, F.col(column) == F.col("_code"), "left").drop("_code")
