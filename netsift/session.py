"""Session helpers: the shared work folder and a convenience builder.

Jobs that cut lineage or keep intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``.  Nothing here invents a local
temporary folder: when the setting is missing the SQL warehouse folder is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the folder already set on the
    SparkContext); only when neither is set does it choose one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        # Unset: fall back to a folder inside the SQL warehouse, which a
        # cluster keeps on shared storage, and record it on the context.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(warehouse.rstrip("/") + "/_netsift_checkpoints")
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` when none is set."""
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder path under the shared checkpoint folder, unique per call."""
    return "/".join([checkpoint_root(spark), "netsift", *parts, uuid.uuid4().hex])


def build_session(app_name: str = "netsift", master: str | None = None, **conf) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock and AQE on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def write_compact(df: DataFrame, path: str) -> DataFrame:
    """Write a stage to a new folder, compressed more than Spark does by default, and read it back."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    Cuts lineage like a checkpoint, but computes ``df`` only once and stores it
    columnar; a lost executor re-reads the files instead of recomputing.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
