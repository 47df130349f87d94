"""Flow tables: normalising exported records, stage files, the feature store.

The feature store is a Parquet folder partitioned by application, so a fetch of
one application reads only that partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netsift.functions.columns import normalized_name
from netsift.schemas import FLOW_COLUMNS, FLOW_CORE_COLUMNS
from netsift.session import materialize
from netsift.sources.runs import new_run, record_run, recorded_batches, write_run
from netsift.sources.versions import current_version, write_once, write_versioned


def normalize_flows(records: DataFrame, keep_exported_at: bool = False) -> DataFrame:
    """One typed row per flow id.

    Re-exported flows arrive as identical copies of one row; they collapse to
    one.  Values are copied unchanged, including odd application names and a
    last-seen time before first-seen.  With ``keep_exported_at`` the earliest
    export time of the flow is kept as well.
    """
    # Copies are identical, so distinct rows are distinct flows; this is a hash
    # aggregation that drops copies map-side before the shuffle.
    if not keep_exported_at:
        return records.select(*FLOW_COLUMNS).distinct()
    return records.groupBy(*FLOW_COLUMNS).agg(F.min("exported_at").alias("exported_at"))


def flow_core(flows: DataFrame) -> DataFrame:
    """The identifier, capture, 5-tuple, application and counter columns."""
    return flows.select(*FLOW_CORE_COLUMNS)


def scan_application(flows: DataFrame, name: str = "HTTP", column: str = "application_name") -> DataFrame:
    """Flows of one application, compared trimmed and case-insensitively.

    Names are whole tokens: 'HTTP.Web' is not 'HTTP'. A null name never matches.
    The predicate is a plain column comparison, so on a partitioned feature
    store it prunes to the matching partition.
    """
    return flows.filter(normalized_name(column) == F.lit(name.strip().lower()))


def profile_columns(df: DataFrame) -> DataFrame:
    """Type and non-null count of every column, computed in one pass."""
    aggs = [F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(df.schema.fields)]
    counted = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counted.select(F.explode(F.array(*entries)).alias("e"), "rows").select(
        "e.column_name", "e.data_type", F.col("e.non_null").cast("bigint").alias("non_null"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def write_stage(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write a stage as the new current version of ``path`` (earlier versions stay, unread)."""
    return write_versioned(df, path, partition_by, fmt)


def read_stage(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read the current version of a stage with a fixed schema."""
    reader = spark.read.schema(schema)
    folder = current_version(spark, path)
    if fmt == "csv":
        return reader.option("header", True).csv(folder)
    return reader.parquet(folder)


def drop_identifiers(df: DataFrame) -> DataFrame:
    """Remove both times, both ports and both addresses before publishing."""
    return df.drop(
        "bidirectional_first_seen_ms",
        "bidirectional_last_seen_ms",
        "src_port",
        "dst_port",
        "src_ip",
        "dst_ip",
    )


def publish_feature_store(final: DataFrame, path: str) -> None:
    """Replace the whole feature store, partitioned by application.

    The new store is a new version under ``path``; readers switch to it once
    it is complete, and the previous version is left untouched.

    The partition column holds the application name trimmed and lower-cased,
    null as 'unknown', so that a fetch prunes to one folder; the stored name
    is kept as ``application_name``.
    """
    published = drop_identifiers(final).withColumn(
        "app", F.coalesce(normalized_name("application_name"), F.lit("unknown"))
    )
    write_versioned(published, path, partition_by=["app"])


def scan_feature_store(spark: SparkSession, path: str, application: str | None = None) -> DataFrame:
    """Read the current feature store, optionally one application (a partition-pruned scan)."""
    df = spark.read.parquet(current_version(spark, path))
    if application is not None:
        df = df.filter(F.col("app") == F.lit(application.strip().lower()))
    return df


_BATCHES = "batch string, rows long, digest string"


def merge_flow_batches(records: DataFrame, table_path: str, batch: Column) -> None:
    """Merge export batches into the flow table: the rows of ``records`` by the value of ``batch``.

    All batches are written together, whatever their number.  A batch is known by its value and by the
    number and the added-up hashes of its rows.  Merging the same rows again changes nothing; a batch
    delivered again with other rows is merged beside the first.  Readers collapse rows per flow
    id with :func:`read_merged_flows`.
    """
    spark = records.sparkSession
    hashes = F.sum(F.xxhash64(*records.columns).cast("decimal(20, 0)")).cast("string")
    named = records.withColumn("_batch", F.coalesce(batch.cast("string"), F.lit("")))
    found = named.groupBy(F.col("_batch").alias("batch")).agg(F.count(F.lit(1)).alias("rows"), hashes.alias("digest"))
    new = materialize(found.join(recorded_batches(spark, table_path, _BATCHES), ["batch", "rows", "digest"], "left_anti"), "new_batches")
    if new.isEmpty():
        return
    run = new_run()
    write_run(named.join(new, F.col("_batch") == F.col("batch"), "left_semi").drop("_batch"), table_path, run)
    record_run(new, table_path, run)


def read_merged_flows(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The merged flow table: one row per flow id, earliest export time kept."""
    runs = recorded_batches(spark, table_path, _BATCHES).select("run").distinct()
    raw = spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())])).parquet(table_path)
    return normalize_flows(raw.join(runs, "run", "left_semi"), keep_exported_at=True)


def compact_flow_table(spark: SparkSession, table_path: str, schema: T.StructType, out_path: str) -> None:
    """Write the merged view of a flow table as one compacted batch folder elsewhere."""
    merged = read_merged_flows(spark, table_path, schema)
    write_once(merged, f"{out_path.rstrip('/')}/batch=compacted")
