"""Readers for the stored tables, each with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from netsift.schemas import (
    CAPTURE_SCHEMA,
    FLOW_RECORD_SCHEMA,
    PACKET_RECORD_SCHEMA,
    PORT_CATALOG_SCHEMA,
    TRUTH_SCHEMA,
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "captures": CAPTURE_SCHEMA,
    "packets": PACKET_RECORD_SCHEMA,
    "flow_records": FLOW_RECORD_SCHEMA,
    "attack_intervals": TRUTH_SCHEMA,
    "port_catalog": PORT_CATALOG_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table by name with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_flow_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FLOW_RECORD_SCHEMA).parquet(path)


def read_packet_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PACKET_RECORD_SCHEMA).parquet(path)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CAPTURE_SCHEMA).parquet(path)


def read_attack_intervals(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRUTH_SCHEMA).parquet(path)


def read_port_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PORT_CATALOG_SCHEMA).parquet(path)
