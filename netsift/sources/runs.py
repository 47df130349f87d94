"""Tables that grow run by run, where a run counts only once it is complete.

A run writes its rows, however many batches they hold, to folders of its own (``run=<id>``).  When all of
them are complete it enters its batches in an append-only record.  Readers take the recorded runs
only, so a run that stopped halfway is as if it had never been; the next one does its batches again
under another name.  Nothing is deleted.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def _record(path: str) -> str:
    return f"{path.rstrip('/')}/_record"


def new_run() -> str:
    """A name for a run; names sort by the time the runs began."""
    return f"r{time.time_ns():020d}"


def write_run(df: DataFrame, path: str, run: str) -> DataFrame:
    """Write one output of a run and read it back."""
    folder = f"{path.rstrip('/')}/run={run}"
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def record_run(batches: DataFrame, path: str, run: str) -> None:
    """Enter the batches of a complete run."""
    batches.selectExpr("*", f"'{run}' AS run").coalesce(1).write.mode("append").parquet(_record(path))


def recorded_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The entered batches with their ``run``; none before the first run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(_record(path))
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], f"{schema}, run string")
    return spark.read.schema(f"{schema}, run string").parquet(_record(path))
