"""Mixes documents of several sources to target weights by weighted fair queueing.

The documents of each source stand in a shuffled queue, repeated as often as allowed.
An entry finishes at a virtual time: the words of its source up to and including it,
divided by the source's target.  All entries in order of that time, cut off at the total
budget, hold every source in its share at every point.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netsift.session import materialize

#: A word is a run of characters other than the space and tab to carriage return.
_WORD = r"[^\x20\x09-\x0D]+"
_MOST_REPEATS = 3
_ROWS_PER_PART = 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = _MOST_REPEATS) -> DataFrame:
    """Target of each source: source, source_size, target.

    ``sizes`` has one row for each source (source, source_size).  The sources in order of their
    names, null last, take the weights in turn and share the sum of all sizes.  No target exceeds
    ``repeats`` times its source's size; what is above is shared again by weight among the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights)))
    # Filled in order of limit by weight.  The first source whose even share is within its limit sets the level;
    # shares worked out from later sources are smaller.
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(F.col("source_size") * repeats).over(before), F.lit(0))
    leveled = weighed.withColumn("level", left / F.sum("weight").over(after))
    limit = F.col("source_size") * repeats
    fits = F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))
    leveled = leveled.withColumn("level", F.max(fits).over(everything))
    return leveled.select("source", "source_size", F.least(limit.cast("double"), F.col("level") * F.col("weight")).alias("target"))


def _queued(docs: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """``docs`` with _size, source_size, target and _upto: the words of the source's queue up to the document."""
    order = F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text"))
    sized = docs.withColumns({"_size": F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long"), "_order": order})
    rows = sized.count()
    # A source's queue is cut into parts by the shuffled order, so that no source has to fit one task.
    parts = ceil(rows / _ROWS_PER_PART)
    sized = sized.withColumn("_part", F.pmod(F.shiftrightunsigned("_order", 20), F.lit(parts)))
    totals = materialize(sized.groupBy("source", "_part").agg(F.sum("_size").alias("words")), "queue_parts")
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    targets = source_targets(totals.groupBy("source").agg(F.sum("words").alias("source_size")))
    known = totals.select(F.col("source").alias("_source"), F.col("_part").alias("_in_part"), "_before")
    known = known.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("source")
    queue = Window.partitionBy("source", "_part").orderBy("_order", "doc_id", "_size").rowsBetween(Window.unboundedPreceding, 0)
    sized = sized.withColumn("_within", F.sum("_size").over(queue))
    found = sized.join(known, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_in_part")))
    return found.withColumn("_upto", F.col("_before") + F.col("_within")).drop("_before", "_within", "_source", "_part", "_in_part"), rows


def _finish(turn: int | Column) -> Column:
    """Virtual time at which the document's entry in a given turn of its queue finishes."""
    return (F.col("source_size") * turn + F.col("_upto")) / F.col("target")


def _taken(cut: tuple, repeats: int) -> Column:
    """How many of the document's entries finish by the cut (time, order, turn)."""
    end, order, last_turn = cut
    if end is None:
        return F.lit(0)
    in_time = [
        F.when((F.col("target") > 0) & (F.col("_size") > 0), (_finish(t) < end) | (_finish(t) == end) & ((F.col("_order") < order) | (F.col("_order") == order) & (F.lit(t) <= last_turn)))
        for t in range(repeats)
    ]
    return sum((F.coalesce(x, F.lit(False)).cast("int") for x in in_time[1:]), F.coalesce(in_time[0], F.lit(False)).cast("int"))


def _cut(queued: DataFrame, rows: int, repeats: int) -> tuple:
    """The last entry, in order of finish time, with which all entries so far keep within the budget."""
    entries = queued.where("target > 0 and _size > 0").select("_order", "_size", "source_size", "target", "_upto", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("turn"))
    entries = entries.select("_order", "_size", "turn", _finish(F.col("turn")).alias("finish"))
    budget = queued.select(F.sum("_size")).first()[0] or 0
    # Equal spans of virtual time hold about equally many words; only the span in which the budget ends is sorted.
    spans = ceil(repeats * rows / _ROWS_PER_PART)
    entries = entries.withColumn("span", F.floor(F.col("finish") * spans))
    by_span = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    totals = entries.groupBy("span").agg(F.sum("_size").alias("words")).withColumn("before", F.coalesce(F.sum("words").over(by_span), F.lit(0)))
    crossed = totals.where(F.col("before") + F.col("words") >= budget).orderBy("span").first() or totals.orderBy(F.desc("span")).first()
    if crossed is None:
        return None, None, None
    upto = Window.orderBy("finish", "_order", "turn").rowsBetween(Window.unboundedPreceding, 0)
    within = entries.where(F.col("span") == crossed["span"]).withColumn("words", F.lit(crossed["before"]) + F.sum("_size").over(upto))
    last = within.where(F.col("words") <= budget).orderBy(F.desc("finish"), F.desc("_order"), F.desc("turn")).first()
    return (last["finish"], last["_order"], last["turn"]) if last else (crossed["span"] / spans, -(1 << 63), -1)


def mix_sources(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` with size, source_size, target (the last two of its source, in words) and copies.

    ``copies`` (0 to 3) says how often the mix takes the document.  A null text has size 0 and is
    never taken, as is a text without words; a null source is a source of its own.  The same rows
    and seed give the same mix.  Columns of these names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    queued, rows = _queued(docs, seed)
    if not rows:
        return docs.withColumns({"size": F.lit(0).cast("long"), "source_size": F.lit(0).cast("long"), "target": F.lit(0.0), "copies": F.lit(0)})
    # The cut is searched in several steps; they read stored numbers instead of counting all words again.
    places = materialize(queued.select("_order", "_size", "source_size", "target", "_upto"), "queue")
    copies = _taken(_cut(places, rows, _MOST_REPEATS), _MOST_REPEATS)
    return queued.withColumn("copies", copies).withColumnRenamed("_size", "size").select(*docs.columns, "size", "source_size", "target", "copies")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mixed = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
