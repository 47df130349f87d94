"""Exact similarity join of documents by the Jaccard similarity of their word n-grams.

Documents with equal n-gram sets form one class, and only classes are compared.
Small sets are light: each puts all of its subsets down to the smallest possible
overlap into lists, and two that share a subset are candidates.  Large sets are
heavy: each enters the inverted lists of its rarest n-grams, as many as are needed
for two similar sets to meet.  The boundary between the two is where the number of
subsets would cost more than scanning the lists.

A long list is never expanded into all pairs.  Its members are first compared with a
few leaders of the list, which joins most copies; then only members that still belong
to different components are compared, so no link between components is lost.  Short
parity sketches first rule out most pairs that differ too much, and never a similar one;
whole sets are moved only for the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netsift.llm.components import connected_components
from netsift.llm.tables import in_small_batches, join_by_id, number_rows
from netsift.llm.words import mix, shingles, text_pieces, word_hashes
from netsift.session import materialize

_LOAD_BITS = 18
_BLOCK = 1024
#: Sets above this size are always heavy; their subsets are too many for any boundary.
_LARGEST_LIGHT = 24
#: Members of a list that are compared with all others, step by step; shorter lists are done after that.
_LEADERS = (2, 32)


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct n-grams of every text."""
    for at, texts in text_pieces(column):
        words, begins = word_hashes(texts)
        for row in range(len(texts)):
            yield at + row, np.unique(shingles(words[begins[row] : begins[row + 1]], size))


def _set_id(grams: np.ndarray) -> int:
    total = grams.sum(dtype=np.uint64) + np.uint64(len(grams))
    return int(mix(np.array([total]))[0].astype(np.int64))


def _parities(grams: np.ndarray, fewest: int = 64) -> np.ndarray:
    """For each of a number of slots, one or two an n-gram, whether an odd number of n-grams falls into it.

    Two sets differ by at least as many n-grams as their slots do.  Small sets get ``fewest`` slots, a power of two of 64 or more.
    """
    slots = max(fewest, 1 << (len(grams) - 1).bit_length())
    odd = np.bincount((grams & np.uint64(slots - 1)).view(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """Per row: doc_id, number of distinct n-grams, an id that equal sets share and the set's parities (null without n-grams)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids, odd = np.zeros(batch.num_rows, np.int64), [None] * batch.num_rows, [None] * batch.num_rows
            for row, grams in _sets(batch["text"], size):
                counts[row] = len(grams)
                if len(grams):
                    ids[row], odd[row] = _set_id(grams), _parities(grams)
            columns = [batch["doc_id"], pa.array(counts), pa.array(ids, pa.int64()), pa.array(odd, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "odd"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_id long, odd array<long>")


def _gram_loads(docs: DataFrame, size: int) -> np.ndarray:
    """How many n-grams of all documents fall into each of a fixed number of hash slots.

    N-grams that many documents share stand out from the even load of the others.  The
    loads only order the n-grams by rarity; any order gives the same links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = np.zeros(1 << _LOAD_BITS, np.int64)
        for batch in batches:
            for _, texts in text_pieces(batch["text"]):
                words, begins = word_hashes(texts)
                for a, b in zip(begins, begins[1:]):
                    if b > a:
                        np.add.at(loads, shingles(words[a:b], size) >> np.uint64(64 - _LOAD_BITS), 1)
        yield from _blocks({k: part for k, part in enumerate(loads.reshape(-1, _BLOCK)) if part.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch["block"].to_pylist(), batch["loads"]):
                sums[k] = sums.get(k, 0) + np.frombuffer(part.as_buffer(), np.int64)
        yield from _blocks(sums)

    def _blocks(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array([p.tobytes() for p in parts.values()], pa.binary())], ["block", "loads"])

    kind = "block int, loads binary"
    found = docs.select("text").mapInArrow(count, kind).repartition("block").mapInArrow(add, kind).toArrow()
    loads = np.zeros((1 << _LOAD_BITS) // _BLOCK * _BLOCK, np.int64).reshape(-1, _BLOCK)
    for k, part in zip(found["block"].to_pylist(), found["loads"].to_pylist()):
        loads[k] = np.frombuffer(part, np.int64)
    return loads.ravel()


def _spare(n: int, share: Fraction) -> int:
    """How many n-grams of a set of ``n`` a similar set can lack."""
    return n - ceil(share * n)


def light_boundary(sizes: dict[int, int], share: Fraction, scan_cost: float = 4.0) -> int:
    """Largest size of a light set: the boundary at which all sets together cost least.

    A light set costs one row for each subset; a heavy one ``scan_cost`` rows for each list it enters.
    """

    def cost(boundary: int) -> float:
        light = sum(k * sum(comb(n, d) for d in range(_spare(n, share) + 1)) for n, k in sizes.items() if n <= boundary)
        return light + sum(k * scan_cost * (_spare(n, share) + 1) for n, k in sizes.items() if n > boundary)

    return min(range(_LARGEST_LIGHT + 1), key=cost)


def _subset_keys(grams: np.ndarray, spare: int) -> np.ndarray:
    gone = [grams[list(some)].sum(dtype=np.uint64) for d in range(spare + 1) for some in combinations(range(len(grams)), d)]
    return mix((grams.sum(dtype=np.uint64, keepdims=True) - np.array(gone, np.uint64)) ^ np.uint64(0xA5A5A5A5))


def _list_entries(docs: DataFrame, size: int, share: Fraction, loads: np.ndarray, boundary: int) -> DataFrame:
    """One row for each list that a set enters: key, set_id, n, and the place of the key among the set's n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            parts = []
            for _, grams in _sets(batch["text"], size):
                n = len(grams)
                if not n or (own := _set_id(grams)) in seen:
                    continue
                seen.add(own)
                spare = _spare(n, share)
                if n <= boundary:
                    keys = _subset_keys(grams, spare)
                    parts.append((keys, np.zeros(len(keys), np.int32), own, n))
                if n > boundary or n >= share * (boundary + 1):
                    rare = np.argsort(loads[grams >> np.uint64(64 - _LOAD_BITS)], kind="stable")[: spare + 1]
                    parts.append((grams[rare], np.arange(spare + 1, dtype=np.int32), own, n))
            if parts:
                counts = [len(p[0]) for p in parts]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([p[0] for p in parts]).view(np.int64)),
                        pa.array(np.repeat(np.array([p[2] for p in parts], np.int64), counts)),
                        pa.array(np.repeat(np.array([p[3] for p in parts], np.int32), counts)),
                        pa.array(np.concatenate([p[1] for p in parts])),
                    ],
                    ["key", "set_id", "n", "place"],
                )

    return docs.select("text").mapInArrow(run, "key long, set_id long, n int, place int")


def _can_link(share: Fraction, n: str, place: str, m: str, other: str) -> Column:
    """Whether two sets that first meet at these places can still overlap enough."""
    return F.expr(f"least({n} - {place}, {m} - {other}) * {share.numerator + share.denominator}L >= {share.numerator}L * ({n} + {m})")


def _has_room(share: Fraction, n: str, odd: str, m: str, other: str) -> Column:
    """Whether the parities of two sets leave room for enough overlap.

    Similar sets have equally many slots or one has twice as many; the longer one is then folded in half.
    """
    least = F.least(F.size(odd), F.size(other))

    def folded(slots: str) -> Column:
        halves = F.zip_with(F.slice(slots, F.lit(1), least), F.slice(slots, least + 1, least), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(slots) == least, F.col(slots)).otherwise(halves)

    unlike = F.zip_with(folded(odd), folded(other), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(unlike, F.lit(0), lambda total, bits: total + bits)
    both = F.col(n).cast("long") + F.col(m)
    return (both - apart) * F.lit(share.numerator + share.denominator) >= 2 * F.lit(share.numerator) * both


def _pairs(some: DataFrame, lists: DataFrame, which: Column, share: Fraction) -> DataFrame:
    """Distinct pairs (a, b) of sets that stand in the same list, one of them in ``some``, and can be similar."""
    x, y = some.alias("x"), lists.alias("y")
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & _can_link(share, "x.n", "x.place", "y.n", "y.place") & which)
    return pairs.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def _promising(pairs: DataFrame, classes: DataFrame, share: Fraction) -> DataFrame:
    """The pairs (a, b) of set ids whose parities leave room for enough overlap."""
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("set_id").alias(side), F.struct("n_shingles", "odd").alias(f"of_{side}")), side)
    return pairs.where(_has_room(share, "of_a.n_shingles", "of_a.odd", "of_b.n_shingles", "of_b.odd")).select("a", "b")


def _verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame, size: int, share: Fraction) -> DataFrame:
    """The pairs (a, b) of set ids whose whole n-gram sets are similar enough."""
    pairs = materialize(_promising(pairs, classes, share), "promising")
    named = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    texts = classes.select("set_id", "doc_id").join(named, "set_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(_set_id(g), g.view(np.int64)) for _, g in _sets(batch["text"], size) if len(g)]
            for at in range(0, len(found), 500):
                some = found[at : at + 500]
                offsets = np.cumsum([0, *(len(g) for _, g in some)], dtype=np.int32)
                grams = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([g for _, g in some])))
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in some], pa.int64()), grams], ["set_id", "grams"])

    sets = join_by_id(docs, texts, "left_semi").select("text").mapInArrow(run, "set_id long, grams array<long>")
    sets = materialize(sets, "sets")
    both = pairs.join(sets.select(F.col("set_id").alias("b"), F.col("grams").alias("other")), "b")
    both = both.join(sets.select(F.col("set_id").alias("a"), "grams"), "a")
    shared = F.size(F.array_intersect("grams", "other"))
    alike = shared * F.lit(share.numerator + share.denominator) >= F.lit(share.numerator) * (F.size("grams") + F.size("other"))
    return materialize(both.where(alike).select("a", "b").distinct(), "similar")


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """``rows`` with the component of their set_id, or the set_id itself where it has no link."""
    return rows.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))


def _apart(members: DataFrame, roots: DataFrame, with_main: bool) -> DataFrame:
    """Members of the lists that still hold several components, with their own and if asked the list's main one."""
    members = materialize(_with_roots(members, roots), "members")
    main = members.groupBy("key", "root").count().groupBy("key").agg(F.max(F.struct("count", "root")).alias("most"), F.count("*").alias("roots"))
    main = main.where("roots > 1").select("key", *([F.col("most.root").alias("main")] if with_main else []))
    return materialize(members.join(main, "key"), "apart")


def similar_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents link when the Jaccard similarity of their sets of ``words``-word n-grams is
    at least ``percent`` in a hundred.  A text with fewer words is one n-gram.  A text that is
    null or has no words links with nothing, and so does a row whose doc_id is null (its
    component is null).  Repeated rows are repeated in the result.
    """
    share = Fraction(percent, 100)
    docs = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = materialize(_describe(docs, words), "described")
    taking_part = described.where("doc_id is not null and set_id is not null")
    docs = docs.where("doc_id is not null and text is not null")
    one = [F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.any_value("odd").alias("odd")]
    classes = materialize(taking_part.groupBy("set_id").agg(*one), "classes")
    small = classes.where(F.col("n_shingles") <= 2 * _LARGEST_LIGHT).groupBy("n_shingles").count()
    boundary = light_boundary({r[0]: r[1] for r in small.collect()}, share)

    entries = _list_entries(docs, words, share, _gram_loads(docs, words), boundary)
    in_list = Window.partitionBy("key")
    lists = entries.repartition("key").distinct().withColumns(
        {
            "rank": F.dense_rank().over(in_list.orderBy("set_id")),
            "mixed": F.min("set_id").over(in_list) != F.max("set_id").over(in_list),
        }
    )
    lists = materialize(lists.where("mixed").drop("mixed"), "lists")
    links, roots, done = None, None, 0
    for upto in (*_LEADERS, None):
        # Pairs with a member up to rank ``done`` have been compared; those in one component need not be.
        members = lists.where(F.col("rank") > done) if roots is None else _apart(lists.where(F.col("rank") > done), roots, upto is None)
        if upto is None:  # Few members are left, but all are compared: sketches go along, so that unlike pairs are never made.
            members = members.join(classes.select("set_id", "odd"), "set_id")
        some = members.where(F.col("rank") <= upto) if upto else members.where("root != main")
        order = F.col("x.rank") < F.col("y.rank") if upto else _has_room(share, "x.n", "x.odd", "y.n", "y.odd")
        differ = F.lit(True) if roots is None else F.col("x.root") != F.col("y.root")
        pairs = materialize(_pairs(some, members, differ & order, share), "candidates")
        if links is None or not pairs.isEmpty():
            found = _verified(pairs, docs, classes, words, share)
            links = found if links is None else links.unionByName(found)
            roots = connected_components(links)
        done = upto

    alone = classes.select("set_id", F.col("doc_id").alias("first"))
    smallest = _with_roots(alone, roots).groupBy("root").agg(F.min("first").alias("component_id"))
    moved = roots.withColumnRenamed("node", "set_id").join(smallest, "root").select("set_id", "component_id")
    named = alone.join(moved, "set_id", "left").select("set_id", F.coalesce("component_id", "first").alias("component_id"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return described.join(named, "set_id", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component of similar texts: the one with the smallest doc_id.

    Every row is decided by itself: rows that share a doc_id are only similar if their texts are, and
    a null doc_id comes after all others.  Texts that are null or have no words stay.
    """
    rows = number_rows(docs)
    found = similar_components(rows.select(F.col("_row").alias("doc_id"), "text"), words, percent)
    found = materialize(found.select(F.col("doc_id").alias("_row"), "component_id"), "components")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = found.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    surplus = found.join(first.select("first._row"), "_row", "left_anti")
    return join_by_id(rows, surplus, "left_anti", key="_row").select(docs.columns)


def document_similarity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word sequences."""
    return similar_components(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=4, percent=85)
