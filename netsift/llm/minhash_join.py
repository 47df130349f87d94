"""Near duplicates by an inverted join over the coordinates of MinHash signatures.

Every distinct set of word shingles gets a signature: for each of 48 hash functions the
smallest value over the set.  Two sets agree in a coordinate as often as they are similar.  Sets are
posted under their coordinate-value pairs, and those that collide often enough are compared in full.

Not all pairs need a posting.  Two signatures that agree in ``matches`` coordinates still share one
when the most common pairs of each are skipped, so only the rarest are posted (the prefix).
The skipped coordinates are counted afterwards, from a byte of each coordinate in a few integers.

Long lists are not expanded into all pairs.  Each list's members first meet one leader, and those still
apart a second one, which joins most copies.  After that only members of different components are
compared, each pair in one of its lists, so no link between components is lost.  Where signatures can't tell similar from nearly similar sets, parity
sketches rule out the latter before a pair is made; they never rule out a similar pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.llm.components import connected_components
from netsift.llm.jaccard_join import _has_room, _parities
from netsift.llm.tables import in_small_batches, join_by_id
from netsift.llm.words import mix, shingles, text_pieces, word_hashes
from netsift.session import materialize

#: Coordinates of a signature, a multiple of eight.
COORDINATES = 48
#: Coordinates in which a pair must agree to be compared in full.  A pair that is similar to 0.8 falls
#: short of it with a chance of about one in 100,000, and more similar ones far less often.
MATCHES = 26
#: Slots in the parity sketch of a small set.  With fewer, short texts that nearly reach the similarity couldn't be told from similar ones.
_FEWEST_SLOTS = 512

#: A coordinate-value pair is common if more than one set in this number has it, and at least a few have.
_COMMON_SHARE, _FEW = 100_000, 8
_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LANES = [f"lane{k}" for k in range(COORDINATES // 8)]
_LOWEST_BITS = 0x0101010101010101


def _shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Number of the first row, and the sorted distinct shingles of each text, piece by piece."""
    for at, texts in text_pieces(column):
        words, begins = word_hashes(texts)
        yield at, [np.unique(shingles(words[a:b], size)) for a, b in zip(begins, begins[1:])]


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    return mix(np.array([s.sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64)).view(np.int64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row for each set, which must not be empty, and one hashed coordinate-value pair for each coordinate."""
    grams = np.concatenate(sets)
    begins = np.cumsum([0, *(len(s) for s in sets[:-1])])
    out = np.empty((len(sets), COORDINATES), np.uint64)
    for k, factor in enumerate(_FACTORS):
        smallest = np.minimum.reduceat(grams * factor, begins) >> np.uint64(8)
        out[:, k] = mix(smallest ^ np.uint64(k << 56))
    return out


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """Per row: doc_id, number of distinct shingles, an id that equal sets share, the signature and the parities; null without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, sets in _shingle_sets(batch["text"], size):
                counts = np.array([len(s) for s in sets])
                filled = [s for s in sets if len(s)]
                places = pa.array(np.where(counts > 0, np.cumsum(counts > 0) - 1, 0), mask=counts == 0)
                found = signatures(filled).view(np.int64) if filled else np.empty((0, COORDINATES), np.int64)
                pairs = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), COORDINATES).cast(pa.list_(pa.int64()))
                columns = [batch["doc_id"].slice(at, len(sets)), pa.array(counts), pa.array(_set_ids(filled)).take(places), pairs.take(places)]
                columns.append(pa.array([_parities(s, _FEWEST_SLOTS) if len(s) else None for s in sets], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "pairs", "odd"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_id long, pairs array<long>, odd array<long>")


def _prefixes(sets: DataFrame, matches: int) -> DataFrame:
    """The coordinate-value pairs under which each set is posted: set_id and prefix, common ones last."""
    # At most COORDINATES * _COMMON_SHARE pairs can be common.  They only set the order; any order gives the same candidates.
    least = max(_FEW, sets.count() // _COMMON_SHARE)
    common = sets.select(F.explode("pairs").alias("pair")).groupBy("pair").count().where(F.col("count") > least).toArrow()
    known = common["pair"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    known, counts = np.append(known[order], np.uint64(0)), np.append(common["count"].to_numpy()[order], 0)
    length = COORDINATES - matches + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = batch["pairs"].flatten().to_numpy().view(np.uint64).reshape(-1, COORDINATES)
            at = np.searchsorted(known[:-1], pairs)
            # Equally common pairs must stand in the same order in every set, so their values decide.
            rarest = np.lexsort((pairs, np.where(known[at] == pairs, counts[at], 0)), axis=1)[:, :length]
            prefix = np.take_along_axis(pairs, rarest, axis=1).view(np.int64)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(prefix.ravel()), length).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["set_id"], lists], ["set_id", "prefix"])

    return sets.select("set_id", "pairs").mapInArrow(run, "set_id long, prefix array<long>")


def _lanes() -> list[Column]:
    """The lowest byte of each coordinate-value pair, eight to an integer."""
    byte = [F.get("pairs", F.lit(k)).bitwiseAND(F.lit(255)) for k in range(COORDINATES)]
    out = []
    for first in range(0, COORDINATES, 8):
        lane = byte[first]
        for k in range(1, 8):
            lane = lane.bitwiseOR(F.shiftleft(byte[first + k], 8 * k))
        out.append(lane.alias(_LANES[first // 8]))
    return out


def _agreeing(a: str, b: str) -> Column:
    """In how many coordinates the signatures of two aliased rows agree; chance adds one in 256 of the others."""
    total = F.lit(COORDINATES)
    for lane in _LANES:
        bits = F.col(f"{a}.{lane}").bitwiseXOR(F.col(f"{b}.{lane}"))
        for step in (4, 2, 1):  # Gathers each byte's bits in its lowest one.
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
        total = total - F.bit_count(bits.bitwiseAND(F.lit(_LOWEST_BITS)))
    return total


def _similar(pairs: DataFrame, docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose full sets are similar enough."""
    pairs = materialize(pairs, "collisions")
    named = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    texts = join_by_id(docs, sets.join(named, "set_id").select("doc_id"), "left_semi").select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found in _shingle_sets(batch["text"], size):
                found = [s for s in found if len(s)]
                if found:
                    offsets = pa.array(np.cumsum([0, *(len(s) for s in found)]), pa.int32())
                    grams = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found).view(np.int64)))
                    yield pa.RecordBatch.from_arrays([pa.array(_set_ids(found)), grams], ["set_id", "grams"])

    full = materialize(texts.mapInArrow(run, "set_id long, grams array<long>").dropDuplicates(["set_id"]), "full_sets")
    both = pairs.join(full.select(F.col("set_id").alias("a"), F.col("grams").alias("one")), "a")
    both = both.join(full.select(F.col("set_id").alias("b"), F.col("grams").alias("other")), "b")
    shared = F.size(F.array_intersect("one", "other"))
    return materialize(both.where((100 + percent) * shared >= percent * (F.size("one") + F.size("other"))).select("a", "b"), "links")


def _promising(matches: int, percent: int) -> Column:
    """Whether the signatures of two rows x and y agree often enough, and their parities leave room for enough overlap."""
    return (_agreeing("x", "y") >= matches) & _has_room(Fraction(percent, 100), "x.n_shingles", "x.odd", "y.n_shingles", "y.odd")


def _pair(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _shuffled(set_id: str) -> Column:
    """The set id in one of four orders, by the list's key, so that a group's lists have several leaders; undone by itself."""
    return F.col(set_id).bitwiseXOR(F.shiftleft("key", 62))


def _with_leaders(members: DataFrame, leaders: DataFrame, signed: DataFrame, promising: Column) -> DataFrame:
    """The promising pairs of a list's members (key, set_id) with its leader (key, leader)."""
    met = members.join(leaders, "key").where("set_id != leader").select("leader", "set_id").distinct()
    met = met.join(signed.alias("x"), F.col("leader") == F.col("x.set_id")).join(signed.alias("y"), met["set_id"] == F.col("y.set_id"))
    return met.where(promising).select(*_pair("x.set_id", "y.set_id"))


def _apart(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of lists that hold several components: key, set_id, their component and the list's largest one."""
    members = lists.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    members = materialize(members.select("key", "set_id", F.coalesce("root", "set_id").alias("root")), "members")
    main = members.groupBy("key", "root").count().groupBy("key").agg(F.max(F.struct("count", "root")).alias("most"), F.count("*").alias("roots"))
    return materialize(members.join(main.where("roots > 1").select("key", F.col("most.root").alias("main")), "key"), "apart")


def _between_components(apart: DataFrame, signed: DataFrame, promising: Column) -> DataFrame:
    """The promising pairs of members of one list that belong to different components."""
    apart = materialize(apart.join(signed, "set_id"), "apart_signed")
    # Every such pair has a member outside the list's largest component.  It is made where it first meets.
    x, y = apart.where("root != main").alias("x"), apart.alias("y")
    once = (F.col("y.root") == F.col("y.main")) | (F.col("x.set_id") < F.col("y.set_id"))
    here = F.array_min(F.array_intersect("x.prefix", "y.prefix")) == F.col("x.key")
    met = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.root") != F.col("y.root")) & once & promising & here)
    return met.select(*_pair("x.set_id", "y.set_id")).distinct()


def duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, matches: int = MATCHES) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest doc_id reachable by links) and kept.

    Two documents link when the Jaccard similarity of their sets of ``words``-word shingles is at least
    ``percent`` in a hundred, which is confirmed on the full sets.  ``matches`` suits 80 percent and more.
    A text with fewer words is one shingle.  ``kept`` marks the rows to keep: those whose doc_id is their component's.

    A text that is null or has no words links with nothing and is kept.  A row whose doc_id is null
    is kept too and has no component.  Rows with the same doc_id are kept or not together; each stands in the
    result.  Further columns play no part.
    """
    docs = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = materialize(_describe(docs, words), "described")
    docs = docs.where("doc_id is not null and text is not null")
    own = described.where("doc_id is not null and set_id is not null").groupBy("set_id")
    sets = materialize(own.agg(F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("pairs").alias("pairs"), F.any_value("odd").alias("odd")), "sets")
    prefixes = materialize(_prefixes(sets, matches), "prefixes")
    signed = materialize(sets.select("set_id", "n_shingles", "odd", *_lanes()), "signed")
    promising = _promising(matches, percent)

    postings = prefixes.select("set_id", F.explode("prefix").alias("key"))
    shared = postings.groupBy("key").agg(F.min(_shuffled("set_id")).alias("first"), F.max(_shuffled("set_id")).alias("last"))
    shared = materialize(shared.where("first != last").select("key", _shuffled("first").alias("leader")), "shared")
    lists = materialize(postings.join(shared.select("key"), "key"), "lists")
    links = _similar(_with_leaders(lists, shared, signed, promising), docs, sets, words, percent)

    apart = _apart(lists, connected_components(links))
    second = apart.where("root = main").groupBy("key").agg(F.max(_shuffled("set_id")).alias("last")).select("key", _shuffled("last").alias("leader"))
    links = links.unionByName(_similar(_with_leaders(apart.where("root != main"), second, signed, promising), docs, sets, words, percent))

    apart = _apart(lists, connected_components(links))
    links = links.unionByName(_similar(_between_components(apart, signed.join(prefixes, "set_id"), promising), docs, sets, words, percent))
    roots = connected_components(links)

    found = sets.select("set_id", "doc_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    found = materialize(found.withColumn("root", F.coalesce("root", "set_id")), "rooted")
    found = found.join(found.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("set_id", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    rows = described.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left")
    return rows.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs, and the one of each that stays."""
    return duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=2, percent=80)
