"""Approximate nearest neighbours by multi-index hashing.

Learned rotations turn every vector into a binary code, and each code is cut into
substrings with an index of their own.  Two codes within a Hamming radius r agree to
within r / m bits in at least one of m substrings, so looking up the near values of every
substring finds all codes within the radius.  Their vectors are then compared in full.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SUBSTRING = 16
_BIT_COUNTS = np.array([x.bit_count() for x in range(1 << _SUBSTRING)], np.uint8)
_FOUND = "query_id long, vec_id long, score double"


@dataclass
class BinaryCodes:
    """Rotations that give a code's bits, the largest norm of a vector, and the search radius."""

    rotation: np.ndarray
    norm: float
    radius: int

    def encode(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Codes as rows of 16-bit substrings.

        One more component makes all indexed vectors equally long, so that a small angle to a
        query means a large inner product.
        """
        rest = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(0, self.norm**2 - (vectors**2).sum(axis=1)))
        bits = np.column_stack((vectors, rest)) @ self.rotation > 0
        return np.packbits(bits, axis=1).view(np.uint16)


def _learn_rotation(vectors: np.ndarray, seed: int, steps: int = 20) -> np.ndarray:
    """An orthogonal rotation after which the vectors lie close to the corners of a cube."""
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(vectors.shape[1], vectors.shape[1])))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(vectors.T @ np.where(vectors @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


def learn_codes(sample: np.ndarray, rows: int, norm: float, k: int, bits: int = 128, quantile: float = 0.97) -> BinaryCodes:
    """Codes of ``bits`` bits, with the radius that held the sample's own nearest neighbours.

    ``rows`` is the number of all vectors: among so many, the ``k`` nearest are as near as a few are in the sample.
    """
    longer = np.column_stack((sample, np.sqrt(np.maximum(0, norm**2 - (sample**2).sum(axis=1)))))
    rotations = [_learn_rotation(longer, seed) for seed in range(ceil(bits / longer.shape[1]))]
    codes = BinaryCodes(np.column_stack(rotations)[:, :bits], norm, bits)
    some = sample[:500]
    products = some @ sample.T
    products[np.arange(len(some)), np.arange(len(some))] = -np.inf
    nearest = np.argsort(-products, axis=1)[:, : min(len(sample) - 1, max(1, ceil(k * len(sample) / rows)))]
    if nearest.size:
        apart = _BIT_COUNTS[codes.encode(some, True)[:, None, :] ^ codes.encode(sample)[nearest]].sum(axis=2)
        codes.radius = int(np.quantile(apart, quantile))
    return codes


class SubstringIndex:
    """The codes of one block of vectors, indexed by each of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.tables = codes, []
        for column in codes.T:
            order = np.argsort(column, kind="stable")
            values, counts = np.unique(column, return_counts=True)
            self.tables.append((order, values, counts))

    def within(self, code: np.ndarray, radius: int, least: int) -> np.ndarray:
        """All rows within the radius, or if they are fewer than ``least``, the nearest ones and their ties."""
        hit = np.zeros(len(self.codes), bool)
        for part, (order, values, counts) in zip(code, self.tables):
            near = _BIT_COUNTS[values ^ part] <= radius // len(code)
            hit[order[np.repeat(near, counts)]] = True
        rows = np.flatnonzero(hit)
        rows = rows[_BIT_COUNTS[self.codes[rows] ^ code].sum(axis=1) <= radius]
        if len(rows) >= min(least, len(self.codes)):
            return rows
        apart = _BIT_COUNTS[self.codes ^ code].sum(axis=1)
        return np.flatnonzero(apart <= np.partition(apart, min(least, len(apart)) - 1)[min(least, len(apart)) - 1])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def nearest_vectors(
    vectors: DataFrame, is_query: str, k: int = 20, sample_rows: int = 4000, block_rows: int = 10_000
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding; those that the SQL condition ``is_query`` picks are the queries.
    Nearness is the inner product in double precision, ties go to the smaller vec_id.  A vector is never
    its own neighbour.  Rows that are null, zero or hold null or non-finite components take no part, nor
    do vectors of another length than most.  Codes are learned from about ``sample_rows`` vectors; all
    are indexed, in blocks of about ``block_rows``, and every query looks into every block.
    """
    valid = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x != 0)"
    clean = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(f"coalesce({valid}, false)")
    lengths = clean.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("rows"), F.max(F.expr("aggregate(embedding, 0D, (a, x) -> a + x * x)")).alias("square"))
    most = lengths.orderBy(F.desc("rows"), "length").first()
    if most is None:
        return clean.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    clean, rows = clean.where(F.size("embedding") == most["length"]), most["rows"]
    drawn = clean.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < min(1.0, sample_rows / rows) * (1 << 30))
    sample = drawn.toArrow().sort_by("vec_id")
    codes = learn_codes(_matrix(sample["embedding"]), rows, most["square"] ** 0.5, k) if len(sample) else None

    def search(key: tuple, block: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if len(block) and len(asked):
            ids, own, queries = block["vec_id"].to_numpy(), _matrix(block["embedding"]), _matrix(asked["embedding"])
            index = SubstringIndex(codes.encode(own)) if codes else None
            wanted = codes.encode(queries, True) if codes else None
            for at, query_id in enumerate(asked["vec_id"].to_pylist()):
                near = index.within(wanted[at], codes.radius, k + 1) if index else np.arange(len(own))
                near = near[ids[near] != query_id]
                scores = (own[near] * queries[at]).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:k]
                out[0] += [query_id] * len(best)
                out[1] += ids[near][best].tolist()
                out[2] += scores[best].tolist()
        return pa.table([pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    blocks, groups = ceil(rows / block_rows), ceil(rows / (10 * block_rows))

    def own(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    indexed = clean.withColumn("block", own(blocks)).withColumn("part", every(groups))
    asked = clean.where(is_query).withColumn("part", own(groups)).withColumn("block", every(blocks))
    found = indexed.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(search, _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose vec_id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id % 20 = 0")
