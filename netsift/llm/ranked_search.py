"""Ranks all documents for each query of a set, with the queries indexed instead of the documents.

An inverted index over the queries' terms goes to every task.  The term counts of each
document stream through it and add up to a score for every query that shares a term.  A
task keeps a bounded heap for each query, the best documents so far, and the tasks' heaps
are merged.  No index of the documents is built, and each text is read twice: once for the
statistics, once for the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netsift.llm.tables import in_small_batches
from netsift.llm.words import PUNCTUATION, KnownWords, text_pieces, word_hashes

#: Scores of documents for queries that are held at once, as a number of cells.
_CELLS = 1 << 21
#: Groups in which the tasks' heaps are merged first, so that no query's heaps all meet in one task.
_MERGERS = 32


def _term_counts(texts: pa.Array, known: KnownWords) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, term number and count of each known term in each text, by row, and the number of all terms of each text."""
    words, begins = word_hashes(texts, PUNCTUATION)
    places, numbers = known.find(words)
    size = max(1, len(known.vocabulary))
    pairs, counts = np.unique((np.searchsorted(begins, places, "right") - 1) * size + numbers, return_counts=True)
    return pairs // size, pairs % size, counts, np.diff(begins)


class QueryIndex:
    """Queries by term: for each term of a sorted vocabulary the numbers of the queries that hold it."""

    def __init__(self, item_ids: list[int | None], texts: pa.Array):
        words, begins = word_hashes(texts, PUNCTUATION)
        own = [np.unique(words[a:b]) for a, b in zip(begins, begins[1:])]
        terms = np.concatenate([*own, np.empty(0, np.uint64)])
        holders = np.repeat(np.arange(len(own)), [len(x) for x in own])
        order = np.argsort(terms, kind="stable")
        self.item_ids = item_ids
        self.queries = holders[order]
        self.vocabulary, self.begins = np.unique(terms[order], return_index=True)
        self.begins = np.append(self.begins, len(terms))

    def set_statistics(self, holding: np.ndarray, documents: int, terms: int) -> None:
        """Weigh the terms by how many of the documents hold them; ``terms`` is the length of all documents."""
        self.documents, self.terms = documents, terms
        self.weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    def scores(self, texts: pa.Array, known: KnownWords) -> Iterator[tuple[int, np.ndarray]]:
        """Blocks of scores: the first row's number and a table of rows by queries."""
        rows, numbers, counts, lengths = _term_counts(texts, known)
        # Python's integers, since length times documents can pass 64 bits on the way.
        damping = np.array([10 + 90 * n * self.documents // max(1, self.terms) for n in lengths.tolist()], np.int64)
        values = self.weights[numbers] * (1_000_000_000 * counts // (1000 * counts + 8 * damping[rows]))
        width = len(self.item_ids)
        step = max(1, _CELLS // width)
        for first in range(0, len(texts), step):
            at = slice(*np.searchsorted(rows, [first, first + step]))
            starts, held = self.begins[numbers[at]], np.diff(self.begins)[numbers[at]]
            # The queries of each (row, term) in turn: a running number, moved to where the term's queries begin.
            ends = np.cumsum(held)
            queries = self.queries[np.arange(held.sum()) + np.repeat(starts - ends + held, held)]
            table = np.zeros(min(step, len(texts) - first) * width, np.int64)
            np.add.at(table, np.repeat((rows[at] - first) * width, held) + queries, np.repeat(values[at], held))
            yield first, table.reshape(-1, width)


class _Heaps:
    """The best documents of each query so far, at most ``most`` for each."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.least = np.ones(queries, np.int64)
        self.query, self.doc, self.score = (np.empty(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        row, query = np.nonzero(scores >= self.least)
        if not len(row):
            return
        query, doc, score = (np.concatenate(x) for x in ((self.query, query), (self.doc, docs[row]), (self.score, scores[row, query])))
        order = np.lexsort((doc, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.most
        self.query, self.doc, self.score = query[kept], doc[order][kept], score[order][kept]
        full = place == self.most - 1
        self.least[query[full]] = score[order][full]


def _count_terms(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int, int]:
    """How many documents hold each term, how many hold any term at all, and the number of all their terms."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sums = KnownWords(vocabulary), np.zeros(size + 2, np.int64)
        for batch in batches:
            for _, texts in text_pieces(batch["text"]):
                _, numbers, _, lengths = _term_counts(texts, known)
                sums[:size] += np.bincount(numbers, minlength=size)
                sums[size:] += (lengths > 0).sum(), lengths.sum()
        some = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[some])], ["term", "count"])

    sums = np.zeros(size + 2, np.int64)
    found = docs.select("text").mapInArrow(count, "term long, count long").groupBy("term").agg(F.sum("count").alias("count")).toArrow()
    sums[found["term"].to_numpy()] = found["count"].to_numpy()
    return sums[:size], int(sums[size]), int(sums[size + 1])


def _task_heaps(docs: DataFrame, index: QueryIndex, most: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, heaps = KnownWords(index.vocabulary), _Heaps(len(index.item_ids), most)
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for at, texts in text_pieces(batch["text"]):
                for first, scores in index.scores(texts, known):
                    heaps.add(scores, ids[at + first : at + first + len(scores)])
        items = pa.array([index.item_ids[q] for q in heaps.query.tolist()], pa.int64())
        yield pa.RecordBatch.from_arrays([items, pa.array(heaps.doc), pa.array(heaps.score)], ["item_id", "doc_id", "score"])

    return docs.where("doc_id is not null").mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 10, most_bytes: int = 16 << 20) -> DataFrame:
    """The ``most`` best documents for each item: item_id, rank from 1, doc_id and score.

    ``docs`` has doc_id and text, ``items`` item_id and text.  A term is a run of letters, digits and
    characters beyond ASCII, with A-Z in lower case.  Rare terms weigh more, and a term's repeats add
    less and less, sooner in short documents.  Equal scores are ranked by doc_id; documents that share
    no term with an item aren't listed for it.

    Null texts have no terms.  Rows of ``items`` with the same item_id, null included, are one item with
    the terms of all.  Repeated rows of ``docs`` are documents of their own; one whose doc_id is null
    counts in the statistics but isn't ranked.  Further columns play no part.  At most about
    ``most_bytes`` of items are indexed at once; more take several passes over the documents.
    """
    docs = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.groupBy("item_id").agg(F.concat_ws("\n", F.collect_set("text")).alias("text"))
    passes = max(1, ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / most_bytes))
    heaps = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).toArrow()
        index = QueryIndex(part["item_id"].to_pylist(), part["text"].combine_chunks())
        if len(index.vocabulary):
            index.set_statistics(*_count_terms(docs, index.vocabulary))
            heaps = heaps.unionByName(_task_heaps(docs, index, most))
    heaps = heaps.withColumn("_merger", F.pmod(F.xxhash64("doc_id"), F.lit(_MERGERS)))
    for group in (["item_id", "_merger"], ["item_id"]):
        best = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
        heaps = heaps.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return heaps.select("item_id", "rank", "doc_id", "score")


def benchmark_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that are most like each benchmark item in their words."""
    return rank_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
