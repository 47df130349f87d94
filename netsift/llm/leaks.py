"""Finds benchmark items inside training documents.

The items are indexed, not the documents: an inverted index with BM25 weights and the
largest weight of every block of postings.  Every document is cut into overlapping
passages, and block-max WAND retrieves for each passage all items whose score reaches
the least score that a leaked copy can have.  What it retrieves is then checked word by
word, for the question and the answer.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.llm.tables import in_small_batches
from netsift.llm.words import PUNCTUATION, KnownWords, shingles, text_pieces, word_hashes

_BLOCK = 16


@dataclass
class _Item:
    item_id: int
    words: np.ndarray
    question: np.ndarray
    answer: np.ndarray


@dataclass
class _Posting:
    """The items that hold a term, in order, with weights as shares of each item's threshold."""

    items: list[int]
    weights: list[float]
    most: float
    block_most: list[float]


def _bm25(items: list[_Item], vocabulary: np.ndarray, counts: np.ndarray, total: int, k1: float, b: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per item, its terms and their BM25 weights; a term's rarity is measured over all documents."""
    rarity = np.log1p((np.maximum(total - counts, 0) + 0.5) / (counts + 0.5))
    mean = sum(len(x.words) for x in items) / len(items)
    out = []
    for item in items:
        terms, often = np.unique(np.searchsorted(vocabulary, item.words), return_counts=True)
        out.append((terms, rarity[terms] * often * (k1 + 1) / (often + k1 * (1 - b + b * len(item.words) / mean))))
    return out


class LeakIndex:
    """Inverted index of benchmark items, for passages that hold at least ``percent`` of an item's shingles."""

    def __init__(self, items: list[_Item], vocabulary: np.ndarray, counts: np.ndarray, total: int, size: int, percent: int, k1: float = 1.2, b: float = 0.75):
        self.items, self.size, self.percent = items, size, percent
        self.longest = max(len(x.words) for x in items)
        postings: dict[int, list[tuple[int, float]]] = {}
        telling: dict[int, list[int]] = {}
        self.at_least = np.zeros(len(items), np.int64)
        for i, (terms, weights) in enumerate(_bm25(items, vocabulary, counts, total, k1, b)):
            grams = len(items[i].words) - min(size, len(items[i].words)) + 1
            # A copy with enough shingles lacks at most so many words; at worst the heaviest ones.
            spare = grams - ceil(grams * percent / 100)
            order = np.argsort(-weights, kind="stable")
            least = weights[order[spare:]].sum() * (1 - 1e-9)
            heaviest = terms[order[: 2 * spare + 3]].tolist()
            self.at_least[i] = max(1, len(heaviest) - spare)
            for term in heaviest:
                telling.setdefault(term, []).append(i)
            for term, weight in zip(terms.tolist(), weights.tolist()):
                postings.setdefault(term, []).append((i, weight / least if least else 1.0))
        self.postings = {
            term: _Posting([i for i, _ in p], w := [x for _, x in p], max(w), [max(w[k : k + _BLOCK]) for k in range(0, len(w), _BLOCK)])
            for term, p in postings.items()
        }
        self.known = KnownWords(vocabulary)
        # A passage that lacks too many of an item's heaviest terms can't reach its threshold.
        terms = sorted(telling)
        self.telling = KnownWords(vocabulary[terms])
        self.told = np.array([i for t in terms for i in telling[t]], np.int64)
        self.told_from = np.cumsum([0, *(len(telling[t]) for t in terms)])

    def passages(self, words: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Row and number of the passages that hold enough of some item's heaviest terms.

        Passages are two of the longest items long and begin one such length apart, so each copy lies within one.
        """
        places, terms = self.telling.find(words)
        rows = np.searchsorted(begins, places, "right") - 1
        numbers = (places - begins[rows]) // self.longest
        lengths = self.told_from[terms + 1] - self.told_from[terms]
        hit = np.repeat(np.arange(len(places)), lengths)
        items = self.told[np.arange(len(hit)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(self.told_from[terms], lengths)]
        # Each place lies in the passage that begins before it and in the one before that.
        width = int(numbers.max(initial=0)) + 2
        keys = ((rows * width + numbers)[hit] + 1) * len(self.items) + items
        keys, counts = np.unique(np.concatenate((keys, keys[numbers[hit] > 0] - len(self.items))), return_counts=True)
        found = np.unique(keys[counts >= self.at_least[keys % len(self.items)]] // len(self.items)) - 1
        return np.stack((found // width, found % width), axis=1)

    def retrieve(self, terms: list[int]) -> list[tuple[int, float]]:
        """All items that score at least 1 for a passage with these terms, by block-max WAND."""
        cursors = [[p.items[0], 0, p] for t in terms if (p := self.postings.get(t))]
        found = []

        def advance(cursor: list, item: int) -> None:
            p = cursor[2]
            cursor[1] = bisect_left(p.items, item, cursor[1])
            cursor[0] = p.items[cursor[1]] if cursor[1] < len(p.items) else len(self.items)

        while True:
            cursors = sorted((c for c in cursors if c[0] < len(self.items)), key=lambda c: c[0])
            bound, pivot = 0.0, None
            for k, cursor in enumerate(cursors):
                bound += cursor[2].most
                if bound >= 1:
                    pivot = cursor[0]
                    break
            if pivot is None:
                return found
            while k + 1 < len(cursors) and cursors[k + 1][0] == pivot:
                k += 1
            upto = cursors[: k + 1]
            for cursor in upto:
                if cursor[0] < pivot:
                    advance(cursor, pivot)
            live = [c for c in upto if c[0] < len(self.items)]
            if sum(c[2].block_most[c[1] // _BLOCK] for c in live) < 1:
                # No item before the end of the nearest block, or the next cursor, can reach the threshold.
                ends = [c[2].items[min(len(c[2].items), (c[1] // _BLOCK + 1) * _BLOCK) - 1] + 1 for c in live]
                ends += [cursors[k + 1][0]] if k + 1 < len(cursors) else []
                for cursor in live:
                    advance(cursor, max(pivot + 1, min(ends)))
                continue
            score = sum(c[2].weights[c[1]] for c in live if c[0] == pivot)
            if score >= 1:
                found.append((pivot, score))
            for cursor in live:
                if cursor[0] == pivot:
                    advance(cursor, pivot + 1)

    def _overlap(self, part: np.ndarray, passage: np.ndarray) -> float | None:
        size = min(self.size, len(part))
        return float(np.isin(shingles(part, size), shingles(passage, size)).mean()) if size and len(passage) >= size else (0.0 if size else None)

    def leaks(self, passage: np.ndarray) -> Iterator[tuple]:
        """The items that leak into a passage: item_id, score, overlap, and overlap of question and answer."""
        for i, score in self.retrieve(np.unique(self.known.find(passage)[1]).tolist()):
            item = self.items[i]
            overlap = self._overlap(item.words, passage)
            if overlap * 100 >= self.percent - 1e-9:
                yield item.item_id, score, overlap, self._overlap(item.question, passage), self._overlap(item.answer, passage)


def _read_items(rows: pa.Table) -> list[_Item]:
    parts = []
    for column in ("question", "answer"):
        words, begins = word_hashes(rows[column].combine_chunks(), PUNCTUATION)
        parts.append([words[a:b] for a, b in zip(begins, begins[1:])])
    items = [_Item(i, np.concatenate((q, a)), q, a) for i, q, a in zip(rows["item_id"].to_pylist(), *parts)]
    return [x for x in items if len(x.words)]


def _count_words(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """How often each word of the vocabulary stands in all documents, and the number of all words."""
    known = KnownWords(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for _, texts in text_pieces(batch["text"]):
                words, _ = word_hashes(texts, PUNCTUATION)
                counts[:-1] += np.bincount(known.find(words)[1], minlength=len(vocabulary))
                counts[-1] += len(words)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["word", "count"])

    counts = np.zeros(len(vocabulary) + 1, np.int64)
    sums = docs.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")).toArrow()
    counts[sums["word"].to_numpy()] = sums["count"].to_numpy()
    return counts[:-1], int(counts[-1])


_RESULT = "doc_id long, item_id long, score double, overlap double, question_overlap double, answer_overlap double"


def find_leaks(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80, most_items: int = 20_000) -> DataFrame:
    """One row for each document and benchmark item that it holds, with the score and the overlaps.

    ``items`` has item_id, question and answer (either may be null).  An item leaks when at least
    ``percent`` of its ``words``-word shingles, question and answer together, stand in one passage;
    letters' case and punctuation don't matter.  An item of fewer words must occur whole.  Items and
    texts without words take no part.  At most about ``most_items`` items are indexed at once; more
    are taken in several passes over the documents.  Rows with the same doc_id count as one document.
    """
    docs = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.lower(F.col("text").cast("string")).alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.lower(F.col("question").cast("string")).alias("question"), F.lower(F.col("answer").cast("string")).alias("answer"))
    passes = max(1, ceil(items.count() / most_items))
    found = docs.sparkSession.createDataFrame([], _RESULT)
    for k in range(passes):
        part = _read_items(items.where(F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(passes)) == k).toArrow())
        if part:
            vocabulary = np.unique(np.concatenate([x.words for x in part]))
            index = LeakIndex(part, vocabulary, *_count_words(docs, vocabulary), words, percent)
            found = found.unionByName(_search(docs, index))
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("overlap", "score", "question_overlap", "answer_overlap")).alias("best"))
    return best.select("doc_id", "item_id", "best.score", "best.overlap", "best.question_overlap", "best.answer_overlap")


def _search(docs: DataFrame, index: LeakIndex) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at, texts in text_pieces(batch["text"]):
                hashes, begins = word_hashes(texts, PUNCTUATION)
                for row, number in index.passages(hashes, begins).tolist():
                    first = begins[row] + number * index.longest
                    passage = hashes[first : min(first + 2 * index.longest, begins[row + 1])]
                    rows += [(batch["doc_id"][at + row].as_py(), *leak) for leak in index.leaks(passage)]
            if rows:
                kinds = [pa.int64(), pa.int64(), *[pa.float64()] * 4]
                names = ["doc_id", "item_id", "score", "overlap", "question_overlap", "answer_overlap"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return docs.mapInArrow(run, _RESULT)


def question_and_answer(benchmark: DataFrame) -> DataFrame:
    """Items of a table (item_id, text), whose last sentence is taken as the answer to what stands before it."""
    parts = r"(?s)^(.*[.?!])(\s+\S.*)$"
    answer = F.regexp_extract("text", parts, 2)
    return benchmark.select(
        "item_id", F.when(answer == "", F.col("text")).otherwise(F.regexp_extract("text", parts, 1)).alias("question"), answer.alias("answer")
    )


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark table."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), question_and_answer(spark.read.parquet(f"{tables_dir}/benchmark.parquet")))
