"""Scores texts with a language model of bytes: context-tree weighting.

Each byte is coded as eight binary decisions.  For every decision, and every context of
up to four preceding bytes, the training texts give counts of zeros and ones and from
them a Krichevsky-Trofimov estimate.  The weighting mixes the estimates of all depths by
how well each of them, and the deeper ones below it, coded the training texts.  The
mixture is worked out once for each sequence of five bytes, in a table that many tasks
write; a text's score is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import lgamma, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.llm.tables import in_small_batches
from netsift.llm.words import LOWER, find_words, hash_spans, text_buffer, text_pieces
from netsift.session import materialize

#: Preceding bytes that the model looks at, at most.
_DEPTH = 4
#: Contexts that end in the same so many bytes are weighed together.
_NEAR = 2


def _ends(sequences: np.ndarray, depth: int) -> np.ndarray:
    """The last byte of each sequence with ``depth`` bytes before it."""
    return sequences & np.uint64((1 << 8 * (depth + 1)) - 1)


def _sequences(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Every byte with the four before it as one number, the nearest ones in the lowest bits but the last."""
    small = LOWER[raw].astype(np.uint64)
    place = np.arange(len(raw)) - np.repeat(offsets[:-1], np.diff(offsets))
    out = small.copy()
    for back in range(1, _DEPTH + 1):
        out[back:] |= np.where(place[back:] >= back, small[:-back], np.uint64(0)) << np.uint64(8 * back)
    return out


def _sum_counts(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, where = np.unique(np.concatenate(keys), return_inverse=True)
    return every, np.bincount(where, np.concatenate(counts), len(every)).astype(np.int64)


def count_sequences(texts: DataFrame) -> DataFrame:
    """How often each sequence of five bytes stands in all texts: sequence, count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for batch in batches:
            for _, part in text_pieces(batch["text"]):
                found = np.unique(_sequences(*text_buffer(part)), return_counts=True)
                keys.append(found[0])
                counts.append(found[1])
                if len(keys) > 16:
                    keys, counts = ([x] for x in _sum_counts(keys, counts))
        found = _sum_counts(keys, counts)
        yield pa.RecordBatch.from_arrays([pa.array(found[0].astype(np.int64)), pa.array(found[1])], ["sequence", "count"])

    return texts.select("text").mapInArrow(run, "sequence long, count long").groupBy("sequence").agg(F.sum("count").alias("count"))


@dataclass
class ByteModel:
    """Log10 probability of a byte after some others; a backing-off chain for sequences never seen."""

    known: list[np.ndarray]
    values: list[np.ndarray]

    def find(self, sequences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of the last byte of each sequence, and how many bytes before it are known; -1 if not even the byte is."""
        out, found = np.full(len(sequences), -8 * log10(2)), np.full(len(sequences), -1)
        left = np.arange(len(sequences))
        for depth in range(len(self.known) - 1, -1, -1):
            if not len(self.known[depth]):
                continue
            keys = _ends(sequences[left], depth)
            at = np.minimum(np.searchsorted(self.known[depth], keys), len(self.known[depth]) - 1)
            hit = self.known[depth][at] == keys
            out[left[hit]], found[left[hit]] = self.values[depth][at[hit]], depth
            left = left[~hit]
            if not len(left):
                break
        return out, found

    def score(self, sequences: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each sequence."""
        return self.find(sequences)[0]


_LGAMMA_HALF = lgamma(0.5)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series from 8 on."""
    shift = np.zeros(len(x))
    x = x.astype(float).copy()
    for _ in range(8):
        low = x < 8
        shift[low] += np.log(x[low])
        x[low] += 1
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - shift


def _estimate_cost(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability that the estimator gives to so many zeros and ones in a row."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - 2 * _LGAMMA_HALF - _log_gamma(zeros + ones + 1.0)


def _shorter(nodes: np.ndarray, depth: int, bit: int) -> np.ndarray:
    """The nodes at ``depth`` above nodes that look at one more byte."""
    return nodes & ((1 << (8 * (depth + 1) - bit - 1)) - 1)


def _weigh(sequences: np.ndarray, counts: np.ndarray, bit: int, depths: range, below: np.ndarray | None = None) -> tuple[list, list, list, list]:
    """Per depth: nodes, their zeros and ones, their weighted cost, and the weight of their own estimate.

    A node is a context with the higher bits of the byte; its two outcomes are the next bit.  ``below``
    is what the contexts under the last depth cost, for each of its nodes; without it there are none.
    """
    nodes, sums = [], []
    for depth in depths:
        keys = _ends(sequences, depth).astype(np.int64) >> bit
        found, where = np.unique(keys >> 1, return_inverse=True)
        ones = np.bincount(where, counts * (keys & 1), len(found))
        nodes.append(found)
        sums.append((np.bincount(where, counts, len(found)) - ones, ones))
    weighted, stop = [None] * len(depths), [None] * len(depths)
    for at in range(len(depths) - 1, -1, -1):
        alone = _estimate_cost(*sums[at])
        if at < len(depths) - 1:
            parent = np.searchsorted(nodes[at], _shorter(nodes[at + 1], depths[at], bit))
            below = np.bincount(parent, weighted[at + 1], len(alone))
        if below is None:
            weighted[at], stop[at] = alone, np.ones(len(alone))
        else:
            either = np.logaddexp(alone, below)
            weighted[at], stop[at] = either - np.log(2), np.exp(alone - either)
    return nodes, sums, weighted, stop


def _fit(
    sequences: np.ndarray, counts: np.ndarray, depths: range, below: list[np.ndarray] | None = None, above: list[tuple] | None = None
) -> tuple[ByteModel, list[tuple]]:
    """The model's part for some depths, and for each bit the last depth's nodes, what contexts up to them give, and the weight left.

    ``below`` has for each bit what ``_weigh`` takes, ``above`` what this function gives for the depths before.
    """
    known = [np.unique(_ends(sequences, d)) for d in depths]
    values, chances = [np.zeros(len(k)) for k in known], []
    for bit in range(8):
        nodes, sums, _, stop = _weigh(sequences, counts, bit, depths, below[bit] if below else None)
        over, mixed, left = above[bit] if above else (np.zeros(1, np.int64), np.zeros(1), np.ones(1))
        for at, depth in enumerate(depths):
            zeros, ones = sums[at]
            own = (ones + 0.5) / (zeros + ones + 1)
            parent = np.searchsorted(over, _shorter(nodes[at], depth - 1, bit)) if depth else np.zeros(len(own), np.int64)
            mixed, left = mixed[parent] + left[parent] * own * stop[at], left[parent] * (1 - stop[at])
            over = nodes[at]
            # A context that was never seen leaves its weight to the deepest one that was.
            full = mixed + left * own
            keys = known[at].astype(np.int64) >> bit
            one = full[np.searchsorted(over, keys >> 1)]
            values[at] += np.log10(np.where(keys & 1, one, 1 - one))
        chances.append((over, mixed, left))
    return ByteModel(known, values), chances


def fit_byte_model(sequences: np.ndarray, counts: np.ndarray) -> ByteModel | None:
    """Weigh the contexts of all depths at once, given how often each sequence of five bytes occurs."""
    return _fit(sequences, counts, range(_DEPTH + 1))[0] if len(sequences) else None


def _whole_contexts(batches: Iterator[pa.RecordBatch], most_rows: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sequences and counts, sorted by context, in blocks of about ``most_rows`` that are cut only between contexts."""
    held, new = [(np.empty(0, np.uint64), np.empty(0, np.int64))], 0
    for batch in batches:
        held.append((batch["sequence"].to_numpy().view(np.uint64), batch["count"].to_numpy()))
        new += batch.num_rows
        if new >= most_rows:
            sequences, counts = (np.concatenate(x) for x in zip(*held))
            context = _ends(sequences >> np.uint64(8), _NEAR - 1)
            cut = int(np.searchsorted(context, context[-1]))
            if cut:
                yield sequences[:cut], counts[:cut]
            held, new = [(sequences[cut:], counts[cut:])], 0
    sequences, counts = (np.concatenate(x) for x in zip(*held))
    if len(sequences):
        yield sequences, counts


def fit_weights(counts: DataFrame) -> tuple[ByteModel, DataFrame]:
    """The model's part for the shortest contexts, and a table of all others: depth, sequence, count, value.

    ``counts`` has how often each sequence of five bytes occurs.  Contexts that end in the same two
    bytes are weighed in one task, at most some million rows; the driver weighs those of up to one
    byte, at most 65536 rows.  Neither grows with the texts.
    """
    deep, top = range(_NEAR, _DEPTH + 1), range(_NEAR)
    near = F.shiftright("sequence", 8).bitwiseAND((1 << 8 * _NEAR) - 1)
    sorted_counts = counts.withColumn("near", near).repartition("near").sortWithinPartitions("near").select("sequence", "count")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sequences, often in _whole_contexts(batches):
            for bit in range(8):
                nodes, _, weighted, _ = _weigh(sequences, often, bit, deep)
                columns = [np.full(len(nodes[0]), bit, np.int32), _shorter(nodes[0], _NEAR - 1, bit), weighted[0]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["bit", "node", "cost"])

    # At most 256 costs for a node; in a fixed order, their sum is the same in every run.
    total = F.aggregate(F.array_sort(F.collect_list("cost")), F.lit(0.0), lambda x, y: x + y)
    costs = sorted_counts.mapInArrow(weigh, "bit int, node long, cost double").groupBy("bit", "node").agg(total.alias("cost"))
    costs = costs.toArrow().sort_by([("bit", "ascending"), ("node", "ascending")])
    bits, costs = costs["bit"].to_numpy(), costs["cost"].to_numpy()
    short = counts.groupBy(F.col("sequence").bitwiseAND((1 << 8 * _NEAR) - 1).alias("sequence")).agg(F.sum("count").alias("count"))
    short = short.toArrow().sort_by("sequence")
    sequences, often = short["sequence"].to_numpy().astype(np.uint64), short["count"].to_numpy()
    model, chances = _fit(sequences, often, top, below=[costs[bits == bit] for bit in range(8)])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sequences, often in _whole_contexts(batches):
            part, _ = _fit(sequences, often, deep, above=chances)
            for depth, known, values in zip(deep, part.known, part.values):
                seen = np.bincount(np.searchsorted(known, _ends(sequences, depth)), often, len(known)).astype(np.int64)
                columns = [np.full(len(known), depth, np.int32), known.view(np.int64), seen, values]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["depth", "sequence", "count", "value"])

    return model, materialize(sorted_counts.mapInArrow(fit, "depth int, sequence long, count long, value double"), "weights")


def _travelling(top: ByteModel, weights: DataFrame, most_sequences: int) -> tuple[ByteModel, bool]:
    """The part of the model that goes to every task, and whether it is the whole model.

    If there are more than ``most_sequences`` sequences of five bytes, only the most frequent ones go,
    with all of up to three bytes, whose number is bounded by the alphabet.
    """
    digits = F.length(F.bin("count"))
    sizes = dict(weights.where(F.col("depth") == _DEPTH).groupBy(digits).count().collect())
    whole = sum(sizes.values()) <= most_sequences
    if not whole:
        least = min((d for d in sizes if sum(n for k, n in sizes.items() if k >= d) <= most_sequences), default=65)
        weights = weights.where((F.col("depth") == _NEAR) | ((F.col("depth") == _DEPTH) & (digits >= least)))
    known, values = list(top.known), list(top.values)
    table = weights.select("depth", "sequence", "value").toArrow().sort_by([("depth", "ascending"), ("sequence", "ascending")])
    depths, sequences, value = (table[name].to_numpy() for name in ("depth", "sequence", "value"))
    for depth in range(_NEAR, _DEPTH + 1):
        known.append(sequences[depths == depth].astype(np.uint64))
        values.append(value[depths == depth])
    return ByteModel(known, values), whole


def _missing_scores(scored: DataFrame, weights: DataFrame) -> DataFrame:
    """Per row, what the sequences that the tasks didn't know add to its score: row, missing."""
    parts = scored.select("row", F.inline("open")).groupBy("row", "sequence").agg(F.count("*").alias("often"), F.min("given").alias("given"))
    for depth in range(_NEAR + 1, _DEPTH + 1):
        found = weights.where(F.col("depth") == depth).select(F.col("sequence").alias(f"end_{depth}"), F.col("value").alias(f"value_{depth}"))
        end = F.col("sequence").bitwiseAND((1 << 8 * (depth + 1)) - 1)
        parts = parts.join(found, end == F.col(f"end_{depth}"), "left")
    value = F.coalesce(*[f"value_{depth}" for depth in range(_DEPTH, _NEAR, -1)], "given")
    return parts.groupBy("row").agg(F.sum(F.col("often") * (value - F.col("given"))).alias("missing"))


def _count_words(texts: DataFrame) -> DataFrame:
    """How often each word stands in all texts, by its hash: word, count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for _, part in text_pieces(batch["text"]):
                raw, offsets = text_buffer(part)
                found = np.unique(hash_spans(raw, *find_words(raw, offsets)), return_counts=True)
                keys.append(found[0])
                counts.append(found[1])
            found = _sum_counts(keys, counts)
            yield pa.RecordBatch.from_arrays([pa.array(found[0].view(np.int64)), pa.array(found[1])], ["word", "count"])

    return texts.select("text").mapInArrow(run, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _score_rows(docs: DataFrame, model: ByteModel, whole: bool, common: np.ndarray, common_counts: np.ndarray) -> DataFrame:
    """Per text: its score, its number of words, what common words add to the base score, and its other words.

    If ``model`` is not the whole one, ``open`` lists the sequences that it lacks, with the value that the score has for them.
    """
    added = np.log10(common_counts + 1)
    kind = "row long, score double, n_bytes long, n_words long, n_common long, common_sum double, rare array<long>"
    kind = f"{kind}, open array<struct<sequence: long, given: double>>"
    names = ["row", "score", "n_bytes", "n_words", "n_common", "common_sum", "rare", "open"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in text_pieces(batch["text"]):
                raw, offsets = text_buffer(part)
                sequences = _sequences(raw, offsets)
                scores, depths = model.find(sequences)
                lacks = np.zeros(len(raw), bool) if whole else depths < _DEPTH
                lacking = np.concatenate(([0], np.cumsum(lacks))).astype(np.int32)
                given = pa.StructArray.from_arrays([pa.array(sequences[lacks].view(np.int64)), pa.array(scores[lacks])], ["sequence", "given"])
                starts, ends = find_words(raw, offsets)
                words = hash_spans(raw, starts, ends)
                begins = np.searchsorted(starts, offsets)
                place = np.minimum(np.searchsorted(common, words), max(0, len(common) - 1))
                hit = common[place] == words if len(common) else np.zeros(len(words), bool)
                sums = np.concatenate(([0], np.cumsum(np.where(hit, added[place] if len(common) else 0, 0))))
                hits = np.concatenate(([0], np.cumsum(hit)))
                rare = np.concatenate(([0], np.cumsum(~hit))).astype(np.int32)
                totals = np.array([scores[a:b].sum() for a, b in zip(offsets, offsets[1:])])
                columns = [
                    batch["row"].slice(at, len(part)),
                    pa.array(totals, pa.float64()),
                    pa.array(np.diff(offsets)),
                    pa.array(np.diff(begins)),
                    pa.array(np.diff(hits[begins])),
                    pa.array(np.diff(sums[begins]), pa.float64()),
                    pa.ListArray.from_arrays(pa.array(rare[begins]), pa.array(words[~hit].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(lacking[offsets]), given),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("row", "text").mapInArrow(run, kind)


def score_texts(docs: DataFrame, common_share: float = 1e-6, most_sequences: int = 5_000_000) -> DataFrame:
    """Scores of all texts (columns row, text, train): the byte model's and that of single words.

    Learns from the rows where ``train`` is true.  Gives row, n_tokens (words and one end), n_known
    (tokens that occur in training), train_tokens, base_score (log10 probability by word counts, plus
    one each), score (log10 probability of the text's bytes) and bits_per_byte.  A null text is empty,
    with score 0.  Rows with the same ``row`` must have the same text; they give one row.

    Words that make up at least ``common_share`` of all tokens travel to every task, at most
    1 / ``common_share`` of them; the counts of all others are joined.  The same holds for
    the byte model: its ``most_sequences`` most frequent sequences travel and the others are joined.
    """
    train = in_small_batches(docs).where("train")
    top, weights = fit_weights(materialize(count_sequences(train), "sequences"))
    model, whole = _travelling(top, weights, most_sequences)
    counts = materialize(_count_words(train), "word_counts")
    ends = train.count()
    words, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, vocabulary = words + ends, distinct + (ends > 0)
    is_common = F.col("count") >= max(1.0, total * common_share)
    common = counts.where(is_common).toArrow()
    keys = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)

    scored = materialize(_score_rows(docs, model, whole, keys[order], common["count"].to_numpy()[order]), "scored").dropDuplicates(["row"])
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("often"))
    rare = rare.join(counts.where(~is_common), "word").groupBy("row").agg(
        F.sum("often").alias("n_rare"), F.sum(F.col("often") * F.log10(F.col("count") + 1)).alias("rare_sum")
    )
    if not whole:
        scored = scored.join(_missing_scores(scored, weights), "row", "left").withColumn("score", F.col("score") + F.coalesce("missing", F.lit(0.0)))
    n_tokens = F.col("n_words") + 1
    known = F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)
    base = F.col("common_sum") + F.coalesce("rare_sum", F.lit(0.0)) + log10(ends + 1) - n_tokens * log10(total + vocabulary + 1)
    return scored.join(rare, "row", "left").select(
        "row",
        n_tokens.alias("n_tokens"),
        known.cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        "score",
        F.coalesce(F.try_divide(-F.col("score") / log10(2), F.col("n_bytes")), F.lit(0.0)).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents; those whose ``crc32(doc_id) mod 7`` is 2 are held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    remainder = F.crc32(F.col("doc_id").cast("string")) % 7
    docs = docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(remainder == 2, F.lit(False)).alias("held_out"), F.coalesce(remainder != 2, F.lit(False)).alias("train"),
    )
    return docs.select("row", "doc_id", "held_out").join(score_texts(docs), "row").drop("row")
