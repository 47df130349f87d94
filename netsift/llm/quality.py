"""Rates the quality and the tone of texts without labelled examples.

Overlapping heuristics vote for or against a text, or abstain.  Expectation-maximisation
finds how reliable each of them is from how they agree over all documents, and gives every
pattern of votes the chance that its texts are bad.  These chances label a bounded sample,
and a linear scorer over hashed words and votes learns from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.llm.samples import draw_texts
from netsift.llm.tables import in_small_batches
from netsift.llm.words import find_words, hash_spans, text_buffer, text_pieces

#: Words that insult people.
INSULTS = (
    "clown disgusting dumb filthy freak garbage idiot idiots imbecile jerk loser losers lowlife moron morons"
    " pathetic scum stupid trash vermin worthless"
).split()

_BITS = 18
#: Features in a smaller share of the sample's rows say nothing reliable and get no weight.
_LEAST_SHARE = 0.005
_AGAINST, _ABSTAIN, _FOR = 0, 1, 2
#: Number of heuristics for each question.
_HEURISTICS = {"quality": 7, "tone": 3}


def _byte_set(text: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(text)] = True
    return found


_CAPITALS = _byte_set(bytes(range(65, 91)))
_LETTERS = _byte_set(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
_SYMBOLS = _byte_set(b"!#$%&*+<=>@\\^_`{|}~")


def _hash_all(words: list[str]) -> np.ndarray:
    raw, offsets = text_buffer(pa.array(words))
    return hash_spans(raw, offsets[:-1], offsets[1:])


_INSULTS = np.sort(_hash_all([word + end for word in INSULTS for end in ("", ".", ",", "!", "?", "!!", ";", ":")]))


def _vote(value: float, good: float, bad: float) -> int:
    """For the text up to ``good``, against it from ``bad`` on, else none."""
    return _FOR if value <= good else _AGAINST if value >= bad else _ABSTAIN


def _votes(raw: np.ndarray, words: np.ndarray, insults: np.ndarray) -> tuple[list[int], list[int]]:
    """Votes on the quality and on the tone of one text, given its bytes, words and insulting words."""
    counts = np.bincount(raw, minlength=256)
    n_words, letters = max(1, len(words)), max(1, counts[_LETTERS].sum())
    twice = np.count_nonzero((raw[1:] == raw[:-1]) & _SYMBOLS[raw[1:]])
    sentences = counts[list(b".!?")].sum() / n_words
    quality = [
        _vote(counts[_CAPITALS].sum() / letters, 0.15, 0.4),
        _vote(counts[_SYMBOLS].sum() / n_words, 0.05, 0.2),
        _vote(twice / n_words, 0.02, 0.1),
        _vote(np.count_nonzero(_SYMBOLS[raw[1:-1]] & (raw[:-2] <= 32) & (raw[2:] <= 32)) / n_words, 0.02, 0.1),
        _vote(np.count_nonzero(words[1:] == words[:-1]) / n_words, 0.1, 0.3),
        _vote(np.sqrt(len(words)) / max(1, len(np.unique(words))), 0.5, 1.0),
        _vote(abs(np.log((sentences + 1e-3) * 10)), 1.8, 2.5),
    ]
    different = len(np.unique(insults))
    tone = [_vote(different, 0, 2), _vote(len(insults) / n_words, 0.0005, 0.003), _vote(len(insults), 0, 3)]
    return quality, tone


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Row number, bytes, hashed words and hashed insults of every text."""
    for at, texts in text_pieces(column):
        raw, offsets = text_buffer(texts)
        starts, ends = find_words(raw, offsets)
        words, begins = hash_spans(raw, starts, ends), np.searchsorted(starts, offsets)
        bad = np.flatnonzero(_INSULTS[np.minimum(np.searchsorted(_INSULTS, words), len(_INSULTS) - 1)] == words)
        of = np.searchsorted(bad, begins)
        for row in range(len(texts)):
            yield at + row, raw[offsets[row] : offsets[row + 1]], words[begins[row] : begins[row + 1]], words[bad[of[row] : of[row + 1]]]


def _pattern(votes: list[int]) -> int:
    return sum(v * 3**k for k, v in enumerate(votes))


def _features(words: np.ndarray, votes: list[int]) -> np.ndarray:
    """Hashed words, and after them one feature for each vote."""
    hashed = np.unique(words >> np.uint64(64 - _BITS)).astype(np.int32)
    return np.append(hashed, [(1 << _BITS) + 3 * k + v for k, v in enumerate(votes)]).astype(np.int32)


def _voted(docs: DataFrame, with_features: bool) -> DataFrame:
    """Pattern of votes for each question, and if asked for the features, per text with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, raw, words, insults in _texts(batch["text"]):
                if len(words):
                    quality, tone = _votes(raw, words, insults)
                    features = _features(words, quality + tone).tobytes() if with_features else b""
                    rows.append((_pattern(quality), _pattern(tone), features))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["quality", "tone", "features"])

    return docs.select("text").mapInArrow(run, "quality long, tone long, features binary")


def estimate_bad(patterns: np.ndarray, counts: np.ndarray, heuristics: int, steps: int = 100) -> np.ndarray:
    """Chance that the texts with each pattern of votes are bad, by expectation-maximisation.

    Each heuristic has its own chances to vote for, against or not at all, on good and on bad texts.
    """
    votes = patterns[:, None] // 3 ** np.arange(heuristics) % 3
    shown = np.stack([votes == v for v in (_AGAINST, _ABSTAIN, _FOR)], axis=2).astype(float)
    against, pro = (votes == _AGAINST).sum(axis=1), (votes == _FOR).sum(axis=1)
    bad = (against + 0.1) / (against + pro + 0.2)
    for _ in range(steps):
        chances = []
        for share in (bad * counts, (1 - bad) * counts):
            seen = np.einsum("p,phv->hv", share, shown) + 0.5
            chances.append(np.log(share.sum() + 1) + np.einsum("phv,hv->p", shown, np.log(seen / seen.sum(axis=1, keepdims=True))))
        bad = 1 / (1 + np.exp(np.clip(chances[1] - chances[0], -500, 500)))
    return bad


def _strength(features: np.ndarray) -> np.ndarray:
    """A vote counts in full, a word the less the more words there are."""
    return np.where(features >= 1 << _BITS, 1.0, 1 / np.sqrt(len(features)))


@dataclass
class LinearScorer:
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> float:
        """Chance that the text with these features is bad."""
        total = (self.weights[features] * _strength(features)).sum() + self.bias
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit_scorer(rows: list[np.ndarray], bad: np.ndarray, steps: int = 200) -> LinearScorer:
    """Logistic regression on the chances that the rows are bad, both kinds with equal weight."""
    strength = np.concatenate([_strength(r) for r in rows])
    features, of = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    known, column, seen = np.unique(features, return_inverse=True, return_counts=True)
    common = (seen >= _LEAST_SHARE * len(rows))[column]
    column, of, strength = column[common], of[common], strength[common]
    share = bad / max(1e-9, bad.sum()) + (1 - bad) / max(1e-9, (1 - bad).sum())
    weights, speed = np.zeros(len(known) + 1), np.full(len(known) + 1, 1e-12)
    for _ in range(steps):
        totals = np.bincount(of, weights[column] * strength, len(rows)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(totals, -500, 500))) - bad) * share
        slope = np.append(np.bincount(column, error[of] * strength, len(known)), error.sum()) + 1e-6 * weights
        speed += slope**2
        weights -= slope / np.sqrt(speed)
    out = np.zeros((1 << _BITS) + 3 * sum(_HEURISTICS.values()), np.float32)
    out[known] = weights[:-1]
    return LinearScorer(out, float(weights[-1]))


def fit_quality_model(docs: DataFrame, sample_rows: int = 5000) -> dict[str, LinearScorer]:
    """One scorer for each question; the votes of all documents count, and about ``sample_rows`` different texts train.

    Empty without any text that has words.
    """
    counted = _voted(in_small_batches(docs), False).groupBy("quality", "tone").count().toPandas()
    if not len(counted):
        return {}
    sample = _voted(draw_texts(docs, sample_rows), True).toPandas().sort_values("features")
    models = {}
    for name, heuristics in _HEURISTICS.items():
        patterns = counted.groupby(name)["count"].sum()
        chances = dict(zip(patterns.index, estimate_bad(patterns.index.to_numpy(), patterns.to_numpy(), heuristics)))
        if len(sample):
            rows = [np.frombuffer(x, np.int32) for x in sample["features"]]
            models[name] = fit_scorer(rows, np.array([chances[p] for p in sample[name]]))
    return models


def rate_quality(docs: DataFrame, models: dict[str, LinearScorer]) -> DataFrame:
    """``docs`` with ``quality`` and ``tone`` (0 bad to 1 good) and ``keep``, true where both are at least a half.

    A text that is null or has no words gets 0 and is not kept.  Existing columns of these names are replaced.
    """

    @F.arrow_udf("struct<quality: double, tone: double>")
    def rate(column: pa.Array) -> pa.Array:
        out = np.zeros((2, len(column)))
        for row, raw, words, insults in _texts(column):
            if len(words) and models:
                features = _features(words, sum(_votes(raw, words, insults), []))
                out[:, row] = [1 - models[name].score(features) for name in _HEURISTICS]
        return pa.StructArray.from_arrays([pa.array(x) for x in out], list(_HEURISTICS))

    rated = docs.drop("quality", "tone", "keep").withColumn("_rated", rate("text"))
    rated = rated.withColumns({name: F.col("_rated")[name] for name in _HEURISTICS}).drop("_rated")
    return rated.withColumn("keep", (F.col("quality") >= 0.5) & (F.col("tone") >= 0.5))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality, tone and whether to keep it, for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return rate_quality(docs, fit_quality_model(docs)).drop("text")
