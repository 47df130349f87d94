"""Language identification in two steps: the family first, then the language within it.

Texts are described by hashed three-byte sequences.  One linear support vector
machine per family picks the family; inside it, one machine for each pair of
languages votes.  Both are fitted on a bounded sample of labelled texts, and
every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.llm.samples import draw_texts
from netsift.llm.tables import in_small_batches
from netsift.llm.words import LOWER, text_buffer, text_pieces

#: Closely related languages, by family; a language in no family is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
}
UNDETERMINED = "und"
FEATURES = 4096
_SPAN = 1 << 18

# Everything but letters reads as a space, so digits and punctuation say nothing about the language.
_LETTERS = LOWER.copy()
_LETTERS[:97] = 32
_LETTERS[65:91] = LOWER[65:91]
_LETTERS[123:128] = 32


@dataclass
class LanguageModel:
    """Weights of all machines side by side: first one for each family, then one for each pair of languages."""

    families: list[str]
    members: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray


def _sequences(raw: np.ndarray) -> np.ndarray:
    """Feature number of the three bytes that end at each position."""
    letters = _LETTERS[raw].astype(np.uint32)
    mixed = letters * np.uint32(0x9E3779B1)
    mixed[1:] += letters[:-1] * np.uint32(0x85EBCA77)
    mixed[2:] += letters[:-2] * np.uint32(0xC2B2AE3D)
    return mixed >> np.uint32(20)


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in text_pieces(batch["text"]):
            raw, offsets = text_buffer(texts)
            rows = [np.bincount(_sequences(raw[a:b]), minlength=FEATURES) / max(1, b - a) for a, b in zip(offsets, offsets[1:])]
            shares = [np.float32(row).tobytes() for row in rows]
            yield pa.RecordBatch.from_arrays([batch["lang"].slice(at, len(texts)), pa.array(shares, pa.binary())], ["lang", "shares"])


def _fit_machine(rows: np.ndarray, positive: np.ndarray, steps: int = 300, penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by accelerated gradient descent."""
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    weights = momentum = np.zeros(rows.shape[1], np.float32)
    bias = bias_momentum = 0.0
    rate = 0.5 / (float((rows**2).sum(axis=1).max(initial=0)) + 1)
    for step in range(1, steps + 1):
        lack = np.maximum(0, 1 - sign * (rows @ momentum + bias_momentum)) * sign * share
        new = momentum + rate * (2 * (lack @ rows) - penalty * momentum)
        new_bias = bias_momentum + rate * 2 * float(lack.sum())
        pace = (step - 1) / (step + 2)
        momentum, bias_momentum = new + pace * (new - weights), new_bias + pace * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def fit_language_model(labelled: DataFrame, per_language: int = 400, families: dict[str, tuple[str, ...]] = FAMILIES) -> LanguageModel | None:
    """Fit on about ``per_language`` different texts of each language, picked by a hash of the text.

    ``labelled`` has text and lang; rows without either are left out.  No usable row gives None.
    """
    labelled = in_small_batches(labelled).select("text", "lang").where("text is not null and lang is not null and length(text) > 0")
    sample = draw_texts(labelled, per_language, "lang").mapInArrow(_histograms, "lang string, shares binary").toArrow().sort_by([("lang", "ascending"), ("shares", "ascending")])
    langs = np.array(sample["lang"].to_pylist(), object)
    if not len(langs):
        return None
    rows = np.frombuffer(b"".join(sample["shares"].to_pylist()), np.float32).reshape(-1, FEATURES)
    # Shares are made comparable: a common sequence counts no more than a rare one that is as telling.
    scale = 1 / (np.sqrt((rows**2).mean(axis=0)) + 1e-3)
    rows = rows * scale / np.sqrt(FEATURES / 64)
    members: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        members.setdefault(next((f for f, own in families.items() if lang in own), lang), []).append(lang)
    names = sorted(members)
    pairs = [pair for family in names for pair in combinations(members[family], 2)]
    machines = [_fit_machine(rows, np.isin(langs, members[family])) for family in names]
    for a, b in pairs:
        both = (langs == a) | (langs == b)
        machines.append(_fit_machine(rows[both], langs[both] == a))
    weights = np.stack([w for w, _ in machines], axis=1) * (scale / np.sqrt(FEATURES / 64))[:, None]
    return LanguageModel(names, members, pairs, np.float32(weights), np.array([b for _, b in machines]))


def _margins(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Margin of every machine for every text, from all of its bytes."""
    raw, offsets = text_buffer(texts)
    totals = np.zeros((len(texts), len(model.bias)))
    for at, (first, last) in enumerate(zip(offsets, offsets[1:])):
        for a in range(first, last, _SPAN):
            counts = np.bincount(_sequences(raw[max(first, a - 2) : min(last, a + _SPAN)])[min(2, a - first) :], minlength=FEATURES)
            totals[at] += counts @ model.weights
    return totals / np.maximum(1, np.diff(offsets))[:, None] + model.bias


def _decide(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    chances = 1 / (1 + np.exp(-4 * np.clip(margins, -100, 100)))
    family = margins[:, : len(model.families)].argmax(axis=1)
    lang, score = np.empty(len(margins), object), np.empty(len(margins))
    for f, name in enumerate(model.families):
        own = np.flatnonzero(family == f)
        members = model.members[name]
        votes, support = np.zeros((len(own), len(members))), np.ones((len(own), len(members)))
        for k, (a, b) in enumerate(model.pairs, len(model.families)):
            if a in members:
                i, j, chance = members.index(a), members.index(b), chances[own, k]
                votes[:, i] += chance
                votes[:, j] += 1 - chance
                support[:, i] = np.minimum(support[:, i], chance)
                support[:, j] = np.minimum(support[:, j], 1 - chance)
        best = votes.argmax(axis=1)
        lang[own] = np.array(members, object)[best]
        score[own] = chances[own, f] * support[np.arange(len(own)), best]
    return lang, score


def has_letter(text: str) -> Column:
    """Whether the column has a letter of any script; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def predicted_language(text: str, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for a text column; ``und`` and 0 if it is null or has no letter."""

    # The model travels with the task: a few thousand weights for each machine.
    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(column: pa.Array) -> pa.Array:
        found = [_decide(model, _margins(model, piece)) for _, piece in text_pieces(column)]
        langs = pa.array([x for lang, _ in found for x in lang], pa.string())
        return pa.StructArray.from_arrays([langs, pa.array([x for _, score in found for x in score], pa.float64())], ["lang_pred", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(has_letter(text), predict(text)).otherwise(unknown)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) added; existing columns of these names are replaced.

    A text that is null or has no letter gets ``und`` and 0, as does every text when there is no model.
    """
    kept = in_small_batches(docs).drop("lang_pred", "score")
    if model is None:
        return kept.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    found = kept.withColumn("_found", predicted_language("text", model))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from a model fitted on three quarters of the labelled ones.

    Documents whose ``crc32(doc_id) mod 4`` is 2 are held out of the fit, so that its accuracy can be measured.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = docs.select("doc_id", held_out.alias("held_out"), "text", "lang")
    model = fit_language_model(docs.where(~F.col("held_out") & F.col("doc_id").isNotNull()))
    return identify_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")
