"""Finds secrets in texts: by the shape of well-known keys, and by the randomness of long tokens.

A long token that mixes letters and digits is tested as a string over the smallest
encoding that it fits.  Three tests look for structure: chi-squared for even use of
the alphabet, runs above and below its middle, and serial correlation.  A token that
shows none is a secret if it is also far too unlikely as ordinary writing: its
likelihood ratio against the letters of all documents must pass a threshold that keeps
the share of false discoveries below a set rate, separately for short and long tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import erfc, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from netsift.llm.tables import in_small_batches
from netsift.llm.words import find_words, text_buffer, text_pieces

#: Kinds of spans in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(rb"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]+")
_KEYWORDS = (b"passw", b"secret", b"token", b"api_key", b"apikey")

_DIGITS, _SMALL, _LARGE = b"0123456789", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets of the encodings, smallest first.
ENCODINGS = {
    "hex": _DIGITS + _SMALL[:6],
    "HEX": _DIGITS + _LARGE[:6],
    "base32": _LARGE + b"234567",
    "base36": _DIGITS + _SMALL,
    "BASE36": _DIGITS + _LARGE,
    "base64": _LARGE + _SMALL + _DIGITS + b"+/",
    "base64url": _LARGE + _SMALL + _DIGITS + b"-_",
}
_NOT_IN_TOKENS = np.ones(256, bool)
# An equals sign separates a name from its value, or pads a token's end; it is in no alphabet.
_NOT_IN_TOKENS[list(_DIGITS + _SMALL + _LARGE + b"+/_-")] = False
_SHORTEST = 20
#: More evidence than any token has.
_NEVER = 2000

_SPANS = "struct<known: array<struct<start: int, kind: int, end: int>>, tokens: array<struct<start: int, end: int, length_class: int, evidence: int>>>"
_SPANS_TYPE = pa.struct(
    {
        "known": pa.list_(pa.struct({"start": pa.int32(), "kind": pa.int32(), "end": pa.int32()})),
        "tokens": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "length_class": pa.int32(), "evidence": pa.int32()})),
    }
)


def _two_sided(z: float) -> float:
    return erfc(abs(z) / sqrt(2))


def randomness(token: bytes, alphabet: bytes) -> float:
    """Chance that a random string over the alphabet shows as much structure as the token does."""
    values = np.array([alphabet.index(x) for x in token], float)
    n, m = len(values), len(alphabet)
    counts = np.bincount(values.astype(int), minlength=m)
    chi = ((counts - n / m) ** 2).sum() * m / n
    chances = [0.5 * erfc((chi - (m - 1)) / sqrt(2 * (m - 1) * (n - 1) / n) / sqrt(2))]
    high = values >= m / 2
    a, b = int(high.sum()), int((~high).sum())
    if a and b:
        mean = 1 + 2 * a * b / n
        spread = (mean - 1) * (mean - 2) / (n - 1)
        runs = 1 + int((high[1:] != high[:-1]).sum())
        chances.append(_two_sided((runs - mean) / sqrt(spread)) if spread > 0 else 1.0)
    else:
        chances.append(2.0 ** (1 - n))
    off = values - values.mean()
    if (power := (off**2).sum()) > 0:
        chances.append(_two_sided(((off[1:] * off[:-1]).sum() / power + 1 / n) * sqrt(n)))
    return 1 - (1 - min(chances)) ** len(chances)


def _encoding(token: bytes) -> bytes | None:
    """The smallest alphabet that fits; none for plain words and numbers."""
    if token.isalpha() or not re.search(rb"[0-9]", token) or not re.search(rb"[A-Za-z]", token):
        return None
    return next((a for a in ENCODINGS.values() if not token.translate(None, a)), None)


def _known_spans(text: bytes, tokens: list[tuple[int, int]], keywords: bool) -> list[tuple[int, int, int]]:
    found = []
    if keywords:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    for a, b in tokens:
        found += [(a + m.start(), 2, a + m.end()) for m in _HEX.finditer(text[a:b]) if len(m[0]) >= 24]
        found += [(a + m.start(), 1, a + m.end()) for m in _ACCESS.finditer(text[a:b]) if len(m[0]) >= 20]
    return sorted(found)


def _scan_text(text: bytes, tokens: list[tuple[int, int]], keywords: bool, ordinary: np.ndarray, doubt: float) -> dict | None:
    known = _known_spans(text, tokens, keywords)
    more = []
    for a, b in tokens:
        token = text[a:b]
        if any(x < b and a < y for x, _, y in known) or not (alphabet := _encoding(token)):
            continue
        if randomness(token, alphabet) < doubt:
            continue
        evidence = -len(token) * log2(len(alphabet)) - ordinary[list(token)].sum()
        more.append((a, b, min(3, (len(token) // _SHORTEST).bit_length() - 1), int(np.clip(evidence, -1, 1000))))
    if not known and not more:
        return None
    if not text.isascii():
        # Positions count characters; all bytes but continuation bytes begin one.
        begun = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
        known = [(int(begun[a]), kind, int(begun[b])) for a, kind, b in known]
        more = [(int(begun[a]), int(begun[b]), *rest) for a, b, *rest in more]
    return {
        "known": [dict(zip(("start", "kind", "end"), x)) for x in known],
        "tokens": [dict(zip(("start", "end", "length_class", "evidence"), x)) for x in more],
    }


def _scan(texts: pa.Array, ordinary: np.ndarray, doubt: float) -> Iterator[dict | None]:
    """The known spans and the random tokens of each text; None if there are none."""
    raw, offsets = text_buffer(texts)
    starts, ends = find_words(raw, offsets, _NOT_IN_TOKENS)
    long = ends - starts >= _SHORTEST
    starts, ends = starts[long], ends[long]
    begins = np.searchsorted(starts, offsets)
    for row in range(len(texts)):
        first, last = offsets[row], offsets[row + 1]
        text = raw[first:last].tobytes()
        low = text.lower()
        keywords = any(k in low for k in _KEYWORDS)
        own = slice(begins[row], begins[row + 1])
        tokens = list(zip((starts[own] - first).tolist(), (ends[own] - first).tolist()))
        yield _scan_text(text, tokens, keywords, ordinary, doubt) if keywords or tokens else None


def _scanner(ordinary: np.ndarray, doubt: float):
    """Column function that gives the known spans and the random tokens of a text; null if there are none."""

    @F.arrow_udf(_SPANS)
    def scan(column: pa.Array) -> pa.Array:
        return pa.array([found for _, texts in text_pieces(column) for found in _scan(texts, ordinary, doubt)], _SPANS_TYPE)

    return scan


def _ordinary_letters(docs: DataFrame) -> np.ndarray:
    """Logarithm to base 2 of each byte's share of all tokens' bytes in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(256, np.int64)
        for batch in batches:
            for _, texts in text_pieces(batch["text"]):
                counts += np.bincount(text_buffer(texts)[0], minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(range(256), pa.int64()), pa.array(counts)], ["byte", "count"])

    counts = np.ones(256)
    for row in docs.select("text").mapInArrow(count, "byte long, count long").groupBy("byte").agg(F.sum("count").alias("count")).collect():
        counts[row["byte"]] += row["count"]
    counts[_NOT_IN_TOKENS] = 0
    return np.log2(np.maximum(counts, 1) / counts.sum())


def _thresholds(spans: DataFrame, false_share: float) -> dict[int, int]:
    """Per length class, the least evidence at which the expected share of false discoveries stays below the limit.

    A likelihood ratio of at least r happens to ordinary writing with a chance of 1/r at most,
    so k tokens of K may be reported if each has a ratio of at least K / (k * false_share).
    """
    counted = spans.select(F.inline("found.tokens")).groupBy("length_class", "evidence").count().collect()
    limits = {}
    for kind in {r["length_class"] for r in counted}:
        own = sorted(((r["evidence"], r["count"]) for r in counted if r["length_class"] == kind), reverse=True)
        total, above = sum(n for _, n in own), 0
        for evidence, n in own:
            above += n
            if evidence >= log2(total / (above * false_share)):
                limits[kind] = evidence
    return limits


def _fit(docs: DataFrame, false_share: float, doubt: float) -> tuple[np.ndarray, dict[int, int]]:
    """What all documents tell: how common each byte is, and the least evidence for each length class."""
    ordinary = _ordinary_letters(docs)
    found = docs.select(_scanner(ordinary, doubt)("text").alias("found")).where("found is not null")
    return ordinary, _thresholds(found, false_share)


def find_secrets(docs: DataFrame, false_share: float = 0.01, doubt: float = 0.001) -> DataFrame:
    """``docs`` with a column ``secrets``: an array of (start, kind, end) by start, then kind.

    Positions count characters from 0, the end exclusive; ``kind`` is a number in ``KINDS``.  The array
    is empty where nothing is found and where the text is null.  A column of that name is replaced.
    ``false_share`` bounds the expected share of ordinary tokens among the random ones reported;
    tokens that show more structure than all but ``doubt`` of random strings are left out.
    """
    docs = in_small_batches(docs).drop("secrets")
    ordinary, limits = _fit(docs, false_share, doubt)
    enough = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else F.lit(None).cast("map<int, int>")

    def as_span(token: Column) -> Column:
        return F.struct(token["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), token["end"].alias("end"))

    random = F.transform(F.filter("_found.tokens", lambda t: t["evidence"] >= F.coalesce(enough[t["length_class"]], F.lit(_NEVER))), as_span)
    spans = F.array_sort(F.concat("_found.known", random))
    empty = F.array().cast("array<struct<start: int, kind: int, end: int>>")
    return docs.withColumn("_found", _scanner(ordinary, doubt)("text")).withColumn("secrets", F.coalesce(spans, empty)).drop("_found")


def _masker(ordinary: np.ndarray, doubt: float, limits: dict[int, int], mask: str):
    """Column function that gives a text with its secrets replaced."""

    @F.arrow_udf(StringType())
    def clean(column: pa.Array) -> pa.Array:
        out = []
        for _, texts in text_pieces(column):
            for text, found in zip(texts, _scan(texts, ordinary, doubt)):
                text = text.as_py()
                if found:
                    spans = [(x["start"], x["end"]) for x in found["known"]]
                    spans += [(x["start"], x["end"]) for x in found["tokens"] if x["evidence"] >= limits.get(x["length_class"], _NEVER)]
                    text = _replaced(text, sorted(spans), mask)
                out.append(text)
        return pa.array(out, pa.string())

    return clean


def _replaced(text: str, spans: list[tuple[int, int]], mask: str) -> str:
    at, parts = 0, []
    for start, end in spans:
        if end > at:
            parts += [text[at:start], mask] if start >= at else []
            at = end
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, false_share: float = 0.01, doubt: float = 0.001, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; texts without any stay as they are.

    The secrets are those of :func:`find_secrets`.  A null text stays null, and every other column stays
    as it is, whatever its name.  An empty table gives an empty one.
    """
    docs = in_small_batches(docs)
    ordinary, limits = _fit(docs, false_share, doubt)
    return docs.withColumn("text", _masker(ordinary, doubt, limits, mask)("text"))


def _joined(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of those of well-known shape."""
    docs = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    counts = [F.expr(f"size(filter(secrets, s -> s.kind = {k}))").cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    known = F.filter("secrets", lambda s: s["kind"] < KINDS.index("random"))
    return docs.select("doc_id", *counts[:3], F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"), counts[3])
