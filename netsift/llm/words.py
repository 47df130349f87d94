"""Vectorised word and shingle hashing of Arrow text columns, shared by the text operators.

A word is a run of bytes of one class in the UTF-8 text after lower-casing A-Z.
Hashes depend on the bytes alone, so every executor and the driver agree on them.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that separate words: the space and the control characters tab to carriage return.
BLANKS = np.zeros(256, bool)
BLANKS[[32, *range(9, 14)]] = True

#: Bytes that separate alphanumeric words: every ASCII character except letters and digits.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[128:] = False
for _first, _last in ((48, 57), (65, 90), (97, 122)):
    PUNCTUATION[_first : _last + 1] = False

#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_C_LIBRARY = ctypes.CDLL(None)
_SPAN = 1 << 18
_FILTER_BITS = 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]
_UP = _powers(int(_BASE), _SPAN)
_DOWN = _powers(_inverse(int(_BASE)), _SPAN)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used on its own."""
    values = values ^ (values >> np.uint64(33))
    values *= _MIX
    return values ^ (values >> np.uint64(29))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and the offsets of its rows; null reads as empty."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(raw: np.ndarray, offsets: np.ndarray, separators: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; no word runs from one row into the next."""
    if not len(raw):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    gap = separators[raw]
    before = np.concatenate(([True], gap[:-1]))
    after = np.concatenate((gap[1:], [True]))
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    before[edges] = True
    after[edges - 1] = True
    word = ~gap
    return np.flatnonzero(word & before), np.flatnonzero(word & after) + 1


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes, lower-cased; works through the bytes in small pieces."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, base + _SPAN - 1, "right")))
        length = int(ends[upto - 1] - base)
        up, down = (_UP, _DOWN) if length < _SPAN else (_powers(int(_BASE), length), _powers(_inverse(int(_BASE)), length))
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[raw[base : base + length]] * up[:length], out=sums[1:])
        first, last = starts[at:upto] - base, ends[at:upto] - base
        out[at:upto] = mix((sums[last] - sums[first]) * down[first])
        at = upto
    return out


def word_hashes(column: pa.Array, separators: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and for each row where its words begin (one more at the end)."""
    raw, offsets = text_buffer(column)
    starts, ends = find_words(raw, offsets, separators)
    return hash_spans(raw, starts, ends), np.searchsorted(starts, offsets)


class KnownWords:
    """Finds the words of texts that belong to a sorted vocabulary of hashes."""

    def __init__(self, vocabulary: np.ndarray):
        self.vocabulary = vocabulary
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[vocabulary >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the known words, and their numbers in the vocabulary."""
        places = np.flatnonzero(self.maybe[words >> np.uint64(64 - _FILTER_BITS)])
        numbers = np.searchsorted(self.vocabulary, words[places])
        numbers[numbers == len(self.vocabulary)] = 0
        real = self.vocabulary[numbers] == words[places] if len(self.vocabulary) else np.zeros(len(places), bool)
        return places[real], numbers[real]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; fewer words make one shingle of all, none make none."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = (total + words[i : i + count]) * _BASE
    return mix(total)


def _give_back_memory() -> None:
    """Return what Arrow and numpy no longer need to the machine; idle Python workers would keep it for a minute."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(_C_LIBRARY, "malloc_trim", None):
        trim(0)


def text_pieces(column: pa.Array, most_bytes: int = 1 << 18) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a text column of about ``most_bytes``, with the number of their first row.

    A longer text is a slice of its own, so memory follows the longest text and not the batch.
    """
    if not len(column):
        return
    _, offsets = text_buffer(column)
    at = 0
    while at < len(column):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield at, column.slice(at, upto - at)
        at = upto
    _give_back_memory()
