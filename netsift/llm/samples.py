"""Draws bounded samples of texts in which copies count once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PLACES = 1 << 30


def draw_texts(texts: DataFrame, wanted: int, *by: str) -> DataFrame:
    """About ``wanted`` different texts for each value of the columns ``by``, one row each, picked by a hash of the text.

    The rate follows the number of different texts, so a text with many copies neither
    crowds out the others nor comes more than once.  Gives ``by`` and text.
    """
    texts = texts.select(*by, "text")
    sizes = texts.select(*by, F.xxhash64("text").alias("_hash")).distinct().groupBy(*by).agg(F.count("*").alias("_different"))
    rated = texts.join(F.broadcast(sizes), list(by)) if by else texts.crossJoin(F.broadcast(sizes))
    place = F.pmod(F.xxhash64("text"), F.lit(_PLACES))
    return rated.where(place < F.lit(float(wanted * _PLACES)) / F.col("_different")).select(*by, "text").distinct()
