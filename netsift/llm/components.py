"""Connected components of an undirected graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.session import materialize


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Node and the smallest node of its component, for every node that ``links`` (a, b) names.

    Alternates two steps until nothing changes: each node's larger neighbours, then
    its smaller ones, are tied to the smallest node that it knows.  The number of
    steps grows with the logarithm of a component's size; no component is gathered.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links = materialize(links, "links")
    before = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_smallest_neighbour(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("root").alias("v")).distinct()
        roots = _smallest_neighbour(large)
        small = large.join(roots, "u").select(F.col("v").alias("u"), F.col("root").alias("v"))
        small = small.unionByName(roots.select("u", F.col("root").alias("v"))).where("u != v").distinct()
        links = materialize(small, "links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
