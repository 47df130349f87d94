"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs.

The rows of each group (a language, say) are the leaves of a tree, in order of their key; the
groups' roots are in turn the leaves of a tree that ends in the dataset's root.  A parent is
the SHA-256 of its children's digests, one after the other.  While it is built it keeps copies
of the hash state before each child.  A changed row is then folded into a new root by resuming, at
each level, the state before its place with the new digest and the siblings to the right.

A tree is worked on in blocks of some thousand neighbouring nodes.  Each block's root is a node of
the next, much smaller tree, so no task holds more than a block, however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsift.operators.prefix import add_range_bucket, bucketed_rank, fits_one_task
from netsift.session import materialize

_BLOCK = 4096
_PATH = "array<struct<before: string, after: string>>"
_PATH_TYPE = pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each column as its number of UTF-8 bytes, a colon and its text, or a dash if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _height(fanout: int) -> int:
    """Levels of a block: as many as it takes to turn at most ``_BLOCK`` nodes into one."""
    height = 1
    while fanout ** (height + 1) <= _BLOCK:
        height += 1
    return height


class _Block:
    """A tree over neighbouring nodes, given as hex digests; parents keep their hash state before each child."""

    def __init__(self, nodes: list[str], fanout: int):
        self.fanout, self.levels, self.states = fanout, [nodes], []
        while len(self.levels[-1]) > 1:
            below, parents, states = self.levels[-1], [], []
            for at in range(0, len(below), fanout):
                parent = sha256()
                for child in below[at : at + fanout]:
                    states.append(parent.copy())
                    parent.update(child.encode())
                parents.append(parent.hexdigest())
            self.levels.append(parents)
            self.states.append(states)
        self.root = self.levels[-1][0]

    def path(self, place: int) -> list[tuple[str, str]]:
        """For each level the siblings before and after the node or its ancestor."""
        out = []
        for nodes in self.levels[:-1]:
            first = place - place % self.fanout
            out.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + self.fanout])))
            place //= self.fanout
        return out

    def fold(self, place: int, digest: str, path: list[tuple[str, str]]) -> str:
        """The root if the node had another digest."""
        return _resume(digest, ((states[place // self.fanout**level], path[level][1]) for level, states in enumerate(self.states)))


def _resume(digest: str, steps: Iterable[tuple]) -> str:
    for state, after in steps:
        parent = state.copy()
        parent.update((digest + after).encode())
        digest = parent.hexdigest()
    return digest


def _block_roots(leaves: DataFrame, fanout: int) -> DataFrame:
    """Each block's root, what it becomes at a whole block's height, and how many levels that adds."""
    height = _height(fanout)

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        block = _Block(rows["digest"].to_pylist(), fanout)
        missing = height + 1 - len(block.levels)
        raised = _resume(block.root, [(sha256(), "")] * missing)
        return pa.table({"tree": rows["tree"][:1], "number": rows["block"][:1], "root": [block.root], "raised": [raised], "missing": pa.array([missing], pa.int32())})

    return leaves.groupBy("tree", "block").applyInArrow(build, "tree string, number long, root string, raised string, missing int")


def _in_blocks(nodes: DataFrame, fanout: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("number") / fanout ** _height(fanout)).cast("long"))


def _ways_of_blocks(blocks: DataFrame, fanout: int) -> DataFrame:
    """For each block (tree, number) the siblings on the way from its root up, and the tree's root ``top``.

    A block that is alone in its tree is the whole tree; others count at a whole block's height.
    """
    several = blocks.groupBy("tree").count().where("count > 1").select("tree", F.lit(True).alias("several"))
    if several.isEmpty():
        return blocks.select("tree", "number", F.array().cast(_PATH).alias("path"), F.col("root").alias("top"))
    lone = F.expr("array_repeat(named_struct('before', '', 'after', ''), if(several, missing, 0))").cast(_PATH)
    nodes = blocks.join(several, "tree", "left").withColumn("several", F.coalesce("several", F.lit(False)))
    nodes = nodes.select("tree", "number", F.when(F.col("several"), F.col("raised")).otherwise(F.col("root")).alias("digest"), lone.alias("start"))
    nodes = materialize(nodes, "nodes")
    above = _ways_of_nodes(nodes.drop("start"), fanout).withColumnRenamed("path", "rest")
    return nodes.join(above, ["tree", "number"]).select("tree", "number", F.concat("start", "rest").alias("path"), "top")


def _ways_of_nodes(nodes: DataFrame, fanout: int) -> DataFrame:
    """The same for single nodes (tree, number, digest)."""

    def climb(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        block = _Block(rows["digest"].to_pylist(), fanout)
        steps = [[{"before": a, "after": b} for a, b in block.path(i)] for i in range(len(rows))]
        return rows.select(["tree", "number", "block"]).append_column("steps", pa.array(steps, _PATH_TYPE))

    nodes = _in_blocks(nodes, fanout)
    steps = nodes.groupBy("tree", "block").applyInArrow(climb, f"tree string, number long, block long, steps {_PATH}")
    above = _ways_of_blocks(materialize(_block_roots(nodes, fanout), "block_roots"), fanout).withColumnRenamed("number", "block")
    return materialize(steps.join(above, ["tree", "block"]).select("tree", "number", F.concat("steps", "path").alias("path"), "top"), "ways")


def prove_rows(rows: DataFrame, group: str = "lang", key: str = "doc_id", fanout: int = 2, most_rows: int = 2_000_000) -> DataFrame:
    """For each row its place in the dataset's manifest, and the root that its present state gives.

    ``rows`` has ``group``, ``key``, ``leaf`` (the row's digest when the manifest was made) and ``present``
    (its digest now, null for unchanged).  Gives ``key``, ``leaf``, ``subroot`` (its group's root), ``root``,
    ``proof_sha256`` (digest of all siblings from leaf to root, in order), ``folded_root`` and ``verified``:
    whether that still equals ``root``.

    A null group is a group of its own and the first one; a null key is the last of its group.  Rows with
    equal keys stand in order of their digests, and repeated rows are leaves of their own.  An empty table has
    no rows to prove.  Groups of more than ``most_rows`` rows are put in order by several tasks.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col("leaf").alias("digest"), "present")
    order = [F.col("key").asc_nulls_last(), "digest", "present"]
    if fits_one_task(leaves, ["tree"], most_rows):
        ranked = leaves.withColumn("number", F.row_number().over(Window.partitionBy("tree").orderBy(*order)))
    else:
        # Rows without a key have no range; they come last.
        leaves = add_range_bucket(leaves, "key", "_range").fillna(2**31 - 1, "_range")
        ranked = bucketed_rank(leaves, ["tree"], "_range", order, "number", max_rows=0).drop("_range")
    ranked = materialize(_in_blocks(ranked.withColumn("number", F.col("number").cast("long") - 1), fanout), "leaves")

    ways = _ways_of_blocks(materialize(_block_roots(ranked, fanout), "block_roots"), fanout)
    groups = ways.where("number = 0").select("tree", F.col("top").alias("digest"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("number"))
    groups = materialize(groups, "groups")
    above = _ways_of_nodes(groups.withColumn("tree", F.lit("")), fanout).select("number", F.col("path").alias("rest"), F.col("top").alias("root"))
    above = groups.join(above, "number").select("tree", "rest", "root")
    ways = ways.join(above, "tree").select("tree", F.col("number").alias("block"), F.concat("path", "rest").alias("path"), F.col("top").alias("subroot"), "root")

    def prove(leaves: pa.Table, ways: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("number")
        own, way = leaves["digest"].to_pylist(), ways.to_pylist()[0]
        block = _Block(own, fanout)
        above = [(sha256(step["before"].encode()), step["after"]) for step in way["path"]]
        siblings = "".join(step["before"] + step["after"] for step in way["path"])
        proofs, folded = [], []
        for place, (digest, present) in enumerate(zip(own, leaves["present"].to_pylist())):
            path = block.path(place)
            proofs.append(sha256(("".join(a + b for a, b in path) + siblings).encode()).hexdigest())
            folded.append(_resume(block.fold(place, present or digest, path), above))
        same = {name: pa.array([way[name]] * len(own), pa.string()) for name in ("subroot", "root")}
        return pa.table({"key": leaves["key"], "leaf": leaves["digest"], **same, "proof_sha256": proofs, "folded_root": folded})

    kind = f"key {rows.schema[key].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    proven = ranked.groupBy("tree", "block").cogroup(ways.groupBy("tree", "block")).applyInArrow(prove, kind)
    return proven.withColumnRenamed("key", key).withColumn("verified", F.col("folded_root") == F.col("root"))
