"""The manifest against a plain tree that is built anew for every changed row."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from netsift.llm import manifest
from netsift.llm.manifest import prove_rows, row_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes, fanout):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


def plain_siblings(nodes, place, fanout):
    out = []
    while len(nodes) > 1:
        first = place - place % fanout
        out += [n for i, n in enumerate(nodes[first : first + fanout], first) if i != place]
        nodes, place = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)], place // fanout
    return out


def plain_proofs(rows, fanout):
    trees = {}
    for lang, doc, leaf, present in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is None, r[1] or 0, r[2], r[3] or "")):
        trees.setdefault(lang, []).append((doc, leaf, present))
    subroots = [plain_root([leaf for _, leaf, _ in t], fanout) for t in trees.values()]
    root, out = plain_root(subroots, fanout), []
    for k, tree in enumerate(trees.values()):
        leaves = [leaf for _, leaf, _ in tree]
        for i, (doc, leaf, present) in enumerate(tree):
            changed = plain_root([*leaves[:i], present or leaf, *leaves[i + 1 :]], fanout)
            folded = plain_root([*subroots[:k], changed, *subroots[k + 1 :]], fanout)
            proof = digest(*plain_siblings(leaves, i, fanout), *plain_siblings(subroots, k, fanout))
            out.append((doc, leaf, subroots[k], root, proof, folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize(("fanout", "most_rows"), [(2, 10), (3, 2_000_000)])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, fanout, most_rows):
    monkeypatch.setattr(manifest, "_BLOCK", 9)
    sizes = {None: 1, "": 2, "de": 3, "en": 130, "fr": 8, "é": 9, "z": 17}
    rows = [(lang, (i * 37) % 1000 - 50, digest(str(lang), str(i)), digest("new") if i % 5 == 0 else None) for lang, n in sizes.items() for i in range(n)]
    rows += [("en", 7, digest("same"), None)] * 3 + [("en", None, digest("nameless"), digest("new"))]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, doc_id long, leaf string, present string, root string, number int")
    found = prove_rows(table.repartition(4), fanout=fanout, most_rows=most_rows)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_proofs(rows, fanout)


def test_empty_table_and_single_row(spark):
    one = spark.createDataFrame([("en", 1, "ab", None)], "lang string, doc_id long, leaf string, present string")
    assert prove_rows(one.limit(0)).count() == 0
    assert prove_rows(one).drop("proof_sha256").collect() == [(1, "ab", "ab", "ab", "ab", True)]


def test_row_digest_tells_null_from_text(spark):
    rows = spark.createDataFrame([(12, None), (None, "é-"), (1, ""), (None, "-")], "a long, b string")
    found = [r[0] for r in rows.select(row_digest(F.col("a"), F.col("b"))).collect()]
    assert found == [digest("2:12-"), digest("-3:é-"), digest("1:10:"), digest("-1:-")]
