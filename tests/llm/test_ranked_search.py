"""Ranked search against a plain version that scores every document for every item."""

import re
from collections import Counter
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest

from netsift.llm import ranked_search
from netsift.llm.ranked_search import QueryIndex, benchmark_ranking, rank_documents
from netsift.llm.words import KnownWords

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, items, most):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    holding = Counter(w for _, c in counts for w in c)
    documents, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    rows = []
    for item, wanted in asked.items():
        scored = []
        for doc, c in counts:
            damping = 10 + 90 * c.total() * documents // max(1, length)
            score = sum(floor(1000 * log((2 * documents + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * damping)) for w in wanted if w in c)
            if doc is not None and score > 0:
                scored.append((-score, doc))
        rows += [(item, k, doc, -score) for k, (score, doc) in enumerate(sorted(scored)[:most], 1)]
    return sorted(rows, key=str)


@pytest.fixture
def odd_tables(spark):
    text = "The cat and the dog; a CAT, über-cat 42"
    docs = [(i, " ".join(f"w{(i * k) % 17}" for k in range(1, 3 + i % 9))) for i in range(60)]
    docs += [(100, text), (101, text), (101, text), (None, text), (102, None), (103, ""), (104, " \t.,"), (105, "ÜBER über"), (106, "cat " * 3000)]
    items = [(1, "cat dog"), (1, "w3 cat"), (2, None), (3, ""), (None, "über the"), (4, "w1 w2 w3 w4 W4"), (5, "unheard of"), (4, "w1 w2 w3 w4 W4")]
    clashing = "doc_id long, text string, score double, rank int, item_id long"
    table = spark.createDataFrame([(i, t, 0.5, 7, 9) for i, t in docs], clashing).repartition(5)
    return docs, items, table, spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")


@pytest.mark.parametrize(("most", "most_bytes"), [(10, 1 << 24), (3, 20)])
def test_ranks_equal_a_plain_search(odd_tables, most, most_bytes):
    docs, items, docs_table, items_table = odd_tables
    found = rank_documents(docs_table, items_table, most, most_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, items, most)


def test_empty_tables_give_no_rows(odd_tables):
    _, _, docs, items = odd_tables
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0


def test_whole_tables(spark, small_dir):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{small_dir}/{t}.parquet").select(k, "text").collect()] for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, benchmark_ranking(spark, small_dir).collect()), key=str) == plain_ranking(docs, items, 10)


def test_blocks_of_rows_give_the_same_scores(monkeypatch):
    index = QueryIndex([1, 2, 3], pa.array(["w1 w2", "w3", "w2 w3 w4"]))
    index.set_statistics(np.array([3, 4, 1, 1]), 9, 40)
    texts, known = pa.array([f"w{i % 5} w{i % 3} w1" for i in range(9)]), KnownWords(index.vocabulary)
    ((_, whole),) = index.scores(texts, known)
    monkeypatch.setattr(ranked_search, "_CELLS", 6)
    blocks = list(index.scores(texts, known))
    assert [first for first, _ in blocks] == [0, 2, 4, 6, 8] and (np.concatenate([b for _, b in blocks]) == whole).all()
