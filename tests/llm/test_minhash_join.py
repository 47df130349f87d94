"""Near duplicates against a plain comparison of all pairs."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from netsift.llm import minhash_join
from netsift.llm.minhash_join import COORDINATES, duplicate_groups, signatures
from netsift.session import materialize


def made_up_words(seed, count):
    draw = random.Random(seed)
    return ["".join(draw.choices("aeioulnrst", k=draw.randint(3, 7))) for _ in range(count)]


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(texts, size, percent):
    sets, parent = [shingle_set(t, size) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(s), root(i), root(i) == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_all_pairs(spark, size):
    texts = [None, "", " \n\t", "é", "é", "One two", "one TWO", "..."]
    passage = made_up_words(1000, 80)
    for seed, length in enumerate((3, 6, 12, 25, 60, 150, 400) * 2):
        base = made_up_words(seed, length)
        texts.append(" ".join(base))
        for k in range(1, 7):  # Chains of changes: the last copy resembles the first only through the others.
            base = [*base]
            base[(k * 11 + seed) % length] = f"new{k}"
            texts += [" ".join(base)] * 2
        texts.append(" ".join([*passage, *made_up_words(seed + 50, length)]))
    rows = [(i, t, 0.5, "x") for i, t in enumerate(texts)] + [(None, "é", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, component_id double, set_id string").repartition(4)
    found = duplicate_groups(table, size, 80)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    found = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    assert found.pop(None) == (1, None, True)
    assert found == plain_groups(texts, size, 80)


def test_few_short_texts_just_below_the_limit_are_compared_in_full(spark, monkeypatch):
    texts = []
    for seed in range(10):  # Any two texts of a family share 31 of 39 word pairs, a little less than 80 percent.
        base = made_up_words(seed + 300, 36)
        texts += [" ".join([*base[:at], f"new{at}", *base[at + 1 :]]) for at in range(1, 36, 3)]
    compared = []

    def counted(df, name):
        kept = materialize(df, name)
        if name == "collisions":
            compared.append(kept.count())
        return kept

    monkeypatch.setattr(minhash_join, "materialize", counted)
    found = duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2, 80)
    assert found.where("kept").count() == len(texts)
    assert sum(compared) < 0.2 * 10 * 12 * 11 / 2


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(2, "one two three"), (2, "one two three"), (5, "One two three")], "doc_id long, text string")
    assert duplicate_groups(docs.limit(0)).count() == 0
    assert sorted(map(tuple, duplicate_groups(docs).collect())) == [(2, 1, 2, True), (2, 1, 2, True), (5, 1, 2, False)]


def test_signatures_agree_as_often_as_sets_are_alike(spark):
    draw = np.random.default_rng(3)
    grams = draw.integers(1, 1 << 63, 250 * 200, dtype=np.uint64).reshape(200, 250)
    one, other = signatures(list(grams[:, :225])), signatures(list(grams[:, 25:]))
    agreeing = (one == other).sum(axis=1)
    assert abs(agreeing.mean() / COORDINATES - 0.8) < 0.02 and agreeing.min() >= minhash_join.MATCHES
    rows = [(i, a.tolist(), b.tolist()) for i, (a, b) in enumerate(zip(one.view(np.int64), other.view(np.int64)))]
    pairs = spark.createDataFrame(rows, "row int, a array<long>, b array<long>")
    x, y = (pairs.select("row", F.col(c).alias("pairs")).select("row", *minhash_join._lanes()).alias(n) for c, n in (("a", "x"), ("b", "y")))
    counted = dict(x.join(y, F.col("x.row") == F.col("y.row")).select("x.row", minhash_join._agreeing("x", "y")).collect())
    bytes_agree = ((one & np.uint64(255)) == (other & np.uint64(255))).sum(axis=1)
    assert counted == dict(enumerate(bytes_agree.tolist()))
