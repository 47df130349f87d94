"""Operators on documents, against plain versions over small made-up texts."""

import random
import re
import string
from math import log10

import pytest
from pyspark.sql import functions as F

from netsift.llm.context_tree import score_texts
from netsift.llm.jaccard_join import drop_near_duplicates, light_boundary, similar_components
from netsift.llm.language import fit_language_model, identify_languages
from netsift.llm.leaks import find_leaks
from netsift.llm.licenses import license_summary
from netsift.llm.mixing import mix_sources
from netsift.llm.quality import fit_quality_model, rate_quality
from netsift.llm.secrets import KINDS, find_secrets, mask_secrets

SCHEMA = "doc_id long, text string, lang string, source string, score double"
ODD = [None, "", " \n\t", "é", "...", "one", "one"]


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 6))) for _ in range(count)]


def table(spark, texts, lang=None, source=None):
    """Rows with clashing column names and, at the end, one without any value."""
    rows = [(i, t, lang and lang(i), source and source(i), 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, None, None, None, None)], SCHEMA)


def test_components_equal_all_pairs(spark):
    texts = list(ODD)
    for seed, length in enumerate((6, 9, 12, 16, 17, 30, 60, 200) * 3):
        base = words(seed, length)
        texts.append(" ".join(base))
        for k in range(4):
            copy = list(base)
            for at in range(k):
                copy[(at * 7 + seed) % length] = f"new{k}"
            texts.append("  ".join(copy).upper())
    for length in (70, 135):
        texts += [" ".join(words(99, length)[: length - cut]) for cut in (0, 4, 9, 13, 24)]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    parent = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_components(table(spark, texts), 4, 85).collect()}
    assert found.pop(None) == (0, None)
    assert found == {i: (len(s), parent[i]) for i, s in enumerate(sets)}


def test_near_duplicates_leave_one_and_keep_columns(spark):
    text = " ".join(words(1, 100))
    docs = table(spark, [text, text, text + " end", " ".join(words(2, 100)), None])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [0, 3, 4, None]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_boundary_follows_cost():
    from fractions import Fraction

    assert light_boundary({7: 10}, Fraction(85, 100), scan_cost=100) >= 7
    assert light_boundary({7: 10}, Fraction(85, 100), scan_cost=1) < 7


def test_leaks_are_found_and_near_misses_left(spark):
    item = words(3, 40)
    items = spark.createDataFrame([(1, " ".join(item[:30]), " ".join(item[30:])), (2, None, None), (3, "two words", None)], "item_id long, question string, answer string")
    around = " ".join(words(4, 300))
    texts = [f"{around} {' '.join(item).upper()}! {around}", f"{around} {' '.join(item[:37])} {around}", f"{around} {' '.join(item[:25])}", around, "Two, words.", *ODD]
    found = {(r.doc_id, r.item_id): r.overlap for r in find_leaks(table(spark, texts), items).collect()}
    assert set(found) == {(0, 1), (1, 1), (4, 3)} and found[0, 1] == 1
    assert find_leaks(table(spark, texts), items.limit(0)).count() == 0


def test_secrets_by_shape_and_by_randomness(spark):
    draw = random.Random(5)
    # Made-up keys; none of them opens anything.
    key = "".join(draw.choices(string.ascii_letters + string.digits, k=40))
    texts = [f"é {' '.join(words(6, 50))} {key} end", 'PassWord = "hunter22" token: abc', "AKIA" + "A1" * 9, "0f" * 12, *ODD]
    rows = {r.doc_id: (r.text, [(KINDS[s.kind], s.start, s.end) for s in r.secrets]) for r in find_secrets(table(spark, texts)).collect()}
    at = texts[0].index(key)
    assert rows[0][1] == [("random", at, at + 40)]
    assert rows[1][1] == [("assign", 0, 20)]
    assert rows[2][1] == [("access", 0, 22)] and rows[3][1] == [("hex", 0, 24)]
    assert all(not rows[i][1] for i in range(4, len(texts)))
    masked = {r.doc_id: r.text for r in mask_secrets(table(spark, texts)).collect()}
    assert masked[0] == texts[0].replace(key, "[secret]") and masked[4] is None and masked[5] == ""


def test_random_values_behind_an_equals_sign(spark):
    # Made-up keys; none of them opens anything.
    key = "".join(random.Random(8).choices(string.ascii_letters + string.digits, k=40))
    texts = [f"aws_secret_access_key={key}", f"https://host.example/file?sig={key}&part=2", f"{key}== end"]
    ordinary = [" ".join(words(i, 50)) for i in range(20)]
    masked = {r.doc_id: r.text for r in mask_secrets(table(spark, texts + ordinary)).collect()}
    assert [masked[i] for i in range(3)] == [t.replace(key, "[secret]") for t in texts]


def test_mix_meets_targets_and_repeats(spark):
    texts = [" ".join(["w"] * (5 + i % 9)) for i in range(3000)] + [None, ""]
    docs = table(spark, texts, source=lambda i: None if i % 10 == 9 else "abc"[min(2, i % 10 // 3)])
    rows = mix_sources(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs).collect())) and len(rows) == len(texts) + 1
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 30
        assert max(r.copies for r in own) <= 3
    assert mix_sources(docs.limit(0)).count() == 0


def test_languages_and_texts_without_letters(spark):
    alphabets = {"en": "thean", "de": "schun", "fr": "ouéle", "xx": "kwzyq"}
    names = list(alphabets)
    draw = random.Random(7)
    texts = [" ".join("".join(draw.choices(alphabets[names[i % 4]], k=5)) for _ in range(40)) for i in range(400)]
    docs = table(spark, [*texts, *ODD], lang=lambda i: names[i % 4] if i < 400 else None)
    model = fit_language_model(docs.where("doc_id < 200"))
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert sum(found[i].lang_pred == names[i % 4] for i in range(200, 400)) >= 195
    assert [found[400 + k].lang_pred == "und" for k in range(5)] == [True, True, True, False, True]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in identify_languages(docs, fit_language_model(docs.limit(0))).collect()} == {"und"}


def test_licenses_exact_and_changed(spark):
    notice = "Permission is hereby granted, free of charge, to any other person obtaining a copy of this software"
    texts = ["a under the MIT-license, under the mit license", notice, "CC BY NC", "cc by", *ODD]
    found = {r.doc_id: r for r in license_summary(table(spark, texts)).collect()}
    assert (found[0].n_words, found[0].n_base, found[0].first_word, found[0].last_word, found[0].labels) == (9, 2, 1, 5, "mit")
    assert (found[1].n_base, found[1].base_labels, found[1].labels) == (0, "", "mit") and 0.6 <= found[1].score < 1
    assert found[2].base_labels == "cc-by-nc" and found[3].labels == "" and found[4].n_words == 0


def test_word_counts_and_byte_model(spark):
    texts = [" ".join(words(i % 20, 30)) for i in range(200)] + ODD
    docs = spark.createDataFrame([(i, t, i % 7 != 2) for i, t in enumerate(texts)], "row long, text string, train boolean")
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts: dict = {}
    for i, own in enumerate(tokens):
        for w in own if i % 7 != 2 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for share in (1e-6, 0.01):
        for r in score_texts(docs, common_share=share).collect():
            own = tokens[r.row]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
            assert r.base_score == pytest.approx(sum(log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in own))
            assert r.score <= 0 and (r.row >= 200 or r.bits_per_byte < 2)
    assert {r.score for r in score_texts(docs.withColumn("train", F.lit(False))).where("row = 201").collect()} == {0.0}


def test_byte_model_gives_a_distribution():
    import numpy as np

    from netsift.llm.context_tree import fit_byte_model

    seen = np.array([0x6162636465, 0x6162636466, 0x7A62636465], np.uint64)
    model = fit_byte_model(np.sort(seen), np.array([5, 2, 1]))
    assert (10 ** model.score(np.sort(seen))).sum() <= 2 and (model.score(seen) < 0).all()


@pytest.mark.parametrize("most_sent", [5_000_000, 300, 0])
def test_byte_model_looks_at_four_bytes_at_every_size(spark, most_sent):
    import numpy as np

    from netsift.llm.context_tree import fit_byte_model

    texts = [" ".join(words(i % 30, 25)) for i in range(60)]
    windows = [[int.from_bytes(b"\0\0\0\0"[i:] + t.encode()[max(0, i - 4) : i + 1]) for i in range(len(t))] for t in texts]
    seen, counts = np.unique(np.array(sum(windows[:50], []), np.uint64), return_counts=True)
    model = fit_byte_model(seen, counts)
    docs = spark.createDataFrame([(i, t, i < 50) for i, t in enumerate(texts)], "row long, text string, train boolean")
    for r in score_texts(docs, most_sequences=most_sent).collect():
        assert r.score == pytest.approx(model.score(np.array(windows[r.row], np.uint64)).sum(), rel=1e-9)


def test_quality_finds_noise(spark):
    clean = [". ".join(" ".join(words(i * 9 + k, 9)).capitalize() for k in range(12)) + "." for i in range(150)]
    noise = [" ".join(w.upper() + "!!" for w in words(i, 60)) for i in range(30)]
    docs = table(spark, clean + noise + ODD)
    rated = {r.doc_id: r for r in rate_quality(docs, fit_quality_model(docs)).collect()}
    assert sum(rated[i].keep for i in range(150)) >= 147
    assert sum(rated[i].keep for i in range(150, 180)) <= 2
    assert not rated[180].keep and not rated[None].keep
