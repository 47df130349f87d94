import random
import string
from collections import Counter

import pytest

from corpus_pipeline import STAGES, drop_benchmark_leaks, keep_known_languages, keep_one_of_each_group, mask_document_secrets, run

SCHEMA = "doc_id long, text string, lang string"


def test_unlabelled_texts_are_kept(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "é", None), (3, "12 ...", None), (4, "", None), (5, None, None)], SCHEMA)
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def numbers(first: int) -> str:
    return " ".join(f"w{i}" for i in range(first, first + 60))


def test_one_row_of_each_group_whatever_its_doc_id(spark):
    copied, nameless, unique = numbers(0), numbers(100), numbers(200)
    rows = [(7, copied)] * 3 + [(None, nameless)] * 3 + [(5, copied + " end"), (7, unique), (None, copied), (8, None), (8, None)]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], SCHEMA)
    kept = Counter((r.doc_id, r.text) for r in keep_one_of_each_group(spark, docs, "").collect())
    assert kept == {(5, copied + " end"): 1, (None, nameless): 1, (7, unique): 1, (8, None): 2}


def test_leaks_are_dropped_row_by_row(spark, tmp_path):
    item = numbers(0) + ". The answer."
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, item, None), (3, item, None), (3, numbers(100), None), (None, numbers(200), None)], SCHEMA)
    kept = drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(3, numbers(100)), (None, numbers(200))}


CLASHING = "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string, secrets string, size int, copy string, target int"


@pytest.fixture
def tables(spark, tmp_path):
    draw = random.Random(3)
    # A made-up key; it opens nothing.
    key = "".join(draw.choices(string.ascii_letters + string.digits, k=40))
    texts = [" ".join("".join(draw.choices("thean", k=5)) for _ in range(50)) for _ in range(12)]
    texts += [texts[0] + " end", texts[1] + f" password={key}", numbers(0) + ". The answer.", "12 ...", "", None]
    docs = [(i, t, "en" if i % 2 else None, "ab"[i % 2], None, 0.25, "x", "kept", 7, "c", None) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, CLASHING).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, numbers(0) + ". The answer.")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_whole_run_keeps_columns_of_any_name(spark, tables):
    mix = run(spark, tables)
    given = spark.read.parquet(f"{tables}/documents.parquet")
    assert mix.columns == [*given.columns, "size_", "copy_"]
    rows = mix.collect()
    # Copies, the benchmark item and texts without a letter are gone; every other document is taken at least once or left whole.
    assert {r.doc_id for r in rows} <= set(range(12)) and len({r.doc_id for r in rows}) >= 8
    assert {(r.score, r.lang_pred, r.secrets, r["size"], r["copy"], r.target) for r in rows} == {(0.25, "x", "kept", 7, "c", None)}
    assert all(r.size_ == len(r.text.split()) and r.n_chars == len(r.text) for r in rows)


def test_secrets_are_masked_and_nothing_else_changes(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before, after = ({r.doc_id: r.asDict() for r in d.collect()} for d in (docs, mask_document_secrets(spark, docs, tables)))
    assert after[13]["text"] == before[1]["text"] + " [secret]"
    for i, row in before.items():
        same = {c: v for c, v in row.items() if c not in ("text", "n_chars")}
        assert same.items() <= after[i].items() and (i == 13 or after[i]["text"] == row["text"])


def test_every_stage_takes_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in STAGES:
        found = stage(spark, docs, tables)
        assert found.columns[: len(docs.columns)] == docs.columns and found.count() == 0
