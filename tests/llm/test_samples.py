import pytest
from pyspark.sql import functions as F

from netsift.llm.language import fit_language_model
from netsift.llm.samples import draw_texts


@pytest.fixture(scope="module")
def labelled(spark):
    """One text with 100000 copies beside 100 others, and a second language without copies."""
    copies = spark.range(100_000).select(F.lit("one and the same text").alias("text"), F.lit("en").alias("lang"))
    others = [(f"{word} {i}", lang) for lang, word in (("en", "other text"), ("fr", "autre texte")) for i in range(100)]
    return copies.unionByName(spark.createDataFrame(others, "text string, lang string"))


def test_copies_count_once(labelled):
    assert draw_texts(labelled, 1000, "lang").count() == 201
    drawn = [tuple(r) for r in draw_texts(labelled, 40, "lang").collect()]
    assert len(set(drawn)) == len(drawn)
    assert all(20 <= sum(lang == own for own, _ in drawn) <= 60 for lang in ("en", "fr"))
    assert 20 <= draw_texts(labelled, 40).count() <= 60


def test_language_with_a_much_copied_text_is_learned(labelled):
    model = fit_language_model(labelled, per_language=20)
    assert {lang for own in model.members.values() for lang in own} == {"en", "fr"}
