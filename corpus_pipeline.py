"""Turns raw documents into a training mix, one stage after the other.

Each stage reads what the stage before it kept, and its decisions take effect.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.llm.jaccard_join import drop_near_duplicates
from netsift.llm.language import UNDETERMINED, fit_language_model, has_letter, predicted_language
from netsift.llm.leaks import find_leaks, question_and_answer
from netsift.llm.mixing import mix_sources
from netsift.llm.secrets import mask_secrets
from netsift.llm.tables import join_by_id, number_rows
from netsift.session import materialize


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores at its end if the documents have such a column already."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are in no language: null ones and those without a letter.

    Where no row has a label to learn from, the languages stay unknown, but the same texts are dropped.
    """
    model = fit_language_model(docs)
    if model is None:
        return docs.where(has_letter("text"))
    return docs.where(predicted_language("text", model)["lang_pred"] != UNDETERMINED)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, the one with the smallest doc_id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark table, each row by its own text."""
    rows = number_rows(docs)
    texts = rows.select(F.col("_row").alias("doc_id"), "text")
    leaks = find_leaks(texts, question_and_answer(spark.read.parquet(f"{sf_dir}/benchmark.parquet")))
    return join_by_id(rows, leaks.select(F.col("doc_id").alias("_row")), "left_anti", key="_row").select(docs.columns)


def mask_document_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets inside the texts, counts ``n_chars`` anew where there is such a column, and keeps every document.

    A null text stays null.
    """
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each time that the mix takes a document, with ``size`` (its number of words) and ``copy`` (1 for the first).

    Texts that are null or have no words are never taken.  Where the documents have columns of these
    names, the new ones end in an underscore.
    """
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("_document"))
    mixed = mix_sources(rows).where("copies > 0")
    size, copy = _free_name(docs, "size"), _free_name(docs, "copy")
    return mixed.select("_document.*", F.col("size").alias(size), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(copy))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("languages", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_document_secrets),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
