"""Finds license texts in documents by diagonal voting.

All rolling word k-grams of a document are joined to the k-grams of license templates.
A match at word p of the document and word q of a template votes for the diagonal p - q.
A diagonal with a vote for every k-gram is an exact copy; votes on neighbouring diagonals
come from a copy with words added or left out, and are merged before the span is verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that name a license by themselves; only exact copies count.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Openings of license texts and notices; copies with small changes count too.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee": "isc",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2",
    "this work is licensed under a creative commons attribution noncommercial": "cc-by-nc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

_GRAM = 3
#: Diagonals at most so far apart belong to one copy.
_SHIFT = 2
_LEAST_SHARE = 0.6


def _words(text: Column) -> Column:
    """Words of ASCII letters, digits and characters beyond ASCII, lower-cased."""
    return F.array_remove(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _grams(words: str) -> Column:
    """(place, hash) of every run of three words."""
    return F.expr(
        f"transform(slice({words}, 1, greatest(0, size({words}) - {_GRAM - 1})),"
        f" (w, i) -> struct(i as place, xxhash64(w, get({words}, i + 1), get({words}, i + 2)) as gram))"
    )


def _template_grams(spark: SparkSession, phrases: dict[str, str], templates: dict[str, str]) -> DataFrame:
    """One row for each k-gram of each template; a few hundred at most."""
    rows = [(text, label, exact) for own, exact in ((phrases, True), (templates, False)) for text, label in own.items()]
    for text, _, _ in rows:
        if not _GRAM <= len(text.split()) < 64 + _GRAM:
            raise ValueError(f"a template needs {_GRAM} to {63 + _GRAM} words: {text}")
    table = spark.createDataFrame(rows, "template string, label string, exact boolean").withColumn("words", F.split("template", " "))
    table = table.withColumn("grams", F.size("words") - (_GRAM - 1))
    return table.select("template", "label", "exact", "grams", F.inline(_grams("words"))).withColumnRenamed("place", "at")


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Copies of license phrases and templates: doc_id, _text (a hash), label, exact, first_word, share.

    ``first_word`` counts words from 0; ``share`` is the part of the template's k-grams that the copy
    holds, 1 for exact phrases.  Texts that are null or shorter than three words hold none.  Rows that
    are equal in doc_id and text are one document.
    """
    grams = docs.select("doc_id", F.xxhash64("text").alias("_text"), _words(F.col("text")).alias("words"))
    grams = grams.select("doc_id", "_text", F.inline(_grams("words")))
    hits = grams.join(F.broadcast(_template_grams(docs.sparkSession, phrases, templates)), "gram")
    diagonals = hits.groupBy("doc_id", "_text", "template", "label", "exact", "grams", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.expr("bit_or(shiftleft(1L, at))").alias("votes")
    )
    by_place = Window.partitionBy("doc_id", "_text", "template").orderBy("diagonal")
    begins = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_place) > F.when(F.col("exact"), 0).otherwise(_SHIFT), F.lit(True))
    copies = diagonals.withColumn("begins", begins.cast("int")).withColumn("copy", F.sum("begins").over(by_place))
    copies = copies.groupBy("doc_id", "_text", "template", "label", "exact", "grams", "copy").agg(
        F.min("diagonal").alias("first_word"), F.expr("bit_or(votes)").alias("votes"), (F.max("diagonal") - F.min("diagonal")).alias("shift")
    )
    copies = copies.withColumn("share", F.bit_count("votes") / F.col("grams"))
    # A copy may be longer or shorter than its template, but not by more than half.
    verified = F.when(F.col("exact"), F.col("share") == 1).otherwise((F.col("share") >= _LEAST_SHARE) & (F.col("shift") <= F.col("grams") / 2))
    return copies.where(verified).select("doc_id", "_text", "label", "exact", F.greatest("first_word", F.lit(0)).cast("long").alias("first_word"), "share")


def license_summary(docs: DataFrame) -> DataFrame:
    """Per document: words, exact phrases with their first and last place, labels, and the best share as score."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"))
    exact = F.col("exact")
    found = find_licenses(docs).groupBy("doc_id", "_text").agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("first_word"))).alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(exact, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    found = found.withColumnsRenamed({"doc_id": "_doc_id", "_text": "_found_text"})
    all_docs = docs.select("doc_id", F.xxhash64("text").alias("_text"), F.size(_words(F.col("text"))).cast("long").alias("n_words"))
    joined = all_docs.join(found, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_text") == F.col("_found_text")), "left")
    return joined.select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and texts in every document."""
    return license_summary(spark.read.parquet(f"{tables_dir}/documents.parquet"))
