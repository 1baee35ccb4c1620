"""Licence phrases and notices in texts, found by diagonal voting.

Every pair of neighbouring words votes for the places where a template could
start: its own place less the pair's place in the template. A phrase stands
word for word where one start has the votes of all its pairs. Longer notices may
have words added or missing, which moves the start by a few words, so close
starts are merged and the merged span must hold most of the notice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tifo.llm.grams import with_grams, word_array
from tifo.llm.tables import read_table, saved

#: Exact phrases and the labels they stand for.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices, in the words of the public licences and their recommended headers.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under a creative commons attribution": "cc",
}
NEAR_STARTS, MIN_COVERAGE = 3, 0.8


def templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row for each word pair of each template: gram, template, label, exact, pairs, place."""
    rows = [(number, text, label, exact) for number, (text, label, exact) in enumerate(
        [(t, label, True) for t, label in phrases.items()] + [(t, label, False) for t, label in notices.items()])]
    listed = spark.createDataFrame(rows, "template int, text string, label string, exact boolean")
    grams = with_grams(listed.withColumn("words", word_array(F.col("text"))), 2)
    return grams.select("template", "label", "exact", F.size("grams").alias("pairs"), F.posexplode("grams").alias("place", "gram"))


def license_spans(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Verified spans (doc_id, text_id, label, exact, start, coverage); words count from 0."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), word_array(F.col("text")).alias("words")).where("size(words) > 1")
    pairs = with_grams(texts, 2).select("doc_id", "text_id", F.posexplode_outer("grams").alias("at", "gram"))
    votes = pairs.join(F.broadcast(templates(docs.sparkSession, phrases, notices)), "gram")  # a fixed list
    text = ["doc_id", "text_id", "template", "label", "exact", "pairs"]
    starts = saved(votes.groupBy(*text, (F.col("at") - F.col("place")).alias("start"))
              .agg(F.collect_set("place").alias("places"), F.min("at").alias("low"), F.max("at").alias("high")))
    whole = starts.where("exact and size(places) = pairs").select("doc_id", "text_id", "label", "exact", "start", F.lit(1.0).alias("coverage"))

    order = Window.partitionBy("doc_id", "text_id", "template").orderBy("start")
    apart = F.coalesce((F.col("start") - F.lag("start").over(order) > NEAR_STARTS).cast("int"), F.lit(1))
    merged = (starts.where("not exact").withColumn("apart", apart).withColumn("span", F.sum("apart").over(order)).groupBy(*text, "span")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"), F.min("low").alias("low"), F.max("high").alias("high")))
    close = merged.where((F.col("found") >= MIN_COVERAGE * F.col("pairs")) & (F.col("high") - F.col("low") < 2 * F.col("pairs") + NEAR_STARTS))
    return whole.union(close.select("doc_id", "text_id", "label", "exact", F.col("low").alias("start"), F.col("found") / F.col("pairs")))


def with_licenses(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) its licence phrases and labels.

    Returns doc_id, n_words, n_base (places of exact phrases), first_word and
    last_word (their smallest and largest start, else null), base_labels,
    labels (with those of notices; distinct, sorted, comma-joined, else empty)
    and score (largest part of a phrase or notice found, else 0). A null text is
    empty. Other columns are ignored; equal rows give equal results.
    """
    join = lambda labels: F.array_join(F.sort_array(F.collect_set(labels)), ",")
    base = F.col("exact")
    found = license_spans(docs).groupBy(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text")).agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"), join(F.when(base, F.col("label"))).alias("base_labels"),
        join("label").alias("labels"), F.max("coverage").alias("score"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.size(word_array(F.col("text"))).cast("long").alias("n_words"))
    return (rows.join(found, rows["doc_id"].eqNullSafe(found["_doc"]) & (rows["text_id"] == found["_text"]), "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
                    F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))


def document_licenses(spark: SparkSession, tables_root: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return with_licenses(read_table(spark, tables_root, "documents"))
