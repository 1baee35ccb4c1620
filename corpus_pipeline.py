"""From raw documents to a training mix, in stages that each read the last one's table.

Documents that fail the quality rules go first, then lines that repeat across
documents, near copies, and documents that contain benchmark items. The rest is
mixed to the sources' target weights by repeating or thinning documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tifo.llm.decontamination import without_leaks
from tifo.llm.line_dedup import without_repeated_lines
from tifo.llm.mixing import mixed
from tifo.llm.ngram_join import without_near_duplicates
from tifo.llm.quality_rules import good_documents, trusted_documents
from tifo.llm.tables import read_table
from tifo.session import run_path


def quality_rules(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs, trusted_documents(spark, tables_root))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Documents without the lines that an earlier one has; n_chars follows the text.

    A document that loses all its words this way is dropped, since earlier lines
    hold them. One that had no words before stays.
    """
    found = without_repeated_lines(docs).where(r"size(removed_lines) = 0 or text rlike '[^ \\x09-\\x0D]'")
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*(F.col(f"`{name}`") for name in docs.columns))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """One document of every group that shares 80% of its five-word shingles."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_leaks(docs, read_table(spark, tables_root, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Each document as often as the mix takes it, with the number of the ``copy``."""
    return mixed(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """Apply all stages to the documents. Each writes its result to a new folder
    under the shared one, so a lost executor repeats part of one stage only."""
    docs = read_table(spark, tables_root, "documents")
    folder = run_path(spark, tables_root, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, tables_root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
