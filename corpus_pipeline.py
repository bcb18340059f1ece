"""Prepare a training corpus: filter, remove near copies and benchmark passages, mask personal data, mix sources.

Each stage reads what the one before it wrote.  ``run`` applies them to the documents table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalmart.llm import decontaminate, mixing, personal_data, quality, shingle_join
from vitalmart.llm.tables import stored, table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.accepted(docs, table(spark, folder, "labels"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return shingle_join.one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontaminate.clean(docs, table(spark, folder, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    found = stored(personal_data.found(docs.select("doc_id", "text")).drop("text"), "spans")
    out = personal_data.masked(docs, personal_data.classifier(found))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with the number of copies."""
    rows = docs.drop("size", "source_size", "target", "copies").withColumn("size", mixing.word_count(F.col("text")))
    return mixing.mixed(rows).filter("copies > 0")


STAGES = [
    ("quality rules", good_quality),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmarks),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
