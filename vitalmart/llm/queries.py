"""The corpus operators over whole tables; each function takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalmart.llm import (centroids, decontaminate, language_model, licenses, main_text, mixing, packing, personal_data, quality,
                           repeated_text, shingle_join, toxicity)
from vitalmart.llm.tables import stored, table
from vitalmart.llm.vectors import integer_points


def held_out(folds: int) -> Column:
    """One fold of documents, by a checksum of their ids; documents without an id are never held out."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == 0, F.lit(False))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    sizes = table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mixed(stored(sizes, "sizes")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return shingle_join.near_duplicates(table(spark, folder, "documents"))


def _of_kind(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, cards and phone numbers in each document."""
    found = stored(personal_data.found(table(spark, folder, "documents").select("doc_id", "text")).drop("text"), "spans")
    out = personal_data.detected(found, personal_data.classifier(found))
    counts = [_of_kind("base", kind).alias(f"n_{name}") for kind, name in enumerate(personal_data.KINDS)]
    return out.select("doc_id", *counts, F.sha2(personal_data.written(F.col("base")), 256).alias("base_sha256"),
                      personal_data.written(F.concat("base", "more")).alias("spans"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or whose wording it carries."""
    return licenses.scan(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that stand earlier in the corpus."""
    return repeated_text.without_repeats(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, exactly or with a few edits."""
    return decontaminate.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learned outside the held-out fold."""
    docs = table(spark, folder, "documents")
    model, weights = toxicity.train(docs.filter(~held_out(5)), table(spark, folder, "labels"))
    return toxicity.scores(docs, model, weights).select(
        "doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of each document by word counts and by the attention model."""
    docs = table(spark, folder, "documents").select("doc_id", "text", held_out(10).alias("held_out"))
    return language_model.scores(docs, language_model.train(docs.filter("not held_out"), language_model.vocabulary()))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return main_text.extract(table(spark, folder, "pages"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    measured = stored(quality.measures(table(spark, folder, "documents").select("doc_id", "lang", "text")).drop("text"), "quality")
    return quality.judged(measured, quality.fit_cutoffs(measured, table(spark, folder, "labels"))).select(
        "doc_id", *quality.COUNTS, "base_failed", "kept")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings, with each vector's squared distance to its centroid."""
    return centroids.clusters(integer_points(table(spark, folder, "embeddings").select("vec_id", "embedding"), 1024, 64))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of at most 2048 tokens."""
    pieces = packing.packed(table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
