"""Paged API responses: one row per element of each page's ``records`` array."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalmart.functions.json_fields import is_json_object, is_object_doc, parse_payload, with_parsed


def page_records(pages: DataFrame) -> DataFrame:
    """One row per element of ``records`` with page provenance and the page's next token."""
    pages = with_parsed(pages, "body", "_page")
    doc = F.when(is_object_doc(F.col("body"), F.col("_page")), F.col("_page"))
    records = F.try_variant_get(doc, "$.records", "array<variant>")
    next_token = F.coalesce(F.try_variant_get(doc, "$.next_token", "string"),
                            F.try_variant_get(doc, "$.nextToken", "string"))
    rows = pages.select("file_name", "account_id", "resource", "fetched_at", records.alias("_records"),
                        next_token.alias("next_token"))
    return rows.select("file_name", "account_id", "resource", "fetched_at", "next_token",
                       F.posexplode("_records").alias("position", "_record")).select(
        "file_name", F.col("position").cast("int"), "account_id", "resource", "fetched_at",
        F.to_json("_record").alias("record"), "next_token")


def error_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is an object with an ``error`` key."""
    doc = F.when(is_json_object(F.col("body")), parse_payload(F.col("body")))
    has_error = F.variant_get(doc, "$.error", "variant").isNotNull()
    return pages.filter(F.coalesce(has_error, F.lit(False))).select(
        "file_name", "account_id", "resource", "fetched_at", "body")


def land_pages(pages: DataFrame) -> DataFrame:
    """Page records as feed rows: batch is the UTC fetch day, seq the arrival rank.

    The rank follows ``(fetched_at, file_name, position)`` and is computed with a
    distributed global numbering, not a single-task window.
    """
    from vitalmart.operators.ordering import ordered_index

    recs = page_records(pages)
    ranked = ordered_index(recs, ["fetched_at", "file_name", "position"], "seq")
    return ranked.select("file_name", "position", "resource", "account_id",
                         F.date_format("fetched_at", "yyyyMMdd").cast("bigint").alias("batch_id"), "seq",
                         F.col("record").alias("payload"), "fetched_at")
