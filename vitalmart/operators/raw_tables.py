"""Route landed wearable records to their keyed raw tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalmart.operators import changes
from vitalmart.operators.records import (
    FIELDS,
    KEY_OF,
    RAW_TABLE_OF,
    typed_feed,
    typed_records,
    value_columns,
)

BODY_VALUES = ("account_id", "height_meter", "weight_kilogram", "max_heart_rate")


def raw_value_columns(resource: str) -> list[str]:
    """Value columns of a keyed raw table (the key excluded), payload kept in ``raw``."""
    key = KEY_OF[resource]
    return [c for c in value_columns(resource) if c != key] + ["raw"]


def record_key(resource: str) -> Column:
    """The raw table key as text: ids as written (UUIDs lower-cased), body as ``latest``."""
    if resource == "body":
        return F.lit("latest")
    return F.col(KEY_OF[resource]).cast("string")


def load_resource(records: DataFrame | None, resource: str, current: DataFrame | None = None,
                  first_wins: bool = False, typed: DataFrame | None = None) -> DataFrame:
    """Next version of one raw table after loading the resource's valid records.

    Rejected records are left out (see ``quarantine``); the body table keeps the
    single latest measurement whatever its account.  ``typed`` may pass the
    resource's already typed records to avoid parsing them again.
    """
    typed = typed if typed is not None else typed_records(records, resource)
    if resource == "body":
        rows = typed.filter("is_object").withColumn("id", F.lit(True))
        return changes.upsert_last_wins(current, rows, ["id"], [*BODY_VALUES, "raw"])
    merge = changes.insert_if_absent if first_wins else changes.upsert_last_wins
    return merge(current, typed.filter(F.size("reasons") == 0), [KEY_OF[resource]], raw_value_columns(resource))


def load_raw_tables(records: DataFrame | None, resources: Iterable[str] = tuple(RAW_TABLE_OF),
                    current: Mapping[str, DataFrame] | None = None,
                    typed: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Next versions of the raw tables of ``resources``, keyed by resource name."""
    current = current or {}
    typed = typed or {}
    return {r: load_resource(records, r, current.get(r), typed=typed.get(r)) for r in resources}


def table_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, record_key, batch_id, seq)`` for every row of the given raw tables."""
    parts = [df.select(F.lit(RAW_TABLE_OF[r]).alias("table_name"), record_key(r).alias("record_key"),
                       "batch_id", "seq")
             for r, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _checked(records: DataFrame, resources: Iterable[str], typed: Mapping[str, DataFrame] | None) -> DataFrame:
    """Each arrival with its resource and reasons: from the typed records if given, else in one pass over the feed."""
    columns = ["resource", "seq", "batch_id", "reasons", "raw"]
    if typed is None:
        return typed_feed(records, tuple(resources)).select(*columns)
    parts = [typed[r].withColumn("resource", F.lit(r)).select(*columns) for r in resources]
    return reduce(DataFrame.unionByName, parts)


def quarantine(records: DataFrame, resources: Iterable[str] = tuple(RAW_TABLE_OF),
               typed: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Rejected wearable records with their reasons, one row per arrival."""
    return _checked(records, resources, typed).filter(F.size("reasons") > 0).select(
        F.lit("wearable").alias("source"), "seq", "resource", "reasons", "batch_id", F.col("raw").alias("payload"))


def ingest_audit(records: DataFrame, resources: Iterable[str] = tuple(RAW_TABLE_OF),
                 typed: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Per resource: arrivals fetched, loaded and rejected, a status and the first error.

    Each resource is counted on its own, so one resource's rejections never touch
    another's numbers.  Resources absent from ``records`` get no row.
    """
    rows = _checked(records, resources, typed)
    rejected = F.size("reasons") > 0
    first_error = F.min_by(F.when(rejected, F.element_at("reasons", 1)),
                           F.when(rejected, F.struct("batch_id", "seq")))
    return (rows.groupBy("resource")
            .agg(F.count(F.lit(1)).alias("fetched"), F.count_if(rejected).alias("rejected"),
                 first_error.alias("first_error"))
            .select("resource", "fetched", (F.col("fetched") - F.col("rejected")).alias("loaded"),
                    "rejected", F.when(F.col("rejected") == 0, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
                    "first_error"))


__all__ = ["FIELDS", "load_raw_tables", "load_resource", "quarantine", "ingest_audit", "table_keys"]
