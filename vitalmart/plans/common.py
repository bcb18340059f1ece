"""Parameters and shared building blocks of the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalmart.functions.times import utc_literal
from vitalmart.operators import observations as obs
from vitalmart.operators.changes import upsert_last_wins
from vitalmart.operators.raw_tables import load_raw_tables
from vitalmart.operators.records import RAW_TABLE_OF, by_resource, typed_feed
from vitalmart.plans.store import TableStore
from vitalmart.session import prepare
from vitalmart.sources import landing

# Run time used where a job needs "now"; fixed so reruns reproduce their keys.
DEFAULT_AS_OF = "2025-07-22T01:00:00Z"
# First batch that is loaded incrementally after a first mart build.
INCREMENTAL_SPLIT = 20250601


def as_of(value: str = DEFAULT_AS_OF) -> Column:
    return utc_literal(value)


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed wearable records, read with their declared schema."""
    prepare(spark)
    return landing.wearable_records(spark, folder)


def arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Landed wearable records, one row per ``seq``."""
    return landing.distinct_arrivals(records(spark, folder))


def typed_arrivals(store: TableStore, landed: DataFrame, resources: Sequence[str] = tuple(RAW_TABLE_OF)) -> DataFrame:
    """Type the landed records once and keep them in the store, by resource, for all later steps of a job."""
    return store.write("typed_records", typed_feed(landing.distinct_arrivals(landed), resources), partition_by=["resource"])


def typed_records(store: TableStore, landed: DataFrame, resources: Sequence[str] = tuple(RAW_TABLE_OF)) -> dict[str, DataFrame]:
    """The same by resource, but with rows landed twice kept: keyed loads take one of them anyway."""
    return by_resource(store.write("typed_records", typed_feed(landed, resources), partition_by=["resource"]), resources)


def feed(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return landing.lab_feed(spark, folder)


def raw_tables(spark: SparkSession, folder: str, max_batch: int | None = None,
               below_batch: int | None = None) -> dict[str, DataFrame]:
    """Raw wearable tables after loading every batch (or those up to a bound)."""
    recs = records(spark, folder)
    if max_batch is not None:
        recs = recs.filter(F.col("batch_id") <= max_batch)
    if below_batch is not None:
        recs = recs.filter(F.col("batch_id") < below_batch)
    return load_raw_tables(recs)


OBSERVATION_VALUES = [c for c in obs.OBSERVATION_COLUMNS if c not in ("seq", "batch_id", "id")]


def raw_observations(lab_feed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Raw observations: per id the valid row with the greatest ``(batch_id, seq)``, with its load times."""
    typed = obs.typed_observations(lab_feed).filter(F.size("reasons") == 0)
    return upsert_last_wins(current, typed.withColumnRenamed("received_at", "fetched_at"), ["id"], OBSERVATION_VALUES)


def raw_patients(lab_feed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Raw patients: per id the row with the greatest ``(batch_id, seq)``, with its load times."""
    rows = obs.flatten_patients(lab_feed).withColumnRenamed("received_at", "fetched_at")
    return upsert_last_wins(current, rows, ["id"], ["raw"])


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
