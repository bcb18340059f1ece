"""Canonical loads on stored tables: later batches add unseen facts, and nothing stored is worked out again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalmart.functions.times import utc_literal
from vitalmart.operators import canonical
from vitalmart.operators.records import of_resource
from vitalmart.plans import common
from vitalmart.plans.canonical import SLEEP_COLUMNS, WORKOUT_COLUMNS, next_identities, typed_sources, user_of
from vitalmart.plans.store import TableStore
from vitalmart.sources import landing

FACTS = ("sleep_sessions", "workouts", "biometrics_vitals", "lab_results")


def load(store: TableStore, records: DataFrame, feed: DataFrame, identities: DataFrame,
         as_of: str = common.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Load a set of batches into the stored canonical tables and return the facts that it added.

    ``identities`` is the map to start from when the store is empty.  Each load adds a part to every fact table.
    Which records were loaded before is read from the narrow table ``loaded_keys``, so a recovery loaded without
    any vital gains none later.
    """
    records, labs = typed_sources(store, records, feed)
    part = f"load-{store.commits + 1:05d}"
    prior = store.read("user_identity") if store.has("user_identity") else identities
    ids = store.write("user_identity", next_identities(prior, records, labs))

    def unseen(rows: DataFrame, kind: str, key: str) -> DataFrame:
        if not store.has("loaded_keys"):
            return rows
        seen = store.read("loaded_keys").filter(F.col("kind") == kind).select(F.col("key").alias("_key"))
        return rows.join(seen, F.col(key).cast("string") == F.col("_key"), "left_anti")

    named = {r: of_resource(records, r).filter("user_id is not null") for r in ("sleeps", "workouts", "recoveries")}
    fresh = {
        "sleeps": unseen(named["sleeps"].filter("start is not null"), "sleeps", "id"),
        "workouts": unseen(named["workouts"].filter("start is not null"), "workouts", "id"),
        "recoveries": unseen(named["recoveries"], "recoveries", "cycle_id"),
        "observations": unseen(canonical.eligible_lab_rows(labs), "observations", "id"),
    }
    sleeps = canonical.canonical_sleep_sessions(fresh["sleeps"], ids)
    facts = {
        "sleep_sessions": sleeps.select(*SLEEP_COLUMNS),
        "workouts": canonical.canonical_workouts(fresh["workouts"], ids).select(*WORKOUT_COLUMNS),
        "biometrics_vitals": canonical.canonical_respiratory_vitals(sleeps).unionByName(
            canonical.canonical_recovery_vitals(fresh["recoveries"], ids, utc_literal(as_of))),
        "lab_results": canonical.canonical_lab_results(fresh["observations"], ids),
    }
    keys = common.union_all([rows.select(F.lit(kind).alias("kind"), F.col("cycle_id" if kind == "recoveries" else "id").cast("string").alias("key"))
                             .distinct() for kind, rows in fresh.items()])
    for name, rows in facts.items():
        store.replace(name, rows.withColumn("part", F.lit(part)))
    store.replace("quarantine", without_a_user(records, labs).withColumn("part", F.lit(part)))
    store.replace("loaded_keys", keys.withColumn("part", F.lit(part)))
    store.commit()
    return {name: store.read_parts(name, [part]) for name in FACTS}


def without_a_user(records: DataFrame, labs: DataFrame) -> DataFrame:
    """Valid records that name no user, for the quarantine."""
    row = lambda source, resource, reason: [F.lit(source).alias("source"), "seq", resource.alias("resource"),
                                            F.array(F.lit(reason)).alias("reasons"), "batch_id", F.col("raw").alias("payload")]
    named = F.coalesce(F.col("subject_reference").startswith("Patient/"), F.lit(False))
    return records.filter(user_of().isNull()).select(*row("wearable", F.col("resource"), "missing:user_id")).unionByName(
        labs.filter(~named).select(*row("lab", F.lit("Observation"), "missing:subject.reference")))


def fact_keys(facts: dict[str, DataFrame]) -> DataFrame:
    """One row for each fact: its table, source key, vital type (empty in other tables) and user."""
    return common.union_all([df.select(
        F.lit(name).alias("table_name"), "source_system", "raw_source_id",
        (F.col("type") if name == "biometrics_vitals" else F.lit("")).alias("type"), "internal_user_id") for name, df in facts.items()])


def canonical_load(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the canonical tables after one load of everything landed."""
    store = TableStore(spark, label="canonical")
    facts = load(store, common.records(spark, folder), common.feed(spark, folder), landing.identity_map(spark, folder))
    return common.union_all([df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
                             for name, df in {"user_identity": store.read("user_identity"), **facts}.items()])


def canonical_next_load(spark: SparkSession, folder: str, split: int = common.INCREMENTAL_SPLIT) -> DataFrame:
    """The facts that the batches from June 2025 on add to canonical tables loaded before."""
    store = TableStore(spark, label="canonical-loads")
    records, feed, known = common.records(spark, folder), common.feed(spark, folder), landing.identity_map(spark, folder)
    earlier = F.col("batch_id") < split
    load(store, records.filter(earlier), feed.filter(earlier), known)
    return fact_keys(load(store, records.filter(~earlier), feed.filter(~earlier), known))
