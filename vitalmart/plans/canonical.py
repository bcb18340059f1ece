"""Jobs of the canonical layer: identities, keyed facts and the vitals timeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalmart.operators import canonical
from vitalmart.operators import observations as obs
from vitalmart.operators.records import of_resource, typed_feed
from vitalmart.plans import common
from vitalmart.plans.store import TableStore
from vitalmart.sources import landing

# Resources whose records name a user of the canonical layer.
RESOURCES = ("profile", "sleeps", "recoveries", "workouts")
SLEEP_COLUMNS = ["source_system", "raw_source_id", "internal_user_id", "start_time", "end_time", "duration_minutes",
                 "efficiency_pct", "rem_minutes", "deep_minutes", "light_minutes", "awake_minutes",
                 "respiratory_rate"]
WORKOUT_COLUMNS = ["source_system", "raw_source_id", "internal_user_id", "start_time", "end_time", "sport",
                   "average_hr", "max_hr", "strain", "energy_kj", "distance_m", "altitude_gain_m",
                   "altitude_change_m"]


def typed_sources(store: TableStore, records: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid wearable records of all resources that name users, and valid lab observations, each typed once and stored."""
    valid = F.size("reasons") == 0
    labs = store.write("typed_observations", obs.typed_observations(feed))
    return common.typed_arrivals(store, records, RESOURCES).filter(valid), labs.filter(valid)


def user_of() -> Column:
    """The user that a typed wearable record names, whatever its resource."""
    return F.coalesce(*[F.col(f"{r}.user_id") for r in RESOURCES])


def next_identities(prior: DataFrame, records: DataFrame, labs: DataFrame) -> DataFrame:
    """Next identity table from the prior map and every user that a valid record names."""
    named = records.select("batch_id", "seq", "fetched_at", user_of().alias("user_id"), "profile.email", "profile.first_name", "profile.last_name")
    return canonical.resolve_identities(prior, canonical.user_sightings(named, canonical.eligible_lab_rows(labs)))


def _sources_and_users(spark: SparkSession, folder: str, label: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed records, lab observations and the identity table, all stored."""
    store = TableStore(spark, label=label)
    records, labs = typed_sources(store, common.records(spark, folder), common.feed(spark, folder))
    return records, labs, store.write("user_identity", next_identities(landing.identity_map(spark, folder), records, labs))


def resolve_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Stable internal ids for every source user, written as the next identity table."""
    valid = F.size("reasons") == 0
    records = typed_feed(common.records(spark, folder), RESOURCES).filter(valid)
    labs = obs.typed_observations(common.feed(spark, folder)).filter(valid)
    return TableStore(spark, label="identity").write(
        "user_identity", next_identities(landing.identity_map(spark, folder), records, labs))


def canonical_sleep_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical sleep sessions keyed by source id, first write wins."""
    records, _, ids = _sources_and_users(spark, folder, "canonical-sleeps")
    return canonical.canonical_sleep_sessions(of_resource(records, "sleeps"), ids).select(*SLEEP_COLUMNS)


def canonical_respiratory_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Respiratory-rate vitals of canonical sleeps with a non-zero rate."""
    return canonical.canonical_respiratory_vitals(canonical_sleep_sessions(spark, folder))


def canonical_workouts(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical workouts keyed by source id, first write wins."""
    records, _, ids = _sources_and_users(spark, folder, "canonical-workouts")
    return canonical.canonical_workouts(of_resource(records, "workouts"), ids).select(*WORKOUT_COLUMNS)


def canonical_recovery_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five vitals per recovery keyed by cycle id and type."""
    records, _, ids = _sources_and_users(spark, folder, "canonical-recoveries")
    return canonical.canonical_recovery_vitals(of_resource(records, "recoveries"), ids, common.as_of())


def canonical_lab_results(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical lab results from observations with a Patient subject."""
    _, labs, ids = _sources_and_users(spark, folder, "canonical-labs")
    return canonical.canonical_lab_results(labs, ids)


def user_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """All canonical vitals: respiratory rates of sleeps and the measures of recoveries."""
    records, _, ids = _sources_and_users(spark, folder, "canonical-vitals")
    sleeps = canonical.canonical_sleep_sessions(of_resource(records, "sleeps"), ids)
    return canonical.canonical_respiratory_vitals(sleeps).unionByName(
        canonical.canonical_recovery_vitals(of_resource(records, "recoveries"), ids, common.as_of()))


def user_vitals_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count, minimum, maximum and mean of each user's canonical vitals by type."""
    return (user_vitals(spark, folder).groupBy("internal_user_id", F.to_date("recorded_at").alias("day"), "type")
            .agg(F.count(F.lit(1)).alias("n"), F.min("value_num").alias("min_value"),
                 F.max("value_num").alias("max_value"), F.avg("value_num").alias("mean_value")))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per source, resource and reason."""
    from vitalmart.operators.raw_tables import quarantine
    from vitalmart.plans.lab import lab_quarantine

    rejected = quarantine(common.arrivals(spark, folder)).unionByName(lab_quarantine(common.feed(spark, folder)))
    return (rejected.select("source", "resource", "seq", F.explode("reasons").alias("reason"))
            .groupBy("source", "resource", "reason")
            .agg(F.count(F.lit(1)).alias("records"), F.min("seq").alias("first_seq")))
