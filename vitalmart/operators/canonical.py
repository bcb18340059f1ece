"""The canonical layer: stable identities and source-keyed fact tables.

Facts are first-write-wins per source record key and carry the internal user
id from the identity table, which is joined on ``(source_system,
source_user_id)``; the identity table has one row per user, so adaptive
execution broadcasts it when it is small and shuffles it when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalmart.functions.numbers import interval_minutes_truncated, millis_to_minutes_half_even
from vitalmart.operators.ordering import ordered_index
from vitalmart.operators.staging import with_event_time
from vitalmart.session import checkpoint_root

IDENTITY_COLUMNS = ["internal_user_id", "source_system", "source_user_id", "email", "first_name", "last_name",
                    "first_seen", "last_seen"]

RECOVERY_VITALS = [("resting_hr", "recovery_resting_heart_rate", "bpm"),
                   ("hrv_rmssd", "recovery_hrv_rmssd_milli", "ms"),
                   ("spo2_pct", "recovery_spo2_percentage", "percent"),
                   ("skin_temp_celsius", "recovery_skin_temp_celsius", "C"),
                   ("recovery_score", "recovery_score_value", "score")]

VITAL_COLUMNS = ["source_system", "raw_source_id", "type", "internal_user_id", "recorded_at", "value_num", "unit"]


def first_arrival(rows: DataFrame, key: str) -> DataFrame:
    """Per key the arrival with the smallest ``(batch_id, seq)``, whole."""
    others = [c for c in rows.columns if c != key]
    return (rows.groupBy(key).agg(F.min_by(F.struct(*others), F.struct("batch_id", "seq")).alias("_r"))
            .select(key, "_r.*"))


def user_sightings(whoop_rows: DataFrame, quest_rows: DataFrame) -> DataFrame:
    """One row per record naming a user: system, user id text, arrival, time seen and profile names."""
    return whoop_rows.select(
        F.lit("whoop").alias("source_system"), F.col("user_id").cast("string").alias("source_user_id"),
        "batch_id", "seq", F.col("fetched_at").alias("seen_at"), "email", "first_name", "last_name"
    ).unionByName(quest_rows.select(
        F.lit("quest").alias("source_system"), F.col("patient_id").alias("source_user_id"), "batch_id", "seq",
        F.col("received_at").alias("seen_at"), F.lit(None).cast("string").alias("email"),
        F.lit(None).cast("string").alias("first_name"), F.lit(None).cast("string").alias("last_name")))


def resolve_identities(prior: DataFrame, sightings: DataFrame) -> DataFrame:
    """Next identity table: prior ids kept, new users numbered after the prior maximum.

    Names and email come from the latest sighting where each is non-NULL (column
    by column), else the prior value.  ``last_seen`` only moves forward.
    """
    order = F.struct("batch_id", "seq")

    def latest(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order))

    seen = (sightings.filter(F.col("source_user_id").isNotNull())
            .groupBy("source_system", "source_user_id")
            .agg(F.min("batch_id").alias("_first_batch"), F.min("seen_at").alias("_first_seen"),
                 F.max("seen_at").alias("_last_seen"), latest("email").alias("_email"),
                 latest("first_name").alias("_first_name"), latest("last_name").alias("_last_name")))
    p = prior.select(*IDENTITY_COLUMNS)
    both = p.join(seen, ["source_system", "source_user_id"], "full_outer")
    merged = both.select(
        "internal_user_id", "source_system", "source_user_id",
        F.coalesce("_email", "email").alias("email"), F.coalesce("_first_name", "first_name").alias("first_name"),
        F.coalesce("_last_name", "last_name").alias("last_name"),
        F.coalesce("first_seen", "_first_seen").alias("first_seen"),
        F.greatest("last_seen", "_last_seen").alias("last_seen"), "_first_batch")
    checkpoint_root(prior.sparkSession)
    merged = merged.checkpoint()  # read twice below
    known = merged.filter(F.col("internal_user_id").isNotNull()).drop("_first_batch")
    fresh = merged.filter(F.col("internal_user_id").isNull()).drop("internal_user_id")
    top = prior.agg(F.max("internal_user_id")).collect()[0][0] or 0
    numbered = ordered_index(fresh, ["_first_batch", "source_system", "source_user_id"], "internal_user_id",
                             offset=int(top))
    return known.unionByName(numbered.drop("_first_batch").select(*IDENTITY_COLUMNS)).select(*IDENTITY_COLUMNS)


def _with_user(rows: DataFrame, identities: DataFrame, system: str, user: Column) -> DataFrame:
    ids = identities.filter(F.col("source_system") == system).select(
        F.col("source_user_id").alias("_uid"), "internal_user_id")
    return rows.withColumn("_uid", user).join(ids, "_uid", "left").drop("_uid")


def canonical_sleep_sessions(valid_sleeps: DataFrame, identities: DataFrame) -> DataFrame:
    """First valid arrival of each sleep with a user and a start, in canonical units."""
    eligible = valid_sleeps.filter(F.col("user_id").isNotNull() & F.col("start").isNotNull())
    first = first_arrival(eligible.drop("reasons", "is_object"), "id")
    rows = _with_user(first, identities, "whoop", F.col("user_id").cast("string"))
    return rows.select(
        F.lit("whoop").alias("source_system"), F.col("id").alias("raw_source_id"), "internal_user_id",
        F.col("start").alias("start_time"), F.col("end").alias("end_time"),
        interval_minutes_truncated(F.col("start"), F.col("end")).alias("duration_minutes"),
        F.col("sleep_efficiency_percentage").alias("efficiency_pct"),
        millis_to_minutes_half_even(F.col("sleep_stage_total_rem_sleep_time_milli")).alias("rem_minutes"),
        millis_to_minutes_half_even(F.col("sleep_stage_total_slow_wave_sleep_time_milli")).alias("deep_minutes"),
        millis_to_minutes_half_even(F.col("sleep_stage_total_light_sleep_time_milli")).alias("light_minutes"),
        millis_to_minutes_half_even(F.col("sleep_stage_total_awake_time_milli")).alias("awake_minutes"),
        F.col("sleep_respiratory_rate").alias("respiratory_rate"), F.col("raw"))


def canonical_respiratory_vitals(sleep_sessions: DataFrame) -> DataFrame:
    """A respiratory-rate vital at the start of each canonical sleep with a non-zero rate."""
    rows = sleep_sessions.filter(F.col("respiratory_rate").isNotNull() & (F.col("respiratory_rate") != 0))
    return rows.select(F.lit("whoop").alias("source_system"), "raw_source_id",
                       F.lit("respiratory_rate").alias("type"), "internal_user_id",
                       F.col("start_time").alias("recorded_at"), F.col("respiratory_rate").alias("value_num"),
                       F.lit("breaths/min").alias("unit"))


def canonical_workouts(valid_workouts: DataFrame, identities: DataFrame) -> DataFrame:
    """First valid arrival of each workout with a user and a start; energy stays in kilojoules."""
    eligible = valid_workouts.filter(F.col("user_id").isNotNull() & F.col("start").isNotNull())
    first = first_arrival(eligible.drop("reasons", "is_object"), "id")
    rows = _with_user(first, identities, "whoop", F.col("user_id").cast("string"))
    return rows.select(
        F.lit("whoop").alias("source_system"), F.col("id").alias("raw_source_id"), "internal_user_id",
        F.col("start").alias("start_time"), F.col("end").alias("end_time"), F.col("sport_name").alias("sport"),
        F.col("workout_average_heart_rate").alias("average_hr"), F.col("workout_max_heart_rate").alias("max_hr"),
        F.col("workout_strain").alias("strain"), F.col("workout_kilojoule").alias("energy_kj"),
        F.col("workout_distance_meter").alias("distance_m"),
        F.col("workout_altitude_gain_meter").alias("altitude_gain_m"),
        F.col("workout_altitude_change_meter").alias("altitude_change_m"), F.col("raw"))


def canonical_recovery_vitals(valid_recoveries: DataFrame, identities: DataFrame, as_of: Column) -> DataFrame:
    """Up to five vitals per first valid recovery with a user; zero values are kept."""
    eligible = valid_recoveries.filter(F.col("user_id").isNotNull())
    first = first_arrival(eligible.drop("reasons", "is_object"), "cycle_id")
    rows = _with_user(first, identities, "whoop", F.col("user_id").cast("string"))
    rows = with_event_time(rows, "raw", as_of).withColumn("recorded_at", F.col("_event.event_time"))
    long = rows.select("cycle_id", "internal_user_id", "recorded_at",
                       *[F.col(src).alias(name) for name, src, _ in RECOVERY_VITALS]).unpivot(
        ["cycle_id", "internal_user_id", "recorded_at"], [n for n, _, _ in RECOVERY_VITALS], "type", "value_num")
    units = F.create_map(*[F.lit(x) for name, _, unit in RECOVERY_VITALS for x in (name, unit)])
    return long.filter(F.col("value_num").isNotNull()).select(
        F.lit("whoop").alias("source_system"), F.col("cycle_id").cast("string").alias("raw_source_id"), "type",
        "internal_user_id", "recorded_at", "value_num", F.element_at(units, F.col("type")).alias("unit"))


def eligible_lab_rows(typed_observations: DataFrame) -> DataFrame:
    """Valid observations whose subject is a Patient reference."""
    return typed_observations.filter((F.size("reasons") == 0) & F.col("subject_reference").startswith("Patient/"))


def canonical_lab_results(typed_observations: DataFrame, identities: DataFrame) -> DataFrame:
    """First eligible arrival of each observation with the patient's internal id."""
    eligible = eligible_lab_rows(typed_observations).drop("reasons")
    first = first_arrival(eligible, "id")
    rows = _with_user(first, identities, "quest", F.col("patient_id"))
    test_name = F.coalesce(F.col("code_display"), F.when(F.col("has_coding"), F.col("code_text")))
    return rows.select(
        F.lit("quest").alias("source_system"), F.col("id").alias("raw_source_id"), "internal_user_id",
        F.col("code").alias("loinc_code"), test_name.alias("test_name"),
        F.col("effective_datetime").alias("collected_at"), "value_num", "value_text", "unit", "reference_low",
        "reference_high", "abnormal_flag")
