"""Staging projections over the raw tables: renames, unit changes and score reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalmart.functions.json_fields import Field, typed_value, with_parsed
from vitalmart.functions.numbers import millis_to_minutes_truncated
from vitalmart.functions.times import is_iso_instant, iso_timestamp


def _score(doc: Column, name: str, kind: str) -> Column:
    return typed_value(doc, Field(name, name, kind))


def stage_sleeps(sleeps: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per raw sleep with stage times in truncated minutes."""
    return sleeps.select(
        F.col("id").alias("raw_id"), "user_id",
        F.col("start").alias("start_time"), F.col("end").alias("end_time"),
        F.col("sleep_efficiency_percentage").alias("efficiency_pct"),
        F.col("sleep_respiratory_rate").alias("respiratory_rate"),
        millis_to_minutes_truncated(F.col("sleep_stage_total_rem_sleep_time_milli")).alias("rem_minutes"),
        millis_to_minutes_truncated(F.col("sleep_stage_total_slow_wave_sleep_time_milli")).alias("deep_minutes"),
        millis_to_minutes_truncated(F.col("sleep_stage_total_light_sleep_time_milli")).alias("light_minutes"),
        millis_to_minutes_truncated(F.col("sleep_stage_total_awake_time_milli")).alias("awake_minutes"),
        "raw", *carry)


def stage_workouts(workouts: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per raw workout with seven measures read from the stored score JSON."""
    doc = F.col("_score_doc")
    return with_parsed(workouts, "score", "_score_doc").select(
        F.col("id").alias("raw_id"), "user_id",
        F.col("start").alias("start_time"), F.col("end").alias("end_time"),
        F.col("sport_name").alias("sport"),
        _score(doc, "average_heart_rate", "int").alias("average_hr"),
        _score(doc, "max_heart_rate", "int").alias("max_hr"),
        _score(doc, "strain", "double").alias("strain"),
        _score(doc, "kilojoule", "double").alias("energy_kj"),
        _score(doc, "distance_meter", "double").alias("distance_m"),
        _score(doc, "altitude_gain_meter", "double").alias("altitude_gain_m"),
        _score(doc, "altitude_change_meter", "double").alias("altitude_change_m"),
        "raw", *carry)


def stage_recoveries(recoveries: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per raw recovery; five measures from the score JSON; the cycle id is the row id."""
    doc = F.col("_score_doc")
    return with_parsed(recoveries, "score", "_score_doc").select(
        F.col("cycle_id").alias("raw_id"), "user_id",
        _score(doc, "recovery_score", "double").alias("recovery_score"),
        _score(doc, "resting_heart_rate", "double").alias("resting_hr"),
        _score(doc, "hrv_rmssd_milli", "double").alias("hrv_rmssd"),
        _score(doc, "spo2_percentage", "double").alias("spo2_pct"),
        _score(doc, "skin_temp_celsius", "double").alias("skin_temp_celsius"),
        "raw", *carry)


def stage_observations(observations: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Raw observations renamed for the lab mart; the code system is dropped."""
    return observations.select(
        F.col("id").alias("raw_id"), "patient_id", "code",
        F.col("code_display").alias("test_name"),
        F.col("effective_datetime").alias("collected_at"),
        "value_num", "value_text", "unit", "reference_low", "reference_high", "abnormal_flag",
        "raw", *carry)


def with_event_time(df: DataFrame, raw_col: str, as_of: Column, name: str = "_event") -> DataFrame:
    """Add ``name`` = ``recovery_event_time`` of the payload in ``raw_col``, parsing it once."""
    parsed = with_parsed(df, raw_col, "_event_doc")
    return parsed.withColumn(name, recovery_event_time(F.col("_event_doc"), as_of)).drop("_event_doc")


def recovery_event_time(doc: Column, as_of: Column) -> Column:
    """Struct ``(event_time, source)``: first valid of created_at, updated_at, else ``as_of``.

    ``doc`` is the parsed payload.  A candidate counts only when it is an ISO-8601
    instant with a full date, time to seconds and a zone; empty, time-only or
    impossible text is passed over.
    """
    created = F.try_variant_get(doc, "$.created_at", "string")
    updated = F.try_variant_get(doc, "$.updated_at", "string")
    created_ok = F.coalesce(is_iso_instant(created), F.lit(False))
    updated_ok = F.coalesce(is_iso_instant(updated), F.lit(False))
    time = (F.when(created_ok, iso_timestamp(created))
            .when(updated_ok, iso_timestamp(updated))
            .otherwise(as_of))
    source = (F.when(created_ok, F.lit("created_at"))
              .when(updated_ok, F.lit("updated_at"))
              .otherwise(F.lit("as_of")))
    return F.struct(time.alias("event_time"), source.alias("source"))
