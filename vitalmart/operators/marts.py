"""The four reporting marts, computed from staged rows.

Each mart function maps staged rows to mart rows; loading them into an existing
mart (high-water filter, replace by key, new columns) lives in ``incremental``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalmart.functions.keys import lab_key_text, md5_hex, vital_key_text
from vitalmart.functions.numbers import interval_minutes_rounded, kilojoules_to_kcal, pg_double_text
from vitalmart.operators.staging import with_event_time

# Vital metrics of a recovery and their units.
VITAL_UNITS = {
    "resting_hr": "bpm",
    "hrv_rmssd": "ms",
    "spo2_pct": "percent",
    "skin_temp_celsius": "C",
    "recovery_score": "score",
}


@dataclass(frozen=True)
class MartSpec:
    """Name, unique key and incremental time column of a mart."""

    name: str
    key: str
    time: str


SLEEP_SESSIONS = MartSpec("unified_sleep_sessions", "whoop_sleep_id", "start_time")
WORKOUTS = MartSpec("unified_workouts", "whoop_workout_id", "start_time")
VITALS = MartSpec("unified_vitals", "vital_key", "measure_time")
LAB_RESULTS = MartSpec("unified_lab_results", "lab_result_key", "collected_at")
MARTS = (SLEEP_SESSIONS, WORKOUTS, VITALS, LAB_RESULTS)


def mart_sleep_sessions(staged: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per staged sleep, naps included, with its duration in minutes."""
    return staged.select(
        F.col("raw_id").alias("whoop_sleep_id"), "user_id", "start_time", "end_time",
        interval_minutes_rounded(F.col("start_time"), F.col("end_time")).alias("duration_minutes"),
        "efficiency_pct", "respiratory_rate", "rem_minutes", "deep_minutes", "light_minutes",
        "awake_minutes", "raw", *carry)


def mart_workouts(staged: DataFrame, carry: Sequence[str] = (), with_calories: bool = True) -> DataFrame:
    """One row per staged workout with calories; ``score`` holds the whole payload."""
    cols: list[Column | str] = [F.col("raw_id").alias("whoop_workout_id"), "user_id", "start_time",
                                "end_time", "sport"]
    if with_calories:
        cols.append(kilojoules_to_kcal(F.col("energy_kj")).alias("calories"))
    cols += [F.col("average_hr").alias("avg_heart_rate"), F.col("max_hr").alias("max_heart_rate"),
             F.col("raw").alias("score"), *carry]
    return staged.select(*cols)


def mart_vitals(staged: DataFrame, as_of: Column, carry: Sequence[str] = ()) -> DataFrame:
    """Each staged recovery becomes one row per non-NULL metric, with a hashed key.

    The five metrics are unpivoted in one pass over the recoveries, so the raw
    table is scanned once however many metrics there are.
    """
    timed = with_event_time(staged, "raw", as_of).withColumn("measure_time", F.col("_event.event_time"))
    long = timed.unpivot(
        ["user_id", "measure_time", *carry],
        list(VITAL_UNITS),
        "metric", "value",
    ).filter(F.col("value").isNotNull())
    unit = F.element_at(F.create_map(*[F.lit(x) for kv in VITAL_UNITS.items() for x in kv]), F.col("metric"))
    return long.select(
        md5_hex(vital_key_text(F.col("user_id"), F.col("metric"), F.col("measure_time"))).alias("vital_key"),
        "user_id", "measure_time", "metric", "value", unit.alias("unit"), F.lit("whoop").alias("source"),
        *carry)


def mart_lab_results(staged: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per staged observation with a hashed key and a single text value."""
    return staged.select(
        md5_hex(lab_key_text(F.col("patient_id"), F.col("collected_at"), F.col("code"))).alias("lab_result_key"),
        F.col("patient_id").alias("user_id"), "collected_at", "code", "test_name",
        F.coalesce(pg_double_text(F.col("value_num")), F.col("value_text")).alias("value_text"),
        "unit", "reference_low", "reference_high", "abnormal_flag", *carry)
