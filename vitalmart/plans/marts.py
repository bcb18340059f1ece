"""Staging, marts, incremental loads and the mart data tests."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalmart.operators import incremental, marts, quality, staging
from vitalmart.operators.raw_tables import raw_value_columns
from vitalmart.operators.records import typed_records
from vitalmart.operators import observations as obs
from vitalmart.plans import common
from vitalmart.plans.store import TableStore

MART_COLUMNS = {
    "unified_sleep_sessions": ["whoop_sleep_id", "user_id", "start_time", "end_time", "duration_minutes",
                               "efficiency_pct", "respiratory_rate", "rem_minutes", "deep_minutes",
                               "light_minutes", "awake_minutes", "raw"],
    "unified_workouts": ["whoop_workout_id", "user_id", "start_time", "end_time", "sport", "calories",
                         "avg_heart_rate", "max_heart_rate", "score"],
    "unified_vitals": ["vital_key", "user_id", "measure_time", "metric", "value", "unit", "source"],
    "unified_lab_results": ["lab_result_key", "user_id", "collected_at", "code", "test_name", "value_text",
                            "unit", "reference_low", "reference_high", "abnormal_flag"],
}


def _as_of():
    return common.as_of()


# staged-row -> mart-row functions taking the raw table and columns to carry along
def sleep_mart_of(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    return marts.mart_sleep_sessions(staging.stage_sleeps(raw, carry), carry)


def workout_mart_of(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    return marts.mart_workouts(staging.stage_workouts(raw, carry), carry)


def vital_mart_of(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    return marts.mart_vitals(staging.stage_recoveries(raw, carry), _as_of(), carry)


def lab_mart_of(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    return marts.mart_lab_results(staging.stage_observations(raw, carry), carry)


MART_BUILDERS: dict[str, tuple[marts.MartSpec, Callable[..., DataFrame], str]] = {
    "unified_sleep_sessions": (marts.SLEEP_SESSIONS, sleep_mart_of, "sleeps"),
    "unified_workouts": (marts.WORKOUTS, workout_mart_of, "workouts"),
    "unified_vitals": (marts.VITALS, vital_mart_of, "recoveries"),
    "unified_lab_results": (marts.LAB_RESULTS, lab_mart_of, "observations"),
}


def stage_sleeps(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sleeps renamed, with stage times in truncated minutes."""
    return staging.stage_sleeps(common.raw_tables(spark, folder)["sleeps"])


def stage_workouts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw workouts with seven measures read from the stored score JSON."""
    return staging.stage_workouts(common.raw_tables(spark, folder)["workouts"])


def stage_recoveries(spark: SparkSession, folder: str) -> DataFrame:
    """Raw recoveries with five measures read from the stored score JSON."""
    return staging.stage_recoveries(common.raw_tables(spark, folder)["recoveries"])


def stage_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw observations renamed for the lab mart."""
    return staging.stage_observations(common.raw_observations(common.feed(spark, folder)))


def raw_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Raw tables feeding the marts after all batches."""
    tables = common.raw_tables(spark, folder)
    tables["observations"] = common.raw_observations(common.feed(spark, folder))
    return tables


def first_build(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All four marts computed from scratch over all data."""
    src = raw_sources(spark, folder)
    return {name: builder(src[source]) for name, (_, builder, source) in MART_BUILDERS.items()}


def _write_mart(spark: SparkSession, name: str, df: DataFrame, label: str) -> DataFrame:
    return TableStore(spark, label=label).write(name, df)


def mart_sleep_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sleep mart, first build over all batches, written and read back."""
    return _write_mart(spark, "unified_sleep_sessions", sleep_mart_of(common.raw_tables(spark, folder)["sleeps"]),
                       "mart-sleep")


def mart_workouts(spark: SparkSession, folder: str) -> DataFrame:
    """Workout mart, first build over all batches, written and read back."""
    return _write_mart(spark, "unified_workouts", workout_mart_of(common.raw_tables(spark, folder)["workouts"]),
                       "mart-workouts")


def mart_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Vitals mart, first build over all batches, written and read back."""
    return _write_mart(spark, "unified_vitals", vital_mart_of(common.raw_tables(spark, folder)["recoveries"]),
                       "mart-vitals")


def mart_lab_results(spark: SparkSession, folder: str) -> DataFrame:
    """Lab results mart, first build over the raw observations, written and read back."""
    raw = common.raw_observations(common.feed(spark, folder))
    return _write_mart(spark, "unified_lab_results", lab_mart_of(raw), "mart-lab")


def _arrivals_for(spark: SparkSession, folder: str, source: str) -> tuple[DataFrame, list[str], list[str]]:
    """Valid arrivals of a mart's source with their key and value columns."""
    if source == "observations":
        typed = obs.typed_observations(common.feed(spark, folder)).filter(F.size("reasons") == 0)
        values = [c for c in obs.OBSERVATION_COLUMNS if c not in ("seq", "batch_id", "id")]
        return typed, ["id"], values
    typed = typed_records(common.records(spark, folder), source).filter(F.size("reasons") == 0)
    key = "cycle_id" if source == "recoveries" else "id"
    return typed, [key], raw_value_columns(source)


def replayed_mart(spark: SparkSession, folder: str, name: str, split: int = common.INCREMENTAL_SPLIT
                  ) -> DataFrame:
    """Final mart after a first build below ``split`` and one incremental load per later batch."""
    spec, builder, source = MART_BUILDERS[name]
    rows, key, values = _arrivals_for(spark, folder, source)
    versions = incremental.versions_by_checkpoint(rows, key, values, split)
    return incremental.replay_loads(versions, builder, spec.key, spec.time)


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Four marts: first build on batches before June 2025, then daily strict incremental loads."""
    store = TableStore(spark, label="build-marts")
    out = []
    for name, (spec, _, _) in MART_BUILDERS.items():
        final = replayed_mart(spark, folder, name).select(*MART_COLUMNS[name])
        written = store.write(name, final)
        out.append(written.select(F.lit(name).alias("mart"), F.col(spec.key).cast("string").alias("row_key"),
                                  F.col(spec.time).alias("event_time")))
    store.commit()
    return common.union_all(out)


def built_marts(spark: SparkSession, folder: str, store: TableStore | None = None) -> dict[str, DataFrame]:
    """The incrementally built marts, written to a store."""
    store = store or TableStore(spark, label="marts")
    return {name: store.write(name, replayed_mart(spark, folder, name).select(*MART_COLUMNS[name]))
            for name in MART_BUILDERS}


def test_marts(spark: SparkSession, folder: str, raise_on_failure: bool = False) -> DataFrame:
    """The sixteen mart data tests over the incrementally built marts."""
    results = quality.mart_tests(built_marts(spark, folder))
    if raise_on_failure:
        quality.raise_on_failures(results)
    return results


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the twelve tested columns of the first-built marts."""
    return quality.check_not_null(first_build(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Mart keys that occur more than once in the first-built marts."""
    return quality.check_unique(first_build(spark, folder))


def check_identity_references(spark: SparkSession, folder: str) -> DataFrame:
    """Mart rows whose user has no entry in the identity map."""
    from vitalmart.sources import landing

    return quality.check_identity_references(first_build(spark, folder), landing.identity_map(spark, folder))


def _mart_below(spark: SparkSession, folder: str, name: str, below: int) -> DataFrame:
    spec, builder, source = MART_BUILDERS[name]
    if source == "observations":
        raw = common.raw_observations(common.feed(spark, folder).filter(F.col("batch_id") < below))
    else:
        raw = common.raw_tables(spark, folder, below_batch=below)[source]
    return builder(raw)


def incremental_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sleeps strictly after the maximum start of a sleep mart built before April 2025."""
    target = _mart_below(spark, folder, "unified_sleep_sessions", 20250401)
    source = staging.stage_sleeps(common.raw_tables(spark, folder)["sleeps"])
    return incremental.incremental_high_water(source, target, "start_time").select(
        F.col("raw_id").alias("whoop_sleep_id"), "start_time")


def incremental_replace_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """A workout mart built before April 2025 merged with one incremental batch over all data."""
    target = _mart_below(spark, folder, "unified_workouts", 20250401).withColumn("from_batch", F.lit(False))
    rows = workout_mart_of(common.raw_tables(spark, folder)["workouts"]).withColumn("from_batch", F.lit(True))
    batch = incremental.incremental_high_water(rows, target, "start_time")
    merged = incremental.incremental_replace_by_key(target, batch, "whoop_workout_id")
    return merged.select("whoop_workout_id", "start_time", "calories", "from_batch")


def append_new_columns(spark: SparkSession, folder: str) -> DataFrame:
    """An old workout mart without calories extended by a model that now has them."""
    old = _mart_below(spark, folder, "unified_workouts", 20250401).drop("calories")
    store = TableStore(spark, label="append-columns")
    old = store.write("unified_workouts", old)
    rows = workout_mart_of(common.raw_tables(spark, folder)["workouts"])
    merged = incremental.load_increment(old, rows, "whoop_workout_id", "start_time")
    written = store.write("unified_workouts", merged)
    return written.select("whoop_workout_id", "start_time", "calories")


def mart_full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Marts rebuilt from scratch, flagged by whether the incremental build has the same row."""
    store = TableStore(spark, label="full-rebuild")
    rebuilt = store.write_all(first_build(spark, folder))
    parts = []
    for name, (spec, _, _) in MART_BUILDERS.items():
        inc = (replayed_mart(spark, folder, name)
               .select(F.col(spec.key).cast("string").alias("row_key"), F.col(spec.time).alias("event_time"))
               .distinct().withColumn("in_incremental", F.lit(True)))
        full = rebuilt[name].select(F.lit(name).alias("mart"), F.col(spec.key).cast("string").alias("row_key"),
                                    F.col(spec.time).alias("event_time"))
        joined = full.join(inc, (full["row_key"] == inc["row_key"]) & full["event_time"].eqNullSafe(inc["event_time"]),
                           "left")
        parts.append(joined.select("mart", full["row_key"], full["event_time"],
                                   F.coalesce(F.col("in_incremental"), F.lit(False)).alias("in_incremental")))
    return common.union_all(parts)


def late_rows_missed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sleeps and workouts the incremental loads never picked up, or picked up with an older start."""
    tables = common.raw_tables(spark, folder)
    parts = []
    for table, name in (("sleeps", "unified_sleep_sessions"), ("workouts", "unified_workouts")):
        spec = MART_BUILDERS[name][0]
        mart = replayed_mart(spark, folder, name).select(F.col(spec.key).alias("id"),
                                                         F.col("start_time").alias("mart_start"))
        raw = tables[table].select("id", F.col("start").alias("raw_start"), F.col("first_batch_id").alias("first_batch"))
        joined = raw.join(mart, "id", "left")
        missed = joined.filter(F.col("raw_start").isNull() | F.col("mart_start").isNull() |
                               (F.col("mart_start") != F.col("raw_start")))
        parts.append(missed.select(F.lit(table).alias("table_name"), F.col("id").alias("record_key"), "raw_start",
                                   "first_batch"))
    return common.union_all(parts)


def mart_lookback_reload(spark: SparkSession, folder: str, lookback_days: int = 3) -> DataFrame:
    """Sleep mart loads that re-read a lookback window before the high-water mark.

    The versions current after each batch are staged once; the loads are then replayed together and the final mart
    is written once.
    """
    spec, builder, source = MART_BUILDERS["unified_sleep_sessions"]
    rows, key, values = _arrivals_for(spark, folder, source)
    store = TableStore(spark, label="lookback")
    versions = incremental.versions_by_checkpoint(rows, key, values, common.INCREMENTAL_SPLIT)
    staged = store.write("staged_versions", builder(versions, ["ck", "next_ck", "batch_id"]))
    final = incremental.replay_lookback_loads(staged, spec.key, spec.time, dt.timedelta(days=lookback_days))
    target = store.write("unified_sleep_sessions", final.drop("ck", "next_ck"))
    return target.select("whoop_sleep_id", "start_time", "duration_minutes", "batch_id")


def approx_vital_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of each vital metric (rank error well under 1%)."""
    vitals = vital_mart_of(common.raw_tables(spark, folder)["recoveries"])
    return vitals.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", 0.5, 10000).alias("p50"),
        F.percentile_approx("value", 0.95, 10000).alias("p95"))
