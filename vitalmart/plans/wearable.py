"""Jobs over the landed wearable feed: flatten, validate, load raw tables, audit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalmart.functions.json_fields import Field, is_object_doc, json_kind, typed_value, with_parsed
from vitalmart.functions.numbers import (
    interval_minutes_rounded,
    interval_minutes_truncated,
    interval_seconds,
    kilojoules_to_kcal,
    millis_to_minutes_half_even,
    millis_to_minutes_truncated,
)
from vitalmart.functions.times import utc_literal
from vitalmart.operators import changes
from vitalmart.operators.raw_tables import (
    BODY_VALUES,
    ingest_audit as audit_rows,
    load_raw_tables,
    load_resource,
    quarantine,
    table_keys,
)
from vitalmart.operators.records import (
    ACTIVITY_RESOURCES,
    RAW_TABLE_OF,
    by_resource,
    flattened,
    typed_records,
    value_columns,
)
from vitalmart.operators.staging import recovery_event_time
from vitalmart.plans import common
from vitalmart.plans.store import TableStore


def _flatten(spark: SparkSession, folder: str, resource: str, leading: list[str]) -> DataFrame:
    rows = flattened(common.arrivals(spark, folder), resource)
    return rows.select(*leading, *value_columns(resource), "raw")


def flatten_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile records as user id, email and names, exactly as sent, with the payload."""
    return _flatten(spark, folder, "profile", ["seq", "batch_id"])


def flatten_body(spark: SparkSession, folder: str) -> DataFrame:
    """Body measurements with the fetching account, since the payload names no user."""
    return _flatten(spark, folder, "body", ["seq", "batch_id", "account_id"])


def flatten_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle records: interval, score state, score JSON and four measures."""
    return _flatten(spark, folder, "cycles", ["seq", "batch_id"])


def flatten_sleeps(spark: SparkSession, folder: str) -> DataFrame:
    """Sleep records: interval, cycle, nap flag, score JSON and sixteen measures."""
    return _flatten(spark, folder, "sleeps", ["seq", "batch_id"])


def flatten_recoveries(spark: SparkSession, folder: str) -> DataFrame:
    """Recovery records: cycle and sleep ids, five measures and the calibrating flag."""
    return _flatten(spark, folder, "recoveries", ["seq", "batch_id"])


def flatten_workouts(spark: SparkSession, folder: str) -> DataFrame:
    """Workout records: interval, sport, legacy id, eight measures and six zone durations."""
    return _flatten(spark, folder, "workouts", ["seq", "batch_id"])


def route_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed record with the raw table its resource loads; unknown resources dropped.

    The routed rows are written partitioned by resource, so that a reader of one
    resource opens its folder only.
    """
    mapping = F.create_map(*[F.lit(x) for kv in RAW_TABLE_OF.items() for x in kv])
    routed = (common.arrivals(spark, folder)
              .filter(F.col("resource").isin(*RAW_TABLE_OF))
              .select("seq", "batch_id", "resource", F.element_at(mapping, F.col("resource")).alias("target_table"),
                      "payload"))
    store = TableStore(spark, label="route")
    return store.write("landing", routed, partition_by=["resource"]).select(
        "seq", "batch_id", "resource", "target_table", "payload")


def check_row_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected wearable and lab records with their sorted reasons, written to quarantine."""
    from vitalmart.plans.lab import lab_quarantine

    wearable = quarantine(common.arrivals(spark, folder))
    lab = lab_quarantine(common.feed(spark, folder))
    rejected = wearable.unionByName(lab)
    store = TableStore(spark, label="quarantine")
    written = store.write("quarantine", rejected, partition_by=["source"])
    return written.select("source", "seq", "resource", "reasons")


def upsert_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Raw cycles: per id the last valid arrival, whole, with first and last load times."""
    table = load_resource(common.records(spark, folder), "cycles")
    return table.select("id", "user_id", "start", "end", "score_state", "cycle_strain", "cycle_kilojoule",
                        "cycle_average_heart_rate", "cycle_max_heart_rate", "batch_id", "seq",
                        "created_at", "updated_at")


def keep_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The single latest body measurement."""
    return load_resource(common.records(spark, folder), "body").select(*BODY_VALUES, "batch_id", "seq")


def body_latest_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """The latest body measurement of each account."""
    rows = flattened(common.records(spark, folder), "body").select(*BODY_VALUES, "batch_id", "seq")
    return changes.keep_latest_snapshot(rows, BODY_VALUES, per=["account_id"]).select(
        *BODY_VALUES, "batch_id", "seq")


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Workouts loaded first-write-wins: the first valid arrival of each id stays."""
    table = load_resource(common.records(spark, folder), "workouts", first_wins=True)
    return table.select("id", "user_id", "sport_name", "start", "end", "workout_strain", "workout_kilojoule",
                        "batch_id", "seq")


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per known resource: records fetched, loaded and rejected, with a status."""
    return audit_rows(common.arrivals(spark, folder)).select(
        "resource", "fetched", "loaded", "rejected", "status", "first_error")


def ingest_wearable_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed batch into the six raw tables, with quarantine and audit written."""
    recs = common.records(spark, folder)
    store = TableStore(spark, label="ingest")
    typed = by_resource(common.typed_arrivals(store, recs))
    tables = store.write_all({RAW_TABLE_OF[r]: df for r, df in load_raw_tables(recs, typed=typed).items()})
    store.write("quarantine", quarantine(recs, typed=typed))
    store.write("ingest_audit", audit_rows(recs, typed=typed))
    return table_keys({r: tables[RAW_TABLE_OF[r]] for r in RAW_TABLE_OF})


def window_rows(typed: Mapping[str, DataFrame], resources: Sequence[str], since: str, until: str) -> dict[str, DataFrame]:
    """Typed records of the chosen resources whose start lies in ``[since, until)``.

    Profile and body ignore the window.  Recoveries carry no start of their own and use the start of their cycle (the
    latest valid cycle arrival), so ``typed`` must hold the cycles for them.
    """
    inside = changes.in_window(F.col("start"), utc_literal(since), utc_literal(until))
    rows = {r: typed[r].filter(inside) if r in ("cycles", "sleeps", "workouts") else typed[r] for r in resources}
    if "recoveries" in rows:
        cycles = load_resource(None, "cycles", typed=typed["cycles"]).filter(inside).select(F.col("id").alias("cycle_id"))
        rows["recoveries"] = rows["recoveries"].join(cycles, "cycle_id", "left_semi")
    return rows


def typed_for_window(store: TableStore, recs: DataFrame, resources: Sequence[str]) -> dict[str, DataFrame]:
    """The chosen resources, and the cycles that recoveries need, typed in one pass.  An unknown name is an error."""
    unknown = [r for r in resources if r not in RAW_TABLE_OF]
    if unknown:
        raise ValueError(f"unknown resources: {unknown}")
    needed = sorted({*resources, *(["cycles"] if "recoveries" in resources else [])})
    return by_resource(common.typed_arrivals(store, recs, needed), needed)


def scan_resource_window(spark: SparkSession, folder: str) -> DataFrame:
    """Records of cycles, sleeps, workouts, recoveries and profile starting in March 2025."""
    resources = ["cycles", "sleeps", "workouts", "recoveries", "profile"]
    typed = typed_for_window(TableStore(spark, label="window-scan"), common.records(spark, folder), resources)
    rows = window_rows(typed, resources, "2025-03-01T00:00:00Z", "2025-04-01T00:00:00Z")
    return common.union_all([df.select("seq", "batch_id", F.lit(r).alias("resource"), F.col("raw").alias("payload")) for r, df in rows.items()])


def ingest_window(recs: DataFrame, resources: Sequence[str], since: str, until: str, store: TableStore) -> dict[str, DataFrame]:
    """Load the chosen resources for a start window into raw tables; others stay empty."""
    chosen = window_rows(typed_for_window(store, recs, resources), resources, since, until)
    store.write("quarantine", quarantine(recs, resources, chosen))
    store.write("ingest_audit", audit_rows(recs, resources, chosen))
    return store.write_all({RAW_TABLE_OF[r]: df for r, df in load_raw_tables(recs, resources, typed=chosen).items()})


def ingest_wearable_window(spark: SparkSession, folder: str) -> DataFrame:
    """Sleeps, workouts and recoveries of March 2025 loaded into empty raw tables."""
    resources = ["sleeps", "workouts", "recoveries"]
    written = ingest_window(common.records(spark, folder), resources, "2025-03-01T00:00:00Z", "2025-04-01T00:00:00Z",
                            TableStore(spark, label="window"))
    return table_keys({r: written[RAW_TABLE_OF[r]] for r in resources})


def _activity_keys(tables: dict[str, DataFrame], with_order: bool) -> DataFrame:
    keys = table_keys(tables)
    return keys if with_order else keys.select("table_name", "record_key")


def delete_activity_window(spark: SparkSession, folder: str) -> DataFrame:
    """Raw activity tables after deleting the first week of June 2025."""
    tables = common.raw_tables(spark, folder)
    after = changes.delete_activity_window(tables["cycles"], tables["sleeps"], tables["workouts"],
                                           tables["recoveries"], utc_literal("2025-06-01T00:00:00Z"),
                                           utc_literal("2025-06-08T00:00:00Z"))
    store = TableStore(spark, label="delete-window")
    written = store.write_all(after)
    return _activity_keys({r: written[r] for r in ACTIVITY_RESOURCES}, with_order=False)


def refresh_window(typed: Mapping[str, DataFrame], current: dict[str, DataFrame], lo, hi, fetch_until: int
                   ) -> dict[str, DataFrame]:
    """Replace the activity of ``[lo, hi)`` with the records fetched for it, then upsert.

    Only the four activity resources are cleared and re-fetched.  Recoveries are
    fetched by their cycle's start in the cycles table after the fetch is loaded.
    ``typed`` holds the typed records of each resource; they are read more than once.
    """
    cleared = changes.delete_activity_window(current["cycles"], current["sleeps"], current["workouts"],
                                             current["recoveries"], lo, hi)
    fetchable = {r: rows.filter((F.col("batch_id") <= fetch_until) & (F.size("reasons") == 0)) for r, rows in typed.items()}
    next_tables = {r: changes.upsert_last_wins(cleared[r], fetchable[r].filter(changes.in_window(F.col("start"), lo, hi)),
                                               ["id"], _values(r)) for r in ("cycles", "sleeps", "workouts")}
    cycle_starts = next_tables["cycles"].select(F.col("id").alias("_cid"), F.col("start").alias("_cstart"))
    rec = fetchable["recoveries"]
    rec = (rec.join(cycle_starts, rec["cycle_id"] == cycle_starts["_cid"])
           .filter(changes.in_window(F.col("_cstart"), lo, hi)).drop("_cid", "_cstart"))
    next_tables["recoveries"] = changes.upsert_last_wins(cleared["recoveries"], rec, ["cycle_id"],
                                                         _values("recoveries"))
    return next_tables


def _values(resource: str) -> list[str]:
    from vitalmart.operators.raw_tables import raw_value_columns

    return raw_value_columns(resource)


def refresh_previous_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily refresh at 2025-07-01 01:00 UTC: replace 2025-06-30 with a fresh fetch."""
    recs = common.records(spark, folder)
    as_of = utc_literal("2025-07-01T01:00:00Z")
    lo = F.date_trunc("day", as_of) - F.expr("INTERVAL 1 DAY")
    hi = F.date_trunc("day", as_of)
    store = TableStore(spark, label="refresh")
    typed = common.typed_records(store, recs.filter(F.col("batch_id") <= 20250701), ACTIVITY_RESOURCES)
    before = {r: rows.filter(F.col("batch_id") < 20250701) for r, rows in typed.items()}
    current = store.write_all(load_raw_tables(None, ACTIVITY_RESOURCES, typed=before))
    nxt = refresh_window(typed, current, lo, hi, fetch_until=20250701)
    written = store.write_all(nxt)
    return _activity_keys({r: written[r] for r in ACTIVITY_RESOURCES}, with_order=True)


def reset_tables(spark: SparkSession, folder: str, mode: str = "activity") -> DataFrame:
    """Row counts after emptying the activity tables (``activity``) or those and the user tables (``all``)."""
    from vitalmart.plans.lab import raw_observation_table

    recs = common.records(spark, folder)
    tables = {RAW_TABLE_OF[r]: df for r, df in load_raw_tables(recs).items()}
    tables["observations"] = raw_observation_table(common.feed(spark, folder))
    emptied = ["cycles", "sleeps", "recoveries", "workouts"]
    if mode == "all":
        emptied += ["user_basic_profile", "user_body_measurement"]
    elif mode != "activity":
        raise ValueError(f"unknown reset mode {mode!r}")
    store = TableStore(spark, label="reset")
    nxt = {name: (df.limit(0) if name in emptied else df) for name, df in tables.items()}
    written = store.write_all(nxt)
    order = ["cycles", "sleeps", "recoveries", "workouts", "user_basic_profile", "user_body_measurement",
             "observations"]
    return common.union_all([written[n].agg(F.count(F.lit(1)).alias("row_count"))
                             .select(F.lit(n).alias("table_name"), "row_count") for n in order])


def orphan_recoveries(spark: SparkSession, folder: str) -> DataFrame:
    """Raw recoveries whose cycle id matches no raw cycle."""
    tables = load_raw_tables(common.records(spark, folder), ["cycles", "recoveries"])
    cycles = tables["cycles"].select(F.col("id").alias("cycle_id"))
    return tables["recoveries"].join(cycles, "cycle_id", "left_anti").select("cycle_id", "user_id", "sleep_id",
                                                                            "batch_id")


def json_typed_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Workout score fields read as typed numbers, with wrongly typed fields named."""
    rows = with_parsed(common.arrivals(spark, folder).filter(F.col("resource") == "workouts"), "payload")
    rows = rows.filter(is_object_doc(F.col("payload"), F.col("_doc")))
    doc = F.col("_doc")
    specs = [("average_hr", "score.average_heart_rate", "int"), ("max_hr", "score.max_heart_rate", "int"),
             ("strain", "score.strain", "double"), ("energy_kj", "score.kilojoule", "double")]
    cols, flags = [], []
    for name, path, kind in specs:
        value = typed_value(doc, Field(name, path, kind))
        kind_now = json_kind(doc, path)
        present = kind_now.isNotNull() & (kind_now != "VOID")
        cols.append(value.alias(name))
        flags.append(F.when(present & value.isNull(), F.lit(name)))
    return rows.select("seq", *cols, F.array_sort(F.array_compact(F.array(*flags))).alias("bad_fields"))


def millis_to_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Sleep stage milliseconds in minutes, truncated and rounded half to even."""
    rows = flattened(common.arrivals(spark, folder), "sleeps")
    stages = {"rem": "sleep_stage_total_rem_sleep_time_milli", "deep": "sleep_stage_total_slow_wave_sleep_time_milli",
              "light": "sleep_stage_total_light_sleep_time_milli", "awake": "sleep_stage_total_awake_time_milli"}
    long = rows.select("seq", *[F.col(c).alias(s) for s, c in stages.items()]).unpivot(
        ["seq"], list(stages), "stage", "millis").filter(F.col("millis").isNotNull())
    return long.select("seq", "stage", "millis", millis_to_minutes_truncated(F.col("millis")).alias("truncated"),
                       millis_to_minutes_half_even(F.col("millis")).alias("half_even"))


def interval_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Sleep length in seconds and in minutes, as the marts and the canonical layer count it."""
    rows = flattened(common.arrivals(spark, folder), "sleeps")
    s, e = F.col("start"), F.col("end")
    return rows.select("seq", interval_seconds(s, e).alias("seconds"),
                       interval_minutes_rounded(s, e).alias("mart_minutes"),
                       interval_minutes_truncated(s, e).alias("canonical_minutes"))


def event_time_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Each recovery's event time and which candidate gave it."""
    rows = with_parsed(common.arrivals(spark, folder).filter(F.col("resource") == "recoveries"), "payload")
    rows = rows.filter(is_object_doc(F.col("payload"), F.col("_doc")))
    picked = recovery_event_time(F.col("_doc"), common.as_of())
    return rows.select("seq", picked["event_time"].alias("event_time"), picked["source"].alias("source"))


def kilojoules_to_kcal_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Workout energy in kilojoules and kilocalories."""
    rows = flattened(common.arrivals(spark, folder), "workouts")
    return rows.select("seq", F.col("workout_kilojoule").alias("kilojoule"),
                       kilojoules_to_kcal(F.col("workout_kilojoule")).alias("kcal"))


def approx_distinct_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and estimated distinct accounts per resource and month of fetch."""
    rows = common.records(spark, folder)
    month = F.trunc(F.to_date(F.col("fetched_at")), "month")
    return (rows.groupBy("resource", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("account_id", 0.01).alias("accounts")))


def redelivered_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Redeliveries that changed a record, with the sorted names of the changed columns."""
    from pyspark.sql import Window

    parts = []
    for r in ACTIVITY_RESOURCES:
        key = "cycle_id" if r == "recoveries" else "id"
        rows = typed_records(common.arrivals(spark, folder), r).filter(F.size("reasons") == 0)
        compared = [c for c in value_columns(r) if c not in ("score",)]
        w = Window.partitionBy(key).orderBy("batch_id", "seq")
        flags = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(c)) for c in compared if c != key]
        first = F.row_number().over(w) == 1
        changed = F.array_sort(F.array_compact(F.array(*flags)))
        out = rows.select(F.lit(r).alias("resource"), F.col(key).cast("string").alias("record_key"),
                          "batch_id", "seq", first.alias("_first"), changed.alias("changed"))
        parts.append(out.filter(~F.col("_first") & (F.size("changed") > 0)).drop("_first"))
    return common.union_all(parts)
