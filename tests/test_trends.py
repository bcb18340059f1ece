"""Series over users and patients on hand-written rows.  All values are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from vitalmart import schemas
from vitalmart.operators import trends
from vitalmart.operators.records import valid
from vitalmart.session import prepare


def at(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(autouse=True)
def settings(spark):
    prepare(spark)


def arrivals(spark, rows):
    """(seq, batch, resource, n, user, start, amount) as landed records."""
    def payload(resource, n, user, start, amount):
        score = {"stage_summary": {"total_rem_sleep_time_milli": amount}} if resource == "sleeps" else {"kilojoule": amount}
        return json.dumps({"id": f"00000000-0000-0000-0000-{n:012d}", "user_id": user, "start": start, "score": score})

    return spark.createDataFrame([(s, b, None, 1, r, payload(r, *rest)) for s, b, r, *rest in rows], schemas.WEARABLE_RECORDS)


def test_day_summary_follows_moved_records(spark):
    landed = arrivals(spark, [
        (1, 1, "sleeps", 1, 7, "2025-01-01T22:00:00Z", 100), (2, 1, "sleeps", 2, 7, "2025-01-01T02:00:00Z", None),
        (3, 1, "workouts", 3, 7, "2025-01-01T09:00:00Z", 0.1), (4, 1, "workouts", 4, 7, "2025-01-01T10:00:00Z", 0.2),
        (5, 2, "sleeps", 1, 7, "2025-01-02T01:00:00Z", 150), (6, 2, "workouts", 4, 8, "2025-01-01T10:00:00Z", 0.2),
        (7, 3, "sleeps", 2, None, "2025-01-01T02:00:00Z", 5), (8, 3, "workouts", 3, 7, "2025-01-01T09:00:00Z", 0.3),
        (9, 4, "workouts", 3, 7, None, 0.3), (10, 4, "workouts", 4, 8, "2025-01-01T10:00:00Z", 0.2)])
    history = trends.day_totals(trends.day_changes(valid(landed, "sleeps"), valid(landed, "workouts")))
    read = lambda batch: sorted((r["user_id"], r["day"].day, r["sleeps"], r["workouts"], r["asleep_milli"], r["energy_kj"])
                                for r in trends.latest_totals(history, batch).collect())
    assert read(1) == [(7, 1, 2, 2, 100, 0.3)]
    assert read(2) == [(7, 1, 1, 1, None, 0.1), (7, 2, 1, 0, 150, None), (8, 1, 0, 1, None, 0.2)]
    assert read(3) == [(7, 1, 0, 1, None, 0.3), (7, 2, 1, 0, 150, None), (8, 1, 0, 1, None, 0.2)]
    assert read(None) == read(4) == [(7, 2, 1, 0, 150, None), (8, 1, 0, 1, None, 0.2)]


def test_baselines_match_all_pairs(spark):
    start = at("2025-01-01")
    rows = [(f"{i}", "hr", i % 2, start + dt.timedelta(hours=(i * 37) % 2000), float(i % 11)) for i in range(300)]
    rows += [("a", "hr", 5, at("2025-03-01"), 1.0), ("b", "hr", 5, at("2025-03-31"), 3.0), ("c", "hr", 5, at("2025-03-31"), 9.0),
             ("d", "hr", 5, at("2025-03-31T00:00:00.000001"), 0.0), ("e", "o2", 5, at("2025-03-31T01:00:00"), 7.0)]
    table = spark.createDataFrame(rows, "raw_source_id string, type string, internal_user_id long, recorded_at timestamp, value_num double")
    span = dt.timedelta(days=30)
    for r in trends.baselines(table).collect():
        before = [v for _, kind, user, t, v in rows if (kind, user) == (r["type"], r["internal_user_id"]) and r["recorded_at"] - span <= t < r["recorded_at"]]
        assert r["n_before"] == len(before)
        assert r["baseline_mean"] == (pytest.approx(sum(before) / len(before)) if before else None)
    assert trends.baselines(table).count() == len(rows)


def test_baselines_are_running_sums(spark):
    """A frame that moves at both ends is summed anew for each row, which takes far too long for a user with many readings."""
    table = spark.createDataFrame([], "raw_source_id string, type string, internal_user_id long, recorded_at timestamp, value_num double")
    plan = trends.baselines(table)._jdf.queryExecution().analyzed().toString()
    assert plan.count("RangeFrame") == plan.count("RangeFrame, unboundedpreceding$()") > 0


def test_shared_emails(spark):
    people = [(1, "whoop", "10", " A@x.org"), (2, "whoop", "11", "a@X.org\t"), (3, "quest", "p", None), (4, "quest", "q", "a@x.org"), (5, "whoop", "12", " "), (6, "quest", "r", "")]
    contacts = [(1, "p", "old@x.org", None), (2, "p", "A@X.ORG", None), (3, "p", "a@x.org ", None), (4, "gone", "a@x.org", None)]
    identities = spark.createDataFrame(people, "internal_user_id long, source_system string, source_user_id string, email string")
    got = trends.shared_emails(identities, spark.createDataFrame(contacts, schemas.PATIENT_CONTACTS)).collect()
    assert sorted(map(tuple, got)) == [(w, q, {1: "10", 2: "11"}[w], {3: "p", 4: "q"}[q], "a@x.org") for w in (1, 2) for q in (3, 4)]


def test_result_changes_over_partitions(spark):
    """One long series that range partitioning has to cut, beside short ones and results without a place in a series."""
    day = lambda i: at("2020-01-01") + dt.timedelta(days=i // 2)
    rows = [("p", "c", f"r{i:05d}", day(i), float(i * i) if i % 5 else None, "mg" if i % 7 else None, "H" if i % 3 else None) for i in range(4000)]
    rows += [("p", "d", "x", day(0), 1.0, None, None), ("q", "c", "y", day(3), 1.0, None, "L"), (None, "c", "n", day(1), 1.0, None, None), ("p", "c", "t", None, 1.0, None, None)]
    table = spark.createDataFrame(rows, "patient_id string, code string, raw_id string, collected_at timestamp, value_num double, unit string, abnormal_flag string")
    got = {r["raw_id"]: r for r in trends.result_changes(table.repartition(4)).collect()}
    assert len(got) == 4002 and got["x"]["previous_raw_id"] is got["y"]["flag_changed"] is got["r00000"]["change"] is None
    for i in range(1, 4000):
        (_, _, before, _, old, unit_before, flag_before), (*_, value, unit, flag), r = rows[i - 1], rows[i], got[rows[i][2]]
        known = None not in (old, value) and unit == unit_before
        assert (r["previous_raw_id"], r["change"], r["flag_changed"]) == (before, value - old if known else None, flag != flag_before)


def test_correlations(spark):
    sleeps = [(f"s{i}", i * 10, 20, 30, 80.0, None if i % 2 else 15.0 - i) for i in range(6)]
    recoveries = [(1, f"s{i}", float(i)) for i in range(6)] + [(2, "s1", 5.0), (2, "s2", 6.0), (None, "s3", 5.0), (1, "missing", 5.0), (3, "s1", None)]
    stages = ", ".join(f"sleep_stage_total_{s}_time_milli long" for s in ("light_sleep", "slow_wave_sleep", "rem_sleep"))
    got = trends.correlations(spark.createDataFrame(sleeps, f"id string, {stages}, sleep_efficiency_percentage double, sleep_respiratory_rate double"),
                              spark.createDataFrame(recoveries, "user_id long, sleep_id string, recovery_score_value double"))
    assert sorted(map(tuple, got.collect())) == [(1, "asleep_milli", 6, 1.0), (1, "efficiency_pct", 6, None), (1, "respiratory_rate", 3, -1.0)]
