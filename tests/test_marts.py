"""Staged rows, marts, canonical facts and data tests, from landed records written by hand.  All people and values are made up."""

import datetime as dt
import hashlib
import json

import pytest

from vitalmart import schemas
from vitalmart.functions.times import utc_literal
from vitalmart.operators import canonical, marts, staging
from vitalmart.operators.observations import typed_observations
from vitalmart.operators.raw_tables import load_raw_tables
from vitalmart.operators.records import valid
from vitalmart.plans import common
from vitalmart.session import prepare

AS_OF = "2025-07-22T01:00:00Z"


def at(text):
    return dt.datetime.fromisoformat(text)


def uuid(n):
    return f"00000000-0000-0000-0000-{n:012d}"


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def sleep(n, end, user=7, rate=None, **stages):
    return {"id": uuid(n), "user_id": user, "start": "2025-06-01T01:00:00Z", "end": end, "nap": n == 2, "score": {
        "respiratory_rate": rate, "sleep_efficiency_percentage": 91.5, "stage_summary": {f"total_{s}_time_milli": v for s, v in stages.items()}}}


RECORDS = [
    ("sleeps", sleep(1, "2025-06-01T01:00:59.4Z", rate=0, rem_sleep=90_000, slow_wave_sleep=150_000, awake=59_999)),
    ("sleeps", sleep(2, "2025-06-01T01:00:59.6Z", rate=15.5)),
    ("sleeps", sleep(3, "2025-06-01T00:58:30Z", user=None)),
    ("sleeps", sleep(2, "2025-06-01T09:00:00Z", rate=11.0)),
    ("workouts", {"id": uuid(4), "user_id": 7, "start": "2025-06-01T10:00:00+02:00", "end": None, "sport_name": " Run", "score": {
        "kilojoule": 418.4, "average_heart_rate": 120, "max_heart_rate": 170, "strain": 8, "distance_meter": 0, "altitude_gain_meter": 1.5}}),
    ("workouts", {"id": uuid(5), "user_id": 8, "start": "2025-06-02T10:00:00Z", "score": None}),
    ("recoveries", {"cycle_id": 1, "user_id": 7, "created_at": "2024-01-02T03:04:05.12Z", "score": {"recovery_score": 0, "resting_heart_rate": 50}}),
    ("recoveries", {"cycle_id": 2, "user_id": None, "created_at": "", "updated_at": "2024-01-02T03:04:05+02:00", "score": {"hrv_rmssd_milli": 33.5}}),
    ("recoveries", {"cycle_id": 3, "user_id": 7, "created_at": "03:04", "score": {"spo2_percentage": 97}}),
]
LABS = [
    {"id": "a", "subject": {"reference": "Patient/p"}, "code": {"coding": [{"code": "2345-7", "display": "Glucose"}], "text": "Sugar"},
     "effectiveDateTime": "2025-01-01T00:00:00Z", "valueQuantity": {"value": 95.0, "unit": "mg/dL"}, "referenceRange": [{"low": {"value": 65}, "high": {"value": 99}}]},
    {"id": "b", "valueString": "negative"},
    {"id": "c", "subject": {"reference": "Patient/q"}, "code": {"coding": [{}], "text": "Iron"}, "valueQuantity": {"value": 1e15}},
    {"id": "d", "subject": {"reference": "Patient/q"}, "code": {"text": "Iron"}},
]


@pytest.fixture(scope="module")
def records(spark):
    prepare(spark)
    return spark.createDataFrame([(i, 20250601, at("2025-06-02"), 7, r, json.dumps(p)) for i, (r, p) in enumerate(RECORDS, 1)], schemas.WEARABLE_RECORDS)


@pytest.fixture(scope="module")
def feed(spark):
    prepare(spark)
    return spark.createDataFrame([(i, 20250601, at("2025-06-02"), "Observation", json.dumps(p)) for i, p in enumerate(LABS, 1)], schemas.LAB_FEED)


@pytest.fixture(scope="module")
def built(spark, records, feed):
    raw = load_raw_tables(records, ["sleeps", "workouts", "recoveries"])
    return {
        "unified_sleep_sessions": marts.mart_sleep_sessions(staging.stage_sleeps(raw["sleeps"])),
        "unified_workouts": marts.mart_workouts(staging.stage_workouts(raw["workouts"])),
        "unified_vitals": marts.mart_vitals(staging.stage_recoveries(raw["recoveries"]), utc_literal(AS_OF)),
        "unified_lab_results": marts.mart_lab_results(staging.stage_observations(common.raw_observations(feed))),
    }


@pytest.fixture(scope="module")
def identities(spark):
    return spark.createDataFrame([(3, "whoop", "7", *[None] * 5), (4, "quest", "p", *[None] * 5), (5, "quest", "7", *[None] * 5)], schemas.IDENTITY)


def test_sleep_mart(built):
    got = {r["whoop_sleep_id"]: r for r in built["unified_sleep_sessions"].collect()}
    start = at("2025-06-01 01:00:00")
    assert tuple(got[uuid(1)])[:-1] == (uuid(1), 7, start, at("2025-06-01 01:00:59.400"), 0, 91.5, 0.0, 1, 2, None, 0)
    assert [got[uuid(n)]["duration_minutes"] for n in (2, 3)] == [480, -1] and json.loads(got[uuid(2)]["raw"]) == RECORDS[3][1] and len(got) == 3


def test_workout_mart(built):
    got = {r["whoop_workout_id"]: r for r in built["unified_workouts"].collect()}
    assert tuple(got[uuid(4)])[:-1] == (uuid(4), 7, at("2025-06-01 08:00:00"), None, " Run", pytest.approx(100), 120, 170)
    assert json.loads(got[uuid(4)]["score"]) == RECORDS[4][1]
    assert tuple(got[uuid(5)])[:-1] == (uuid(5), 8, at("2025-06-02 10:00:00"), None, None, None, None, None)


def test_vital_mart(built):
    first, second, third = at("2024-01-02 03:04:05.120"), at("2024-01-02 01:04:05"), at("2025-07-22 01:00:00")
    assert {tuple(r) for r in built["unified_vitals"].collect()} == {
        (md5("7-resting_hr-2024-01-02 03:04:05.12+00"), 7, first, "resting_hr", 50.0, "bpm", "whoop"),
        (md5("7-recovery_score-2024-01-02 03:04:05.12+00"), 7, first, "recovery_score", 0.0, "score", "whoop"),
        (md5("-hrv_rmssd-2024-01-02 01:04:05+00"), None, second, "hrv_rmssd", 33.5, "ms", "whoop"),
        (md5("7-spo2_pct-2025-07-22 01:00:00+00"), 7, third, "spo2_pct", 97.0, "percent", "whoop")}


def test_lab_mart(built):
    assert {tuple(r) for r in built["unified_lab_results"].collect()} == {
        (md5("p-2025-01-01 00:00:00+00-2345-7"), "p", at("2025-01-01"), "2345-7", "Glucose", "95", "mg/dL", 65.0, 99.0, None),
        (md5("-na-na"), None, None, None, None, "negative", *[None] * 4), (md5("q-na-na"), "q", None, None, None, "1e+15", *[None] * 4),
        (md5("q-na-na"), "q", *[None] * 8)}


def test_canonical_sleeps_and_their_vitals(records, identities):
    """The first arrival stays; minutes are rounded half to even, the duration is truncated."""
    sleeps = canonical.canonical_sleep_sessions(valid(records, "sleeps"), identities)
    got = {r["raw_source_id"]: tuple(r)[2:12] for r in sleeps.collect()}
    start = at("2025-06-01 01:00:00")
    assert got == {uuid(1): (3, start, at("2025-06-01 01:00:59.400"), 0, 91.5, 2, 2, None, 1, 0.0),
                   uuid(2): (3, start, at("2025-06-01 01:00:59.600"), 0, 91.5, None, None, None, None, 15.5)}
    assert [tuple(r) for r in canonical.canonical_respiratory_vitals(sleeps).collect()] == [
        ("whoop", uuid(2), "respiratory_rate", 3, start, 15.5, "breaths/min")]


def test_canonical_workouts(records, identities):
    got = {r["raw_source_id"]: tuple(r)[2:13] for r in canonical.canonical_workouts(valid(records, "workouts"), identities).collect()}
    assert got == {uuid(4): (3, at("2025-06-01 08:00:00"), None, " Run", 120, 170, 8.0, 418.4, 0.0, 1.5, None),
                   uuid(5): (None, at("2025-06-02 10:00:00"), *[None] * 9)}


def test_canonical_recovery_vitals(records, identities):
    got = canonical.canonical_recovery_vitals(valid(records, "recoveries"), identities, utc_literal(AS_OF)).collect()
    first = at("2024-01-02 03:04:05.120")
    assert {tuple(r) for r in got} == {("whoop", "1", "resting_hr", 3, first, 50.0, "bpm"), ("whoop", "1", "recovery_score", 3, first, 0.0, "score"),
                                       ("whoop", "3", "spo2_pct", 3, at("2025-07-22 01:00:00"), 97.0, "percent")}


def test_canonical_lab_results(feed, identities):
    got = {r["raw_source_id"]: tuple(r)[2:] for r in canonical.canonical_lab_results(typed_observations(feed), identities).collect()}
    assert got == {"a": (4, "2345-7", "Glucose", at("2025-01-01"), 95.0, None, "mg/dL", 65.0, 99.0, None),
                   "c": (None, None, "Iron", None, 1e15, *[None] * 5), "d": (None, *[None] * 9)}
