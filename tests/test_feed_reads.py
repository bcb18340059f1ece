"""Flattened records, start windows and the document store, from rows written by hand.  All values are made up."""

import datetime as dt
import hashlib
import json

import pytest

from vitalmart import schemas
from vitalmart.operators.records import flattened, value_columns
from vitalmart.plans import wearable
from vitalmart.plans.store import TableStore
from vitalmart.session import prepare

NOW = dt.datetime(2025, 1, 1)
ID = "ABCDEF00-0000-0000-0000-000000000001"


def landed(spark, rows):
    prepare(spark)
    return spark.createDataFrame([(seq, 1, NOW, 5, r, json.dumps(p)) for seq, r, p in rows], schemas.WEARABLE_RECORDS)


@pytest.mark.parametrize("resource, payload, want", [
    ("profile", {"user_id": 1, "email": "a@b.c", "first_name": " A"}, [1, "a@b.c", " A", None]),
    ("body", {"height_meter": 2, "weight_kilogram": 70.5, "max_heart_rate": "190"}, [2.0, 70.5, None]),
    ("sleeps", {"id": ID, "cycle_id": 4, "nap": False, "start": "2025-01-01T01:00:00+01:00", "end": "01:00", "score": {
        "respiratory_rate": 0, "sleep_needed": {"baseline_milli": 7}, "stage_summary": {"disturbance_count": 3, "total_awake_time_milli": 9}}},
     [ID.lower(), 4, None, NOW, None, False, None, dict, 0.0, None, None, None, 7, None, None, None, 3, None, 9, *[None] * 5]),
    ("recoveries", {"cycle_id": 3, "sleep_id": ID, "score": {"recovery_score": 0, "user_calibrating": True}}, [3, ID.lower(), None, None, dict, 0.0, *[None] * 4, True]),
    ("workouts", {"id": ID, "v1_id": 2, "sport_name": "Run ", "score": {"average_heart_rate": "142.5", "strain": 3, "zone_durations": {"zone_five_milli": 6}}},
     [ID.lower(), 2, None, "Run ", None, None, None, dict, 3.0, *[None] * 12, 6]),
])
def test_flattened_records(spark, resource, payload, want):
    rows = flattened(landed(spark, [(1, resource, payload), (2, resource.upper(), payload), (3, resource, [payload])]), resource).collect()
    got = [rows[0][c] for c in value_columns(resource)]
    assert len(rows) == 1 and json.loads(rows[0]["raw"]) == payload
    assert [json.loads(g) == payload["score"] if w is dict else g == w for g, w in zip(got, want, strict=True)] == [True] * len(want)


def test_start_windows(spark, tmp_path):
    """Starts from the window's first moment to before its end; recoveries go by the latest start of their cycle."""
    start = lambda text, **more: {"id": 1, "user_id": 1, "start": text, **more}
    sleep = lambda n, text: {"id": f"{ID[:-1]}{n}", "start": text}
    records = landed(spark, [
        (1, "cycles", start("2025-02-28T00:00:00Z")), (2, "cycles", start("2025-03-01T00:00:00Z")), (3, "cycles", start("2025-04-01T00:00:00Z", id=2)),
        (4, "recoveries", {"cycle_id": 1}), (5, "recoveries", {"cycle_id": 2}), (6, "recoveries", {"cycle_id": 3}), (7, "sleeps", sleep(1, "2025-03-31T23:59:59.9Z")),
        (8, "sleeps", sleep(2, "10:30")), (9, "profile", {}), (10, "workouts", sleep(3, "2025-03-02T00:00:00Z"))])
    records = records.union(records.filter("seq = 7"))
    store = TableStore(spark, root=str(tmp_path))
    window = "2025-03-01T00:00:00Z", "2025-04-01T00:00:00Z"
    typed = wearable.typed_for_window(store, records, ["sleeps", "recoveries", "profile"])
    rows = wearable.window_rows(typed, ["sleeps", "recoveries", "profile"], *window)
    assert {r: [x["seq"] for x in df.collect()] for r, df in rows.items()} == {"sleeps": [7], "recoveries": [4], "profile": [9]}
    with pytest.raises(ValueError, match="steps"):
        wearable.typed_for_window(store, records, ["steps"])
    tables = wearable.ingest_window(records.limit(0), ["sleeps", "recoveries"], *window, store)
    assert all(df.isEmpty() for df in tables.values())
