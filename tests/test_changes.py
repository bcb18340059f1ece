import datetime as dt
import json

from pyspark.sql import functions as F

from vitalmart.functions.times import utc_literal
from vitalmart.operators import changes
from vitalmart.operators.raw_tables import ingest_audit, load_resource, quarantine

T0 = dt.datetime(2025, 1, 1)


def _records(spark, rows):
    """Made-up landed records: (seq, batch_id, resource, payload dict or raw text)."""
    data = [(seq, batch, T0 + dt.timedelta(days=batch - 20250101), 1, res,
             p if isinstance(p, str) or p is None else json.dumps(p)) for seq, batch, res, p in rows]
    return spark.createDataFrame(data, "seq bigint, batch_id bigint, fetched_at timestamp, account_id bigint, "
                                       "resource string, payload string")


def _cycle(cid, start="2025-01-01T00:00:00Z", score=None):
    return {"id": cid, "user_id": 7, "start": start, "end": None, "score_state": "SCORED", "score": score}


def test_last_wins_replaces_whole_row_and_keeps_first_load(spark):
    recs = _records(spark, [
        (1, 20250101, "cycles", _cycle(1, score={"strain": 5.5, "kilojoule": 100, "average_heart_rate": 60,
                                                 "max_heart_rate": 150})),
        (2, 20250102, "cycles", _cycle(1, score=None)),
        (2, 20250102, "cycles", _cycle(1, score=None)),  # landed twice under the same seq
        (3, 20250103, "cycles", {"id": 1, "start": "bad"}),  # rejected, never loaded
    ])
    row = load_resource(recs, "cycles").first()
    assert (row.seq, row.cycle_strain, row.score) == (2, None, None)
    assert row.created_at == T0 and row.updated_at == T0 + dt.timedelta(days=1)


def test_batch_by_batch_equals_all_at_once(spark):
    rows = [(i, 20250101 + i % 4, "cycles", _cycle(i % 3, score={"strain": float(i)})) for i in range(1, 13)]
    recs = _records(spark, rows)
    once = load_resource(recs, "cycles")
    state = None
    for b in range(20250101, 20250105):
        state = load_resource(recs.filter(F.col("batch_id") == b), "cycles", current=state)
        state = spark.createDataFrame(state.collect(), state.schema)
    replay = load_resource(recs, "cycles", current=state)
    assert sorted(once.collect()) == sorted(state.collect()) == sorted(replay.collect())


def test_first_write_wins(spark):
    w = "0a0a0a0a-0000-4000-8000-00000000000A"
    recs = _records(spark, [(1, 20250101, "workouts", {"id": w, "score": {"strain": 1.0}}),
                            (2, 20250102, "workouts", {"id": w.lower(), "score": {"strain": 2.0}})])
    rows = load_resource(recs, "workouts", first_wins=True).collect()
    assert [(r.id, r.workout_strain, r.seq) for r in rows] == [(w.lower(), 1.0, 1)]


def test_delete_window_edges(spark):
    cycles = spark.createDataFrame([(1, dt.datetime(2025, 6, 1)), (2, dt.datetime(2025, 6, 8)), (3, None)],
                                   "id bigint, start timestamp")
    empty = spark.createDataFrame([], "id string, start timestamp")
    recoveries = spark.createDataFrame([(1,), (2,), (99,)], "cycle_id bigint")
    out = changes.delete_activity_window(cycles, empty, empty, recoveries, utc_literal("2025-06-01T00:00:00Z"),
                                         utc_literal("2025-06-08T00:00:00Z"))
    assert sorted(r.id for r in out["cycles"].collect()) == [2, 3]
    assert sorted(r.cycle_id for r in out["recoveries"].collect()) == [2, 99]


def test_quarantine_reasons_and_audit(spark):
    recs = _records(spark, [
        (1, 20250101, "cycles", "{\"id\": 1, \"user"),  # truncated JSON
        (2, 20250101, "cycles", {"user_id": 3, "start": "10:30", "score": {"strain": "n/a"}}),
        (3, 20250101, "sleeps", {"id": "not-a-uuid"}),
        (4, 20250101, "cycles", _cycle(4)),
        (5, 20250101, "heart_rate", {"value": 1}),
    ])
    reasons = {r.seq: r.reasons for r in quarantine(recs).collect()}
    assert reasons == {1: ["bad_json"], 2: ["bad_time:start", "bad_type:score.strain", "missing:id"],
                       3: ["bad_type:id"]}
    audit = {r.resource: (r.fetched, r.loaded, r.rejected, r.status, r.first_error)
             for r in ingest_audit(recs).collect()}
    assert audit["cycles"] == (3, 1, 2, "error", "bad_json")
    assert audit["sleeps"] == (1, 0, 1, "error", "bad_type:id")
    assert "heart_rate" not in audit
