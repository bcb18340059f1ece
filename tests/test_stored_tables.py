"""Jobs that go on with tables of earlier runs, and erasure.  The records, people and reports are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from vitalmart import schemas
from vitalmart.plans import canonical_loads, erasure
from vitalmart.plans.daily import DailyRuns, mart_keys, merge
from vitalmart.plans.store import TableStore
from vitalmart.session import prepare

REPORT = "GLUCOSE            {}           65-99           mg/dL\n"


@pytest.fixture(autouse=True)
def settings(spark):
    prepare(spark)


def uuid(n):
    return f"00000000-0000-0000-0000-{n:012d}"


def wearable(spark, rows):
    return spark.createDataFrame([(seq, batch, dt.datetime.strptime(str(batch), "%Y%m%d"), 7, kind, json.dumps(p)) for seq, batch, kind, p in rows], schemas.WEARABLE_RECORDS)


def labs(spark, rows):
    return spark.createDataFrame([(seq, batch, dt.datetime.strptime(str(batch), "%Y%m%d"), "Observation", json.dumps(p)) for seq, batch, p in rows], schemas.LAB_FEED)


def sleep(n, day, user=7, **more):
    return {"id": uuid(n), "user_id": user, "start": f"2025-06-{day:02d}T01:00:00Z", "end": f"2025-06-{day:02d}T09:00:30Z", **more}


def test_a_part_can_be_replaced_alone(spark, tmp_path):
    store = TableStore(spark, root=str(tmp_path))
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "n int, part string")
    store.replace("t", rows)
    store.commit()
    before = dict(store._versions["t"]["parts"])
    store.replace("t", rows.filter("n = 2").withColumn("n", F.lit(9)), ["a", "b"])
    assert sorted(map(tuple, store.read("t").collect())) == [(3, "c"), (9, "b")] and store._versions["t"]["parts"]["c"] == before["c"]
    assert sorted(r[0] for r in TableStore(spark, root=str(tmp_path)).read("t").collect()) == [1, 2, 3]


def test_arrivals_of_a_merge_are_chosen_once(spark, tmp_path):
    log = tmp_path / "chosen"

    @F.udf("boolean")
    def chosen(n):
        with open(log, "a") as out:
            out.write(f"{n}\n")
        return n != 3

    store = TableStore(spark, root=f"{tmp_path}/store")
    at = dt.datetime(2025, 6, 1)
    rows = lambda *ids: spark.createDataFrame([(i, f"{len(ids)}", 1, len(ids), at) for i in ids], "id int, raw string, batch_id long, seq long, fetched_at timestamp")
    merge(store, "t", "id", ["raw"], rows(1))
    merge(store, "t", "id", ["raw"], rows(1, 2, 3).filter(chosen("id")))
    assert sorted(map(tuple, store.read("t").select("id", "raw").collect())) == [(1, "3"), (2, "3")]
    assert sorted(log.read_text().split()) == ["1", "2", "3"]


def test_daily_runs(spark, tmp_path):
    records = wearable(spark, [
        (1, 20250601, "sleeps", sleep(1, 1)), (2, 20250601, "sleeps", sleep(2, 1)), (3, 20250602, "sleeps", sleep(3, 2)), (4, 20250602, "sleeps", {"id": 5}),
        (5, 20250603, "sleeps", sleep(3, 2, end="2025-06-02T02:00:00Z")), (6, 20250603, "sleeps", sleep(1, 2)), (7, 20250603, "sleeps", sleep(9, 1)),
        (8, 20250602, "cycles", {"id": 5, "user_id": 7, "start": "2025-06-02T00:00:00Z"}), (9, 20250603, "recoveries", {
            "cycle_id": 5, "user_id": 7, "created_at": "2025-06-02T08:00:00Z", "score": {"recovery_score": 60}})])
    feed = labs(spark, [(1, 20250601, {"id": "a", "issued": "2025-06-01T00:00:00Z"}), (2, 20250603, {"id": "b", "issued": "2025-06-02T00:00:00Z"})])
    files = spark.createDataFrame([(f"landing/reports/{n}.pdf", dt.datetime(2025, 6, n), 9, REPORT.format(n).encode() if n != 2 else b"\xff", "p") for n in (1, 2, 5)], schemas.REPORT_FILES)
    none = spark.createDataFrame([], schemas.DOCUMENT_STORE)

    def run(day):  # each time in a job that knows nothing but the folder
        store = TableStore(spark, root=str(tmp_path))
        marts = DailyRuns(spark, store, records, feed, files, none).run(f"2025-06-{day:02d}T01:00:00Z")
        keys = sorted((r["mart"], r["row_key"], str(r["event_time"]), r["run_day"].day) for r in mart_keys(marts).collect())
        return store, keys

    store, first = run(2)
    assert [k[1] for k in first if k[0] == "unified_sleep_sessions"] == [uuid(1), uuid(2), uuid(3)]
    assert {r["part"] for r in store.read("sleeps").collect()} == {"2025-06"}
    assert store.read("observations").count() == 2  # one of the feed, one of the first report
    store, second = run(3)
    raw = {r["id"]: (r["seq"], str(r["start"])[:10]) for r in store.read("sleeps").collect()}
    # the refreshed day holds what the feed has for it; a late record of an earlier day is not fetched
    assert raw == {uuid(1): (6, "2025-06-02"), uuid(2): (2, "2025-06-01"), uuid(3): (5, "2025-06-02")}
    assert store.read("recoveries").count() == 1 and sorted(r["id"] for r in store.read("observations").collect() if len(r["id"]) == 1) == ["a", "b"]
    # nothing starts after the latest start of the sleep mart; the first recovery and lab result are new
    assert [k for k in second if k[0] == "unified_sleep_sessions"] == [k for k in first if k[0] == "unified_sleep_sessions"]
    assert [k[3] for k in second if k[0] == "unified_vitals"] == [3]
    assert store.read("lab_pdfs").filter("parsed_at is null").count() == 1 and store.read("lab_pdfs").count() == 2
    assert sorted((r["seq"], r["part"]) for r in store.read("quarantine").collect()) == [(4, "2025-06-02")]
    tables = {t: sorted(map(str, store.read(t).collect())) for t in ("sleeps", "cycles", "recoveries", "observations", "lab_pdfs", "quarantine")}
    store, again = run(3)
    assert again == second and tables == {t: sorted(map(str, store.read(t).collect())) for t in tables}


def test_canonical_loads_add_up(spark, tmp_path):
    recovery = lambda cycle, **score: {"cycle_id": cycle, "user_id": 7, "created_at": "2025-06-01T00:00:00Z", "score": score}
    records = wearable(spark, [
        (1, 20250101, "sleeps", sleep(1, 1, score={"respiratory_rate": 15.5})), (2, 20250102, "recoveries", recovery(1, spo2_percentage=None)),
        (3, 20250601, "sleeps", sleep(1, 5, score={"respiratory_rate": 11.0})), (4, 20250601, "recoveries", recovery(1, spo2_percentage=95.0)),
        (5, 20250601, "recoveries", recovery(2, spo2_percentage=0.0)), (6, 20250602, "sleeps", sleep(2, 2, user=8)), (7, 20250602, "workouts", sleep(3, 2, user=None))])
    feed = labs(spark, [(1, 20250101, {"id": "a", "subject": {"reference": "Patient/p"}}), (2, 20250601, {"id": "a", "subject": {"reference": "Patient/q"}}),
                        (3, 20250601, {"id": "b", "subject": {"reference": "Group/q"}})])
    known = spark.createDataFrame([(3, "whoop", "7", None, None, None, None, None)], schemas.IDENTITY)
    early = F.col("batch_id") < 20250601
    store = TableStore(spark, root=f"{tmp_path}/two")
    canonical_loads.load(store, records.filter(early), feed.filter(early), known)
    held = {t: sorted(map(str, store.read(t).collect())) for t in canonical_loads.FACTS}
    new = canonical_loads.load(store, records.filter(~early), feed.filter(~early), known)
    assert sorted(map(tuple, canonical_loads.fact_keys(new).collect())) == [
        ("biometrics_vitals", "whoop", "2", "spo2_pct", 3), ("sleep_sessions", "whoop", uuid(2), "", store.read("user_identity").filter("source_user_id = '8'").first()[0])]
    assert all(set(rows) <= set(map(str, store.read(t).collect())) for t, rows in held.items())
    assert sorted(r["seq"] for r in store.read("quarantine").collect()) == [3, 7]
    assert canonical_loads.fact_keys(canonical_loads.load(store, records.filter(~early), feed.filter(~early), known)).isEmpty()
    one = TableStore(spark, root=f"{tmp_path}/one")
    canonical_loads.load(one, records, feed, known)
    for t in canonical_loads.FACTS:
        assert sorted(map(str, store.read(t).drop("part").collect())) == sorted(map(str, one.read(t).drop("part").collect()))


def test_rows_of_a_person(spark):
    now = dt.datetime(2025, 1, 1)
    report = lambda path, content, patient: (path, now, len(content), content, patient)
    tables = {
        "wearable_records": [(1, 1, now, 5, "x", None), (2, 1, now, 6, "x", '{"user_id": 5}'), (3, 1, now, 6, "x", '{"user_id": "5"}'), (1, 1, now, 5, "x", None)],
        "wearable_rescores": [(4, 1, now, 6, "x", "{")],
        "api_pages": [("a", 6, "x", now, '{"records": [{"user_id": 6}, {"user_id": 5}]}'), ("b", 6, "x", now, '{"error": 1}'), ("c", 5, "x", now, "")],
        "lab_feed": [(1, 1, now, "Patient", '{"id": "p"}'), (2, 1, now, "Observation", '{"subject": {"reference": "Patient/p/history/2"}}'),
                     (3, 1, now, "Observation", '{"subject": {"reference": "Patient/pp"}}'), (4, 1, now, "Observation", '{"id": "p"}')],
        "report_files": [report("f1", b"same", None), report("f2", b"", None), report("f3", b"other", "q")],
        "report_pdfs": [report("g1", b"same", "p"), report("g2", b"", "p")],
        "report_store": [("s1", "n", "q", now, None, {}, b"same"), ("s2", "n", None, now, None, {}, b"none")],
        "identity_map": [(1, "whoop", "5", *[None] * 5), (2, "quest", "p", *[None] * 5), (3, "quest", "5", *[None] * 5)],
        "patient_contacts": [(1, "p", None, now), (2, "P", None, now)],
    }
    frames = {name: spark.createDataFrame(rows, schemas.INPUT_SCHEMAS[name]) for name, rows in tables.items()}
    marked = erasure.marked(frames, 5, "p")
    got = sorted(map(tuple, erasure.removed_rows(marked).collect()))
    assert got == sorted([("wearable_records", "1"), ("wearable_records", "2"), ("api_pages", "a"), ("api_pages", "c"), ("lab_feed", "1"), ("lab_feed", "2"),
                          ("report_files", "f1"), ("report_pdfs", "g1"), ("report_pdfs", "g2"), ("report_store", "s1"), ("identity_map", "1"), ("identity_map", "2"),
                          ("patient_contacts", "1")])
    assert all(marked[name].columns == [*frames[name].columns, "_theirs"] and marked[name].count() == len(rows) for name, rows in tables.items())
