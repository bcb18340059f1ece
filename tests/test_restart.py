"""Jobs and streams that stop and go on in a new process, which knows nothing but the folder.  The records are made up."""

import json

import pytest
from pyspark.sql import functions as F

from vitalmart import schemas
from vitalmart.functions.times import utc_literal
from vitalmart.operators.raw_tables import load_raw_tables
from vitalmart.operators.records import ACTIVITY_RESOURCES, RAW_TABLE_OF
from vitalmart.plans import common
from vitalmart.plans.store import TableStore
from vitalmart.plans.wearable import refresh_window
from vitalmart.streaming.ingest import stream_reports, stream_wearable


@pytest.fixture
def landed(spark):
    def cycle(key, strain):
        return json.dumps({"id": key, "user_id": 7, "start": "2025-01-01T00:00:00Z", "score": {"strain": strain}})

    rows = [(1, 1, cycle(1, 1.0)), (2, 1, "{"), (3, 2, cycle(1, 2.0)), (4, 2, cycle(2, 5.0)), (5, 3, cycle(2, 6.0)), (5, 3, cycle(2, 6.0)), (6, 3, "[]")]
    return spark.createDataFrame([(seq, batch, None, 7, "cycles", p) for seq, batch, p in rows], schemas.WEARABLE_RECORDS)


def strains(tables):
    return sorted((r["id"], r["cycle_strain"]) for r in tables["cycles"].collect())


def test_uncommitted_versions_are_ignored(spark, tmp_path):
    first = TableStore(spark, root=str(tmp_path))
    first.write_all({"t": spark.range(3)})
    first.write("t", spark.range(9))
    second = TableStore(spark, root=str(tmp_path))
    assert second.read("t").count() == 3
    second.write_all({"t": spark.range(4)})
    assert TableStore(spark, root=str(tmp_path)).read("t").count() == 4


def test_window_refresh_takes_typed_records(spark, tmp_path, landed):
    typed = common.typed_records(TableStore(spark, root=str(tmp_path)), landed, ACTIVITY_RESOURCES)
    before = load_raw_tables(None, ACTIVITY_RESOURCES, typed={r: rows.filter("batch_id < 3") for r, rows in typed.items()})
    day = utc_literal("2025-01-01T00:00:00Z"), utc_literal("2025-01-02T00:00:00Z")
    assert strains(before) == [(1, 2.0), (2, 5.0)] and strains(refresh_window(typed, before, *day, fetch_until=3)) == [(1, 2.0), (2, 6.0)]


def test_wearable_stream_restarts(spark, tmp_path, landed):
    for batch in (1, 2, 3):
        landed.filter(F.col("batch_id") == batch).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        tables = stream_wearable(spark, f"{tmp_path}/in", TableStore(spark, root=f"{tmp_path}/out"))
    assert set(tables) == set(RAW_TABLE_OF) and strains(tables) == [(1, 2.0), (2, 6.0)]


def test_wearable_stream_merges_many_files_once(spark, tmp_path, landed):
    for seq in range(1, 7):
        landed.filter(F.col("seq") == seq).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    assert strains(stream_wearable(spark, f"{tmp_path}/in", TableStore(spark, root=f"{tmp_path}/out"))) == [(1, 2.0), (2, 6.0)]
    assert len(list((tmp_path / "out/tables/cycles").iterdir())) == 1


def test_report_stream_restarts(spark, tmp_path):
    line = "GLUCOSE            {}           65-99           mg/dL\n"
    none = spark.createDataFrame([], schemas.DOCUMENT_STORE)
    for n, value in enumerate((80, 90, 80)):
        content = line.format(value).encode()
        spark.createDataFrame([(f"landing/reports/{n}.pdf", None, len(content), content, "p")], schemas.REPORT_FILES).write.mode("append").parquet(f"{tmp_path}/in")
        out = stream_reports(spark, f"{tmp_path}/in", none, TableStore(spark, root=f"{tmp_path}/out"))
    assert out.select("sha256").distinct().count() == 2 == out.count()


def test_report_stream_writes_the_store_once(spark, tmp_path):
    none = spark.createDataFrame([], schemas.DOCUMENT_STORE)
    for n in range(5):
        spark.createDataFrame([(f"landing/reports/{n}.pdf", None, 1, str(n % 4).encode(), "p")], schemas.REPORT_FILES).write.mode("append").parquet(f"{tmp_path}/in")
    tables = TableStore(spark, root=f"{tmp_path}/out")
    stream_reports(spark, f"{tmp_path}/in", none, tables)
    assert tables.read("lab_pdfs").filter("parsed_at is not null").count() == 4
    # the store before the first start, and the one after the drain
    assert len(list((tmp_path / "out/tables/lab_pdfs").iterdir())) == 2
