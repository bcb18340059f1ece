import datetime as dt

from pyspark.sql import functions as F

from vitalmart.functions.keys import lab_key_text, md5_hex, patient_reference_id, vital_key_text
from vitalmart.functions.numbers import (
    interval_minutes_rounded,
    interval_minutes_truncated,
    kilojoules_to_kcal,
    millis_to_minutes_half_even,
    millis_to_minutes_truncated,
    pg_double_text,
)
from vitalmart.functions.times import iso_timestamp, pg_timestamp_text


def test_millis_to_minutes_both_modes(spark):
    df = spark.createDataFrame([(30000,), (90000,), (150000,), (210000,), (None,)], "ms bigint")
    rows = df.select(millis_to_minutes_truncated(F.col("ms")).alias("t"),
                     millis_to_minutes_half_even(F.col("ms")).alias("h")).collect()
    assert [(r.t, r.h) for r in rows] == [(0, 0), (1, 2), (2, 2), (3, 4), (None, None)]


def test_interval_minutes_both_modes(spark):
    start = dt.datetime(2024, 1, 1, 0, 0, 0)
    ends = [start + dt.timedelta(seconds=59.4), start + dt.timedelta(seconds=59.6), start + dt.timedelta(hours=8),
            start - dt.timedelta(seconds=90), None]
    df = spark.createDataFrame([(start, e) for e in ends], "s timestamp, e timestamp")
    rows = df.select(interval_minutes_rounded(F.col("s"), F.col("e")).alias("m"),
                     interval_minutes_truncated(F.col("s"), F.col("e")).alias("c")).collect()
    assert [(r.m, r.c) for r in rows] == [(0, 0), (1, 0), (480, 480), (-1, -1), (None, None)]


def test_interval_minutes_truncate_just_below_a_minute(spark):
    zero = dt.datetime(2025, 1, 1)
    rows = [(zero, zero + dt.timedelta(microseconds=m)) for m in (59_999_990, 60_000_000, -90_000_000, -59_999_999)]
    df = spark.createDataFrame(rows, "s timestamp, e timestamp")
    assert [r[0] for r in df.select(interval_minutes_truncated(F.col("s"), F.col("e"))).collect()] == [0, 1, -1, 0]


def test_kilojoules_to_kcal(spark):
    row = spark.createDataFrame([(418.4,)], "kj double").select(kilojoules_to_kcal(F.col("kj")).alias("k")).first()
    assert abs(row.k - 100.0) < 1e-12


def test_pg_double_text(spark):
    cases = [(95.0, "95"), (5.79, "5.79"), (0.3, "0.3"), (1e15, "1e+15"), (1.5e-05, "1.5e-05"),
             (0.0001, "0.0001"), (123456789012345.0, "123456789012345"), (-2.5, "-2.5"), (0.0, "0"),
             (1e7, "10000000"), (None, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "x double")
    got = [r.t for r in df.select(pg_double_text(F.col("x")).alias("t")).collect()]
    assert got == [c[1] for c in cases]


def test_iso_timestamps_and_text(spark):
    texts = ["2024-01-02T03:04:05.120Z", "2024-01-02T05:04:05+02:00", "10:30", "2025-02-30T01:00:00Z", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(pg_timestamp_text(iso_timestamp(F.col("s"))).alias("t")).collect()
    assert [r.t for r in rows] == ["2024-01-02 03:04:05.12+00", "2024-01-02 03:04:05+00", None, None, None, None]


def test_surrogate_key_texts(spark):
    df = spark.createDataFrame([(7, "2024-01-02T03:04:05.120Z")], "u bigint, s string")
    row = df.select(vital_key_text(F.col("u"), F.lit("resting_hr"), iso_timestamp(F.col("s"))).alias("v"),
                    lab_key_text(F.lit(None).cast("string"), F.lit(None).cast("timestamp"),
                                 F.lit(None).cast("string")).alias("l")).first()
    assert row.v == "7-resting_hr-2024-01-02 03:04:05.12+00"
    assert row.l == "-na-na"
    digest = spark.range(1).select(md5_hex(F.lit("-na-na")).alias("d")).first().d
    assert len(digest) == 32 and digest == digest.lower()


def test_patient_reference(spark):
    df = spark.createDataFrame([("Patient/a/b",), ("Group/1",), (None,), ("patient/x",)], "r string")
    assert [r.p for r in df.select(patient_reference_id(F.col("r")).alias("p")).collect()] == ["a/b", None, None, None]
