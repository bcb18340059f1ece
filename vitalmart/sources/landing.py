"""Read landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalmart import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of ``name``."""
    schema = schemas.INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def wearable_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wearable_records")


def lab_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lab_feed")


def api_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_pages")


def report_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_files")


def report_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_store")


def identity_map(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "identity_map")


def distinct_arrivals(records: DataFrame) -> DataFrame:
    """One row per ``seq``: rows landed twice under the same seq are copies.

    Copies share their resource, so grouping on ``(resource, seq)`` gives the
    same rows and lets a later resource filter reach the scan.
    """
    return records.dropDuplicates(["resource", "seq"])
