"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalmart.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in a new shared folder and read it back.

    Later steps then start from files that survive the loss of an executor, and do not repeat the work.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
