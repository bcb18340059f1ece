"""Global orders without a single-task window: dense positions, and long series spread over partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalmart.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def ordered_index(df: DataFrame, order: Sequence[str], name: str, offset: int = 0) -> DataFrame:
    """Add ``name`` = ``offset`` + 1-based position of each row in ``order``.

    The rows are range-partitioned and sorted, numbered within each partition,
    and shifted by the row counts of the partitions before them.  Only those
    counts (one per partition) reach the driver, so the numbering scales with
    the cluster instead of funnelling every row through one task.  The sorted
    rows are checkpointed first so that counting and numbering see the same
    partitions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    numbered = (df.orderBy(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_row", F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1))
                .checkpoint(eager=True))
    counts = sorted((r[0], r[1]) for r in numbered.groupBy("_pid").count().collect())
    starts, total = [], offset
    for pid, n in counts:
        starts.append((pid, total))
        total += n
    if not starts:
        return numbered.drop("_pid", "_row").withColumn(name, F.lit(None).cast("bigint"))
    base = spark.createDataFrame(starts, "_pid int, _base bigint")
    return (numbered.join(F.broadcast(base), "_pid")
            .withColumn(name, F.col("_base") + F.col("_row") + 1)
            .drop("_pid", "_row", "_base"))


def spread_series(df: DataFrame, series: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Sort rows by series and ``order`` over all partitions, with the partition in ``_part``.

    A long series then lies in several partitions, in order.  The rows are checkpointed, so ``_part`` stays the same
    when they are read again.
    """
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*series, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
