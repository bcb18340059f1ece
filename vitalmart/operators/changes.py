"""Keyed table changes as pure functions from (current table, arrivals) to the next table.

Parquet files are immutable, so every change computes a whole next version that
the caller writes to a new folder.  The merges are written as aggregations over
the union of the current rows and the arrivals, ordered by ``(batch_id, seq)``.
That makes them commutative: loading batches one at a time, in any split, or all
at once gives the same table, and replaying a batch changes nothing.  Aggregating
(rather than ranking with a window) lets Spark combine map-side, so one key with
millions of redeliveries never lands whole in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = ("batch_id", "seq")
AUDIT_COLUMNS = ("created_at", "updated_at", "first_batch_id", "first_seq")


def _order() -> Column:
    return F.struct(F.col("batch_id"), F.col("seq"))


def as_arrivals(rows: DataFrame) -> DataFrame:
    """Give fresh arrivals the bookkeeping columns of a raw table.

    ``created_at`` and ``updated_at`` start as the fetch time of the arrival.
    """
    return (rows.withColumn("created_at", F.col("fetched_at"))
                .withColumn("updated_at", F.col("fetched_at"))
                .withColumn("first_batch_id", F.col("batch_id"))
                .withColumn("first_seq", F.col("seq"))
                .drop("fetched_at"))


def _merge(current: DataFrame | None, arrivals: DataFrame, key: Sequence[str], values: Sequence[str],
           latest: bool) -> DataFrame:
    incoming = as_arrivals(arrivals.select(*key, *values, *ORDER_COLUMNS, "fetched_at"))
    untouched = None
    if current is None:
        rows = incoming
    else:
        # Only keys present in the batch are re-merged.  The batch's key set is
        # small next to the table, so adaptive execution broadcasts it and the
        # untouched rows pass through without a shuffle.
        keys = incoming.select(*key).distinct()
        existing = current.select(incoming.columns)
        untouched = existing.join(keys, list(key), "left_anti")
        rows = existing.join(keys, list(key), "left_semi").unionByName(incoming)
    pick = F.max_by if latest else F.min_by
    kept = F.struct(*[F.col(c) for c in (*values, *ORDER_COLUMNS)])
    first = F.struct(F.col("created_at"), F.col("first_batch_id"), F.col("first_seq"))
    first_order = F.struct(F.col("first_batch_id"), F.col("first_seq"))
    merged = rows.groupBy(*key).agg(
        pick(kept, _order()).alias("_kept"),
        F.min_by(first, first_order).alias("_first"),
        pick(F.col("updated_at"), _order()).alias("_updated"),
    )
    out = merged.select(*key, "_kept.*", F.col("_first.created_at").alias("created_at"),
                        F.col("_updated").alias("updated_at"),
                        F.col("_first.first_batch_id").alias("first_batch_id"),
                        F.col("_first.first_seq").alias("first_seq"))
    return out if untouched is None else untouched.select(out.columns).unionByName(out)


def upsert_last_wins(current: DataFrame | None, arrivals: DataFrame, key: Sequence[str],
                     values: Sequence[str]) -> DataFrame:
    """Per key, the arrival with the greatest ``(batch_id, seq)`` replaces the whole row.

    NULLs in the winning arrival replace earlier values; ``created_at`` stays the
    fetch time of the key's first arrival and ``updated_at`` becomes the fetch time
    of the winning one.  ``arrivals`` must carry ``batch_id``, ``seq`` and ``fetched_at``.
    """
    return _merge(current, arrivals, key, values, latest=True)


def insert_if_absent(current: DataFrame | None, arrivals: DataFrame, key: Sequence[str],
                     values: Sequence[str]) -> DataFrame:
    """Per key, the arrival with the smallest ``(batch_id, seq)`` stays; later copies are ignored."""
    return _merge(current, arrivals, key, values, latest=False)


def keep_latest_snapshot(rows: DataFrame, values: Sequence[str], per: Sequence[str] = ()) -> DataFrame:
    """The single latest row by ``(batch_id, seq)``, or the latest per ``per`` columns."""
    kept = F.struct(*[F.col(c) for c in (*values, *ORDER_COLUMNS) if c not in per])
    grouped = rows.groupBy(*per) if per else rows.groupBy()
    return grouped.agg(F.max_by(kept, _order()).alias("_kept")).filter(
        F.col("_kept").isNotNull()).select(*per, "_kept.*")


def in_window(ts: Column, lo: Column, hi: Column) -> Column:
    """``lo <= ts < hi`` with NULL treated as outside."""
    return F.coalesce((ts >= lo) & (ts < hi), F.lit(False))


def delete_activity_window(cycles: DataFrame, sleeps: DataFrame, workouts: DataFrame,
                           recoveries: DataFrame, lo: Column, hi: Column) -> dict[str, DataFrame]:
    """Remove activity that starts in ``[lo, hi)`` and the recoveries of removed cycles.

    Recoveries are matched against the cycles as they were before the delete, so a
    recovery whose cycle was never loaded stays.
    """
    removed_cycles = cycles.filter(in_window(F.col("start"), lo, hi)).select(F.col("id").alias("cycle_id"))
    return {
        "cycles": cycles.filter(~in_window(F.col("start"), lo, hi)),
        "sleeps": sleeps.filter(~in_window(F.col("start"), lo, hi)),
        "workouts": workouts.filter(~in_window(F.col("start"), lo, hi)),
        "recoveries": recoveries.join(removed_cycles, "cycle_id", "left_anti"),
    }
