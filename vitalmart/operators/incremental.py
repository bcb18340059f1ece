"""Incremental mart loading: high-water filter, replace by key, new columns, replays.

A load keeps staged rows strictly after the mart's current maximum time (one
mark shared by all users), deletes mart rows whose key is in the batch and
appends the batch, duplicates and all.  ``replay_loads`` computes the result of a
whole sequence of daily loads in one pass instead of one job per day, and
``replay_lookback_loads`` does so for loads that look back before the mark.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from vitalmart.session import checkpoint_root

EPOCH = dt.datetime(1970, 1, 1)


def high_water(target: DataFrame, time_col: str) -> Column:
    """The target's maximum time as a scalar subquery (the epoch when empty)."""
    return target.select(F.coalesce(F.max(time_col), F.lit(EPOCH).cast("timestamp"))).scalar()


def incremental_high_water(source: DataFrame, target: DataFrame, time_col: str,
                           lookback: dt.timedelta | None = None) -> DataFrame:
    """Source rows strictly after the target's high-water mark (minus an optional lookback)."""
    mark = high_water(target, time_col)
    if lookback is not None:
        mark = mark - F.make_dt_interval(secs=F.lit(lookback.total_seconds()))
    return source.filter(F.col(time_col) > mark)


def incremental_replace_by_key(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row.

    Columns the batch adds appear as NULL on old rows; columns it lacks stay and
    are NULL on new rows.
    """
    kept = target.join(batch.select(key).distinct(), key, "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def load_increment(target: DataFrame, staged_mart_rows: DataFrame, key: str, time_col: str,
                   lookback: dt.timedelta | None = None) -> DataFrame:
    """One incremental load of a mart."""
    batch = incremental_high_water(staged_mart_rows, target, time_col, lookback)
    return incremental_replace_by_key(target, batch, key)


def versions_by_checkpoint(arrivals: DataFrame, key: Sequence[str], values: Sequence[str],
                           split: int) -> DataFrame:
    """Per key, the row current after each load.

    The first build covers batches below ``split`` (checkpoint 0); every later
    batch is its own checkpoint.  Each version carries ``ck`` (its batch, or 0) and
    ``next_ck`` (the checkpoint of the key's next version, NULL if none).  A key has
    at most one version per batch, so the per-key window stays bounded by the
    number of batches however many times a record was redelivered.
    """
    ck = F.when(F.col("batch_id") < split, F.lit(0)).otherwise(F.col("batch_id"))
    kept = F.struct(*[F.col(c) for c in (*values, "batch_id", "seq")])
    per_ck = (arrivals.withColumn("ck", ck).groupBy(*key, "ck")
              .agg(F.max_by(kept, F.struct("batch_id", "seq")).alias("_v"))
              .select(*key, "ck", "_v.*"))
    w = Window.partitionBy(*key).orderBy("ck")
    return per_ck.withColumn("next_ck", F.lead("ck").over(w))


def replay_loads(versions: DataFrame, to_mart: Callable[[DataFrame, Sequence[str]], DataFrame],
                 key: str, time_col: str) -> DataFrame:
    """Final mart after a first build at checkpoint 0 and one strict load per later checkpoint.

    With a strict, shared high-water mark the mark after load ``i`` is the running
    maximum time over the rows current at loads ``0..i``, so it can be computed
    from one small per-checkpoint aggregate.  A staged row is picked up by load
    ``i`` exactly when it is current then and its time exceeds the mark before
    ``i``; because the mark never decreases these loads form a prefix of the row's
    lifetime.  For each mart key the last load that touched it decides its rows:
    the rows that load brought, or the first-build rows when no load touched it.
    """
    spark = versions.sparkSession
    checkpoints = [r[0] for r in versions.filter(F.col("ck") > 0).select("ck").distinct()
                   .orderBy("ck").collect()]
    index_rows = [(0, 0)] + [(c, i + 1) for i, c in enumerate(checkpoints)]
    index = spark.createDataFrame(index_rows, "ck bigint, idx int")
    n = len(checkpoints)
    rows = to_mart(versions, ["ck", "next_ck"])
    rows = (rows.join(F.broadcast(index), "ck")
            .join(F.broadcast(index.withColumnRenamed("ck", "next_ck").withColumnRenamed("idx", "next_idx")),
                  "next_ck", "left")
            .withColumn("start_idx", F.col("idx"))
            .withColumn("end_idx", F.coalesce(F.col("next_idx") - 1, F.lit(n)))
            .drop("idx", "next_idx"))
    # read three times below: checkpoint once to the shared folder
    checkpoint_root(spark)
    rows = rows.checkpoint(eager=True)
    # running high-water marks from one row per checkpoint
    peaks = {r["start_idx"]: r["peak"] for r in
             rows.groupBy("start_idx").agg(F.max(time_col).alias("peak")).collect()}
    mark = peaks.get(0) or EPOCH
    marks_before = []
    for i in range(1, n + 1):
        marks_before.append(mark)
        if peaks.get(i) is not None and peaks[i] > mark:
            mark = peaks[i]
    marks = F.array(*[F.lit(m).cast("timestamp") for m in marks_before]) if marks_before else \
        F.array().cast("array<timestamp>")
    t = F.col(time_col)
    reach = F.size(F.filter(marks, lambda m: m < t))
    later = (rows.filter(F.col("start_idx") >= 1)
             .withColumn("last_sel", F.least(F.col("end_idx"), reach))
             .filter(t.isNotNull() & (F.col("last_sel") >= F.col("start_idx"))))
    last_touch = later.groupBy(key).agg(F.max("last_sel").alias("_touch"))
    loaded = (later.join(last_touch, key)
              .filter((F.col("start_idx") <= F.col("_touch")) & (F.col("_touch") <= F.col("last_sel")))
              .drop("_touch", "last_sel"))
    first = rows.filter(F.col("start_idx") == 0).join(last_touch.select(key), key, "left_anti")
    return first.unionByName(loaded)


def _picked(rows: DataFrame, lows: list[int], checkpoints: list[int], time_col: str) -> DataFrame:
    """Versions that some load picks up, with the first such load in ``_load`` (0 is the first build).

    Load ``i`` takes the versions current then whose time exceeds ``lows[i - 1]``, in microseconds.
    """
    position = lambda ck: F.array_position(F.lit(checkpoints).cast("array<bigint>"), F.col(ck)).cast("int")
    start, end = F.greatest(position("ck"), F.lit(1)), F.coalesce(position("next_ck") - 1, F.lit(len(checkpoints)))
    low = F.lit(lows).cast("array<bigint>")
    taken = F.filter(F.sequence(start, end), lambda i: F.element_at(low, i) < F.unix_micros(time_col))
    first = F.when(F.col("ck") == 0, 0).when(start <= end, F.get(taken, F.lit(0)))
    return rows.withColumn("_load", first).filter("_load is not null")


def replay_lookback_loads(rows: DataFrame, key: str, time_col: str, lookback: dt.timedelta) -> DataFrame:
    """Final mart after a first build at checkpoint 0 and one load with a lookback per later checkpoint.

    ``rows`` are staged versions with ``ck`` and ``next_ck``, kept on storage, as they are read more than once.  With a
    lookback the mark can move down, so each mark depends on what the loads before it left in the mart.  All marks
    are therefore computed together from the keys and times, again and again until they stay the same.  The first
    build's mark is right from the start and each turn makes at least the next one right; mostly two turns do.
    """
    checkpoints = [r[0] for r in rows.filter("ck > 0").select("ck").distinct().orderBy("ck").collect()]
    back = lookback // dt.timedelta(microseconds=1)
    lows, before = [-2**63] * len(checkpoints), None
    following = F.lead("_load").over(Window.partitionBy(key).orderBy("ck"))
    while lows != before:
        # a version stays in the mart from the load that picks it up until one picks up a later version of its key
        held = _picked(rows.select(key, time_col, "ck", "next_ck"), lows, checkpoints, time_col).withColumn("_until", following)
        peaks = held.groupBy("_load", "_until").agg(F.max(F.unix_micros(time_col)).alias("peak")).filter("peak is not null").collect()
        marks = [max((r["peak"] for r in peaks if r["_load"] <= i and (r["_until"] is None or i < r["_until"])), default=0)
                 for i in range(len(checkpoints))]
        lows, before = [m - back for m in marks], lows
    picked = _picked(rows, lows, checkpoints, time_col).drop("_load")
    last = picked.groupBy(key).agg(F.max("ck").alias("_last"))
    replaced = picked.filter("next_ck is not null").join(last, key).filter("ck = _last").select(picked.columns)
    return picked.filter("next_ck is null").unionByName(replaced)
