"""The one-pass replay of daily mart loads against applying the loads one at a time."""

import datetime as dt
import random

from pyspark.sql import functions as F

from vitalmart.operators import incremental

BASE = dt.datetime(2025, 5, 1)


def _arrivals(spark, seed):
    rng = random.Random(seed)
    rows = []
    seq = 0
    for batch in range(20250525, 20250535):
        for _ in range(rng.randint(3, 8)):
            seq += 1
            key = f"k{rng.randint(0, 12)}"
            start = None if rng.random() < 0.08 else BASE + dt.timedelta(days=rng.randint(0, 40), hours=rng.randint(0, 23))
            rows.append((key, start, rng.randint(0, 100), batch, seq))
    return spark.createDataFrame(rows, "id string, start timestamp, v int, batch_id bigint, seq bigint")


def _to_mart(df, carry=()):
    return df.select(F.col("id").alias("key"), F.col("start").alias("t"), "v", *carry)


def _brute_force(spark, arrivals, split):
    def current(upto):
        rows = arrivals.filter(F.col("batch_id") <= upto)
        kept = F.max_by(F.struct("start", "v"), F.struct("batch_id", "seq"))
        return rows.groupBy("id").agg(kept.alias("r")).select("id", "r.*")

    batches = sorted(r[0] for r in arrivals.select("batch_id").distinct().collect())
    first = [b for b in batches if b < split]
    mart = _to_mart(current(first[-1])) if first else spark.createDataFrame([], "key string, t timestamp, v int")
    mart = spark.createDataFrame(mart.collect(), mart.schema)
    for b in [b for b in batches if b >= split]:
        mart = incremental.load_increment(mart, _to_mart(current(b)), "key", "t")
        mart = spark.createDataFrame(mart.collect(), mart.schema)
    return mart


def test_replay_matches_one_load_per_batch(spark):
    for seed in range(4):
        arrivals = _arrivals(spark, seed)
        split = 20250530
        versions = incremental.versions_by_checkpoint(arrivals, ["id"], ["start", "v"], split)
        fast = incremental.replay_loads(versions, _to_mart, "key", "t").select("key", "t", "v")
        slow = _brute_force(spark, arrivals, split)
        assert sorted(fast.collect()) == sorted(slow.collect()), seed


def test_high_water_is_strict_and_shared(spark):
    target = spark.createDataFrame([("a", BASE)], "key string, t timestamp")
    source = spark.createDataFrame([("a", BASE), ("b", BASE + dt.timedelta(seconds=1)), ("c", None),
                                    ("d", BASE - dt.timedelta(days=1))], "key string, t timestamp")
    picked = incremental.incremental_high_water(source, target, "t")
    assert [r.key for r in picked.collect()] == ["b"]


def test_replace_by_key_keeps_batch_duplicates_and_new_columns(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "key string, x int")
    batch = spark.createDataFrame([("b", 3, 1.0), ("b", 4, 2.0), ("c", 5, 3.0)], "key string, x int, y double")
    merged = incremental.incremental_replace_by_key(target, batch, "key")
    assert sorted(tuple(r) for r in merged.collect()) == [("a", 1, None), ("b", 3, 1.0), ("b", 4, 2.0), ("c", 5, 3.0)]


def test_lookback_loads_match_loads_one_by_one(spark):
    """Made-up versions whose times move by days, so that the mark also moves down."""
    rng, day, loads = random.Random(1609), dt.timedelta(days=1), range(1, 9)
    versions = []
    for key in range(15):
        cks = sorted(rng.sample(range(9), rng.randint(1, 4)))
        for ck, following in zip(cks, [*cks[1:], None]):
            moved = None if rng.random() < 0.05 else dt.datetime(2025, 1, 1) + day * (cks[0] + rng.choice([0, 0, 1, 2, 9, -4]))
            versions.append((key, moved, ck, following))
    mart = {k: (t, ck) for k, t, ck, _ in versions if ck == 0}
    marks = []
    for i in loads:
        marks.append(max(t for t, _ in mart.values() if t))
        mart |= {k: (t, ck) for k, t, ck, after in versions
                 if ck <= i and (after is None or after > i) and t and t > marks[-1] - 3 * day}
    assert marks != sorted(marks)
    rows = spark.createDataFrame(versions, "k long, t timestamp, ck long, next_ck long")
    got = incremental.replay_lookback_loads(rows, "k", "t", 3 * day).collect()
    assert sorted((r["k"], r["ck"]) for r in got) == sorted((k, ck) for k, (_, ck) in mart.items())
