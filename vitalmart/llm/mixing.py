"""Mix sources to target weights, with whole documents that fit each source's word budget.

The corpus is counted by source and exact length.  For each source a bounded knapsack over that table
decides how many documents of each length to take, so that their lengths add up to the budget.  Which
documents of a length are taken follows a seeded hash of their ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST = 2.0
SEED = 17
SALTS = 1024
EXACT = 20_000


def word_count(text: Column) -> Column:
    """Number of runs of anything but blanks and ASCII line breaks; 0 for null."""
    space = r"[\x20\x09-\x0D]"
    parts = F.size(F.split(text, space + "+"))
    edges = F.when(text.rlike(rf"\A{space}"), 1).otherwise(0) + F.when(text.rlike(rf"{space}\z"), 1).otherwise(0)
    return F.when(text.isNull() | (text == ""), 0).otherwise(F.greatest(parts - edges, F.lit(0))).cast("long")


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
            most: float = MOST) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources in code point order, null last, take the weights in turn and split ``share`` times all words.
    None goes above ``most`` times its own size; what it can't take is split among the others again.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out: dict[str | None, float] = {}
    left, free = share * sum(sizes.values()), order
    while free:
        unit = left / sum(weight[s] for s in free)
        over = [s for s in free if unit * weight[s] > most * sizes[s]]
        if not over:
            return out | {s: unit * weight[s] for s in free}
        out |= {s: most * sizes[s] for s in over}
        left -= sum(out[s] for s in over)
        free = [s for s in free if s not in out]
    return out


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take, their total as near below ``budget`` as can be.

    Every length first gives its even share.  Long documents then fill the rest until it is small, and a
    bounded knapsack over the remaining documents fits that exactly, or as closely as they allow.
    """
    whole = int((lengths * counts).sum())
    if whole <= budget:
        return counts.copy()
    taken = (counts * (max(budget, 0) / whole)).astype(np.int64)
    left = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths):
        if left <= EXACT:
            break
        if lengths[i]:
            more = min(int(counts[i] - taken[i]), (left - EXACT // 2) // int(lengths[i]))
            if more > 0:
                taken[i] += more
                left -= more * int(lengths[i])
    for i in np.argsort(lengths)[:40]:  # give back some short documents, so that more sums can be reached
        if taken[i] and lengths[i] and left + lengths[i] <= EXACT:
            taken[i] -= 1
            left += int(lengths[i])
    left = max(left, 0)
    # reach has bit v set if some of the documents seen so far have v words together
    reach, full, steps = 1, (1 << (left + 1)) - 1, []
    for i in np.argsort(-lengths):
        free, copies = int(counts[i] - taken[i]), 1
        while lengths[i] and free > 0 and copies * int(lengths[i]) <= left and not reach >> left & 1:
            copies = min(copies, free)
            steps.append((i, copies, reach))
            reach |= reach << copies * int(lengths[i]) & full
            free, copies = free - copies, copies * 2
    value = reach.bit_length() - 1
    for i, copies, before in reversed(steps):
        if not before >> value & 1:
            taken[i] += copies
            value -= copies * int(lengths[i])
    return taken


def mixed(docs: DataFrame, seed: int = SEED, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
          most: float = MOST) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix repeats the document).

    ``docs`` has doc_id, source and size.  Documents without words are taken 0 times.  Rows that repeat an
    id count as documents of their own.  The driver holds one number for each source.  A length that very
    many documents share is split by hash, so it is ranked by many tasks.
    """
    hashed = F.xxhash64(F.lit(seed), "doc_id")
    rows = docs.withColumns({"_hash": hashed, "_salt": F.pmod(F.shiftright(hashed, 20), F.lit(SALTS))})
    cells = rows.groupBy("source", "size", "_salt").agg(F.count("*").alias("_count"))
    totals = {r["source"]: r["n"] for r in cells.groupBy("source").agg(F.sum(F.col("size") * F.col("_count")).alias("n")).collect()}
    wanted = targets(totals, weights, share, most)

    def plan(part: pd.DataFrame) -> pd.DataFrame:
        source = None if part["source"].isna().iloc[0] else part["source"].iloc[0]
        size, target = totals[source], wanted[source]
        every = int(target // size) if size else 0
        lengths, counts = part["size"].to_numpy(), part["_count"].to_numpy()
        extra = fit_budget(lengths, counts, round(target - every * size)) if size else np.zeros(len(part), np.int64)
        return pd.DataFrame({"source": part["source"], "size": lengths, "source_size": size, "target": float(target),
                             "_every": every, "_extra": np.where(lengths > 0, extra, 0)})

    counts = cells.groupBy("source", "size").agg(F.sum("_count").alias("_count"))
    plans = counts.groupBy("source").applyInPandas(
        plan, "source string, size long, source_size long, target double, _every long, _extra long")
    before = Window.partitionBy("source", "size").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    shares = cells.withColumn("_before", F.coalesce(F.sum("_count").over(before), F.lit(0))).alias("c").join(
        plans.alias("p"), F.col("c.source").eqNullSafe(F.col("p.source")) & (F.col("c.size") == F.col("p.size")))
    shares = shares.select("c.source", "c.size", "c._salt", "source_size", "target", "_every",
                           (F.col("_extra") - F.col("_before")).alias("_quota"))
    rank = F.row_number().over(Window.partitionBy("source", "size", "_salt").orderBy("_hash", "doc_id"))
    ranked = rows.withColumn("_rank", rank).alias("r").join(
        shares.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")) & (F.col("r.size") == F.col("s.size"))
        & (F.col("r._salt") == F.col("s._salt")))
    copies = F.when(F.col("size") > 0, F.col("_every") + F.when(F.col("_rank") <= F.col("_quota"), 1).otherwise(0)).otherwise(0)
    return ranked.select("r.*", "source_size", "target", "_every", "_quota").withColumn("copies", copies).drop(
        "_hash", "_salt", "_rank", "_every", "_quota")
