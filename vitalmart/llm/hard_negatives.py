"""Hard negatives: high-scoring rows of another label, found by pruning on single coordinates (as LEMP does).

Rows lie in buckets of similar length.  A bucket holds, for each coordinate, its unit vectors in the order of that
coordinate.  A score that an anchor still needs becomes a least cosine for the bucket.  That leaves a range of
values for each of the anchor's largest coordinates (its focus), and only rows inside all of these ranges can
reach the score.  They are verified in integers.

Anchors are a stated part of the rows.  They are taken in blocks of bounded size, and each block is sent to all
parts of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalmart.llm.tables import stored
from vitalmart.llm.vectors import matrix

BUCKET_ROWS = 2048
PART_ROWS = 8192
BLOCK_ANCHORS = 8192
FOCUS = 3
EXACT = 1 << 53


class Bucket:
    """Rows of similar length with sorted coordinate lists."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        self.ids, self.labels, self.points = ids, labels, points
        lengths = np.sqrt((points.astype(float) ** 2).sum(axis=1))
        self.longest = float(lengths.max(initial=0.0))
        self.units = points / np.maximum(lengths, 1e-300)[:, None]
        self.floats = points.astype(float)
        self._lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def listed(self, axis: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows in the order of one coordinate, and its values."""
        if axis not in self._lists:
            order = np.argsort(self.units[:, axis], kind="stable")
            self._lists[axis] = order, self.units[order, axis]
        return self._lists[axis]

    def reaching(self, anchor: np.ndarray, need: float) -> np.ndarray:
        """Rows whose focus coordinates allow an inner product of ``need`` with ``anchor``."""
        everything = np.arange(len(self.ids))
        length = float(np.sqrt((anchor.astype(float) ** 2).sum()))
        if need <= 0 or not length:
            return everything if need <= 0 else everything[:0]
        cosine = need / (length * self.longest) if self.longest else np.inf
        if cosine > 1 + 1e-9:
            return everything[:0]
        angle = np.arccos(min(1.0, cosine)) + 1e-7
        unit = anchor / length
        ranges = []
        for axis in np.argsort(-np.abs(unit))[:FOCUS]:
            own = np.arccos(np.clip(unit[axis], -1, 1))
            low, high = np.cos(min(np.pi, own + angle)) - 1e-9, np.cos(max(0.0, own - angle)) + 1e-9
            order, values = self.listed(int(axis))
            i, j = np.searchsorted(values, low), np.searchsorted(values, high, side="right")
            ranges.append((j - i, int(axis), low, high, order[i:j]))
        ranges.sort(key=lambda r: r[0])
        rows = ranges[0][4]
        for count, axis, low, high, _ in ranges[1:]:
            if count < len(self.ids):
                values = self.units[rows, axis]
                rows = rows[(values >= low) & (values <= high)]
        return rows

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Exact inner products with ``anchor``."""
        most = self.longest * float(np.sqrt((anchor.astype(float) ** 2).sum()))
        if most < EXACT:
            return (self.floats[rows] @ anchor.astype(float)).astype(np.int64)
        if most >= 2**63:
            raise ValueError("a vector is too long: inner products would not fit into 64 bits")
        return self.points[rows] @ anchor


def first(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest scores, in order; ties go to smaller ids."""
    if len(scores) > 4 * n:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
        return near[np.lexsort((ids[near], -scores[near]))[:n]]
    return np.lexsort((ids, -scores))[:n]


class Best:
    """The highest scores seen so far with at most a given value, for one anchor."""

    def __init__(self, n: int, low: int = -(1 << 62), high: int = 1 << 62):
        self.n, self.low, self.high = n, low, high
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def need(self) -> int:
        """The least score that can still matter."""
        return int(self.scores[-1]) if len(self.scores) == self.n else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fit = (scores >= self.need()) & (scores <= self.high)
        scores, ids = np.concatenate([self.scores, scores[fit]]), np.concatenate([self.ids, ids[fit]])
        keep = first(scores, ids, self.n)
        self.scores, self.ids = scores[keep], ids[keep]


def _search(rows: DataFrame, anchors: list, dims: int, wanted: Callable[[tuple], list[Best]], same_label: bool) -> DataFrame:
    """For each anchor and each of its ``wanted`` lists, the best rows of each part of the table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = [np.array(a[2] + [0] * (dims - len(a[2])), np.int64) for a in anchors]
        lists = [wanted(a) for a in anchors]
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            values = matrix(batch.column("point"), dims)
            for lo in range(0, len(ids), BUCKET_ROWS):
                part = slice(lo, lo + BUCKET_ROWS)
                bucket = Bucket(ids[part], labels[part], values[part])
                for (own, label, *_), point, best in zip(anchors, points, lists):
                    if not best:
                        continue
                    near = bucket.reaching(point, min(b.need() for b in best))
                    near = near[(bucket.labels[near] == label) & (bucket.ids[near] != own) if same_label else bucket.labels[near] != label]
                    if len(near):
                        scores = bucket.scores(near, point)
                        for b in best:
                            b.add(scores, bucket.ids[near])
        out = [(a[0], i, b.scores, b.ids) for a, best in zip(anchors, lists) for i, b in enumerate(best) if len(b.ids)]
        if out:
            counts = [len(o[2]) for o in out]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([o[0] for o in out], counts)), pa.array(np.repeat([o[1] for o in out], counts), pa.int32()),
                 pa.array(np.concatenate([o[2] for o in out])), pa.array(np.concatenate([o[3] for o in out]))],
                names=["anchor_id", "list", "score", "vec_id"])

    return rows.mapInArrow(run, "anchor_id long, list int, score long, vec_id long")


def ranked(found: DataFrame, n: int) -> DataFrame:
    """The ``n`` best of each anchor's lists over all parts, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor_id", "list").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def mined(points: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """For each anchor and positive, the first ``negatives`` rows of another label, best first.

    ``points`` has vec_id, label and ``point`` (see ``vectors``); ``is_anchor`` is a condition on its columns.  An
    anchor's positives are its ``positives`` best other rows of the same label.  A negative's score lies between
    ``least`` and ``most`` percent of the positive's, so a positive with a negative score has none.  Ties go to the
    smaller vec_id.  Rows without a label or an id take no part.  Among rows that repeat an anchor's id, the
    first by label and components is the anchor, and none is its positive; other repeated rows count each time.
    """
    rows = points.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "point").dropna(subset=["vec_id", "label"])
    length = F.aggregate("point", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    total = rows.agg(F.count("*"), F.max(F.size("point"))).first()
    parts, dims = max(1, -(-total[0] // PART_ROWS)), max(1, total[1] or 0)
    rows = stored(rows.withColumn("length", length).repartitionByRange(parts, F.desc("length"), "vec_id")
                  .sortWithinPartitions(F.desc("length")), "by-length")
    anchors = rows.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "point")).alias("a")).select("vec_id", "a.*")
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    anchors = stored(anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), "anchors")
    out = []
    for block in range(blocks):
        taken = [(r["vec_id"], r["label"], r["point"]) for r in anchors.filter(F.col("block") == block).collect()]  # about BLOCK_ANCHORS
        best = stored(ranked(_search(rows, taken, dims, lambda a: [Best(positives)], True), positives), "positives")
        bands: dict[int, list] = {}
        for anchor, rank, score in best.select("anchor_id", "rank", "score").orderBy("anchor_id", "rank").collect():
            bands.setdefault(anchor, []).append((-(-least * score // 100), most * score // 100))
        taken = [(*a, bands[a[0]]) for a in taken if a[0] in bands]
        found = ranked(_search(rows, taken, dims, lambda a: [Best(negatives, *band) for band in a[3]], False), negatives)
        found = found.select("anchor_id", (F.col("list") + 1).alias("positive_rank"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
        near = best.select("anchor_id", F.col("rank").alias("positive_rank"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        out.append(stored(found.join(near, ["anchor_id", "positive_rank"]), "negatives"))
    result = out[0]
    for other in out[1:]:
        result = result.union(other)
    return result.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
