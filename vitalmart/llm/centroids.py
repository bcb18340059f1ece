"""k-means with exact integer distances, where most distances need not be computed (Shallot search).

Each vector remembers its nearest and second-nearest centroid, an upper bound on the distance to the first and
a lower bound on the distance to all others.  When centroids move, the bounds move with them.  Only where they
overlap is the vector compared again.  The search starts from the closer of the two remembered centroids and
looks at that centroid's neighbours in order of distance.  It ends where a neighbour lies too far away to beat
the second nearest found so far, so the ball that is searched shrinks on the way.

Bounds are floating-point numbers with a margin.  What they cannot decide is compared in integers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalmart.llm.tables import stored
from vitalmart.llm.vectors import matrix

MARGIN = 1e-9
# Bounds are carried on from the centroids of this many rounds, then the table is written with its new bounds.
ROUNDS_CARRIED = 5
BOUNDS = "nearest int, second int, upper double, lower double"


def squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two integer matrices."""
    apart = points - centres
    return np.einsum("ij,ij->i", apart, apart)


class Assignment:
    """Nearest and second-nearest centroid of each vector of a batch, with their bounds."""

    def __init__(self, points: np.ndarray, nearest: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray):
        self.points, self.nearest, self.second, self.upper, self.lower = points, nearest.copy(), second.copy(), upper.copy(), lower.copy()

    def follow(self, before: np.ndarray, after: np.ndarray) -> None:
        """Bring the assignment to the centroids ``after``; the bounds hold for ``before``."""
        moved = np.sqrt(squared(before, after))
        farthest = int(moved.argmax())
        others = np.delete(moved, farthest).max(initial=0.0)
        self.upper += moved[self.nearest]
        self.lower -= np.where(self.nearest == farthest, others, moved[farthest])
        between = np.sqrt(np.array([squared(after, c) for c in after]))
        order = np.argsort(between, axis=1, kind="stable")
        half = np.sort(between, axis=1)[:, 1] / 2 if len(after) > 1 else np.full(1, np.inf)

        def undecided(rows: np.ndarray) -> np.ndarray:
            safe = np.maximum(self.lower[rows], half[self.nearest[rows]])
            return rows[self.upper[rows] * (1 + MARGIN) >= safe * (1 - MARGIN)]

        rows = undecided(np.arange(len(self.points)))
        self.upper[rows] = np.sqrt(squared(self.points[rows], after[self.nearest[rows]]))
        rows = undecided(rows)
        if len(rows):
            self._search(rows, after, between, order)

    def _search(self, rows: np.ndarray, centres: np.ndarray, between: np.ndarray, order: np.ndarray) -> None:
        points = self.points[rows]
        best, other = self.nearest[rows].astype(np.int64), self.second[rows].astype(np.int64)
        d_best, d_other = squared(points, centres[best]), squared(points, centres[other])
        swap = (d_other < d_best) | ((d_other == d_best) & (other < best))
        best, other = np.where(swap, other, best), np.where(swap, best, other)
        d_best, d_other = np.where(swap, d_other, d_best), np.where(swap, d_best, d_other)
        start, reach = best.copy(), np.sqrt(d_best)
        active = np.arange(len(rows))
        for rank in range(len(centres)):
            near = order[start[active], rank]
            ball = (reach[active] + np.sqrt(d_other[active])) * (1 + MARGIN)
            inside = between[start[active], near] <= ball
            active, near = active[inside], near[inside]
            if not len(active):
                break
            fresh = (near != best[active]) & (near != other[active])
            at, near = active[fresh], near[fresh]
            d = squared(points[at], centres[near])
            first = (d < d_best[at]) | ((d == d_best[at]) & (near < best[at]))
            then = ~first & ((d < d_other[at]) | ((d == d_other[at]) & (near < other[at])))
            lead = at[first]
            other[lead], d_other[lead] = best[lead], d_best[lead]
            best[lead], d_best[lead] = near[first], d[first]
            other[at[then]], d_other[at[then]] = near[then], d[then]
        self.nearest[rows], self.second[rows] = best, other
        self.upper[rows], self.lower[rows] = np.sqrt(d_best), np.sqrt(d_other) if len(centres) > 1 else np.inf


def _assigned(batch: pa.RecordBatch, path: Sequence[np.ndarray]) -> Assignment:
    points = matrix(batch.column("point"), path[0].shape[1])
    if len(points) and max(int(points.max()), -int(points.min())) > int((1 << 30) / path[0].shape[1] ** 0.5):
        raise ValueError("a component is too large: squared distances would not fit into 64 bits")
    state = Assignment(points, *[batch.column(c).to_numpy(zero_copy_only=False) for c in ("nearest", "second", "upper", "lower")])
    for before, after in zip(path, path[1:]):
        state.follow(before, after)
    return state


def _with_bounds(table: DataFrame, path: Sequence[np.ndarray]) -> DataFrame:
    """``table`` with the bounds that hold for the last centroids of ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = _assigned(batch, path)
            for name, values in (("nearest", s.nearest), ("second", s.second), ("upper", s.upper), ("lower", s.lower)):
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(values))
            yield batch

    return table.mapInArrow(run, table.schema)


def _means(table: DataFrame, path: Sequence[np.ndarray]) -> np.ndarray:
    """The centroids after ``path[-1]``: floor of the mean of each centroid's vectors; without vectors it stays."""
    centres = path[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centres), np.zeros(len(centres), np.int64)
        for batch in batches:
            s = _assigned(batch, path)
            for c in range(len(centres)):
                own = s.nearest == c
                sums[c] += s.points[own].sum(axis=0)
                counts[c] += own.sum()
        k, dims = sums.shape
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(k), dims)), pa.array(np.tile(np.arange(dims), k)),
                                          pa.array(sums.ravel()), pa.array(np.repeat(counts, dims))], names=["c", "i", "total", "n"])

    totals = table.mapInArrow(run, "c long, i long, total long, n long").groupBy("c", "i").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    out = centres.copy()
    for c, i, total, n in totals.filter("n > 0").collect():  # one number for each component of each centroid
        out[c, i] = int(total) // n
    return out


def clustered(points: DataFrame, first: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Each row of ``points`` with ``cluster`` and ``distance`` (squared) after ``rounds`` of k-means, and the centroids.

    ``points`` has an integer array column ``point``; ``first`` holds the starting centroids, one a row.  Ties go
    to the centroid with the smaller number.  Repeated rows count each time.  Other columns pass through;
    columns named like the bounds or the results are replaced.
    """
    own = ["nearest", "second", "upper", "lower", "cluster", "distance"]
    rest = [c for c in points.columns if c not in own]
    table = points.select(*rest, F.lit(0).alias("nearest"), F.lit(min(1, len(first) - 1)).alias("second"),
                          F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    path = [first, first]
    for _ in range(rounds):
        if len(path) > ROUNDS_CARRIED:
            table, path = stored(_with_bounds(table, path), "bounds"), path[-1:]
        path.append(_means(table, path))
    centres = path[-1]

    def result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = _assigned(batch, path)
            columns = [batch.column(c) for c in rest] + [pa.array(s.nearest, pa.int32()), pa.array(squared(s.points, centres[s.nearest]))]
            yield pa.RecordBatch.from_arrays(columns, names=[*rest, "cluster", "distance"])

    schema = ", ".join(f"`{c}` {t}" for c, t in points.select(*rest).dtypes)
    return table.mapInArrow(result, f"{schema}, cluster int, distance long"), centres


def starting_points(points: DataFrame, k: int, salt: str) -> np.ndarray:
    """The ``k`` points whose ``vec_id`` has the smallest SHA-256 together with ``salt``; rows without an id come last."""
    digest = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")), 256)
    rows = points.orderBy(digest.asc_nulls_last(), "point").limit(k).select("point").collect()
    return np.array([r[0] for r in rows], np.int64).reshape(len(rows), len(rows[0][0]) if rows else 0)


def clusters(points: DataFrame, k: int = 8, rounds: int = 10, salt: str = "3") -> DataFrame:
    """For each row: vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256.

    With fewer than ``k`` rows each row starts a cluster.  An empty table gives an empty result.
    """
    table = stored(points.select("vec_id", "point"), "points")
    first = starting_points(table, k, salt)
    if not len(first):
        return table.selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256")
    rows, centres = clustered(table, first, rounds)
    rows = stored(rows.drop("point"), "clusters")
    inertia = dict(rows.groupBy("cluster").agg(F.sum("distance")).collect())  # one number for each centroid
    facts = rows.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), ",".join(map(str, centres[c]))) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, written string")
    return rows.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("written", 256).alias("centroid_sha256"))
