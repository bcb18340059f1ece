"""Clusters and hard negatives on small made-up vectors, against brute-force versions."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from vitalmart.llm import centroids, hard_negatives
from vitalmart.llm.vectors import integer_points

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


@pytest.fixture(scope="module")
def rows(spark):
    """Vectors around six centres and copies of one vector; nulls, NaN, infinity, another length, an extra column."""
    r = random.Random(5)
    middles = [[r.gauss(0, 1) for _ in range(6)] for _ in range(6)]
    out = [(i, [m + r.gauss(0, 0.4) for m in middles[i % 6]], i % 5, "x") for i in range(900)]
    out += [(i, [0.5] * 6, i % 5, "x") for i in range(900, 1300)]
    out += [(2000, None, 1, "x"), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, "x"), (2002, [math.nan] * 6, 1, "x"), (2003, [math.inf] * 6, 1, "x"),
            (2004, [1.0, 2.0], 1, "x"), (2100, [0.0] * 6, 1, "x"), (2005, [0.3] * 6, None, "x"), (7, [0.1] * 6, 3, "x")]
    return spark.createDataFrame(out, SCHEMA).repartition(3)


def points_of(rows, scale, dims):
    good = [r for r in rows.collect() if r["embedding"] is not None and dims in (None, len(r["embedding"]))
            and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    return [(r["vec_id"], r["label"], [math.floor(x * scale) for x in r["embedding"]]) for r in good]


def distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def test_clusters_match_plain_k_means(rows):
    points = [(i, p) for i, _, p in points_of(rows, 1024, 6)]
    seeds = sorted(points, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:8]
    centres = [p for _, p in seeds]
    nearest = lambda p: min(range(8), key=lambda c: (distance(p, centres[c]), c))
    for _ in range(10):
        members = [[] for _ in centres]
        for _, p in points:
            members[nearest(p)].append(p)
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centres)]
    want = sorted((i, nearest(p), distance(p, centres[nearest(p)])) for i, p in points)
    got = centroids.clusters(integer_points(rows, 1024, 6)).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in got) == want
    assert {r["inertia"] for r in got} == {sum(d for *_, d in want)}
    for r in got:
        assert r["cluster_inertia"] == sum(d for _, c, d in want if c == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centres[r["cluster"]])).encode()).hexdigest()


def test_most_distances_are_skipped(rows, monkeypatch):
    import numpy as np

    points = np.array([p for _, _, p in points_of(rows, 1024, 6)])
    counted = []
    plain = centroids.squared
    monkeypatch.setattr(centroids, "squared", lambda a, b: counted.append(len(a)) or plain(a, b))
    n, centres = len(points), points[:8].copy()
    state = centroids.Assignment(points, np.zeros(n, int), np.ones(n, int), np.full(n, np.inf), np.zeros(n))
    state.follow(centres, centres)
    for step in range(8):
        counted.clear()
        moved = centres + 3
        state.follow(centres, moved)
        centres = moved
    assert sum(counted) < n * 4
    assert (state.nearest == [min(range(8), key=lambda c: (distance(p, centres[c]), c)) for p in points.tolist()]).all()


def test_few_and_no_vectors(spark, rows):
    few = rows.filter("vec_id < 3")
    assert [r["distance"] for r in centroids.clusters(integer_points(few, 1024, 6)).collect()] == [0, 0, 0]
    none = integer_points(rows.limit(0), 1024, 6)
    assert centroids.clusters(none).count() == 0
    assert hard_negatives.mined(none, "vec_id % 10 = 0").count() == 0


def test_hard_negatives_match_all_scores(rows):
    points = [(i, label, p + [0] * (6 - len(p))) for i, label, p in points_of(rows, 256, None) if label is not None]
    want = []
    anchors = {}
    for i, label, p in sorted(points):
        if i % 50 == 0 or i == 7:
            anchors.setdefault(i, (label, p))
    for a, (label, p) in anchors.items():
        scored = sorted((-sum(x * y for x, y in zip(p, q)), j, other == label) for j, other, q in points)
        near = [(j, -s) for s, j, same in scored if same and j != a][:5]
        for positive, high in near:
            fit = [(j, -s) for s, j, same in scored if not same and 30 * high <= -100 * s <= 90 * high][:10]
            want += [(a, positive, k + 1, j, high, s) for k, (j, s) in enumerate(fit)]
    got = hard_negatives.mined(integer_points(rows, 256), "vec_id % 50 = 0 or vec_id = 7")
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 500


def test_blocks_of_anchors_give_the_same(rows, monkeypatch):
    points = integer_points(rows, 256)
    whole = sorted(map(tuple, hard_negatives.mined(points, "vec_id % 50 = 0").collect()))
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 10)
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 300)
    assert sorted(map(tuple, hard_negatives.mined(points, "vec_id % 50 = 0").collect())) == whole


def test_focus_coordinates_prune():
    import numpy as np

    r = np.random.default_rng(1)
    points = r.integers(-200, 200, (2000, 4))
    bucket = hard_negatives.Bucket(np.arange(2000), np.zeros(2000, int), points)
    anchor = np.array([190, 10, -20, 5])
    scores = points @ anchor
    need = int(np.sort(scores)[-20])
    near = bucket.reaching(anchor, need)
    assert set(np.flatnonzero(scores >= need)) <= set(near) and len(near) < 1000
