"""Integer k-means against a plain version over all distances."""

import hashlib
import math
import random

import numpy as np
import pytest

from tidewell.llm.centroids import cluster_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, cluster string, inertia int"


def plain(rows, k, rounds, size, scale=64):
    kept = [(i, tuple(math.floor(scale * float(np.float32(x))) for x in v)) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for *_, v in sorted((i is None, hashlib.sha256(f"1:{i}".encode()).hexdigest() if i is not None else "", v) for i, v in kept)[:k]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    assign = lambda: [min((distance(v, c), n) for n, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        near = [n for _, n in assign()]
        groups = [[v for (_, v), at in zip(kept, near, strict=True) if at == n] for n in range(len(centroids))]
        centroids = [tuple(sum(x) // len(g) for x in zip(*g, strict=True)) if g else c for g, c in zip(groups, centroids, strict=True)]
    last = assign()
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, n, d, sum(e for e, m in last if m == n), sum(e for e, _ in last), digest[n]) for (i, _), (d, n) in zip(kept, last, strict=True)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    found = [(i, [rng.gauss(i % 5, 0.4) for _ in range(8)]) for i in range(120)]
    found += [(200 + i, [0.25] * 8) for i in range(30)]  # the same vector again and again
    found += [(7, found[7][1]), (None, [1.0] * 8), (301, None), (302, []), (303, [1.0] * 7), (304, [1.0] * 7 + [None])]
    return found + [(305, [math.nan] * 8), (306, [math.inf] + [0.0] * 7), (307, [-3.9] * 8)]


@pytest.mark.parametrize("clusters", [1, 6, 500])
def test_clusters_equal_the_plain_version(spark, rows, clusters):
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(5)
    got = cluster_vectors(frame, clusters, rounds=3, size=8).collect()
    order = lambda r: (r[0] is None, r[0] or 0, r)
    assert sorted((tuple(r) for r in got), key=order) == sorted(plain(rows, clusters, 3, 8), key=order)


def test_tables_without_vectors_give_no_rows(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    assert cluster_vectors(spark.createDataFrame([(1, [1.0], "", 0)], SCHEMA)).collect() == []


def test_the_search_finds_the_nearest_and_first_of_equal_centroids():
    rng = np.random.default_rng(1)
    for low, high in ((-3, 3), (-(1 << 20), 1 << 20)):
        x, centroids = (rng.integers(low, high, (n, 64)) for n in (300, 40))
        centroids[7] = centroids[31] = x[5]
        distances = ((x[:, None, :] - centroids[None]) ** 2).sum(axis=2)
        number, distance = nearest(x, centroids)
        assert (number == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
