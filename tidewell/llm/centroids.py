"""Clustering of vectors around centroids, exact in whole numbers.

Components become integers, so that sums, means and distances are the same on
any cluster. The nearest centroid is found by an equal-average equal-variance
search: centroids are sorted by the mean of their components, a vector scans
them outward from its own mean, and two inequalities rule centroids out
without a distance. With n components, sums S and deviations D,
``n * distance >= (S_x - S_c)^2 + (D_x - D_c)^2``. What is left is compared by
its exact distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.session import cut_lineage

SIZE, CLUSTERS, ROUNDS = 64, 16, 3
# Larger integers are set to this bound, so that n times a squared distance fits 64 bits.
LARGEST = 1 << 20
FAR = 1 << 31
MOST_LONG = (1 << 63) - 1


def integer_vectors(vectors: DataFrame, size: int = SIZE, scale: int = 64) -> DataFrame:
    """Vectors of exactly ``size`` finite components as integers floor(scale * x): vec_id and vector."""
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.fill_null(pc.list_value_length(batch.column("embedding")), -1), size))
            # Nulls inside a vector become NaN.
            numbers = batch.column("embedding").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
            finite = np.isfinite(numbers).all(axis=1)
            whole = np.clip(np.floor(numbers[finite] * scale), -LARGEST, LARGEST).astype(np.int32)
            lists = pa.ListArray.from_arrays(np.arange(len(whole) + 1, dtype=np.int32) * size, pa.array(whole.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(finite)), lists], ["vec_id", "vector"])

    return vectors.select("vec_id", "embedding").mapInArrow(convert, f"vec_id {kind}, vector array<int>")


def moments(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of each row's components, and n times their standard deviation."""
    sums = x.sum(axis=1)
    return sums, np.sqrt((x.shape[1] * (x * x).sum(axis=1) - sums * sums).astype(np.float64))


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``x`` the nearest centroid's number (the smaller one of equals) and its squared distance."""
    size = x.shape[1]
    sums, spread = moments(x)
    centre_sums, centre_spread = moments(centroids)
    by_mean = np.argsort(centre_sums, kind="stable")
    # Sentinels stand before the first and after the last centroid.
    means = np.r_[-FAR, centre_sums[by_mean], FAR]
    left = np.searchsorted(means, sums) - 1
    right = left + 1
    number = np.full(len(x), len(centroids))
    best = np.full(len(x), (1 << 60) // size)
    rows = np.arange(len(x))
    while len(rows):
        below, above = sums[rows] - means[left[rows]], means[right[rows]] - sums[rows]
        down = below <= above
        gap = np.minimum(below, above)
        room = size * best[rows] - gap * gap
        # Centroids farther out have a larger gap yet, so a row without room is done.
        going = room >= 0
        rows, down, room = rows[going], down[going], room[going]
        at = by_mean[np.where(down, left[rows], right[rows]) - 1]
        left[rows[down]] -= 1
        right[rows[~down]] += 1
        # The deviations are rounded; the margin keeps a centroid that is exactly as near.
        near = (spread[rows] - centre_spread[at]) ** 2 * (1 - 1e-9) - 1 <= room
        tested, at = rows[near], at[near]
        distance = ((x[tested] - centroids[at]) ** 2).sum(axis=1)
        better = (distance < best[tested]) | ((distance == best[tested]) & (at < number[tested]))
        best[tested[better]], number[tested[better]] = distance[better], at[better]
    return number, best


def as_matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def cluster_totals(integers: DataFrame, centroids: np.ndarray) -> list[list[int]]:
    """For each cluster the sums of its vectors' components, then their number and summed distance.

    Tasks add up their vectors and Spark the tasks' sums, so a cluster of any size is no burden.
    """
    k, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch, size)
            number, distance = nearest(x, centroids)
            held = np.zeros((k, size + 2), np.int64)
            np.add.at(held, number, np.c_[x, np.ones_like(distance), distance])
            cluster, place = np.nonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(held[cluster, place])], ["cluster", "place", "total"])

    totals = [[0] * (size + 2) for _ in range(k)]
    sums = integers.select("vector").mapInArrow(add, "cluster long, place long, total long")
    for cluster, place, total in sums.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        totals[cluster][place] = int(total)
    return totals


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE, scale: int = 64) -> DataFrame:
    """Group vectors by their nearest centroid after ``rounds`` rounds of k-means on integers.

    ``vectors`` holds vec_id and embedding. Vectors of another size, and those
    with null or non-finite components, are left out. The first centroids are
    the vectors with the smallest SHA-256 of ``1:<vec_id>`` (null ids last,
    repeated ids by their components); a table with fewer vectors has fewer
    clusters, and an empty one gives no rows. Empty clusters keep their
    centroid. Repeated rows are clustered alike.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all, at most the largest long)
    and centroid_sha256 of the final centroid's components.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    integers = cut_lineage(integer_vectors(vectors, size, scale))
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = integers.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r[0] for r in first], np.int64).reshape(-1, size)
    for _ in range(rounds):
        totals = cluster_totals(integers, centroids)
        centroids = np.array([[s // t[size] for s in t[:size]] if t[size] else c for t, c in zip(totals, centroids.tolist(), strict=True)], np.int64).reshape(-1, size)
    by_cluster = [t[-1] for t in cluster_totals(integers, centroids)]
    inertia = np.array([min(t, MOST_LONG) for t in by_cluster], np.int64)
    total = min(sum(by_cluster), MOST_LONG)
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()], object)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest(as_matrix(batch, size), centroids)
            columns = [pa.array(number, pa.int32()), pa.array(distance), pa.array(inertia[number]), pa.array(np.full(len(number), total)), pa.array(digests[number], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), *columns], ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return integers.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")


def embedding_clusters(spark, folder: str) -> DataFrame:
    """Clusters of all embeddings."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
