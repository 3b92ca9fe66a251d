"""Cluster vectors around centroids, with an exact search that skips most centroids' distances.

Equal-average equal-variance search.  For vectors x and c of k components,

    |x - c|^2  >=  k (mean(x) - mean(c))^2 + (deviation(x) - deviation(c))^2

with the deviation as the length of a vector less its mean.  Centroids are
sorted by mean.  The search goes outward from a vector's own mean and ends
where the first term alone exceeds the best distance so far; the second term
rejects most of the centroids in between.  What is left is compared in whole
numbers, so results are the same on every machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.vectors import is_complete, whole_numbers

#: Vectors that a task compares at a time.
BLOCK = 1 << 14
#: Bounds are floating-point numbers; this much more than their rounding errors is allowed for.
SLACK = 1 + 1e-9


class CentroidSearch:
    """Nearest of some centroids, given as rows of whole numbers; of equally near ones the first."""

    def __init__(self, centroids: np.ndarray):
        self.width = centroids.shape[1]
        self.number = np.argsort(centroids.sum(axis=1), kind="stable")
        self.centroids = centroids[self.number]
        self.sums, self.deviations = self._statistics(self.centroids)

    def _statistics(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum of the components, and length of the vector less its mean."""
        centred = vectors - vectors.mean(axis=1, keepdims=True)
        return vectors.sum(axis=1), np.sqrt((centred * centred).sum(axis=1))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the nearest centroid, squared distance) of every vector."""
        sums, deviations = self._statistics(vectors)
        right = np.searchsorted(self.sums, sums)
        left = right - 1
        found = np.full(len(vectors), len(self.sums))
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        going = np.arange(len(vectors))
        while len(going):
            lo, hi, own = left[going], right[going], sums[going]
            below = np.where(lo >= 0, own - self.sums[lo], np.inf)
            above = np.where(hi < len(self.sums), self.sums[np.minimum(hi, len(self.sums) - 1)] - own, np.inf)
            down = below <= above
            mean_term = np.minimum(below, above) ** 2 / self.width
            near = mean_term <= best[going] * SLACK
            going, down, mean_term = going[near & np.isfinite(mean_term)], down[near & np.isfinite(mean_term)], mean_term[near & np.isfinite(mean_term)]
            at = np.where(down, left[going], right[going])
            left[going[down]] -= 1
            right[going[~down]] += 1
            possible = mean_term + (deviations[going] - self.deviations[at]) ** 2 <= best[going] * SLACK
            rows, at = going[possible], at[possible]
            apart = vectors[rows] - self.centroids[at]
            distance = np.einsum("ij,ij->i", apart, apart)
            number = self.number[at]
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < found[rows]))
            rows = rows[better]
            best[rows], found[rows] = distance[better], number[better]
        return found, best


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for whole in batches:
        for start in range(0, whole.num_rows, BLOCK):
            batch = whole.slice(start, BLOCK)
            yield batch, batch.column("x").flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _summed(centroids: np.ndarray):
    """Size and sums of each cluster's vectors in one partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        sizes, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, vectors in _blocks(batches, centroids.shape[1]):
            cluster, _ = search.nearest(vectors)
            order = np.argsort(cluster, kind="stable")
            present, first = np.unique(cluster[order], return_index=True)
            sizes += np.bincount(cluster, minlength=len(centroids))
            sums[present] += np.add.reduceat(vectors[order], first, axis=0)
        some = np.flatnonzero(sizes)
        yield pa.record_batch([pa.array(some), pa.array(sizes[some]), pa.array(sums[some].tolist(), pa.list_(pa.int64()))], names=["cluster", "size", "sums"])

    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        for batch, vectors in _blocks(batches, centroids.shape[1]):
            cluster, distance = search.nearest(vectors)
            yield pa.record_batch([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    return run


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    width = centroids.shape[1]
    parts = vectors.select("x").mapInArrow(_summed(centroids), "cluster long, size long, sums array<long>")
    # at most one row for each centroid reaches the driver
    totals = parts.groupBy("cluster").agg(F.sum("size").alias("size"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums"))
    moved = centroids.copy()
    for row in totals.collect():
        moved[row["cluster"]] = [total // row["size"] for total in row["sums"]]
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every vector.

    Components are multiplied by ``scale`` and rounded down; distances are
    squared ones of these whole numbers.  The first centroids are the vectors
    with the smallest SHA-256 of ``seed:id``.  Each round moves the centroids
    to the means of their vectors, rounded down; then vectors are assigned
    once more.  Vectors that are missing, of another width or not finite have
    no row.  Repeated rows count each time.  Rows without an id start a
    centroid only if there are too few others.  With fewer vectors than
    ``clusters`` there are as many centroids as vectors.
    """
    spark = vectors.sparkSession
    kept = vectors.where(is_complete(vector_column, width)).select(F.col(id_column).alias("id"), whole_numbers(vector_column, scale).alias("x"))
    start_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(start_hash.asc_nulls_last(), "x").limit(clusters).collect()
    centroids = np.array([row["x"] for row in first], np.int64).reshape(-1, width)
    if not first:
        return kept.select("id", *(F.lit(0).cast(t).alias(c) for c, t in (("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string"))))
    for _ in range(rounds):
        centroids = _moved(kept, centroids)
    id_type = kept.schema["id"].dataType.simpleString()
    assigned = kept.mapInArrow(_assigned(centroids), f"id {id_type}, cluster int, distance long").checkpoint()
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, inertia[c], sum(inertia.values()), digests[c]) for c in sorted(inertia)]
    described = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(described), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
