"""Vectors grouped around centroids, with distances ruled out by Ptolemy's inequality.

All arithmetic is on integers, so the clusters do not depend on how the rows are dealt out: a
component becomes ``floor(1024 * x)``, and a centroid is the floor of its members' mean.

For any four points, the products of opposite sides bound the product of the diagonals. Take a
vector x, a centroid c and two fixed pivots p and q:

    d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q)

The distances of a vector to the pivots never change. They are computed once and stored beside it,
so each round bounds its distance to every centroid from a few stored numbers. A centroid is
measured only if its bound does not exceed the nearest distance found so far. Bounds are taken a
little lower than computed, by more than floating-point numbers can be wrong; whatever survives is
measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.llm.shared import store
from leadforge.session import read_table

CLUSTERS = 8
COMPONENTS = 64
ROUNDS = 10
PIVOTS = 4
SCALE = 1024
# Squared distances of components below this size fit a 64-bit integer.
LARGEST = float(1 << 27)
# Far above the rounding error of the few operations behind a bound, about 2 ** -51.
SLACK = 2.0**-44

ASSIGNED = "vec_id long, cluster int, distance long"
CENTROIDS = "cluster int, centroid array<long>, n_vectors long, inertia long"


class Clusters(NamedTuple):
    """Result of a clustering."""

    vectors: DataFrame  # vec_id, cluster, distance
    centroids: DataFrame  # cluster, centroid, n_vectors, inertia
    inertia: int  # squared distances of all vectors to their centroids, summed


def squared_distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


class Pivots:
    """Fixed points whose distances to a vector bound its distance to anything else."""

    def __init__(self, points: np.ndarray):
        self.points = points[:PIVOTS]
        apart = self.distances(self.points)
        self.pairs = [(p, q, apart[p, q]) for p, q in combinations(range(len(self.points)), 2) if apart[p, q] > 0]

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distance of every vector to every pivot."""
        return np.sqrt(np.stack([squared_distances(vectors, p) for p in self.points], axis=1).astype(np.float64))

    def bounds(self, near: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Squared lower bounds (vector, centroid), given the vectors' distances to the pivots."""
        other = self.distances(centroids)
        low = np.zeros((len(near), len(centroids)))
        for p, q, apart in self.pairs:
            one, two = near[:, p, None] * other[None, :, q], near[:, q, None] * other[None, :, p]
            np.maximum(low, (np.abs(one - two) - SLACK * (one + two)) / apart, out=low)
        return low * low * (1 - SLACK)


def nearest(vectors: np.ndarray, bounds: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    cluster = bounds.argmin(axis=1)
    distance = squared_distances(vectors, centroids[cluster])
    first = cluster.copy()
    for j, centroid in enumerate(centroids):
        open_ = np.flatnonzero((bounds[:, j] <= distance) & (first != j))
        found = squared_distances(vectors[open_], centroid)
        closer = (found < distance[open_]) | (found == distance[open_]) & (j < cluster[open_])
        cluster[open_[closer]], distance[open_[closer]] = j, found[closer]
    return cluster, distance


def whole_vectors(vectors: DataFrame, components: int) -> DataFrame:
    """(vec_id, vector): usable vectors in integer components."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * SCALE)
    usable = F.forall("scaled", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("scaled"))
        .where((F.size("scaled") == components) & usable)
        .select("vec_id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("vector"))
    )


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(place, "vector").limit(clusters).collect()
    return np.array([r.vector for r in rows], dtype=np.int64)


def with_pivot_distances(vectors: DataFrame, pivots: Pivots) -> DataFrame:
    """(vec_id, vector, near): components and distances to the pivots, as bytes."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            near = pivots.distances(rows.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), *(pa.array([r.tobytes() for r in part], pa.binary()) for part in (rows, near))],
                names=["vec_id", "vector", "near"],
            )

    return vectors.mapInArrow(measure, "vec_id long, vector binary, near binary")


def assigned(batch: pa.RecordBatch, pivots: Pivots, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of a batch with their nearest centroids and distances."""
    vectors, near = (
        np.frombuffer(b"".join(batch.column(c).to_pylist()), kind).reshape(batch.num_rows, -1)
        for c, kind in (("vector", np.int32), ("near", np.float64))
    )
    vectors = vectors.astype(np.int64)
    return vectors, *nearest(vectors, pivots.bounds(near, centroids), centroids)


def moved_centroids(vectors: DataFrame, pivots: Pivots, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its members' mean; one without members stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        counts = np.zeros(len(centroids), np.int64)
        for batch in batches:
            members, cluster, _ = assigned(batch, pivots, centroids)
            counts += np.bincount(cluster, minlength=len(centroids))
            for j in range(len(centroids)):
                sums[j] += members[cluster == j].sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(centroids)), pa.int32()), pa.array(counts), pa.array(list(sums), pa.list_(pa.int64()))],
            names=["cluster", "n", "sums"],
        )

    exact = F.col("total").cast("decimal(20,0)")
    totals = (
        vectors.mapInArrow(add, "cluster int, n long, sums array<long>").where("n > 0")
        .select("cluster", "n", F.posexplode("sums").alias("place", "total"))
        .groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(exact).alias("total")).collect()
    )
    moved = centroids.copy()
    for r in totals:
        moved[r.cluster, r.place] = int(r.total) // r.n
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, components: int = COMPONENTS, rounds: int = ROUNDS, seed: int = 3
) -> Clusters:
    """Vectors with their clusters, and the clusters' centroids.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. Left out are vectors
    that are NULL, have another number of components, or hold one that is NULL, not finite or
    131,072 or more in size. Repeated rows count once each; rows without an id take part like
    others. With fewer vectors than ``clusters`` there are as many clusters as vectors, and none
    for an empty table. The driver holds the centroids only.
    """
    spark = vectors.sparkSession
    usable = whole_vectors(vectors, components)
    centroids = first_centroids(usable, clusters, seed)
    if not len(centroids):
        return Clusters(spark.createDataFrame([], ASSIGNED), spark.createDataFrame([], CENTROIDS), 0)
    pivots = Pivots(centroids)
    stored = store(with_pivot_distances(usable, pivots), "vectors")
    for _ in range(rounds):
        moved = moved_centroids(stored, pivots, centroids)
        if (moved == centroids).all():
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, pivots, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                names=["vec_id", "cluster", "distance"],
            )

    found = store(stored.mapInArrow(assign, ASSIGNED), "clusters")
    sizes = {r.cluster: (r.n, r.inertia) for r in found.groupBy("cluster").agg(
        F.count("*").alias("n"), F.sum("distance").alias("inertia")).collect()}
    rows = [(j, c.tolist(), *sizes.get(j, (0, 0))) for j, c in enumerate(centroids)]
    return Clusters(found, spark.createDataFrame(rows, CENTROIDS), sum(inertia for _, inertia in sizes.values()))


def vector_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every vector, with a digest of its centroid."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    centroids = found.centroids.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.lit(found.inertia).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
    # One row per cluster, whatever the number of vectors.
    return found.vectors.join(F.broadcast(centroids), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
