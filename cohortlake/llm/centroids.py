"""Grouping vectors around centroids, comparing only those that may have changed sides.

Every vector carries its distance to its own centroid and a lower bound on its distance to
all others.  When centroids move, the lower bound has to give way.  The full drift of a
centroid would be enough for any vector, but the vectors of a cluster all lie in one sphere,
and in the plane through the sphere's centre and both positions of the moved centroid, the
tangent from its old position shows the steepest angle under which a vector can see the move:
with a drift d and an angle g between the move and that tangent, no vector of the sphere got
nearer than d * cos(g), which is less than d and often negative.  Vectors whose own centroid
is still nearer than the bound keep it; the others are compared with every centroid.

Components count as whole numbers, ``floor(scale * x)`` (beyond 2**22 they count as 2**22), so
all distances and sums are exact and do not depend on how rows are dealt to tasks.

Vectors that are null, of another length, or hold a null or a value that is not finite are
left out.  Equal vectors get the same cluster, the smaller number among equally near ones;
with fewer vectors than clusters each starts one.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rowwise import write_once

GREATEST = float(1 << 22)
#: Added to or taken from bounds, which are rounded; exact comparisons follow where they overlap.
SLACK = 1e-9
STATE = "vec_id long, point array<int>, cluster int, distance long, bound double"


def whole_numbers(vectors: DataFrame, size: int, scale: float) -> DataFrame:
    """(vec_id, point) of the vectors that can be compared."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    number = F.transform("embedding", lambda x: F.greatest(F.lit(-GREATEST), F.least(F.lit(GREATEST), F.floor(x.cast("double") * scale))).cast("int"))
    return vectors.where((F.size("embedding") == size) & finite).select(F.col("vec_id").cast("long").alias("vec_id"), number.alias("point"))


def first_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the least hashes of seed and id."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.orderBy(place.asc_nulls_last(), "point").limit(clusters).collect()
    return np.array([r.point for r in rows], np.float64)


def loosening(centroids: np.ndarray, moved: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """How much nearer any other moved centroid can be to a vector of each cluster, at most.

    ``radii`` are those of the clusters' spheres around the old ``centroids``.
    """
    drift = np.sqrt(((moved - centroids) ** 2).sum(1))
    most = np.full(len(centroids), -np.inf)
    for own, centre in enumerate(centroids):
        away = centroids - centre
        distance = np.sqrt((away**2).sum(1))
        nearer = drift.copy()
        outside = (distance > radii[own]) & (drift > 0)
        along = ((centroids - moved)[outside] * away[outside]).sum(1) / (drift[outside] * distance[outside])
        angle = np.arccos(np.clip(along, -1, 1)) - np.arcsin(radii[own] / distance[outside])
        nearer[outside] *= np.cos(np.maximum(angle, 0))
        nearer[own] = -np.inf
        most[own] = nearer.max()
    return most


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid, squared distance to it, and distance to the second nearest."""
    squares = (points**2).sum(1)[:, None] - 2 * (points @ centroids.T) + (centroids**2).sum(1)
    best = squares.argmin(1)
    own = squares[np.arange(len(points)), best].copy()
    squares[np.arange(len(points)), best] = np.inf
    return best, own, np.sqrt(squares.min(1))


def assign(state: DataFrame, centroids: np.ndarray, loosened: np.ndarray | None = None) -> DataFrame:
    """STATE after comparing the vectors with ``centroids``; without bounds, with all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = batch.column("point").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64)
            if loosened is None:
                cluster, distance, bound = nearest(points, centroids)
            else:
                cluster = batch.column("cluster").to_numpy().copy()
                bound = batch.column("bound").to_numpy() - loosened[cluster]
                distance = ((points - centroids[cluster]) ** 2).sum(1)
                unsure = np.flatnonzero(np.sqrt(distance) * (1 + SLACK) + SLACK >= bound * (1 - SLACK))
                cluster[unsure], distance[unsure], bound[unsure] = nearest(points[unsure], centroids)
            arrays = [batch.column("vec_id"), batch.column("point"), cluster.astype(np.int32), distance.astype(np.int64), bound]
            yield pa.RecordBatch.from_arrays([pa.array(a) if isinstance(a, np.ndarray) else a for a in arrays], names=["vec_id", "point", "cluster", "distance", "bound"])

    return state.mapInArrow(run, STATE)


def cluster_sums(state: DataFrame, size: int) -> dict[int, tuple[int, int, np.ndarray]]:
    """cluster -> (vectors, greatest squared distance, sum of every component); one row per cluster is collected."""
    fields = ", ".join(f"s{i} long" for i in range(size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = batch.column("point").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            found, cluster = np.unique(batch.column("cluster").to_numpy(), return_inverse=True)
            order = np.argsort(cluster, kind="stable")
            starts = np.searchsorted(cluster[order], np.arange(len(found)))
            sums = np.add.reduceat(points[order], starts, axis=0)
            widest = np.maximum.reduceat(batch.column("distance").to_numpy()[order], starts)
            columns = [found, np.bincount(cluster).astype(np.int64), widest, *np.ascontiguousarray(sums.T)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "n", "widest", *[f"s{i}" for i in range(size)]])

    parts = state.select("cluster", "distance", "point").mapInArrow(run, f"cluster int, n long, widest long, {fields}")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.max("widest").alias("widest"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(size)])
    return {r.cluster: (r.n, r.widest, np.array(r[3:], np.int64)) for r in totals.collect()}


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: float = 64.0, seed: int = 1) -> DataFrame:
    """Every comparable vector (vec_id, embedding) with the centroid it is nearest to.

    Each of the ``rounds`` assigns all vectors and puts every centroid at the rounded-down mean
    of its vectors (one without vectors stays); then they are assigned once more.  Returns vec_id,
    cluster, squared ``distance``, its sum over the cluster and over all (``cluster_inertia``,
    ``inertia``), and ``centroid`` with its digest ``centroid_sha256``.
    """
    points = write_once(whole_numbers(vectors, size, scale), "points")
    centroids = first_centroids(points, clusters, seed)
    spark = vectors.sparkSession
    summary = "of int, centroid array<long>, centroid_sha256 string"
    if not len(centroids):
        none = spark.createDataFrame([], summary)
        zero = F.lit(0).cast("long")
        return points.join(none, F.lit(False)).select(
            "vec_id", F.col("of").alias("cluster"), zero.alias("distance"), zero.alias("cluster_inertia"), zero.alias("inertia"), "centroid", "centroid_sha256"
        )
    state = write_once(assign(points, centroids), "assigned-vectors")
    for _ in range(rounds):
        moved, radii = centroids.copy(), np.zeros(len(centroids))
        for cluster, (n, widest, sums) in cluster_sums(state, size).items():
            moved[cluster] = sums // n
            radii[cluster] = np.sqrt(float(widest)) * (1 + SLACK)
        state = write_once(assign(state, moved, loosening(centroids, moved, radii)), "assigned-vectors")
        centroids = moved
    inertia = {r.cluster: r.inertia for r in state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    final = [
        (i, inertia.get(i, 0), sum(inertia.values()), numbers, hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest())
        for i, numbers in enumerate(centroids.astype(np.int64).tolist())
    ]
    described = spark.createDataFrame(final, "cluster int, cluster_inertia long, inertia long, centroid array<long>, centroid_sha256 string")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid", "centroid_sha256"
    )
