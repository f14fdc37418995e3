"""Clusters of vectors around centroids, with the nearest centroid found by the threshold algorithm.

Each dimension keeps the centroids sorted by their value there. From a vector's own value the lists
are walked outward, nearest entry first in every dimension at once. Centroids that turn up get their
exact distance. One that has not turned up in any list is at least as far away as the frontier of all
lists taken together; once that exceeds the best exact distance, no other centroid can win or tie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.llm import vectors as vec

CLUSTERS = 8
ROUNDS = 10
#: Whole numbers per unit of a component.
SCALE = 1024
#: Components beyond this many whole numbers count as this many, so that distances fit 64 bits.
LARGEST = 1 << 27
#: Numbers that one step of the search holds at a time.
_CELLS = 1 << 20


class SortedCentroids:
    """Centroids sorted in each dimension, for searches outward from a vector."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable").T  # dimension by place in its list
        ends = np.full((centroids.shape[1], 1), 4 * LARGEST)
        self.values = np.hstack([-ends, np.take_along_axis(centroids.T, self.order, axis=1), ends])

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each row's nearest centroid; of equal ones, the first."""
        step = max(1, _CELLS // max(self.centroids.size, 1))
        found = [self._nearest(rows[first : first + step]) for first in range(0, len(rows), step)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count, dimensions = self.centroids.shape
        distance = np.full((len(rows), count), np.iinfo(np.int64).max)
        every = np.arange(dimensions)
        # The entries just below and at or above the vector's value; list places are shifted by one.
        above = 1 + np.stack([np.searchsorted(self.values[d, 1:-1], rows[:, d]) for d in every], axis=1)
        below = above - 1
        active = np.arange(len(rows))
        for _ in range(count):
            own = rows[active]
            down, up = own - self.values[every, below], self.values[every, above] - own
            take_down = down <= up
            met = np.zeros((len(active), count), bool)
            np.put_along_axis(met, self.order[every, np.where(take_down, below, above) - 1], True, axis=1)
            row, centroid = np.nonzero(met & (distance[active] == np.iinfo(np.int64).max))
            distance[active[row], centroid] = ((own[row] - self.centroids[centroid]) ** 2).sum(axis=1)
            below, above = below - take_down, above + ~take_down
            frontier = np.minimum(own - self.values[every, below], self.values[every, above] - own)
            open_ = (frontier**2).sum(axis=1) <= distance[active].min(axis=1)
            active, below, above = active[open_], below[open_], above[open_]
            if not len(active):
                break
        best = distance.argmin(axis=1)
        return best, distance[np.arange(len(rows)), best]


def first_centroids(rows: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; of rows with one id, the smaller vector first."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r[0] for r in rows.orderBy(order, "x").limit(clusters).select("x").collect()], np.int64)


def move_centroids(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's new place: the mean of the vectors nearest to it, rounded down."""
    index, (count, size) = SortedCentroids(centroids), centroids.shape

    def add(block: np.ndarray) -> np.ndarray:
        sums, nearest = np.zeros((count, size + 1), np.int64), index.nearest(block)[0]
        order = np.argsort(nearest, kind="stable")
        found, starts, sizes = np.unique(nearest[order], return_index=True, return_counts=True)
        sums[found] = np.column_stack([np.add.reduceat(block[order], starts, axis=0), sizes])
        return sums

    sums = vec.totals(rows, "x", size, add)
    filled = sums[:, -1] > 0
    return np.where(filled[:, None], sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids)


def nearest_centroids(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` for whole-number vectors ``x``."""
    index, size = SortedCentroids(centroids), centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = index.nearest(vec.matrix(batch.column(1), size)) if batch.num_rows else (np.zeros(0), np.zeros(0))
            columns = [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(assign, "vec_id long, cluster int, distance long")


def cluster_vectors(
    table: DataFrame, size: int = 64, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, seed: int = 3
) -> tuple[DataFrame, np.ndarray]:
    """Cluster the column ``embedding`` of ``table``: ``vec_id, cluster, distance`` and the centroids.

    Vectors that are null, of another length than ``size`` or not finite throughout are left out.
    Repeated rows count each time, and each gets a row. Rows without an id are clustered like others.
    With fewer vectors than ``clusters`` each starts a centroid; centroids may be equal, and the first
    of them gets the vectors. An empty table gives no rows. Other columns are ignored.
    """
    usable = table.where(vec.finite("embedding") & (F.size("embedding") == size))
    bounded = F.transform(vec.whole_numbers("embedding", scale), lambda v: F.greatest(F.least(v, F.lit(LARGEST)), F.lit(-LARGEST)))
    rows = vec.written(usable.select("vec_id", bounded.alias("x")), "cluster-vectors")
    centroids = first_centroids(rows, clusters, seed)
    if not len(centroids):
        return rows.select(F.col("vec_id").cast("long"), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        moved = move_centroids(rows, centroids)
        if np.array_equal(moved, centroids):
            break  # further rounds would repeat this one
        centroids = moved
    return nearest_centroids(rows, centroids), centroids


def centroid_clusters_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight clusters of all ``embeddings`` with their inertia: squared distances, summed."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    assigned = vec.written(assigned, "cluster-members")
    # One row per cluster.
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame(
        [(c, total, sum(inertia.values()), hashes[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
