"""Clustering of vectors around centroids, exact in whole numbers.

Which of two centroids is nearer to a vector is the side of a plane on which the vector lies.  The normals and thresholds
of these planes are computed once for all pairs of centroids.  A vector then finds its nearest centroid in a tournament:
the winner so far meets the next centroid, and one sign test removes one of them.  The distance is computed only for the
last winner."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import checkpoint_root
from contrail.sources.tables import read_table

CLUSTERS, ROUNDS, DIMENSIONS = 40, 5, 64
#: Vector components are counted in steps of 1 / SCALE.
SCALE = 256
#: Vectors tested at once, few enough to stay in a processor's cache.
TESTED = 1024


class Tournament:
    """The planes between all pairs of ``centroids`` (one row of whole numbers each)."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids * centroids).sum(axis=1)
        self.normals = 2 * (centroids[:, None] - centroids[None])
        self.thresholds = squares[:, None] - squares[None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, the smaller one of equals, and its squared distance."""
        winner, distance = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        for at in range(0, len(vectors), TESTED):
            some, best = vectors[at:at + TESTED], winner[at:at + TESTED]
            for other in range(1, len(self.centroids)):
                side = np.einsum("ij,ij->i", some, self.normals[best, other])
                best[side < self.thresholds[best, other]] = other
            away = some - self.centroids[best]
            distance[at:at + TESTED] = np.einsum("ij,ij->i", away, away)
        return winner, distance


def as_matrix(column: pa.ListArray, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dimensions)


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``vector``, in whole steps, of the rows with ``dimensions`` finite components in ``embedding``."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))  # NaN counts as greater than infinity
    steps = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    return (vectors.where((F.size("embedding") == dimensions) & F.forall("embedding", finite))
            .select("vec_id", steps.alias("vector")))


def next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of the mean of each centroid's vectors; one without vectors stays.

    A task passes on one row of sums for each centroid, however many vectors it has."""
    k, dimensions = centroids.shape
    tournament = Tournament(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            matrix = as_matrix(batch.column(0), dimensions)
            winner, _ = tournament.nearest(matrix)
            order = np.argsort(winner, kind="stable")
            found, first = np.unique(winner[order], return_index=True)
            if len(found):
                sums[found] += np.add.reduceat(matrix[order], first)
                sizes += np.bincount(winner, minlength=k)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sizes[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         ["cluster", "n", "sums"])

    totals = (vectors.select("vector").mapInArrow(add, "cluster long, n long, sums array<long>").groupBy("cluster")
              .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(dimensions)]).alias("sums")))
    moved = centroids.copy()
    for row in totals.collect():  # at most one for each centroid
        moved[row["cluster"]] = [total // row["n"] for total in row["sums"]]
    return moved


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
            seed: int = 2) -> DataFrame:
    """Each usable vector with its cluster.

    ``vectors`` has ``vec_id`` and ``embedding``.  Vectors of another length, or with null or infinite components or
    NaN, give no row; rows that repeat a ``vec_id`` are vectors like others.  The first centroids are the vectors whose
    ids (null: empty) come first by a seeded hash, fewer than ``clusters`` in a smaller table.  An empty table gives an
    empty table.  Squared distances must fit 64 bits.

    Columns: ``vec_id``, ``cluster``, ``distance`` (squared, in steps), ``cluster_inertia`` and ``inertia`` (the sum of
    distances in the cluster and overall), and ``centroid_sha256`` (digest of the centroid's components)."""
    spark = vectors.sparkSession
    checkpoint_root(spark)
    whole = whole_vectors(vectors, dimensions).checkpoint()
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(place, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, dimensions)
    if len(centroids):
        for _ in range(rounds):
            centroids = next_centroids(whole, centroids)
    tournament = Tournament(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            winner, distance = tournament.nearest(as_matrix(batch.column(1), dimensions))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(winner.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = whole.mapInArrow(assign, "vec_id long, cluster int, distance long").checkpoint()
    sums = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(n, total, sum(sums.values()), digests[n]) for n, total in sums.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", *facts.columns[1:])


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored usable embedding with its cluster."""
    return cluster(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
