"""Exact k-means over integer vectors, with few full distances per vector.

Centroids are sorted by the mean of their components.  The search for a vector's
nearest centroid starts at the vector's own mean and goes outward on both sides.
The difference of two means, and the difference of the deviations around them,
bound the distance from below; a side ends when its means alone are too far, and
a centroid is skipped when both bounds together are.  What is left is measured
in whole numbers, so ties and sums come out the same on every run and cluster.

Each round sends one sum per task, centroid and component; the driver holds the
centroids only.

Defined results: vectors that are null, of another length, or hold a null, a
non-finite number or one beyond ``LARGEST`` (whose squared distances would not
fit 64 bits) are left out; with fewer vectors than centroids each is a centroid;
without vectors the result is empty; repeated rows count each.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.llm.common import stored
from logmend.sources.tables import read_table, spread

SIZE, SCALE = 64, 64
LARGEST = 2.0**20
CENTROIDS, ROUNDS = 16, 3


def whole_vectors(embeddings: DataFrame, size: int = SIZE, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector``: each component times ``scale``, rounded down."""
    usable = (F.size("embedding") == size) & F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    return embeddings.where(usable).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))


def deviations(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    means = x.mean(1)
    return means, np.sqrt(((x - means[:, None]) ** 2).sum(1))


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller of two as near) of each row of
    ``x`` and the squared distance to it."""
    size = x.shape[1]
    means, spreads = deviations(centroids)
    order = np.argsort(means, kind="stable")
    means, spreads = means[order], spreads[order]
    own_means, own_spreads = deviations(x)
    start = np.searchsorted(means, own_means)
    best = np.full(len(x), np.iinfo(np.int64).max)
    found = np.full(len(x), len(order))
    # Keeps rounding from ruling out a centroid that is as near as the best.
    slack = 1 - 1e-6
    open_sides = {1: np.ones(len(x), bool), -1: np.ones(len(x), bool)}
    for step in range(len(order)):
        for side, at in ((1, start + step), (-1, start - 1 - step)):
            rows = np.flatnonzero(open_sides[side] & (at >= 0) & (at < len(order)))
            bound = size * (own_means[rows] - means[at[rows]]) ** 2 * slack - 1
            near = bound <= best[rows]
            open_sides[side][rows[~near]] = False
            rows, bound = rows[near], bound[near]
            rows = rows[bound + (own_spreads[rows] - spreads[at[rows]]) ** 2 * slack <= best[rows]]
            number = order[at[rows]]
            distance = ((x[rows] - centroids[number]) ** 2).sum(1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < found[rows]))
            best[rows[better]], found[rows[better]] = distance[better], number[better]
    return found, best


def matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy().astype(np.int64)
    return flat.reshape(len(column), -1)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean, rounded down, of the vectors nearest to it."""
    def sums(batches):
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            if len(batch):
                x = matrix(batch.column(0))
                np.add.at(total, nearest(x, centroids)[0], np.column_stack([x, np.ones(len(x), np.int64)]))
        cluster, part = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(part), pa.array(total[cluster, part])],
                                         names=["cluster", "part", "total"])

    rows = vectors.select("vector").mapInArrow(sums, "cluster long, part long, total long").groupBy("cluster", "part").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    total = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for r in rows:
        total[r["cluster"], r["part"]] = int(r["total"])
    return np.array([[t // own[-1] for t in own[:-1]] if own[-1] else c for own, c in zip(total, centroids)], np.int64)


def clusters(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 1) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` per row
    of ``vectors`` (see :func:`whole_vectors`) after ``rounds`` rounds from ``k``
    vectors chosen by a hash of ``seed`` and their id."""
    vectors = stored(spread(vectors), "vectors")
    chosen = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    start = [r["vector"] for r in vectors.orderBy(chosen, "vector").limit(k).collect()]
    centroids = np.array(start, np.int64).reshape(len(start), len(start[0]) if start else 0)
    for _ in range(rounds if start else 0):
        centroids = moved(vectors, centroids)

    def assigned(batches):
        for batch in batches:
            if len(batch):
                cluster, distance = nearest(matrix(batch.column("vector")), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])

    schema = vectors.select("vec_id").schema.add("cluster", "integer").add("distance", "long")
    found = stored(vectors.mapInArrow(assigned, schema), "clusters")
    inertia = {r["cluster"]: int(r["inertia"]) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    described = found.sparkSession.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
         for i, c in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # A row per centroid.
    return found.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", *described.columns[1:])


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding's cluster and how tight the clusters are."""
    return clusters(whole_vectors(read_table(spark, data_dir, "embeddings")))
