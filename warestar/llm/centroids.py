"""Centroid clustering of vectors in exact integers, the same at any number of partitions.

Components are scaled and floored to integers. Each vector carries its dot products with all
centroids from round to round. When centroids move, only the components that changed are
multiplied and added to the dot products; squared distances and the nearest centroid follow from
them. As the centroids settle, fewer components change and a round costs less.

A round's vectors are kept by Spark (in memory, else on disk). If an executor is lost, its
partitions are computed again from the input through the rounds so far, which are narrow steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.session import checkpoint_root
from warestar.sources.tables import read_table

DIMENSIONS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10

_STATE = "vec_id long, vector array<int>, dots array<long>, cluster int, distance long"


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``(vec_id, vector)`` with integer components ``floor(scale * x)``.

    Rows of ``vectors(vec_id, embedding)`` are left out if the embedding is null, of another
    length, or holds a null or non-finite component. Components too large for exact 64-bit
    distances fail the job.
    """
    most = isqrt((1 << 61) // dimensions)
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    floors = F.transform(x, lambda c: F.when(F.abs(c * scale) < most, F.floor(c * scale).cast("int")).otherwise(F.raise_error(F.lit("component too large for exact distances"))))
    return vectors.where((F.size("embedding") == dimensions) & finite).select(F.col("vec_id").cast("long").alias("vec_id"), floors.alias("vector"))


def _rows(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


def _moved(state: DataFrame, centroids: np.ndarray, changes: np.ndarray) -> DataFrame:
    """The vectors with dot products, cluster and distance brought up to ``centroids``."""
    k, dimensions = centroids.shape
    changed = [np.flatnonzero(c) for c in changes]
    squares = (centroids * centroids).sum(axis=1)

    def updated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, dots = _rows(batch.column(1), dimensions), _rows(batch.column(2), k)
            for c, at in enumerate(changed):
                dots[:, c] += x[:, at] @ changes[c, at]
            distances = (x * x).sum(axis=1)[:, None] - 2 * dots + squares
            cluster = distances.argmin(axis=1)
            ends = pa.array(np.arange(0, dots.size + 1, k, dtype=np.int32))
            columns = [batch.column(0), batch.column(1), pa.ListArray.from_arrays(ends, pa.array(dots.ravel())), pa.array(cluster.astype(np.int32)), pa.array(distances.min(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "dots", "cluster", "distance"])

    return state.select("vec_id", "vector", "dots").mapInArrow(updated, _STATE)


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = 3) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of these hashes."""
    order = [F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "vector"]
    return np.array([r["vector"] for r in vectors.orderBy(*order).limit(clusters).collect()], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors(vec_id, vector)`` of integers; returns the rows and the centroids.

    The rows are ``(vec_id, cluster, distance)``, one for each vector, with the squared distance to
    the nearest centroid (of equally near ones that with the smaller number). ``rounds`` times, all
    vectors are assigned and each centroid that has any becomes the floor of their mean; then they
    are assigned once more. With fewer vectors than ``clusters`` there are as many centroids as
    vectors. Repeated rows count as often as they occur; a row without an id is clustered like
    others and becomes a first centroid only if ids run out.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.persist()
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        vectors.unpersist()
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    state = vectors.select("vec_id", "vector", F.array_repeat(F.lit(0).cast("long"), len(centroids)).alias("dots"))
    before, held = np.zeros_like(centroids), vectors
    for left in range(rounds, -1, -1):
        state = _moved(state, centroids, centroids - before).persist()
        before = centroids
        if left:
            sums = [F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(centroids.shape[1])]
            centroids = centroids.copy()
            # One row per cluster.
            for cluster, count, *total in state.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
                centroids[cluster] = [t // count for t in total]
        else:
            rows = state.select("vec_id", "cluster", "distance").checkpoint()
        held.unpersist()
        held = state
    held.unpersist()
    return rows, centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable embeddings with their cluster, its and the total inertia, and its centroid's digest."""
    rows, centroids = cluster_vectors(whole_vectors(read_table(spark, data_dir, "embeddings")))
    # One row per cluster.
    inertia = dict(rows.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), d) for i, d in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return rows.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
