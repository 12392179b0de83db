"""Exact centroid clustering against a plain version."""

import math
from hashlib import sha256

import numpy as np
import pytest

from warestar.llm.centroids import cluster_vectors, whole_vectors


def plainly(rows, clusters, rounds, seed):
    """The same clustering, with every distance computed anew in Python integers."""
    centroids = [list(v) for _, v in sorted(rows, key=lambda r: sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:clusters]]
    for left in range(rounds, -1, -1):
        far = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in rows]
        own = [f.index(min(f)) for f in far]
        for k in range(len(centroids)) if left else ():
            if members := [v for (_, v), o in zip(rows, own) if o == k]:
                centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    return {i: (o, f[o]) for (i, _), o, f in zip(rows, own, far)}, centroids


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(5)
    middle = rng.integers(-400, 400, (4, 6))
    rows = [(i, [int(x) for x in middle[i % 4] + rng.integers(-90, 90, 6)]) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(20)]  # ties
    want, centres = plainly(rows, 5, 7, 3)
    got, centroids = cluster_vectors(spark.createDataFrame(rows, "vec_id long, vector array<int>").repartition(7), 5, 7, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in got.collect()} == want
    assert centroids.tolist() == centres


def test_few_and_no_vectors(spark):
    schema = "vec_id long, vector array<int>"
    got, centroids = cluster_vectors(spark.createDataFrame([(1, [1, 2]), (None, [5, 5])], schema), 8, 2)
    assert sorted(r.distance for r in got.collect()) == [0, 0] and len(centroids) == 2
    got, centroids = cluster_vectors(spark.createDataFrame([], schema))
    assert got.collect() == [] and len(centroids) == 0


def test_unusable_embeddings_are_left_out(spark):
    rows = [(1, [0.5, -0.0001]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [1.0, math.nan]), (6, [-math.inf, 1.0]), (None, [0.0, 2.0])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, vector int")
    assert {r.vec_id: r.vector for r in whole_vectors(frame, 2).collect()} == {1: [512, -1], None: [0, 2048]}
    with pytest.raises(Exception, match="too large"):
        whole_vectors(spark.createDataFrame([(1, [1e20, 0.0])], "vec_id long, embedding array<double>"), 2).collect()
