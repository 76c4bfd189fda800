"""Centroid clustering against plain nearest-centroid search, on made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quantbeam.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int"


def plain_clusters(rows, clusters, rounds, dims=64):
    """(id, cluster, distance, cluster inertia, inertia, centroid hash) by comparing every pair."""
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    key = lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1])
    centers = [v for _, v in sorted(kept, key=key)[:clusters]]

    def assign():
        away = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centers] for _, v in kept]
        return [(min(range(len(centers)), key=d.__getitem__), min(d)) for d in away]
    for _ in range(rounds):
        found = assign()
        for c in range(len(centers)):
            mine = [v for (_, v), (a, _) in zip(kept, found) if a == c]
            if mine:
                centers[c] = [sum(x) // len(mine) for x in zip(*mine)]
    found = assign()
    inertia = lambda c: sum(d for a, d in found if a == c)
    name = lambda c: hashlib.sha256(",".join(map(str, centers[c])).encode()).hexdigest()
    return [(i, c, d, inertia(c), sum(d for _, d in found), name(c)) for (i, _), (c, d) in zip(kept, found)]


def test_clusters_equal_a_plain_search(spark):
    """Ties, repeated rows and ids, large components, and rows that are left out."""
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.5]) if i % 3 else rng.gauss(0, 1) for _ in range(64)]) for i in range(300)]
    rows += [rows[1], rows[1], (5, rows[7][1]), (None, rows[8][1]), (400, [300_000.7] * 64), (401, [0.0] * 64)]
    left_out = [(500, None), (501, []), (502, [1.0] * 63), (503, [1.0] * 63 + [None]), (504, [math.nan] + [1.0] * 63),
                (505, [math.inf] * 64)]
    df = spark.createDataFrame([(*r, "x", None) for r in rows + left_out], SCHEMA).repartition(3)
    got = centroids.cluster_vectors(df, clusters=7, rounds=3).collect()
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(got) == order(plain_clusters(rows + left_out, 7, 3))


def test_fewer_vectors_than_clusters_and_none(spark):
    df = spark.createDataFrame([(1, [1.0] * 64, "x", 0), (2, [2.0] * 64, "x", 0)], SCHEMA)
    got = centroids.cluster_vectors(df, clusters=16).collect()
    assert {r.distance for r in got} == {0} and len({r.cluster for r in got}) == 2
    assert centroids.cluster_vectors(df.where("vec_id = 0")).collect() == []
    assert centroids.cluster_vectors(df.select(F.col("vec_id"), F.lit(None).cast("array<float>").alias("embedding"))).collect() == []


@pytest.mark.parametrize("dims", [1, 5, 64])
def test_progressive_search_finds_the_nearest(dims):
    rng = np.random.default_rng(dims)
    vectors, targets = rng.integers(-9, 9, (200, dims)), rng.integers(-9, 9, (12, dims))
    cluster, distance = centroids.nearest_centroid(*map(centroids.walsh_hadamard, (vectors, targets)))
    away = ((vectors[:, None] - targets) ** 2).sum(axis=2)
    assert (cluster == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()
