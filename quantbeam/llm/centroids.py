"""K-means clustering of embeddings with exact integer arithmetic.

Vectors are turned into integers, so that distances, sums and centroids are exact
and a rerun gives the same clusters on any number of executors.

The nearest centroid is found in the Walsh-Hadamard domain.  The transform keeps
squared distances up to a factor, the number of components, and gathers the coarse
shape of a vector in its first coefficients.  Squared coefficient differences are
added from coarse to fine; a sum so far can only grow, so a centroid whose sum
exceeds the full distance of another one is out.  What is left gets all its coefficients.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantbeam.session import stored

# Distances of vectors with components below this fit a long, at up to 64 components and scale 64.
LIMIT = 2.0 ** 21
# Squared coefficients of larger integers may not fit 64 bits and are computed as Python integers.
LARGE = 2 ** 24


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """Exact transform of integer rows, coefficients ordered from coarse to fine.

    Rows are padded with zeros to a power of two.
    """
    size = 1 << max(rows.shape[1] - 1, 0).bit_length()
    padded = np.zeros((len(rows), size), dtype=rows.dtype)
    padded[:, :rows.shape[1]] = rows
    return _butterflies(padded)[:, _coarse_to_fine(size)]


def _butterflies(rows: np.ndarray) -> np.ndarray:
    step = 1
    while step < rows.shape[1]:
        pairs = rows.reshape(len(rows), rows.shape[1] // (2 * step), 2, step)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([low + high, low - high], axis=2).reshape(rows.shape)
        step *= 2
    return rows


def _coarse_to_fine(size: int) -> np.ndarray:
    """Coefficients by the number of sign changes of their basis row."""
    basis = _butterflies(np.eye(size, dtype=np.int64))
    return np.argsort((np.diff(basis, axis=1) != 0).sum(axis=1), kind="stable")


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest centroid of every vector; ties go to the smaller number.

    Both arguments are transformed integer rows.
    """
    n, k, size = len(vectors), len(centroids), vectors.shape[1]
    row, number = np.repeat(np.arange(n), k), np.tile(np.arange(k), n)
    total, bound, done = np.zeros(n * k, dtype=vectors.dtype), None, 0
    while done < size:
        upto = min(max(2 * done, 4), size)
        step = vectors[row, done:upto] - centroids[number, done:upto]
        total, done = total + (step * step).sum(axis=1), upto
        if bound is None:
            rest = vectors - centroids[total.reshape(n, k).argmin(axis=1)]
            bound = (rest * rest).sum(axis=1)
        left = total <= bound[row]
        row, number, total = row[left], number[left], total[left]
    distances = np.full((n, k), total.max(initial=0) + 1, dtype=vectors.dtype)
    distances[row, number] = total
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(n), cluster] // size


def integer_vectors(column: pa.Array, dims: int, scale: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    whole = np.floor(values * scale).astype(np.int64)
    return whole.astype(object) if np.abs(whole).max(initial=0) > LARGE else whole


def cluster_vectors(vectors: DataFrame, *, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64,
                    seed: int = 1, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Cluster vectors around centroids by squared Euclidean distance.

    A component x counts as the integer floor(scale * x).  Rows are left out unless
    their vector has ``dims`` components, none of them null, infinite, not a number
    or beyond ``LIMIT``.  The first centroids are the vectors whose ids, prefixed by
    the seed, have the smallest SHA-256; equal ids are told apart by their vectors,
    and rows without an id come last.  Each round moves a centroid to the floor of its
    vectors' mean; an empty one stays.

    Returns one row per vector kept: its id, ``cluster``, ``distance``, the summed
    distances of its cluster and of all clusters, and its centroid's SHA-256.  An
    empty table gives an empty result.
    """
    # Each task sends one row of sums per cluster, and the driver gets one in all.
    usable = F.forall(vector_column, lambda x: F.coalesce(F.abs(x.cast("double")) < LIMIT, F.lit(False)))
    kept = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).filter(
        (F.size("vector") == dims) & usable)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.floor(np.array([r.vector for r in first], dtype=np.float64).reshape(-1, dims) * scale).astype(np.int64)
    for _ in range(rounds if first else 0):
        sums = kept.select("vector").mapInArrow(_cluster_sums(centroids, dims, scale), "cluster int, n long, total array<long>")
        means = sums.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(
            *[F.sum(F.col("total")[i]) for i in range(dims)]).alias("total")).collect()
        for r in means:
            centroids[r.cluster] = [t // r.n for t in r.total]
    id_type = kept.schema["id"].dataType.simpleString()
    assigned = stored(kept.mapInArrow(_assignment(centroids, dims, scale), f"id {id_type}, cluster int, distance long"),
                      "clusters")
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.try_sum("distance").alias("total")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    per_cluster = F.array(*[F.lit(inertia.get(i)).cast("long") for i in range(len(hashes))]).cast("array<long>")
    return assigned.select(
        F.col("id").alias(id_column), "cluster", "distance", F.get(per_cluster, "cluster").alias("cluster_inertia"),
        F.lit(sum(t for t in inertia.values() if t is not None)).cast("long").alias("inertia"),
        F.get(F.array(*map(F.lit, hashes)).cast("array<string>"), "cluster").alias("centroid_sha256"))


def _cluster_sums(centroids: np.ndarray, dims: int, scale: int):
    """Task function: count and component sums of the vectors nearest to each centroid."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        targets, k = walsh_hadamard(centroids), len(centroids)
        counts, totals = np.zeros(k, dtype=np.int64), np.zeros((k, dims), dtype=np.int64)
        for batch in batches:
            rows = integer_vectors(batch.column(0), dims, scale)
            cluster, _ = nearest_centroid(walsh_hadamard(rows), targets)
            counts += np.bincount(cluster, minlength=k)
            for c in np.unique(cluster):
                totals[c] += rows[cluster == c].sum(axis=0).astype(np.int64)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(
            totals[used].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "total"])
    return sums


def _assignment(centroids: np.ndarray, dims: int, scale: int):
    """Task function: nearest centroid and distance of every vector."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        targets = walsh_hadamard(centroids)
        for batch in batches:
            cluster, distance = nearest_centroid(walsh_hadamard(integer_vectors(batch.column(1), dims, scale)), targets)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(
                distance.astype(np.int64))], ["id", "cluster", "distance"])
    return assign
