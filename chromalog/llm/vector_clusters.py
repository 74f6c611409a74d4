"""Clusters of embedding vectors around centroids, in exact integers.

Components are scaled and rounded down to integers, so distances and means don't depend on
the order of rows or on the number of partitions.

The nearest centroid is found by equal-average equal-variance search. Centroids are sorted by
the mean of their components. Each vector starts at the centroid whose mean is next to its
own and moves outward. With k components, sums S and T = sqrt(k * sum of squares - S^2),
k * distance^2 >= (S - S')^2 + (T - T')^2. Once the first term alone exceeds the best distance,
no centroid further out can be nearer; where both together do, the distance isn't computed.
All other distances are, so the result is exact. Ties go to the smaller centroid number.

Vectors of another length, with a null or non-finite component or with one of LARGEST or more
are left out: squared distances of the latter don't fit a 64-bit integer. Rows that repeat a
vec_id are vectors of their own. Clusters that get no vector keep their centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromalog.llm.tasks import read_table
from chromalog.session import materialize

SIZE, SCALE, CLUSTERS, ROUNDS = 64, 64, 16, 3
#: Of a scaled component.
LARGEST = 1 << 27
#: Share by which a bound must exceed a distance, and error allowed for in T, as a share of it. Both lie
#: far above the real rounding errors, so no nearest centroid is passed over.
MARGIN, ROUNDING = 1e-9, 1e-12


def integers(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the usable vectors, and their scaled components."""
    rows = np.flatnonzero(np.asarray(column.value_lengths().fill_null(-1)) == size)
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64())
    # A null reads as NaN, and so is left out with the others that are not finite.
    values = np.floor(scale * np.asarray(flat.fill_null(float("nan"))).reshape(-1, size))
    good = (np.abs(values) < LARGEST).all(axis=1)
    return rows[good], values[good].astype(np.int64)


def sums(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """S and T of each vector."""
    exact = vectors.sum(axis=1)
    values = vectors.astype(float)
    centred = values - values.mean(axis=1, keepdims=True)
    return exact.astype(float), np.sqrt(vectors.shape[1] * (centred**2).sum(axis=1))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, and the squared distance."""
    size, many = vectors.shape[1], len(centroids)
    s, t = sums(vectors)
    cs, ct = sums(centroids)
    order = np.argsort(cs, kind="stable")
    cs, ct = cs[order], ct[order]
    best, cluster = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), many)
    up = np.searchsorted(cs, s)
    down = up - 1
    left = np.arange(len(vectors))
    while len(left):
        above = np.where(up[left] < many, cs[np.minimum(up[left], many - 1)] - s[left], np.inf)
        below = np.where(down[left] >= 0, s[left] - cs[np.maximum(down[left], 0)], np.inf)
        limit = size * best[left].astype(float) * (1 + MARGIN)
        gap = np.minimum(above, below)
        on = np.isfinite(gap) & (gap**2 <= limit)
        left, gap, limit, rise = left[on], gap[on], limit[on], (above <= below)[on]
        at = np.where(rise, up[left], down[left])
        up[left] += rise
        down[left] -= ~rise
        apart = np.maximum(np.abs(t[left] - ct[at]) - ROUNDING * (t[left] + ct[at]), 0)
        near = gap**2 + apart**2 <= limit
        who, number = left[near], order[at[near]]
        distance = ((vectors[who] - centroids[number]) ** 2).sum(axis=1)
        better = (distance < best[who]) | ((distance == best[who]) & (number < cluster[who]))
        best[who[better]], cluster[who[better]] = distance[better], number[better]
    return cluster, best


def first_centroids(vectors: DataFrame, size: int, scale: int, clusters: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes."""

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = integers(batch.column("embedding"), size, scale)
            yield pa.record_batch({"vec_id": batch.column("vec_id").take(pa.array(rows)), "vector": pa.array(list(values), pa.list_(pa.int64()))})

    found = vectors.mapInArrow(usable, "vec_id long, vector array<long>").withColumn("mark", F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256))
    chosen = found.where("mark IS NOT NULL").orderBy("mark", "vector").limit(clusters).collect()
    return np.array([r.vector for r in chosen], np.int64).reshape(-1, size)


def moved(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Centroids after one round: the means, rounded down, of the vectors nearest to each."""
    many, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((many, size + 1), np.int64)
        for batch in batches:
            _, values = integers(batch.column("embedding"), size, scale)
            cluster, _ = nearest(values, centroids)
            for k in np.unique(cluster):
                own = values[cluster == k]
                total[k] += np.append(own.sum(axis=0), len(own))
        yield pa.record_batch({"cluster": np.repeat(np.arange(many), size + 1), "place": np.tile(np.arange(size + 1), many), "total": total.ravel()})

    parts = vectors.select("embedding").mapInArrow(add, "cluster long, place long, total long")
    total = {(r.cluster, r.place): int(r.total) for r in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    out = centroids.copy()
    for k in range(many):
        if n := total.get((k, size)):
            out[k] = [total[k, i] // n for i in range(size)]
    return out


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every usable vector, and the final centroids.

    ``vectors`` has vec_id and embedding. Only sums for each cluster and component reach the driver.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    centroids = first_centroids(vectors, size, scale, clusters)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = integers(batch.column("embedding"), size, scale)
            if len(centroids):
                cluster, distance = nearest(values, centroids)
                yield pa.record_batch({"vec_id": batch.column("vec_id").take(pa.array(rows)), "cluster": cluster.astype(np.int32), "distance": distance})

    return vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with the spread of its cluster and a checksum of the centroid."""
    found, centroids = clustered(read_table(spark, folder, "embeddings"))
    found = materialize(found)
    spread = {r.cluster: r.spread for r in found.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    marks = [
        (k, spread[k], sum(spread.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for k, c in enumerate(centroids.tolist()) if k in spread
    ]
    names = spark.createDataFrame(marks, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each cluster, so the broadcast doesn't grow with the vectors.
    return found.join(F.broadcast(names), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
