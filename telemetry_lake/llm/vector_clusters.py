"""Clusters of vectors by exact integer k-means.

Components are scaled to integers, so sums, means and distances are exact and a result does
not depend on how rows are dealt out to tasks.

The nearest centroid is found by equal averages and equal variances. For vectors of k
components with means m and deviations v (the length of the vector less its mean),

    squared distance >= k * (m1 - m2)**2 + (v1 - v2)**2

Centroids are sorted by their mean and visited outward from the vector's own mean. Once the
first term alone exceeds the best distance found, no centroid further out can be nearer; one
whose two terms exceed it is passed over; only the others are measured, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake.llm.storage import written
from telemetry_lake.sources.tables import TableFolder

SCALE = 1024
#: Scaled components must stay below this size, so that squared distances fit 64 bits.
LIMIT = 1 << 27
ROWS = 4096


def integer_vectors(vectors: DataFrame, size: int, scale: int = SCALE) -> DataFrame:
    """vec_id and `components`: floor(scale * x) of every vector of exactly `size` components.

    Vectors of another size, null, or with a component that is null, not finite or of 2**27
    and more after scaling are left out."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), size), False))
            flat = pc.cast(rows.column(1).flatten(), pa.float64()).to_numpy(zero_copy_only=False)  # a null becomes NaN
            scaled = np.floor(flat.reshape(-1, size) * scale)
            good = (np.abs(scaled) < LIMIT).all(axis=1)
            values = pa.array(scaled[good].astype(np.int32).ravel())
            ends = pa.array(np.arange(good.sum() + 1, dtype=np.int32) * size)
            yield pa.RecordBatch.from_arrays([rows.column(0).filter(pa.array(good)), pa.ListArray.from_arrays(ends, values)],
                                             ["vec_id", "components"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(work, "vec_id long, components array<int>")


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of `vectors` the number of its nearest centroid (the smallest of several)
    and the squared distance to it. Both arrays hold 64-bit integers."""
    size, order = vectors.shape[1], np.argsort(centroids.mean(axis=1), kind="stable")
    table = centroids[order]
    means, mean = table.mean(axis=1), vectors.mean(axis=1)
    spreads = np.linalg.norm(table - means[:, None], axis=1)
    spread = np.linalg.norm(vectors - mean[:, None], axis=1)
    # Bounds are rounded, distances are not: leave room for the rounding.
    room = 1 + 1e-12 * (size * (mean ** 2 + (means ** 2).max()) + spread ** 2 + (spreads ** 2).max())
    above = np.searchsorted(means, mean)
    below = above - 1
    best, found = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), len(centroids))
    open_rows = np.arange(len(vectors))
    while len(open_rows):
        low, high, at = below[open_rows], above[open_rows], mean[open_rows]
        down = np.where(low >= 0, at - means[low], np.inf)
        up = np.where(high < len(means), means[np.minimum(high, len(means) - 1)] - at, np.inf)
        bound = size * np.minimum(down, up) ** 2 - room[open_rows]
        going = bound <= best[open_rows]
        open_rows, down, up, bound = open_rows[going], down[going], up[going], bound[going]
        place = np.where(down <= up, below[open_rows], above[open_rows])
        below[open_rows] -= down <= up
        above[open_rows] += down > up
        close = bound + (spread[open_rows] - spreads[place]) ** 2 <= best[open_rows]
        rows, place = open_rows[close], place[close]
        apart = vectors[rows] - table[place]
        distance, number = np.einsum("ij,ij->i", apart, apart), order[place]
        better = (distance < best[rows]) | (distance == best[rows]) & (number < found[rows])
        best[rows[better]], found[rows[better]] = distance[better], number[better]
    return found, best


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, clusters and distances, a block of rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            values = part.column("components").flatten().to_numpy().astype(np.int64).reshape(part.num_rows, -1)
            yield part.column("vec_id"), values, *nearest(values, centroids)


def _totals(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """For each cluster with members their number, summed distance and summed components.
    A task sends one row for each of its clusters, so the driver gets clusters x components."""
    size = centroids.shape[1]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), size + 2), np.int64)
        for _, values, cluster, distance in _assigned(batches, centroids):
            for number in np.unique(cluster):
                own = cluster == number
                total[number] += np.concatenate([[own.sum(), distance[own].sum()], values[own].sum(axis=0)])
        used = np.flatnonzero(total[:, 0])
        ends = pa.array(np.arange(len(used) + 1, dtype=np.int32) * (size + 2))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.ListArray.from_arrays(ends, pa.array(total[used].ravel()))],
                                         ["cluster", "total"])

    sums = (vectors.mapInArrow(work, "cluster int, total array<long>").groupBy("cluster")
            .agg(F.array(*[F.sum(F.col("total")[i]) for i in range(size + 2)]).alias("total")))
    return {r.cluster: (r.total[0], r.total[1], r.total[2:]) for r in sums.collect()}


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, size: int, seed: int) -> DataFrame:
    """Cluster every usable vector of `vectors` (vec_id, embedding; see `integer_vectors`).

    The first centroids are the vectors with the smallest SHA-256 of `<seed>:<vec_id>`. Each
    round assigns every vector to its nearest centroid (of equal ones the smaller number) and
    moves each centroid to the floor of its vectors' mean; one without vectors stays.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia (distances summed
    over the cluster and over all) and centroid_sha256 (of the components, joined by commas).
    Repeated rows count as often as they stand there; vectors without an id take part, but
    start a cluster only when others run out. With fewer vectors than clusters there are
    fewer clusters; without any the result is empty."""
    rows = written(integer_vectors(vectors, size))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = rows.orderBy(draw.asc_nulls_last(), "components").limit(clusters).collect()
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not start:
        return rows.sparkSession.createDataFrame([], result)
    centroids = np.array([r.components for r in start], np.int64)
    for _ in range(rounds):
        for number, (count, _, total) in _totals(rows, centroids).items():
            centroids[number] = [x // count for x in total]
    inertia = {number: distance for number, (_, distance, _) in _totals(rows, centroids).items()}
    within = np.array([inertia.get(number, 0) for number in range(len(centroids))], np.int64)
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])
    overall = sum(inertia.values())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cluster.astype(np.int32)), pa.array(distance), pa.array(within[cluster]),
                 pa.array(np.full(len(ids), overall)), pa.array(digests[cluster].tolist(), pa.string())],
                ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return rows.mapInArrow(work, result)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 64-component embeddings in eight clusters, after ten rounds."""
    return cluster_vectors(TableFolder(spark, tables_dir).read("embeddings"), clusters=8, rounds=10, size=64, seed=3)
