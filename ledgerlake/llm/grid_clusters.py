"""k-means over integer grids, exact to the last digit on every run.

Components are rounded down to a grid of integers, so sums don't depend on their order and
ties are true ties.  Distances come from lookup tables: in each round a task tabulates, for
every dimension, the squared difference between each integer that occurs and each centroid,
and then only gathers and adds table entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import written

# Grid values beyond this are held at it, so that squared distances fit 64 bits.
FARTHEST = 2**27


def _occurring(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The integers that occur in ``cells``, and for each cell the place of its integer among them."""
    low = int(cells.min())
    span = int(cells.max()) - low + 1
    if span > 4 * cells.size:
        values, places = np.unique(cells, return_inverse=True)
        return values.astype(np.int64), places.reshape(cells.shape)
    seen = np.zeros(span, bool)
    seen[cells - low] = True
    return np.flatnonzero(seen) + low, (np.cumsum(seen) - 1)[cells - low]


def nearest(cells: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every row of ``cells``, the first among equals, and the squared distance to it."""
    values, places = _occurring(cells)
    distances = np.zeros((len(cells), len(centroids)), np.int64)
    for dimension in range(cells.shape[1]):
        table = (values[:, None] - centroids[:, dimension]) ** 2
        distances += table[places[:, dimension]]
    return distances.argmin(axis=1), distances.min(axis=1)


def _cells(column: pa.Array, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, dimensions)


def on_grid(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """The vectors with ``dimensions`` finite components: vec_id and ``cells``, the components times ``scale``, rounded down."""

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column("embedding").flatten(), np.float64).reshape(-1, dimensions)
            cells = np.floor(values * scale).clip(-FARTHEST, FARTHEST).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([row.tobytes() for row in cells], pa.binary())], ["vec_id", "cells"])

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.select("vec_id", "embedding").filter((F.size("embedding") == dimensions) & finite)
    return sound.mapInArrow(scaled, f"vec_id {dict(sound.dtypes)['vec_id']}, cells binary")


def _recentred(grid: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the rounded-down mean of the vectors nearest to it; one without vectors stays."""
    count, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros((count, dimensions), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            if batch.num_rows:
                cells = _cells(batch.column("cells"), dimensions)
                cluster, _ = nearest(cells, centroids)
                members += np.bincount(cluster, minlength=count)
                for number in range(count):
                    totals[number] += cells[cluster == number].sum(axis=0, dtype=np.int64)
        places = np.indices(centroids.shape, np.int32).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, (*places, totals.ravel(), members.repeat(dimensions)))), ["cluster", "dimension", "total", "members"])

    parts = grid.select("cells").mapInArrow(sums, "cluster int, dimension int, total long, members long")
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).collect():
        if row["members"]:
            moved[row["cluster"], row["dimension"]] = row["total"] // row["members"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Cluster the ``vectors`` (vec_id, embedding): vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Vectors of another length, or with null or non-finite components, are left out.  The
    first centroids are the vectors whose ids have the smallest hashes with ``seed``;
    vectors without an id take part but start no cluster unless all others do already.
    With fewer vectors than ``clusters``, each starts one.  Equal distances go to the
    smaller cluster number.  Repeated rows count each time, and no vectors give no rows.

    The driver holds the centroids alone.  Rounds end early once no centroid moves, since
    later ones would change nothing.
    """
    spark = vectors.sparkSession
    grid = written(on_grid(vectors, dimensions, scale), "grid-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = grid.orderBy(draw.asc_nulls_last(), "cells").limit(clusters).collect()
    if not starts:
        return spark.createDataFrame([], f"vec_id {dict(grid.dtypes)['vec_id']}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([np.frombuffer(row["cells"], np.int32) for row in starts], np.int64)
    for _ in range(rounds):
        before, centroids = centroids, _recentred(grid, centroids)
        if (before == centroids).all():
            break

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_cells(batch.column("cells"), dimensions), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = written(grid.mapInArrow(assigned, f"vec_id {dict(grid.dtypes)['vec_id']}, cluster int, distance long"), "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
    summary = [(number, inertia[number], sum(inertia.values()), digest(centroids[number])) for number in inertia]
    totals = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
