"""Cluster vectors around centroids, finding the nearest one by the threshold algorithm.

For each dimension the centroids are sorted by their value there.  From a vector's own value the lists
are walked outward, nearest value first, and each centroid met gets its exact distance.  Centroids
not met yet are at least as far away as the values reached, added up over all dimensions; once that
sum exceeds the best exact distance, no other centroid can be as near, ties included.

Vectors are whole numbers, so sums and distances are exact and do not depend on the order of rows.
Rows with a null or non-finite component or another number of components are left out; repeated rows
count as vectors of their own.  An empty table has no clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestar.llm.tables import save

# Components are held within this, so that no sum of squares leaves 64 bits.
LARGEST = 1 << 27
# Vectors compared at once.
ROWS = 2048


def whole_vectors(df: DataFrame, dimensions: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col`` and ``vector``: each component multiplied by ``scale`` and rounded down, as a whole number."""
    component = F.col(vector_col)
    usable = (F.size(component) == dimensions) & F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(component, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))))
    return df.where(usable).select(id_col, scaled.cast("array<int>").alias("vector"))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of equally near ones), and its squared distance."""
    count, dimensions = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    # Beyond each end of a list lies a value further away than any other.
    beyond = np.full((1, dimensions), 4 * LARGEST)
    values = np.concatenate([-beyond, np.take_along_axis(centroids, order, 0), beyond])
    found = np.zeros(len(vectors), np.int64)
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    column = np.arange(dimensions)

    below = np.stack([np.searchsorted(values[:, d], vectors[:, d]) for d in column], 1) - 1
    above = below + 1
    met = np.zeros((len(vectors), count), bool)
    active = np.arange(len(vectors))
    for _ in range(count):
        here = vectors[active]
        down, up = here - values[below[active], column], values[above[active], column] - here
        lower = down <= up
        at = np.where(lower, below[active], above[active])
        below[active] -= lower
        above[active] += ~lower

        new = np.zeros((len(active), count), bool)
        np.put_along_axis(new, order[at - 1, column], True, 1)
        row, centroid = np.nonzero(new & ~met[active])
        met[active] |= new
        distance = np.full(new.shape, np.iinfo(np.int64).max)
        distance[row, centroid] = ((here[row] - centroids[centroid]) ** 2).sum(1)
        nearer = distance.min(1)
        # Of equally near centroids, the first counts, whenever it is met.
        first = distance.argmin(1)
        better = (nearer < best[active]) | ((nearer == best[active]) & (first < found[active]))
        best[active[better]], found[active[better]] = nearer[better], first[better]

        frontier = (np.minimum(down, up) ** 2).sum(1)
        active = active[(frontier <= best[active]) & ~met[active].all(1)]
        if not len(active):
            break
    return found, best


def _matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def _assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vectors`` with the number of the nearest centroid (``cluster``) and its squared ``distance``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, len(batch), ROWS)):
                cluster, distance = nearest(_matrix(part.column(1), centroids.shape[1]), centroids)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], names)

    fields = [vectors.schema.fields[0], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())]
    names = [f.name for f in fields]
    return vectors.mapInArrow(assign, T.StructType(fields))


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after each has moved to the mean of its vectors, rounded down; without any it stays."""
    count, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros_like(centroids), np.zeros(count, np.int64)
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                rows = _matrix(batch.column(1).slice(i, ROWS), dimensions)
                cluster, _ = nearest(rows, centroids)
                np.add.at(sums, cluster, rows)
                sizes += np.bincount(cluster, minlength=count)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, dimensions)), pa.array(np.tile(np.arange(dimensions), len(used))), pa.array(sums[used].ravel()), pa.array(np.repeat(sizes[used], dimensions))],
            ["cluster", "dimension", "total", "size"],
        )

    # One row for each centroid and dimension comes back, whatever the number of vectors.
    parts = vectors.mapInArrow(add_up, "cluster long, dimension long, total long, size long")
    moved = centroids.copy()
    for r in parts.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("size").alias("size")).collect():
        moved[r["cluster"], r["dimension"]] = r["total"] // r["size"]
    return moved


def cluster_vectors(vectors: DataFrame, count: int, rounds: int, seed: int = 1) -> tuple[DataFrame, list[list[int]]]:
    """``vectors`` (an id and ``vector``) with ``cluster`` and ``distance``, and the final centroids.

    The first centroids are the ``count`` vectors with the smallest hash of ``seed`` and their id.
    """
    id_col = vectors.columns[0]
    vectors = save(vectors, "vectors")
    draw = F.sha2(F.concat_ws(":", F.lit(seed), F.col(id_col).cast("string")), 256)
    drawn = [r["vector"] for r in vectors.orderBy(draw, "vector").limit(count).collect()]
    if not drawn:
        return vectors.select(id_col, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    centroids = np.array(drawn, np.int64)
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    return save(_assign(vectors, centroids), "clusters"), centroids.tolist()


def describe_clusters(clustered: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``clustered`` with the summed distances of its cluster and of all, and a checksum of the centroid."""
    sums = {r["cluster"]: r["inertia"] for r in clustered.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [
        (i, sums[i], sum(sums.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for i, c in enumerate(centroids)
        if i in sums
    ]
    clusters = clustered.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return clustered.join(F.broadcast(clusters), "cluster").select(
        clustered.columns[0], "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
