"""Cluster vectors around centroids in whole numbers, by lookup tables of squared differences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from optsense.session import stored

#: Components are held to this size, so that no sum of squares passes 64 bits.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, size: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The vectors of ``size`` finite components as ``vector``, floor(scale * x) of each, with their id.

    Null vectors, and those of another size or with a null, infinite or undefined component, are
    left out. Results beyond 2 ** 27 count as that, and those below its negative as the negative.
    """
    wide = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    is_usable = F.coalesce(F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    whole = F.transform(wide, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    return vectors.where(is_usable & (F.size(vector_col) == size)).select(F.col(id_col).alias("vec_id"), whole.alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes, in their order; all if they are fewer."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([row["vector"] for row in vectors.orderBy(rank, "vector").limit(k).collect()], dtype=np.int64)


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; the smaller number if tied.

    For each dimension, the squared difference between every value that occurs and every centroid
    is tabulated once. A distance is then a sum of looked up numbers.
    """
    distances = np.zeros((len(vectors), len(centroids)), dtype=np.int64)
    for column, centers in zip(vectors.T, centroids.T):
        values, places = np.unique(column, return_inverse=True)
        table = np.square(values[:, None] - centers)
        distances += table[places]
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(vectors)), nearest]


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(-1, size)


def _next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; a centroid without vectors stays."""
    k, size = centroids.shape

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(k, dtype=np.int64), np.zeros((k, size), dtype=np.int64)
        for batch in batches:
            matrix = _matrix(batch, size)
            nearest, _ = _nearest(matrix, centroids)
            counts += np.bincount(nearest, minlength=k)
            np.add.at(totals, nearest, matrix)
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(counts), pa.array(totals.tolist(), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "total"])

    by_cluster = vectors.select("vector").mapInArrow(sums, "cluster int, n long, total array<long>").groupBy("cluster")
    totals = F.array(*(F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(size)))
    moved = centroids.copy()
    for row in by_cluster.agg(F.sum("n").alias("n"), totals.alias("total")).collect():
        if row["n"]:
            moved[row["cluster"]] = [int(total) // row["n"] for total in row["total"]]
    return moved


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` for each row of ``whole_vectors``."""
    schema = StructType([vectors.schema["vec_id"], *StructType.fromDDL("cluster int, distance long")])
    arrow = to_arrow_schema(schema)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distance = _nearest(_matrix(batch, centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(nearest, pa.int32()), pa.array(distance)], schema=arrow)

    return vectors.mapInArrow(rows, schema)


def cluster_vectors(
    vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to the nearest of ``k`` centroids, after moving these ``rounds`` times.

    Returns the rows of ``assign_clusters`` and the centroids, whole numbers like the vectors (see
    ``whole_vectors`` for which count, and how). All steps are exact, so results don't depend on how
    rows are spread. Equal vectors share a cluster; rows that repeat an id count each. A table
    without usable vectors gives none. Only centroids and ``k`` sums reach the driver.
    """
    whole = stored(whole_vectors(vectors, size, scale, id_col, vector_col), "whole-vectors")
    centroids = first_centroids(whole, k, seed).reshape(-1, size)
    if not len(centroids):
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = _next_centroids(whole, centroids)
    return stored(assign_clusters(whole, centroids), "clusters"), centroids


def cluster_report(assigned: DataFrame, centroids: Sequence[Sequence[int]]) -> DataFrame:
    """``assigned`` with the distances summed over the cluster and over all, and each centroid's hash.

    ``inertia`` and ``cluster_inertia`` are null if they pass 64 bits. ``centroid_sha256`` is of the
    components in decimal, joined by commas.
    """
    sums = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()
    known = [row["inertia"] for row in sums]
    total = None if None in known or sum(known) >= 1 << 63 else sum(known)
    rows = [(row["cluster"], row["inertia"], ",".join(map(str, centroids[row["cluster"]]))) for row in sums]
    about = assigned.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, components string")
    about = about.select("cluster", "cluster_inertia", F.sha2("components", 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256"
    )
