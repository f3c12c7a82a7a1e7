"""Clusters of integer vectors around centroids, by lookup tables.

Components are whole numbers, and in a batch of vectors each dimension takes
few of them. A round therefore tabulates the squared difference of every
occurring value to every centroid once per dimension; the distances of all
vectors are sums of entries gathered from these tables. Every number is an
integer, so results do not depend on how rows are split over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravtab.session import store_table
from gravtab.sources.tables import read_table

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SEED = 2
# Components are counted in steps of 1/STEPS.
STEPS = 256
# Components up to this size keep every squared distance within 64 bits.
LARGEST = 2**26
# Vectors whose distances are gathered at a time.
BATCH_VECTORS = 4096


def whole_components(vector: str | Column, steps: int = STEPS) -> Column:
    """floor(steps * x) of every component x, taken as double.

    A component beyond LARGEST steps is an error.
    """
    def whole(x: Column) -> Column:
        value = F.floor(x.cast("double") * steps)
        return F.when(F.abs(x.cast("double") * steps) <= LARGEST, value).otherwise(
            F.raise_error(F.lit(f"a component is larger than {LARGEST // steps}")).cast("bigint"))

    return F.transform(vector, whole)


def usable(vector: str | Column, dimensions: int = DIMENSIONS) -> Column:
    """Whether a vector has so many components, none NULL, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def table_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector to every centroid."""
    distances = np.zeros((len(vectors), len(centroids)), np.int64)
    for values, centres in zip(vectors.T, centroids.T):
        occurring, at = np.unique(values, return_inverse=True)
        distances += np.square(occurring[:, None] - centres)[at]
    return distances


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with the vectors of their last column."""
    for whole in batches:
        for start in range(0, whole.num_rows, BATCH_VECTORS):
            batch = whole.slice(start, BATCH_VECTORS)
            flat = batch.column(batch.num_columns - 1).flatten().to_numpy(zero_copy_only=False)
            yield batch, flat.astype(np.int64).reshape(batch.num_rows, -1)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's mean, rounded down, over the vectors nearest to it.

    Every task returns one sum per centroid and dimension.
    """
    k, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, width + 1), np.int64)
        for _, block in _batches(batches):
            nearest = table_distances(block, centroids).argmin(axis=1)
            order = nearest.argsort(kind="stable")
            found, first = np.unique(nearest[order], return_index=True)
            totals[found, :width] += np.add.reduceat(block[order], first)
            totals[:, width] += np.bincount(nearest, minlength=k)
        cluster, column = np.divmod(np.arange(totals.size), width + 1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(column), pa.array(totals.ravel())],
                                         names=["cluster", "at", "total"])

    rows = (vectors.select("vector").mapInArrow(sums, "cluster bigint, at bigint, total bigint")
            .groupBy("cluster", "at").agg(F.sum("total").alias("total")).collect())
    totals = np.zeros((k, width + 1), np.int64)
    for row in rows:
        totals[row.cluster, row["at"]] = row.total
    count = totals[:, width:]
    return np.where(count > 0, totals[:, :width] // np.maximum(count, 1), centroids)


def cluster_vectors(vectors: DataFrame, key: str, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    seed: int = SEED) -> DataFrame:
    """``key``, cluster, distance, cluster_inertia, inertia and centroid of every row.

    ``vectors`` has ``key`` and vector, an array of whole numbers of equal
    length without NULL. The first centroids are the vectors whose keys have the smallest
    SHA-256 with the seed. A vector as near to two centroids belongs to the
    smaller number; a centroid without vectors stays where it is. Repeated
    rows count each; with fewer rows than clusters every row is a first
    centroid, and without rows the result is empty. A NULL key is hashed as
    the empty text.
    """
    vectors = vectors.select(key, "vector")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    first = vectors.select(order.alias("hash"), "vector").orderBy("hash", "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(len(first), -1 if first else 0)
    for _ in range(rounds if first else 0):
        centroids = _moved(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in _batches(batches):
            distances = table_distances(block, centroids)
            nearest = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nearest.astype(np.int32)),
                 pa.array(distances[np.arange(len(block)), nearest])], names=[key, "cluster", "distance"])

    key_type = vectors.schema[key].dataType.simpleString()
    assigned = store_table(vectors.mapInArrow(
        assign, f"`{key}` {key_type}, cluster int, distance bigint"), "clusters")
    sums = {row.cluster: row.total
            for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    # One row per cluster.
    final = vectors.sparkSession.createDataFrame(
        [(i, sums.get(i), sum(sums.values()), centre) for i, centre in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return (assigned.join(F.broadcast(final), "cluster")
            .select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid"))


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of all embeddings with 64 finite components, each with the
    SHA-256 of its centroid's components."""
    rows = read_table(spark, base_dir, "embeddings").where(usable("embedding"))
    vectors = store_table(rows.select("vec_id", whole_components("embedding").alias("vector")), "vectors")
    return cluster_vectors(vectors, "vec_id").withColumn(
        "centroid_sha256", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)).drop("centroid")
