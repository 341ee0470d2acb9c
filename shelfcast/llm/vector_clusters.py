"""Clusters of embeddings around centroids, with exact distances from bit planes.

The components of a vector become whole numbers. Bit ``i`` of all 64 components
is packed into one 64-bit word, the vector's plane ``i``. The dot product with a
centroid is then a weighted sum of the bits that two planes share, and distances
follow from dot products. All arithmetic is on integers, so results do not
depend on how the table is dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.batches import list_column
from shelfcast.llm.sums import is_finite_vector, sums_by_cell, whole_components
from shelfcast.session import run_dir

COMPONENTS = 64
#: Larger whole numbers are held to this, so that a squared distance fits a long.
LARGEST = 1 << 27


def bit_planes(whole: np.ndarray, bits: int) -> np.ndarray:
    """Rows of 64 integers as ``bits`` words each; the last plane holds the signs."""
    spread = (whole[:, None, :] >> np.arange(bits)[None, :, None]) & 1
    return np.packbits(spread.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The integers that ``bit_planes`` packed."""
    bits = np.unpackbits(np.ascontiguousarray(planes)[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return np.einsum("npc,p->nc", bits, plane_weights(planes.shape[1]))


def plane_weights(bits: int) -> np.ndarray:
    """What a bit of each plane counts: powers of two, the last one negative (two's complement)."""
    weights = np.int64(1) << np.arange(bits, dtype=np.int64)
    weights[-1] = -weights[-1]
    return weights


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact dot products of all rows of two tables of planes."""
    total = np.zeros((len(left), len(right)), dtype=np.int64)
    for i, one in enumerate(plane_weights(left.shape[1])):
        for j, other in enumerate(plane_weights(right.shape[1])):
            total += one * other * np.bitwise_count(left[:, i, None] & right[None, :, j])
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller one of equally near) and its squared distance."""
    own = np.zeros(len(planes), dtype=np.int64)
    weights = plane_weights(planes.shape[1])
    for i, one in enumerate(weights):
        for j in range(i, len(weights)):
            own += (1 + (i != j)) * one * weights[j] * np.bitwise_count(planes[:, i] & planes[:, j])
    squares = (from_planes(centroids) ** 2).sum(axis=1)
    distance = own[:, None] - 2 * dot_products(planes, centroids) + squares[None, :]
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(planes)), cluster]


def _planes_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("planes").flatten().to_numpy().view(np.uint64).reshape(batch.num_rows, -1)


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """One row for each usable vector: vec_id, cluster, distance, cluster_inertia, inertia and centroid.

    Usable vectors have 64 components, none of them null or non-finite; others
    are left out. Components count as ``floor(scale * x)``, held to 2^27. The
    first centroids are the vectors whose ``<seed>:<vec_id>`` has the smallest
    SHA-256; each round assigns all vectors and moves every centroid to the
    floor of its vectors' mean. A centroid without vectors stays. ``distance`` is
    the squared distance to the vector's centroid, and the inertias are its sums
    over the cluster and over all vectors (null beyond a long). A table with
    fewer vectors than ``clusters`` has as many centroids as vectors. Repeated
    rows count each time; rows without a vec_id are clustered but start no
    centroid while others can. Other columns are ignored, and an empty table
    gives no rows.
    """
    spark, work = embeddings.sparkSession, run_dir(embeddings.sparkSession, "vector-clusters")
    usable = is_finite_vector("embedding") & (F.size("embedding") == COMPONENTS)
    kept = embeddings.select("vec_id", "embedding").where(usable).select("vec_id", whole_components("embedding", scale, LARGEST).alias("whole"))
    most = kept.agg(F.max(F.greatest(F.array_max("whole"), -F.array_min("whole") - 1))).first()[0] or 0
    bits = int(most).bit_length() + 1
    id_type = embeddings.schema["vec_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = bit_planes(batch.column("whole").flatten().to_numpy().reshape(-1, COMPONENTS), bits)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), list_column(planes.view(np.int64), bits)], ["vec_id", "planes"])

    kept.mapInArrow(pack, f"vec_id {id_type}, planes array<bigint>").write.parquet(f"{work}/planes")
    packed = spark.read.parquet(f"{work}/planes")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = packed.orderBy(hashed.asc_nulls_last(), "planes").limit(clusters).select("planes").collect()
    centroids = np.array([r.planes for r in first], dtype=np.int64).reshape(-1, bits).view(np.uint64)

    for _ in range(rounds):
        moved = from_planes(centroids)
        for cell, (count, *sums) in sums_by_cell(packed.mapInArrow(_adder(centroids), "cell int, sums array<bigint>")).items():
            moved[cell] = [total // count for total in sums]
        centroids = bit_planes(moved, bits)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_planes_of(batch), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    packed.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance bigint").write.parquet(f"{work}/assigned")
    assigned = spark.read.parquet(f"{work}/assigned")
    inertia = dict(assigned.groupBy("cluster").agg(F.try_sum("distance")).collect())
    whole = sum(inertia.values()) if None not in inertia.values() else None
    whole = whole if whole is not None and whole < 1 << 63 else None
    report = [(k, inertia.get(k), whole, c.tolist()) for k, c in enumerate(from_planes(centroids))]
    about = spark.createDataFrame(report, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def _adder(centroids: np.ndarray):
    """Sums for each cluster, one row for each task and cluster: the number of vectors, then their components."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), 1 + COMPONENTS), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                planes = _planes_of(batch)
                member = np.equal.outer(np.arange(len(centroids)), nearest(planes, centroids)[0])
                sums[:, 0] += member.sum(axis=1)
                # Exact in double precision: a batch's sums stay far below 2^53.
                sums[:, 1:] += (member.astype(np.float64) @ from_planes(planes).astype(np.float64)).astype(np.int64)
        held = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), list_column(sums[held], sums.shape[1])], ["cell", "sums"])

    return add


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 16 clusters after three rounds, with a digest of each centroid."""
    found = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("centroid_sha256", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)).drop("centroid")
