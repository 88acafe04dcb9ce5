"""Centroid clustering of vectors of 64 components on packed bit planes.

Components are whole numbers in two's complement.  Plane b holds bit b of
all 64 components in one word of 64 bits, so the scalar product of two
vectors is a sum over pairs of planes: the number of ones in their
conjunction, times the weights of both.  Scalar products give exact squared
distances, and counts of ones per component give exact sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.steps import Steps
from cellscope.llm.text import record_batch, type_of
from cellscope.llm.vectors import group_sums, lists, matrix, whole_vectors

COMPONENTS, CLUSTERS, ROUNDS, SCALE = 64, 16, 3, 64
_ROWS = 1 << 14  # vectors compared at once


@dataclass(frozen=True)
class Clusters:
    rows: DataFrame        # id, cluster, distance (squared)
    centroids: np.ndarray  # cluster x component


def weights(n_planes: int) -> np.ndarray:
    """What a one in each plane is worth; the last plane holds the sign."""
    out = 1 << np.arange(n_planes, dtype=np.int64)
    out[-1] *= -1
    return out


def pack(vectors: np.ndarray, n_planes: int) -> np.ndarray:
    """One word per vector and plane."""
    bits = (vectors[:, None, :] >> np.arange(n_planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Scalar products of packed vectors; shapes before the last axis broadcast."""
    w, total = weights(x.shape[-1]), 0
    for i in range(x.shape[-1]):
        for j in range(x.shape[-1]):
            total = total + w[i] * w[j] * np.bitwise_count(x[..., i] & y[..., j]).astype(np.int64)
    return total


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each packed vector, ties to the first, and its squared distance."""
    d = products(x, x)[:, None] - 2 * products(x[:, None], centroids[None]) + products(centroids, centroids)
    return d.argmin(axis=1).astype(np.int32), d.min(axis=1)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            part = batch.slice(at, _ROWS)
            yield part.column(0), matrix(part.column(1)).view(np.uint64)


def _means(packed: DataFrame, centroids: np.ndarray, n_planes: int) -> np.ndarray:
    """Each non-empty centroid at the mean of its vectors, rounded down."""
    centres = pack(centroids, n_planes)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, ones = np.zeros(len(centres), np.int64), np.zeros((len(centres), n_planes * COMPONENTS), np.int64)
        for _, x in _blocks(batches):
            bits = np.unpackbits(x.view(np.uint8), bitorder="little").reshape(len(x), -1)
            more = group_sums(nearest(x, centres)[0], bits.astype(np.int64), len(centres))
            n, ones = n + more[0], ones + more[1]
        total = (ones.reshape(len(centres), n_planes, COMPONENTS) * weights(n_planes)[None, :, None]).sum(axis=1)
        used = np.flatnonzero(n)
        yield record_batch({"cluster": used, "n": n[used], "total": lists(total[used])})

    sums = (packed.mapInArrow(run, "cluster bigint, n bigint, total array<bigint>")
            .groupBy("cluster").agg(F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(COMPONENTS)]).collect())
    out = centroids.copy()
    for cluster, n, *total in sums:
        out[cluster] = np.array(total, dtype=np.int64) // n
    return out


def cluster(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = CLUSTERS,
            rounds: int = ROUNDS, scale: int = SCALE, seed: int = 1) -> Clusters:
    """Nearest centroid and squared distance of each vector of 64 components, and the centroids.

    Components count as floor(``scale`` * x).  Centroids start at the
    vectors that come first by a hash of ``seed`` and id, and take
    ``rounds`` rounds.  Left out are null vectors, those of another length,
    and those with null, NaN or infinite components.  Ties go to the lower
    cluster; a centroid without vectors stays.  Repeated rows get a result
    each.  Without vectors there are no rows and no centroids.
    """
    steps = Steps(df.sparkSession, "bit_planes")
    vectors = whole_vectors(df, id_col, vector_col, scale).where(F.size("vector") == COMPONENTS)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    start = vectors.orderBy(order, "vector").limit(clusters).collect()
    if not start:
        empty = df.sparkSession.createDataFrame([], f"id {type_of(vectors, 'id')}, cluster int, distance bigint")
        return Clusters(empty.withColumnRenamed("id", id_col), np.zeros((0, COMPONENTS), dtype=np.int64))
    centroids = np.array([r["vector"] for r in start], dtype=np.int64)
    largest = vectors.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0]
    n_planes = int(largest).bit_length() + 1

    def planes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield record_batch({"id": batch.column(0), "planes": lists(pack(matrix(batch.column(1)), n_planes).view(np.int64))})

    packed = steps.save(vectors.mapInArrow(planes, f"id {type_of(vectors, 'id')}, planes array<bigint>"))
    for _ in range(rounds):
        centroids = _means(packed, centroids, n_planes)
    centres = pack(centroids, n_planes)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _blocks(batches):
            found, distance = nearest(x, centres)
            yield record_batch({"id": ids, "cluster": found, "distance": distance})

    found = packed.mapInArrow(assign, f"id {type_of(vectors, 'id')}, cluster int, distance bigint")
    return Clusters(steps.result(found.withColumnRenamed("id", id_col)), centroids)
