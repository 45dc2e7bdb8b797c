"""Centroid clustering over zone maps.

``cluster`` runs the usual rounds: every vector goes to its nearest centroid, and
every centroid moves to the mean of its vectors. Components are whole numbers, so
all sums and distances are exact and results don't depend on how rows are spread.

Vectors are first laid out once, in the order of a Hilbert curve, in blocks that
each keep the smallest and largest value of every component. In each round these
boxes bound the distances between a block and the centroids, so only centroids that
can be the nearest to some vector of the block are compared with its vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.worktables import WorkTables

BLOCK_ROWS = 256

# Bits of each component that order the vectors.
CURVE_BITS = 2

# Larger whole numbers could overflow a squared distance.
LARGEST = 2**26

# Stands for a null id inside blocks.
NO_ID = -(2**63)

BLOCKS = "ids binary, vectors binary, low binary, high binary"


def whole_vectors(rows: DataFrame, size: int, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector``: the vectors of ``size`` finite components, each times ``scale``, rounded down."""
    scaled = lambda x: x.cast("double") * scale
    return rows.where((F.size(vector_column) == size)
                      & F.forall(vector_column, lambda x: F.abs(scaled(x)) < LARGEST)) \
        .select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"),
                F.transform(vector_column, lambda x: F.floor(scaled(x))).alias("vector"))


def curve_keys(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[bytes]:
    """Place of each vector on a Hilbert curve through the box from ``low`` to ``high``.

    Components are cut to ``CURVE_BITS`` bits and transformed bit by bit, from the
    highest: a set bit inverts the lower bits of the first component, a clear one
    exchanges them with it; a Gray code then gives the order.
    """
    n, size = vectors.shape
    cells = 2**CURVE_BITS
    x = ((vectors - low) * cells // np.maximum(high - low + 1, 1)).clip(0, cells - 1)
    for bit in (1 << b for b in range(CURVE_BITS - 1, 0, -1)):
        lower = bit - 1
        for i in range(size):
            on = (x[:, i] & bit) > 0
            swap = np.where(on, 0, (x[:, 0] ^ x[:, i]) & lower)
            x[:, 0] ^= np.where(on, lower, swap)
            x[:, i] ^= swap
    for i in range(1, size):
        x[:, i] ^= x[:, i - 1]
    flip = np.zeros(n, x.dtype)
    for bit in (1 << b for b in range(CURVE_BITS - 1, 0, -1)):
        flip ^= np.where(x[:, -1] & bit, bit - 1, 0)
    x ^= flip[:, None]
    bits = (x[:, None, :] >> np.arange(CURVE_BITS - 1, -1, -1)[:, None]) & 1
    return [row.tobytes() for row in np.packbits(bits.reshape(n, -1).astype(np.uint8), axis=1)]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _box(vectors: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and largest value of each component."""
    def ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own = _matrix(batch.column(0), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(size)), pa.array(own.min(0)), pa.array(own.max(0))], names=["part", "low", "high"])

    low, high = np.zeros((2, size), np.int64)
    for row in vectors.select("vector").mapInArrow(ends, "part long, low long, high long") \
            .groupBy("part").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
        low[row.part], high[row.part] = row.low, row.high
    return low, high


def blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors in curve order, packed ``BLOCK_ROWS`` at a time, with their boxes."""
    low, high = _box(vectors, size)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = curve_keys(_matrix(batch.column(1), size), low, high)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), *batch.columns], names=["key", "id", "vector"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                own = _matrix(part.column(2), size).astype(np.int32)
                cells = [part.column(1).to_numpy(), own, own.min(0), own.max(0)]
                yield pa.RecordBatch.from_arrays([pa.array([cell.tobytes()]) for cell in cells],
                                                 names=["ids", "vectors", "low", "high"])

    # the id parts equal vectors, however many there are
    return vectors.mapInArrow(place, "key binary, id long, vector array<long>") \
        .repartitionByRange("key", F.xxhash64("id")).sortWithinPartitions("key").mapInArrow(pack, BLOCKS)


def nearest(vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
            centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (ties: the smallest) and the squared distance.

    A centroid can only be nearest if its distance to the box is at most the
    smallest distance within which some centroid has the whole box.
    """
    outside = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    across = np.maximum(np.abs(centroids - low), np.abs(high - centroids))
    chosen = np.flatnonzero((outside**2).sum(1) <= (across**2).sum(1).min())
    near = centroids[chosen]
    reach = max(np.abs(low).max(), np.abs(high).max(), np.abs(near).max())
    # products of doubles are exact below 2**53, and much faster
    kind = np.float64 if int(reach) ** 2 * 4 * near.shape[1] < 2**53 else np.int64
    v, c = vectors.astype(kind), near.astype(kind)
    squares = (v**2).sum(1)[:, None] - 2 * (v @ c.T) + (c**2).sum(1)
    best = squares.argmin(1)
    return chosen[best], squares[np.arange(len(v)), best].astype(np.int64)


def _assigned(batches: Iterable[pa.RecordBatch], centroids: np.ndarray) \
        -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, clusters and distances of each block."""
    size = centroids.shape[1]
    for batch in batches:
        for ids, packed, low, high in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            own = np.frombuffer(packed, np.int32).astype(np.int64).reshape(-1, size)
            box = (np.frombuffer(end, np.int32).astype(np.int64) for end in (low, high))
            yield np.frombuffer(ids, np.int64), own, *nearest(own, *box, centroids)


def moved(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; one without vectors stays."""
    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, own, cluster, _ in _assigned(batches, centroids):
            for c in np.unique(cluster):
                mine = own[cluster == c]
                total[c, :-1] += mine.sum(0)
                total[c, -1] += len(mine)
        cluster, part = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(part), pa.array(total[cluster, part])],
                                         names=["cluster", "part", "total"])

    # one number for each component of each centroid comes back
    total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for row in packed.mapInArrow(sums, "cluster long, part long, total long") \
            .groupBy("cluster", "part").agg(F.sum("total").alias("total")).collect():
        total[row.cluster, row.part] = row.total
    count = total[:, -1:]
    return np.where(count > 0, total[:, :-1] // np.maximum(count, 1), centroids)


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids, behind the seed, have the smallest SHA-256 digests."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chosen = vectors.orderBy(digest, "vector").limit(count).collect()
    return np.array([row.vector for row in chosen], np.int64)


def cluster(rows: DataFrame, count: int, rounds: int, size: int, scale: int = 256, seed: int = 0,
            id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Return the clustered vectors and the centroids.

    The first table has the id, ``cluster`` and ``distance`` (squared) of every vector,
    the second ``cluster`` and ``centroid``. ``count`` vectors chosen by a hash of their
    ids are the first centroids; after ``rounds`` rounds every vector is assigned once
    more. Vectors take part if they have ``size`` components, none of them null or not
    finite, nor so large that distances could overflow (``LARGEST`` after scaling).
    Ids are whole numbers; a null id stays, and rows that share an id or a vector count
    each for themselves. With fewer vectors than ``count`` each is a centroid; an empty
    table gives no rows. Further columns are not read.
    """
    spark = rows.sparkSession
    work = WorkTables(spark, "clusters")
    vectors = whole_vectors(rows, size, scale, id_column, vector_column)
    centroids = first_centroids(vectors, count, seed).reshape(-1, size)
    packed = work.save(blocks(vectors, size), "blocks")
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(packed, centroids)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, own, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(own.astype(np.int32)), pa.array(distance)],
                                             names=["id", "cluster", "distance"])

    clustered = packed.mapInArrow(assign, "id long, cluster int, distance long") \
        .select(F.nullif("id", F.lit(NO_ID)).alias(id_column), "cluster", "distance")
    return (work.save(clustered, "clustered"),
            spark.createDataFrame([(i, list(map(int, own))) for i, own in enumerate(centroids)],
                                  "cluster int, centroid array<long>"))
