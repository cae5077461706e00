"""k-means clusters of embeddings, with exact whole-number arithmetic.

Vectors are sorted along a Hilbert curve and stored in small blocks, each with
the box that holds its vectors.  Whole blocks are then compared with the
centroids: one that is farther from a box than another centroid ever gets cannot
be the nearest of any vector in it.  Only the centroids left for a block are
compared with its vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.common import written
from estatelens.llm.vectors import EXACT, matrix, on_grid, summed
from estatelens.session import ship_package

BLOCK_ROWS = 64


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row's cell on the Hilbert curve through a grid of
    2^bits cells a side.  Rows times bits must fit in 63 bits.

    From the coarsest level down, the cell's corner code gives the next digit
    after undoing the turns of the levels above: each turn swaps two axes or
    mirrors one."""
    axes = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    # The corners are visited in Gray-code order.
    for before, axis in zip(axes[:-1], axes[1:]):
        axis ^= before
    turned = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= turned
    index = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis >> level) & 1
    return index


def _curve_places(vectors: DataFrame, n_axes: int, bits: int):
    """A function of the column x: each vector's place on a Hilbert curve over
    the n_axes dimensions in which the vectors vary most."""
    values = vectors.select(F.posexplode("x").alias("at", "value"))
    spread = values.groupBy("at").agg(
        F.var_pop("value").alias("variance"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    widest = spread.orderBy(F.desc("variance"), "at").limit(n_axes).collect()
    at = np.array([r["at"] for r in widest])
    low = np.array([r["low"] for r in widest], float)
    size = np.array([max(r["high"] - r["low"] + 1, 1) for r in widest], float)

    @F.pandas_udf("long")
    def place(column: pd.Series) -> pd.Series:
        points = np.stack(column.to_numpy())[:, at]
        return pd.Series(hilbert_index(((points - low) / size * 2**bits).astype(np.int64), bits))

    return place


def _blocks(width: int):
    """Packs sorted vectors into blocks of BLOCK_ROWS with their boxes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column(1), width)
            starts = np.arange(0, len(points), BLOCK_ROWS)
            if not len(starts):
                continue
            ends = pa.array(np.append(starts, len(points)), pa.int32())
            corners = pa.array(np.arange(len(starts) + 1) * width, pa.int32())
            of_points = pa.array(np.append(starts, len(points)) * width, pa.int32())
            low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(ends, batch.column(0)),
                    pa.ListArray.from_arrays(of_points, pa.array(points.ravel())),
                    pa.ListArray.from_arrays(corners, pa.array(low.ravel())),
                    pa.ListArray.from_arrays(corners, pa.array(high.ravel())),
                ],
                ["vec_ids", "points", "low", "high"],
            )

    return pack


def vector_blocks(vectors: DataFrame, width: int, n_axes: int = 8, bits: int = 6) -> DataFrame:
    """vec_id and x (whole numbers, `width` of them) in Hilbert order, as a
    written table of blocks: vec_ids, points (the block's vectors, one after
    another), low and high (the corners of their box)."""
    place = _curve_places(vectors, n_axes, bits)
    # The row number lets many equal vectors spread over several partitions.
    placed = vectors.select("vec_id", "x", place("x").alias("place"), F.monotonically_increasing_id().alias("row"))
    ordered = placed.repartitionByRange("place", "row").sortWithinPartitions("place", "row")
    schema = "vec_ids array<long>, points array<int>, low array<int>, high array<int>"
    return written(ordered.select("vec_id", "x").mapInArrow(_blocks(width), schema), "vector-blocks")


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The exact squared distance of every point from every centroid."""
    top = 2 * max(int(np.abs(points).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    if points.shape[1] * top * top >= EXACT:
        return ((points.astype(np.int64)[:, None] - centroids[None]) ** 2).sum(2)
    p, c = points.astype(float), centroids.astype(float)
    return ((p * p).sum(1)[:, None] - 2 * (p @ c.T) + (c * c).sum(1)).astype(np.int64)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each box, which centroids may be the nearest of a point in it."""
    under, over = low[:, None] - centroids[None], centroids[None] - high[:, None]
    nearest = (np.maximum(np.maximum(under, over), 0) ** 2).sum(2)
    farthest = (np.maximum(high[:, None] - centroids[None], -under) ** 2).sum(2)
    return nearest <= farthest.min(1)[:, None]


def nearest_centroids(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors of a batch of blocks, the number of each one's nearest
    centroid (of equally near ones, the smallest), and the squared distance."""
    width = centroids.shape[1]
    points = matrix(batch.column("points"), width)
    low, high = (matrix(batch.column(side), width).astype(np.int64) for side in ("low", "high"))
    ends = np.cumsum(batch.column("vec_ids").value_lengths().to_numpy())
    cluster, distance = np.empty(len(points), np.int64), np.empty(len(points), np.int64)
    start = 0
    for at in range(0, len(low), BLOCK_ROWS):
        near = candidates(low[at : at + BLOCK_ROWS], high[at : at + BLOCK_ROWS], centroids)
        for end, chosen in zip(ends[at : at + BLOCK_ROWS], near):
            numbers = np.flatnonzero(chosen)
            apart = squared_distances(points[start:end], centroids[numbers])
            best = apart.argmin(1)
            cluster[start:end] = numbers[best]
            distance[start:end] = apart[np.arange(end - start), best]
            start = end
    return points, cluster, distance


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the rounded-down mean of its vectors; one without
    vectors stays."""
    count, width = centroids.shape

    def totals(batch: pa.RecordBatch) -> np.ndarray:
        points, cluster, _ = nearest_centroids(batch, centroids)
        found = np.zeros((count, width + 1), np.int64)
        order = np.argsort(cluster, kind="stable")
        numbers, starts = np.unique(cluster[order], return_index=True)
        if len(numbers):
            found[numbers, :width] = np.add.reduceat(points[order].astype(np.int64), starts)
        found[:, width] = np.bincount(cluster, minlength=count)
        return found

    total = summed(blocks, totals, (count, width + 1))
    means = [[value // row[-1] for value in row[:-1]] if row[-1] else old for row, old in zip(total, centroids)]
    return np.array(means, np.int64)


def cluster_embeddings(
    rows: DataFrame, n_clusters: int = 40, n_rounds: int = 5, steps: int = 256, width: int = 64, draw: int = 2
) -> DataFrame:
    """The cluster of every vector after `n_rounds` rounds of k-means.

    rows needs vec_id and embedding; other columns are ignored.  An entry c
    counts as the whole number floor(steps * c), which must fit in 32 bits.
    Vectors that don't have exactly `width` entries, all of them finite numbers,
    are left out.  The first centroids are the vectors with the smallest SHA-256
    of "<draw>:<vec_id>"; of fewer vectors than n_clusters, each is one.  Rows
    without a vec_id are clustered too, but start a centroid only when ids are
    short.  Repeated rows each count.

    Returns vec_id, cluster, distance (squared, to its centroid), and for the
    cluster its inertia (the sum of its distances) and centroid (an array), and
    the inertia of all vectors."""
    spark = rows.sparkSession
    ship_package(spark)
    vectors = rows.select("vec_id", on_grid("embedding", steps, kind="int").alias("x")).where(F.size("x") == width)
    ticket = F.sha2(F.concat(F.lit(f"{draw}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.select(ticket.alias("ticket"), "x").orderBy(F.asc_nulls_last("ticket"), "x").limit(n_clusters)
    centroids = np.array([r["x"] for r in first.collect()], np.int64).reshape(-1, width)
    schema = "vec_id long, cluster int, distance long"
    if not len(centroids):
        more = "cluster_inertia long, inertia long, centroid array<long>"
        return spark.createDataFrame([], f"{schema}, {more}")
    blocks = vector_blocks(vectors, width)
    for _ in range(n_rounds):
        centroids = _moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = nearest_centroids(batch, centroids)
            columns = [batch.column("vec_ids").flatten(), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    found = written(blocks.mapInArrow(assign, schema), "clusters")
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    numbered = [(n, sums.get(n, 0), sum(sums.values()), c.tolist()) for n, c in enumerate(centroids)]
    clusters = spark.createDataFrame(
        numbered, "cluster int, cluster_inertia long, inertia long, centroid array<long>"
    )
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
