"""Whitening of embeddings: uncorrelated coordinates of equal variance.

The covariance of all distinct vectors is summed exactly, in whole numbers.  A
pivoted Cholesky factorisation turns it into a triangular factor, and one-sided
Jacobi rotations make that factor's columns orthogonal: their squared lengths are
the eigenvalues and their directions the components.  Only this small factor is
worked on outside Spark; its size depends on the vectors' length alone."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.common import written
from estatelens.llm.vectors import EXACT, matrix, on_grid, summed
from estatelens.session import ship_package


WHITENED_SCHEMA = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
    "identity_error double"
)


def pivoted_cholesky(covariance: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T equal to the covariance.  Each column takes out
    the dimension with the most variance left; L has as many columns as the
    covariance has rank.  With its rows in pivot order, L is triangular."""
    left = covariance.copy()
    least = left.diagonal().max(initial=0) * len(left) * np.finfo(float).eps
    columns = []
    while len(columns) < len(left):
        pivot = left.diagonal().argmax()
        if left[pivot, pivot] <= least:
            break
        column = left[pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        left[pivot] = left[:, pivot] = 0
        columns.append(column)
    return np.array(columns).reshape(-1, len(left)).T


def orthogonal_columns(factor: np.ndarray, max_sweeps: int = 60) -> np.ndarray:
    """The factor with its columns rotated until all are orthogonal, longest
    first.  Each step rotates half of the columns against the other half."""
    rank = factor.shape[1]
    columns = np.vstack([factor.T, np.zeros((rank % 2, len(factor)))])
    seats, half = np.arange(len(columns)), len(columns) // 2
    for _ in range(max_sweeps):
        largest = 0.0
        for _ in range(len(seats) - 1):
            i, j = seats[:half], seats[half:][::-1]
            a, b = columns[i], columns[j]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            cosine = np.abs(ab) / np.maximum(np.sqrt(aa * bb), np.finfo(float).tiny)
            largest = max(largest, cosine.max())
            slope = (bb - aa) / np.where(ab == 0, 1, 2 * ab)
            tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
            tangent = np.where(cosine < 1e-17, 0, tangent)[:, None]
            cos = 1 / np.hypot(1, tangent)
            columns[i], columns[j] = cos * (a - tangent * b), cos * (b + tangent * a)
            seats[1:] = np.roll(seats[1:], 1)
        if largest < 1e-15:
            break
    longest = np.argsort(-(columns**2).sum(1), kind="stable")[:rank]
    return columns[longest].T


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of all distinct vectors.

    Vectors are taken relative to `centre`, whole numbers next to the mean; `rest`
    are the sums of what is left (n times the mean minus n times the centre)."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    components: np.ndarray  # one unit vector a column
    eigenvalues: np.ndarray
    variance: float  # of all dimensions together

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """The exact sum of (n * x - sum of all vectors)^2 for each row of x."""
        moved = x - self.centre
        top = int(np.abs(moved).max(initial=0))
        rest = self.rest.astype(np.int64)
        if x.shape[1] * top * max(top, self.n) >= 2**63:
            moved, rest = moved.astype(object), self.rest
        squares = (moved * moved).sum(1).astype(object)
        return self.n**2 * squares - 2 * self.n * (moved @ rest).astype(object) + (self.rest * self.rest).sum()

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """The rows of x on the components, each divided by its deviation."""
        mean = np.array([r / self.n for r in self.rest])
        return ((x - self.centre) - mean) @ (self.components / np.sqrt(self.eigenvalues))


def _products(x: np.ndarray) -> np.ndarray:
    """The exact sum of the outer products of whole-numbered rows."""
    top = int(np.abs(x).max(initial=0))
    step = EXACT // max(top * top, 1)
    if not step:
        return x.astype(object).T @ x.astype(object)
    parts = (x[at : at + step].astype(float) for at in range(0, len(x), step))
    return sum(((part.T @ part).astype(np.int64).astype(object) for part in parts), np.zeros((x.shape[1],) * 2, object))


def fit_whitening(distinct: DataFrame, n_components: int) -> Whitening:
    """The whitening of `distinct`, whose column x holds each vector (whole
    numbers, all of one length) once; it needs at least one row."""
    sums = distinct.select(F.posexplode("x").alias("at", "value")).groupBy("at")
    found = sums.agg(F.count("*"), F.sum(F.col("value").cast("decimal(38,0)"))).orderBy("at").collect()
    n, width = found[0][1], len(found)
    totals = [int(total) for _, _, total in found]
    centre = np.array([total // n for total in totals])
    rest = np.array([total % n for total in totals], object)
    products = summed(distinct.select("x"), lambda b: _products(matrix(b.column(0), width) - centre), (width, width))
    exact = n * products - np.outer(rest, rest)
    covariance = np.array([[value / n**2 for value in row] for row in exact])
    columns = orthogonal_columns(pivoted_cholesky(covariance))[:, :n_components]
    lengths = np.sqrt((columns**2).sum(0))
    return Whitening(n, centre, rest, columns / lengths, lengths**2, sum(exact.diagonal()) / n**2)


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened distinct vectors is from the
    identity: the largest difference of any entry."""
    width, count = len(model.centre), len(model.eigenvalues)
    scale = 2.0**40  # whole numbers of 2^-40 add up exactly, in any order

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        y = model.whiten(matrix(batch.column(0), width))
        sums = np.vstack([y.sum(0), y.T @ y]) * scale
        return np.array([[round(value) for value in row] for row in sums], object).reshape(count + 1, count)

    total = (summed(distinct.select("x"), moments, (count + 1, count)) / model.n).astype(float) / scale
    covariance = total[1:] - np.outer(total[0], total[0])
    return float(np.abs(covariance - np.eye(count)).max(initial=0))


def whiten_embeddings(
    rows: DataFrame, n_components: int = 16, steps: int = 64, shift: int = 1_000_000
) -> DataFrame:
    """The whitened coordinates of every vector, one row for each component.

    rows needs vec_id and embedding; other columns are ignored.  An entry c
    counts as the whole number floor(steps * c) + shift.  Vectors that are null
    or empty or hold a null or non-finite entry are left out, and so are those of
    another length than most of the distinct ones (of equally many, the longer).
    Repeated vectors teach the model once, but every row is returned.

    Returns vec_id, component (from 1, by falling variance), n (distinct vectors),
    deviation (decimal: the sum over the dimensions of (n * x - sum)^2), whitened,
    explained (the component's share of all variance) and identity_error.
    Components without variance have no rows: nothing can scale them to 1."""
    ship_package(rows.sparkSession)
    vectors = rows.select("vec_id", on_grid("embedding", steps, shift).alias("x")).where("x IS NOT NULL")
    distinct = written(vectors.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("width")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return rows.sparkSession.createDataFrame([], WHITENED_SCHEMA)
    width = usual["width"]
    distinct = distinct.where(F.size("x") == width)
    model = fit_whitening(distinct, n_components)
    if not len(model.eigenvalues):
        return rows.sparkSession.createDataFrame([], WHITENED_SCHEMA)
    error = identity_error(distinct, model)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column(1), width)
            y = model.whiten(points)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(y.ravel()), y.shape[1]).cast(pa.list_(pa.float64()))
            deviation = pa.array(model.deviations(points).tolist(), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, lists], ["vec_id", "deviation", "whitened"])

    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"
    found = vectors.where(F.size("x") == width).mapInArrow(whitened, schema)
    explained = F.array(*[F.lit(float(value / model.variance)) for value in model.eigenvalues]).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
