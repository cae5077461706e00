"""Exact sums over tables of vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Doubles hold every whole number up to here.
EXACT = 2**53


def on_grid(vector: str, steps: int, shift: int = 0, kind: str = "long") -> Column:
    """A vector's entries c as the whole numbers floor(steps * c) + shift.  Null
    where the vector has no entries or one that is null, NaN or infinite."""
    finite = F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    numbers = F.transform(vector, lambda v: (F.floor(v.cast("double") * steps) + shift).cast(kind))
    return F.when((F.size(vector) > 0) & finite, numbers)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of lists as a matrix with `width` columns."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def summed(rows: DataFrame, of_batch: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of the arrays that of_batch returns for all batches of `rows`.

    Every task adds up its own batches, so what is shuffled is one small array
    a task.  Whole numbers are summed exactly, as Python integers."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, object)
        for batch in batches:
            total = total + of_batch(batch).astype(object)
        values = total.ravel()
        places = np.flatnonzero(values)
        texts = pa.array([str(values[at]) for at in places], pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), texts], ["at", "value"])

    parts = rows.mapInArrow(per_task, "at long, value string")
    total = np.zeros(int(np.prod(shape)), object)
    for at, value in parts.groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect():
        total[at] = int(value)
    return total.reshape(shape)
