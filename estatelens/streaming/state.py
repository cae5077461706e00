"""A stored table that drops are merged into, cheap to add to and to read.

Layout under its folder:

    runs/<id>/    the rows of one drop, or of several, each in a folder of its own
    bases/<id>/   the rows of many drops, folded to one for each key
    log/          one row for every drop or merge: the current base and runs

Adding a drop writes a run and one log row.  When many runs have piled up, a merge
folds the older ones into a new base.  Only the log row makes either current, so
a crash at any moment loses nothing and counts nothing twice.  Files that the last
log row doesn't name are no longer read; delete them when no query uses them."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = "position long, base string, runs map<int, string>"


class FoldedState:
    """Rows by drop, folded by `fold`: a function that keeps one row for each
    key, and gives the same result if it is applied to parts first.

    A merge happens when more than `merge_after` runs are there.  It leaves the
    newest `open_drops` alone: until then a drop can be put again, with more rows
    or none, and replaces what it held before."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: T.StructType,
        fold: Callable[[DataFrame], DataFrame],
        merge_after: int,
        open_drops: int,
    ):
        if open_drops > merge_after:
            raise ValueError("merge_after must be at least open_drops")
        self.spark, self.folder, self.schema, self.fold = spark, folder.rstrip("/"), schema, fold
        self.merge_after, self.open_drops = merge_after, open_drops
        # An empty entry makes sure that the log of a new state exists.
        spark.createDataFrame([], _LOG_SCHEMA).write.mode("append").parquet(f"{self.folder}/log")
        log = spark.read.schema(_LOG_SCHEMA).parquet(f"{self.folder}/log")
        last = log.agg(F.max_by(F.struct("position", "base", "runs"), "position")).first()[0]
        self._position, self._base, self._runs = last or (0, None, {})

    def _record(self, base: str | None, *changes: dict[int, str]) -> None:
        """Append the runs after each change to the log, all or none."""
        rows = [(self._position + i, base, runs) for i, runs in enumerate(changes, 1)]
        self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")
        self._position, self._base, self._runs = rows[-1]

    def _write(self, rows: DataFrame, kind: str) -> str:
        name = f"{kind}/{uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.parquet(f"{self.folder}/{name}")
        return name

    def _rows(self, names: list[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.folder}/{name}" for name in names])

    def put(self, drop_id: int, rows: DataFrame) -> None:
        """Store a drop's rows in place of those it had, and merge if it is time."""
        self._record(self._base, self._runs | {drop_id: self._write(rows, "runs")})
        if len(self._runs) > self.merge_after:
            self.merge()

    def put_drops(self, drop_ids: list[int], rows: DataFrame, drop_column: str) -> None:
        """Store the rows of several drops, which `drop_column` tells apart, as if
        they had been put one after another; but all are written in one go."""
        name = f"runs/{uuid.uuid4().hex}"
        # A drop's rows are brought together, so that it has few files.
        parted = rows.select(*self.schema.names, F.col(drop_column).alias("of_drop")).hint("rebalance", "of_drop")
        parted.write.partitionBy("of_drop").parquet(f"{self.folder}/{name}")
        # A drop without rows has no folder.
        drops = self.spark.read.schema("of_drop int").parquet(f"{self.folder}/{name}").distinct()
        found = {r.of_drop for r in drops.collect()}
        changes, runs = [], self._runs
        for drop_id in drop_ids:
            runs = {drop: run for drop, run in runs.items() if drop != drop_id}
            if drop_id in found:
                runs[drop_id] = f"{name}/of_drop={drop_id}"
            changes.append(runs)
        self._record(self._base, *changes)
        if len(self._runs) > self.merge_after:
            self.merge()

    def merge(self) -> None:
        """Fold all but the newest runs into a new base."""
        drops = sorted(self._runs)
        settled = drops[: max(0, len(drops) - self.open_drops)]
        base = [self._base] if self._base else []
        folded = self.fold(self._rows(base + [self._runs[drop] for drop in settled]))
        left = {drop: name for drop, name in self._runs.items() if drop not in settled}
        self._record(self._write(folded, "bases"), left)

    def read(self) -> DataFrame:
        """One row for each key over all drops so far."""
        base = [self._base] if self._base else []
        return self.fold(self._rows(base + [self._runs[drop] for drop in sorted(self._runs)]))
