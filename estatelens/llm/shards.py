"""Stable shards for documents by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, without a
table of ring positions.  When a shard is appended, a row either stays where
it is or moves into the new shard, and only 1/(n+1) of the rows move."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.common import text_of
from estatelens.session import ship_package

_STEP = np.uint64(2862933555777941757)  # the multiplier of the published generator


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each 64-bit key: every key jumps ahead through the shard
    counts at which it would have moved, until it passes n_shards."""
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), np.int64)
    ahead = np.zeros(len(state), np.int64)
    open_ = np.arange(len(state))
    while len(open_):
        shard[open_] = ahead[open_]
        state[open_] = state[open_] * _STEP + np.uint64(1)
        draw = (state[open_] >> np.uint64(33)).astype(np.float64) + 1.0
        ahead[open_] = ((shard[open_] + 1) * (2.0**31 / draw)).astype(np.int64)
        open_ = open_[ahead[open_] < n_shards]
    return shard


def shard_of(key: Column, n_shards: int) -> Column:
    """The shard (0 to n_shards - 1) of a key of any type; null is a key too."""

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64), n_shards), dtype="int32")

    return jump(F.xxhash64(key))


def shard_documents(docs: DataFrame, n_shards: int, slot_groups: int = 1024) -> DataFrame:
    """Each document's shard, its place there, and its shard after growth.

    docs needs doc_id and text; other columns are ignored.  Returns doc_id,
    size (UTF-8 bytes of the text plus 1; a null text has none), text_crc32
    (of the text, 0 for null), shard, slot (0, 1, ... without gaps in each
    shard) and grown_shard (the shard among n_shards + 1).

    Repeated rows each get a slot of their own; rows without a doc_id share one
    shard, as equal keys do.  slot_groups is how many groups a shard's rows are
    numbered in, side by side; each group starts where the one before ends."""
    ship_package(docs.sparkSession)
    sized = docs.select(
        "doc_id",
        (F.octet_length(text_of("text")) + 1).cast("long").alias("size"),
        F.crc32(text_of("text").cast("binary")).alias("text_crc32"),
    )
    placed = sized.groupBy("doc_id", "size", "text_crc32").agg(F.count("*").alias("copies")).select(
        "*",
        shard_of(F.col("doc_id"), n_shards).alias("shard"),
        shard_of(F.col("doc_id"), n_shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64("text_crc32", "size", "doc_id"), F.lit(slot_groups)).alias("part"),
    )
    in_part = Window.partitionBy("shard", "part").orderBy("doc_id", "size", "text_crc32")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "part")
        .agg(F.sum("copies").alias("rows"))
        .select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    )
    numbered = placed.withColumn("last", F.sum("copies").over(in_part)).join(starts, ["shard", "part"])
    first = F.col("start") + F.col("last") - F.col("copies")
    return numbered.select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        F.explode(F.sequence(first, first + F.col("copies") - 1)).alias("slot"),
        "grown_shard",
    )
