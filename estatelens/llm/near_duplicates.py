"""Near-duplicate documents by SimHash and a Gray-ordered hierarchical index.

Documents whose 64-bit fingerprints differ in few bits are linked, and linked
documents form components.  Fingerprints that differ in at most 3 bits agree
in at least one of four 16-bit blocks, so each fingerprint goes to four groups,
one for each block.  Inside a group the fingerprints are sorted by Gray rank,
which puts similar ones side by side, and a tree is laid over them: an upper
node holds the bits that all fingerprints below it share.  A search adds up the
differences to those shared bits on its way down and leaves out whole subtrees
once there are too many."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.common import FOLD_CASE, text_of, written
from estatelens.session import ship_package

BLOCKS = 4
FANOUT = 16
_SEED = 42
_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The fingerprint of a text as a signed 64-bit integer: a bit is set if
    over half of the shingle hashes set it; without words it is 0."""
    words = text.translate(FOLD_CASE).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = [b" ".join(words)], 1
    else:
        n = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8)
        votes += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def simhash_of(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint column of a text column; a null text counts as empty."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text_of(text).cast("binary"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence, where neighbours differ in
    one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class Components:
    """Sets of linked items, joined by their smallest index."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def settle(self) -> np.ndarray:
        """The smallest index linked to each item so far."""
        while not np.array_equal(up := self.root[self.root], self.root):
            self.root = up
        return self.root

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Joins the sets of a[i] and b[i] for every i."""
        while len(a):
            root = self.settle()
            a, b = root[a], root[b]
            differ = a != b
            a, b = np.maximum(a[differ], b[differ]), np.minimum(a[differ], b[differ])
            np.minimum.at(self.root, a, b)


def _levels(codes: np.ndarray, groups: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """The tree over Gray-ordered codes, leaves first.  Each level has, for
    every node, the shared bits' mask and values, its first child, its end,
    and its group.  No node spans two groups."""
    levels = [(np.full(len(codes), _ONES), codes, np.arange(len(codes)), np.arange(len(codes)) + 1, groups)]
    while True:
        mask, bits, _, _, group = levels[-1]
        opens = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        sizes = np.diff(np.r_[opens, len(group)])
        if len(levels) > 1 and sizes.max() == 1:
            return levels
        place = np.arange(len(group)) - np.repeat(opens, sizes)
        first = np.flatnonzero(place % FANOUT == 0)
        all_set = np.bitwise_and.reduceat(bits & mask, first)
        all_clear = np.bitwise_and.reduceat(~bits & mask, first)
        levels.append((all_set | all_clear, all_set, first, np.r_[first[1:], len(group)], group[first]))


def near_links(codes: np.ndarray, groups: np.ndarray, radius: int, batch: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all codes of a group within `radius` bits of each other.

    Returns index pairs (item, smallest linked item): one for each item that
    has a link, not one for each near pair.  Subtrees whose codes are all in
    the searching code's component already are left out, so a large group of
    near copies costs little more than a small one."""
    order = np.lexsort((gray_rank(codes), groups))
    codes, groups = codes[order], groups[order]
    found = Components(len(codes))
    same = groups[1:] == groups[:-1]
    beside = np.flatnonzero(same & (np.bitwise_count(codes[1:] ^ codes[:-1]) <= radius))
    found.link(beside, beside + 1)
    levels = _levels(codes, groups)
    top_of = np.searchsorted(levels[-1][4], groups)
    size = np.bincount(top_of)
    asking = np.flatnonzero(size[top_of] > 1)
    for at in range(0, len(asking), batch):
        item = asking[at : at + batch]
        root = found.settle()
        # The component of a node whose codes all have the same one, else -1.
        one = [root]
        for _, _, first, _, _ in levels[1:]:
            low, high = np.minimum.reduceat(one[-1], first), np.maximum.reduceat(one[-1], first)
            one.append(np.where(low == high, low, -1))
        node = top_of[item]
        known, differences = np.zeros(len(item), np.uint64), np.zeros(len(item), np.int64)
        for depth in range(len(levels) - 1, -1, -1):
            mask, bits, first, end, _ = levels[depth]
            differences = differences + np.bitwise_count((codes[item] ^ bits[node]) & mask[node] & ~known)
            stays = (differences <= radius) & (one[depth][node] != root[item])
            item, node, differences = item[stays], node[stays], differences[stays]
            known = mask[node]
            if depth:
                children = end[node] - first[node]
                begins = np.cumsum(children) - children
                below = np.arange(children.sum()) - np.repeat(begins - first[node], children)
                item, differences, known = (np.repeat(x, children) for x in (item, differences, known))
                node = below
        found.link(item, node)
    root = found.settle()
    linked = np.flatnonzero(root != np.arange(len(codes)))
    return order[linked], order[root[linked]]


def _group_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of all groups in a partition."""
    held = [batch for batch in batches if batch.num_rows]
    if held:
        table = pa.Table.from_batches(held)
        codes = table["fp"].to_numpy().view(np.uint64)
        _, groups = np.unique(table["part"].to_numpy(), return_inverse=True)
        turn = table["block"].to_numpy().astype(np.uint64) * np.uint64(16)
        # Turned so that the block all members share comes first.
        turned = (codes << turn) | (codes >> ((np.uint64(64) - turn) & np.uint64(63)))
        a, b = near_links(turned, groups, radius)
        pairs = [pa.array(codes[i].view(np.int64)) for i in (a, b)]
        yield pa.RecordBatch.from_arrays(pairs, names=["a", "b"])


def fingerprint_links(fingerprints: DataFrame, radius: int = 3, group_rows: int = 1 << 20) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column fp, distinct) with at
    most `radius` (up to 3) differing bits.

    A group of more than group_rows fingerprints is cut into chunks; each pair
    of chunks is searched on its own, so no task holds more than two chunks and
    no link is lost."""
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"radius must be from 0 to {BLOCKS - 1}")
    ship_package(fingerprints.sparkSession)
    blocks = F.array(
        *[
            F.struct(
                F.lit(i).alias("block"),
                F.shiftrightunsigned("fp", 48 - 16 * i).bitwiseAND(F.lit(0xFFFF)).cast("int").alias("value"),
            )
            for i in range(BLOCKS)
        ]
    )
    dealt = fingerprints.select("fp", F.inline(blocks))
    sizes = dealt.groupBy("block", "value").agg(F.ceil(F.count("*") / group_rows).cast("int").alias("chunks"))
    crowded = sizes.where(F.col("chunks") > 1)
    chunk = F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.coalesce("chunks", F.lit(1)) - 1),
        lambda other: F.xxhash64(
            "block", "value", F.least(other, F.coalesce(chunk, F.lit(0))), F.greatest(other, F.coalesce(chunk, F.lit(0)))
        ),
    )
    parts = dealt.join(crowded, ["block", "value"], "left").select("fp", "block", F.explode(pairs).alias("part"))
    return parts.repartition("part").mapInArrow(lambda batches: _group_links(batches, radius), "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component (node, root).

    links has columns a and b.  Every round ties all neighbours of a node to
    the smallest of them, first those above the node, then those below, until
    nothing changes; components become stars within a few rounds."""
    edges = written(_ordered(links), "links")
    state = None
    while state != (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("low"))
        up = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        up = written(_ordered(up), "links")
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(lowest, "a").select("b", "low").unionByName(lowest.select(F.col("a").alias("b"), "low"))
        edges = written(_ordered(down.select(F.col("b").alias("a"), F.col("low").alias("b"))), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first, without loops."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Each document's fingerprint and component.

    docs needs doc_id and text; other columns are ignored.  Returns one row for
    each row of docs: doc_id, text_key (a hash of the text), fingerprint (a
    long), component (the smallest fingerprint linked to it) and component_id
    (the smallest doc_id of the component, null if none of its documents has
    one).  Null and wordless texts have fingerprint 0 and are linked like any
    other; repeated rows are too."""
    ship_package(docs.sparkSession)
    hashed = docs.select(
        "doc_id",
        F.xxhash64(text_of("text")).alias("text_key"),
        simhash_of(F.col("text"), shingle_words).alias("fingerprint"),
    )
    hashed = written(hashed, "simhashes")
    distinct = hashed.select(F.col("fingerprint").alias("fp")).distinct()
    roots = connected(fingerprint_links(distinct, radius))
    placed = hashed.join(roots, hashed["fingerprint"] == roots["node"], "left").select(
        "doc_id", "text_key", "fingerprint", F.coalesce("root", "fingerprint").alias("component")
    )
    first = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(first, "component").select(
        "doc_id", "text_key", "fingerprint", "component", "component_id"
    )


def one_of_each(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """docs with one row of each component: that of the smallest doc_id.  A row
    without a doc_id stays only if its whole component has none."""
    found = near_duplicates(docs, shingle_words, radius)
    rows = found.groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "copies")).alias("best")
    stay = written(rows.groupBy("component").agg(best).select("best.*"), "representatives")

    def those(of: DataFrame) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(of["doc_id"]) & (F.xxhash64(text_of(docs["text"])) == of["text_key"])
        return docs.join(of, same, "left_semi")

    repeated = stay.where("copies > 1")
    if repeated.isEmpty():
        return those(stay)
    return those(stay.where("copies = 1")).unionByName(those(repeated).dropDuplicates(["doc_id", "text"]))
