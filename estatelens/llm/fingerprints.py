"""SimHash fingerprints of documents, and a search for near fingerprints.

Every pair of adjacent words is a term.  A term's 128 hash bits vote for or
against the fingerprint's bits, once for each time it occurs, so texts that
share much of their wording get fingerprints that differ in few bits.  All of
this is DataFrame expressions: no Python runs on the executors."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.common import text_of

BITS = 128
_TWO_COUNTS = 0x0000000100000001


def _terms(rows: DataFrame, keys: list[str], text: str) -> DataFrame:
    """A row (at, hash_a) for each pair of adjacent words, repeats included.  A
    text of one word has that word as its term, one without words an empty one."""
    worded = rows.select(*keys, F.split(F.trim(text_of(text)), r"\s+").alias("words"))
    paired = worded.select(
        *keys,
        F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1))).alias("pairs"),
    )
    whole = F.slice("pairs", 1, F.greatest(F.size("pairs") - 1, F.lit(1)))
    return paired.select(*keys, F.posexplode(whole).alias("at", "hash_a"))


def _votes() -> list[Column]:
    """How many terms set each bit of hash_a and hash_b.  Every sum holds the
    32-bit counts of two bits, to stay within what Spark compiles."""
    return [
        F.sum(F.shiftrightunsigned(half, bit).bitwiseAND(F.lit(_TWO_COUNTS))).alias(f"{half}_{bit}")
        for half in ("hash_a", "hash_b")
        for bit in range(32)
    ]


def _half(name: str) -> Column:
    """64 fingerprint bits as a long: those set in over half of all votes."""
    sums = [F.col(f"{name}_{bit}") for bit in range(32)]
    counts = [s.bitwiseAND(F.lit(0xFFFFFFFF)) for s in sums] + [F.shiftrightunsigned(s, 32) for s in sums]
    return F.aggregate(
        F.transform(
            F.array(*counts),
            lambda count, bit: F.when(
                count * 2 > F.col("votes"), F.call_function("shiftleft", F.lit(1).cast("long"), bit)
            ).otherwise(0),
        ),
        F.lit(0).cast("long"),
        lambda total, bit: total.bitwiseOR(bit),
    )


def fingerprint(rows: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """The columns in `keys` with the fingerprint (fp_a, fp_b: two longs) of
    the text and the number of rows.  Rows with equal keys must have equal
    texts; they become one row (of up to 2^32 votes in all)."""
    terms = _terms(rows, keys, text).withColumn("hash_b", F.xxhash64("hash_a"))
    counted = terms.groupBy(*keys).agg(
        F.count("*").alias("votes"), F.count_if(F.col("at") == 0).alias("rows"), *_votes()
    )
    return counted.select(
        *keys, _half("hash_a").alias("fp_a"), _half("hash_b").alias("fp_b"), "rows"
    )


def as_hex(a: Column, b: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(a), 16, "0"), F.lpad(F.hex(b), 16, "0")))


def differing_bits(a: Column, b: Column, c: Column, d: Column) -> Column:
    """In how many bits the fingerprints (a, b) and (c, d) differ."""
    return F.bit_count(a.bitwiseXOR(c)) + F.bit_count(b.bitwiseXOR(d))


def within_radius(queries: DataFrame, table: DataFrame, radius: int = 3, blocks: int = 4) -> DataFrame:
    """All pairs of a query and a fingerprint of the table that differ in at
    most `radius` bits, with their distance.

    Both frames need fp_a and fp_b; equal fingerprints of either side count as
    one.  Returns query_a, query_b, fp_a, fp_b, distance.

    The 128 bits are cut into `blocks` blocks.  `radius` differing bits touch
    at most that many blocks, so two near fingerprints agree in all bits of
    some choice of blocks - radius blocks.  For every choice the table is keyed
    by those blocks (the permuted tables), and queries look up their own key."""
    if blocks <= radius or BITS % blocks or BITS // blocks > 64 or 64 % (BITS // blocks):
        raise ValueError("blocks must exceed the radius and divide 64 bits evenly")
    width = BITS // blocks
    ones = F.lit((1 << width) - 1 if width < 64 else -1)

    def block(i: int) -> Column:
        at = i * width
        return F.shiftrightunsigned("fp_a" if at < 64 else "fp_b", at % 64).bitwiseAND(ones)

    def keyed(frame: DataFrame) -> DataFrame:
        choices = [
            F.struct(F.lit(n).alias("choice"), F.xxhash64(*[block(i) for i in chosen]).alias("key"))
            for n, chosen in enumerate(combinations(range(blocks), blocks - radius))
        ]
        return frame.select("fp_a", "fp_b").distinct().select("fp_a", "fp_b", F.inline(F.array(*choices)))

    asked = keyed(queries).withColumnsRenamed({"fp_a": "query_a", "fp_b": "query_b"})
    distance = differing_bits(F.col("query_a"), F.col("query_b"), F.col("fp_a"), F.col("fp_b"))
    return (
        asked.join(keyed(table), ["choice", "key"])
        .select("query_a", "query_b", "fp_a", "fp_b", distance.alias("distance"))
        .where(F.col("distance") <= radius)
        .distinct()
    )


def with_next_text(docs: DataFrame, groups: int) -> DataFrame:
    """doc_id, text and next_text: the text of the next document by doc_id.

    After the last document comes the first.  Documents without an id come
    last; equal ids are ordered by text.  The ids are cut at quantiles into
    `groups` ranges that are ordered side by side; the document that opens a
    range also closes the range before it, so no row needs all the others."""
    ids = docs.select("doc_id")
    steps = [i / groups for i in range(1, groups)] or [0.5]
    found = ids.agg(F.min("doc_id"), F.percentile_approx("doc_id", steps, 10_000)).first()
    lowest, cuts = found[0], sorted(set(found[1] or []) - {found[0]})
    cut = F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>")
    last = len(cuts)
    own = F.when(F.col("doc_id").isNull(), last).otherwise(
        F.size(F.filter(cut, lambda c: c <= F.col("doc_id")))
    )
    opens = F.when(F.col("doc_id") == F.lit(lowest), last).when(
        F.array_contains(cut, F.col("doc_id")), own - 1
    )
    places = F.array(
        F.struct(own.alias("range"), F.lit(False).alias("closes")),
        F.struct(opens.alias("range"), F.lit(True).alias("closes")),
    )
    dealt = docs.select("doc_id", "text", F.inline(places)).where(F.col("range").isNotNull())
    order = Window.partitionBy("range").orderBy(
        "closes", F.col("doc_id").asc_nulls_last(), F.col("text").asc_nulls_first()
    )
    # A wrapper keeps a next document with a null text apart from no next one.
    following = F.lead(F.struct("text")).over(order)
    return (
        dealt.withColumn("following", F.coalesce(following, F.first(F.struct("text")).over(order)))
        .where(~F.col("closes"))
        .select("doc_id", "text", F.col("following.text").alias("next_text"))
    )
