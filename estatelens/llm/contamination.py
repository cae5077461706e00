"""Finds benchmark passages in training documents by winnowing.

A window is 10 consecutive words of a benchmark item.  Of the hashes of the
six 5-word grams in a window, the smallest is its fingerprint.  A document's
windows are fingerprinted in the same way, so a shared window always has the
same fingerprint at the same place on both sides: joining fingerprints finds
every shared passage of 10 words or more, although only a fraction of all
grams is joined.  Each hit is then extended to the whole window and compared
word by word.  All of this is DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.common import text_of, words_of, written

WINDOW = 10
GRAM = 5
# A pick packs the upper 34 bits of a gram's hash with the word number.
_PLACE = (1 << 30) - 1


def _grams(words: str, length: int) -> Column:
    """For each word the hash of the `length` words from there, with the place."""
    return F.transform(
        words,
        lambda word, i: F.xxhash64(F.lit(length), word, *[F.get(words, i + k) for k in range(1, length)])
        .bitwiseAND(F.lit(~_PLACE))
        .bitwiseOR(i.cast("long")),
    )


def _picks(frame: DataFrame, short: list[int]) -> DataFrame:
    """Replaces the column words by one row for each pick (gram, place)."""
    kept = [c for c in frame.columns if c != "words"]
    grams = frame.select(*kept, "words", _grams("words", GRAM).alias("grams"))
    in_window = range(1, WINDOW - GRAM + 1)
    smallest = F.transform(
        F.col("grams"), lambda gram, i: F.least(gram, *[F.get("grams", i + k) for k in in_window])
    )
    picks = [F.array_distinct(F.slice(smallest, 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0))))]
    for length in short:
        whole = F.greatest(F.size("words") - length + 1, F.lit(0))
        picks.append(F.slice(_grams("words", length), 1, whole))
    pick = F.explode(F.concat(*picks) if short else picks[0]).alias("pick")
    return grams.select(*kept, pick).select(
        *kept,
        F.shiftright("pick", 30).alias("gram"),
        F.col("pick").bitwiseAND(F.lit(_PLACE)).cast("int").alias("place"),
    )


def _item_windows(items: DataFrame) -> DataFrame:
    """item_id and words of every window; an item of fewer than 10 words is one."""
    worded = items.select("item_id", words_of(text_of("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))
    return worded.select("item_id", F.explode(starts).alias("at"), "words").select(
        "item_id", F.slice("words", F.col("at"), WINDOW).alias("words")
    )


def contaminated_spans(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every place where a benchmark window stands in a document text.

    docs needs text, items item_id and text.  Returns text_md5, start (word
    number from 0), length (in words) and words (the window), one row for each
    distinct text and place, whatever the number of copies of the text."""
    windows = written(_item_windows(items).select("words").distinct(), "benchmark-windows")
    lengths = windows.where(F.size("words") < WINDOW).select(F.size("words")).distinct()
    short = sorted(row[0] for row in lengths.collect())  # nine values at most
    keyed = windows.withColumn("window", F.col("words"))
    full = _picks(keyed.where(F.size("words") == WINDOW), [])
    parts = [_picks(keyed.where(F.size("words") == n), [n]) for n in short]
    for part in parts:
        full = full.unionByName(part)
    table = written(full.withColumnRenamed("place", "offset"), "benchmark-grams")

    texts = docs.select(F.md5(text_of("text")).alias("text_md5"), text_of("text").alias("text"))
    worded = texts.select("text_md5", words_of(F.col("text")).alias("words"))
    grams = written(table.select("gram").distinct(), "benchmark-gram-keys")
    hits = _picks(worded, short).join(grams, "gram", "left_semi").distinct()
    hits = written(hits.groupBy("text_md5").agg(F.collect_list(F.struct("gram", "place")).alias("hits")), "gram-hits")

    # Extend: the words around a hit, from the earliest possible window start.
    reach = WINDOW - GRAM
    around = F.transform(
        "hits",
        lambda hit: F.struct(
            hit["gram"].alias("gram"),
            hit["place"].alias("place"),
            F.slice(
                "words",
                F.greatest(hit["place"] - reach, F.lit(0)) + 1,
                F.lit(WINDOW) + F.least(hit["place"], F.lit(reach)),
            ).alias("near"),
        ),
    )
    # The texts are too large to sort; the hits are hashed instead.
    found = texts.join(hits.hint("shuffle_hash"), "text_md5")
    found = found.select("text_md5", "hits", words_of(F.col("text")).alias("words"))
    found = found.select("text_md5", F.inline(around))
    start = F.col("place") - F.col("offset")
    first = F.greatest(F.col("place") - reach, F.lit(0))
    inside = F.slice("near", F.greatest(start - first, F.lit(0)) + 1, F.size("window"))
    return (
        found.join(table, "gram")
        .where((start >= 0) & (inside == F.col("window")))
        .select("text_md5", start.alias("start"), F.size("window").alias("length"), F.col("window").alias("words"))
        .distinct()
    )


def contaminated_texts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The distinct texts that share a window with a benchmark item: text_md5,
    n_hit (words inside any shared window) and item_ids (distinct, as strings,
    sorted; null if no item has an id)."""
    spans = written(contaminated_spans(docs, items), "contaminated-spans")
    before = Window.partitionBy("text_md5").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = spans.select("text_md5", "start", "length").distinct()
    covered = covered.withColumn("reached", F.coalesce(F.max(end).over(before), F.lit(0)))
    hit = covered.groupBy("text_md5").agg(
        F.sum(F.greatest(end - F.greatest("start", "reached"), F.lit(0))).alias("n_hit")
    )
    named = spans.select("text_md5", "words").distinct().join(_item_windows(items), "words")
    listed = named.groupBy("text_md5").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")
    )
    return written(hit.join(listed, "text_md5", "left"), "contaminated-texts")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document stands in benchmark items, and in which.

    docs needs doc_id and text, items item_id and text; other columns are
    ignored.  Returns one row for each row of docs: doc_id, n_words, n_hit
    (words inside any shared window), n_items, item_ids (distinct, as strings,
    sorted) and contaminated.  Null and wordless texts have no words and no
    hits; items without words never occur; an item without an id marks words
    but isn't listed; repeated items count once."""
    found = contaminated_texts(docs, items)
    counted = docs.select(
        "doc_id", F.md5(text_of("text")).alias("text_md5"), F.size(words_of(text_of("text"))).alias("n_words")
    )
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return counted.join(found, "text_md5", "left").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        ids.alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of docs whose text shares no window with a benchmark item."""
    found = contaminated_texts(docs, items).select("text_md5")
    return docs.join(found, F.md5(text_of(docs["text"])) == found["text_md5"], "left_anti")
