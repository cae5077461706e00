"""Corpus jobs over the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import (
    bpe,
    centroids,
    contamination,
    fingerprints,
    language,
    licenses,
    near_duplicates,
    page_text,
    quality,
    secrets,
    shards,
    whitening,
)
from estatelens.llm.common import text_of, written
from estatelens.sources.tables import read_table


# Scores from here on count as good: rejecting a good text costs more than
# keeping a bad one.
GOOD_FROM = 0.3


def _remainder(doc_id: str, of: int):
    """A stable number from 0 to of - 1 for an id, to hold rows out by."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % of


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the ids."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_remainder("doc_id", 3) == 1, F.lit(False))
    model = language.learn_languages(docs.where(~held_out), language.read_pieces())
    found = language.identify_language(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, folder, "pages")
    found = page_text.extract_text(pages, page_text.learn_from_pages(pages))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document declares."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the bytes
    that they decode to."""
    tokens = bpe.read_ranks(bpe.ranks_path())
    found = bpe.encode_documents(read_table(spark, folder, "documents"), tokens)
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_model(spark: SparkSession, folder: str, docs: DataFrame) -> quality.QualityModel:
    """The quality model of the folder's labels, learned from four fifths of
    the ids."""
    labels = read_table(spark, folder, "labels").where(_remainder("doc_id", 5) != 0)
    return quality.learn_quality(docs, labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    docs = read_table(spark, folder, "documents")
    found = quality.score_quality(docs, quality_model(spark, folder, docs))
    held_out = F.coalesce(_remainder("doc_id", 5) == 0, F.lit(False))
    predicted = (F.col("score") >= GOOD_FROM).cast("int")
    return found.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the smallest doc_id it is linked to."""
    found = near_duplicates.near_duplicates(read_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in benchmark items, and in which."""
    found = contamination.contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    ids = F.sha2(F.concat_ws(",", "item_ids"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", ids.alias("items_sha256"), "contaminated")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of eight, its slot there, and its shard of nine."""
    placed = shards.shard_documents(read_table(spark, folder, "documents"), 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def fingerprint_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How alike the fingerprints of every document, of the same document with
    its second half replaced, and of the next document are.

    For documents whose id is divisible by 50, n_near is the number of all
    documents (itself included) whose fingerprint differs in at most 3 bits."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    groups = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    text, after = text_of("text"), text_of("next_text")
    n_chars = F.char_length(text)
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), n_chars - half), F.substring(after, F.lit(1), half))
    pairs = fingerprints.with_next_text(docs, groups).select(
        "doc_id",
        F.md5(text).alias("own"),
        F.md5(after).alias("next"),
        n_chars.cast("long").alias("n_chars"),
        edited.alias("text"),
    )
    pairs = pairs.withColumn("edited_sha256", F.sha2("text", 256))
    of_edited = fingerprints.fingerprint(pairs, ["doc_id", "own", "next", "n_chars", "edited_sha256"])
    of_edited = of_edited.withColumnsRenamed({"fp_a": "edited_a", "fp_b": "edited_b"})
    texts = docs.select("doc_id", F.md5(text).alias("own"), "text")
    each = fingerprints.fingerprint(texts, ["doc_id", "own"])
    each = each.groupBy("own", "fp_a", "fp_b").agg(F.sum("rows").alias("rows"))
    of_text = written(each, "fingerprints")
    of_next = of_text.select(
        F.col("own").alias("next"), F.col("fp_a").alias("next_a"), F.col("fp_b").alias("next_b")
    )

    asked = docs.where("doc_id % 50 = 0").select(F.md5(text).alias("own")).distinct().join(of_text, "own")
    found = fingerprints.within_radius(asked, of_text).join(of_text, ["fp_a", "fp_b"])
    near = found.groupBy(F.col("query_a").alias("fp_a"), F.col("query_b").alias("fp_b")).agg(
        F.sum("rows").alias("n_near")
    )

    def likeness(a: str, b: str):
        apart = fingerprints.differing_bits(F.col("fp_a"), F.col("fp_b"), F.col(a), F.col(b))
        return 1 - apart / F.lit(float(fingerprints.BITS))

    joined = of_edited.join(of_text.drop("rows"), "own").join(of_next, "next").join(near, ["fp_a", "fp_b"], "left")
    return joined.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.as_hex(F.col("fp_a"), F.col("fp_b")).alias("fingerprint"),
        fingerprints.as_hex(F.col("edited_a"), F.col("edited_b")).alias("edited_fingerprint"),
        likeness("edited_a", "edited_b").alias("near_edited"),
        likeness("next_a", "next_b").alias("near_next"),
        F.when(F.col("doc_id") % 50 == 0, F.col("n_near")).alias("n_near"),
        F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("copy"),
    ).drop("copy")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    written_kinds = ("assign", "access", "hex")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    general = F.filter("spans", lambda s: s["kind"].isin(*written_kinds))
    return found.select(
        "doc_id",
        *[count(kind) for kind in written_kinds],
        F.sha2(joined(general), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding."""
    found = whitening.whiten_embeddings(read_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with the digest of its centroid."""
    found = centroids.cluster_embeddings(read_table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
