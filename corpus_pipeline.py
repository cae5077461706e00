"""From raw documents to token ids for training a language model.

The stages run in order.  Each one reads what the stage before it wrote, so a
stage that fails can be repeated from there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import bpe, contamination, near_duplicates, quality, queries, repeats
from estatelens.llm.common import written
from estatelens.session import ship_package
from estatelens.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the folder's quality labels speak against."""
    ship_package(spark)
    model = queries.quality_model(spark, folder, docs)
    return docs.where(quality.quality_score(F.col("text"), model) >= queries.GOOD_FROM)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return near_duplicates.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts out passages that a document with a smaller id has too."""
    return repeats.without_repeats(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold a passage of the folder's benchmark."""
    return contamination.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def to_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_tokens, ids (packed little-endian 32-bit integers) and the text
    that the ids decode to."""
    found = bpe.encode_documents(docs, bpe.read_ranks(bpe.ranks_path()))
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return found.select("doc_id", n_tokens.alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_texts),
    ("token encoding", to_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents.  Every stage's result is
    written to the shared work folder and read back."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
