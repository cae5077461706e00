"""Extraction jobs over the fetched search-result pages of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import extract as X
from estatelens.schemas import RAW_LISTING_COLUMNS
from estatelens.session import work_folder
from estatelens.sources.tables import result_pages


def _cards(spark: SparkSession, folder: str, with_html: bool = False):
    pages = result_pages(spark, folder)
    return pages, X.cards(pages, with_html=with_html)


def explode_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing card of every fetched page, in document order, with its HTML."""
    _, cards = _cards(spark, folder, with_html=True)
    return cards.select("start_idx", "page_number", "card_idx", "card_html")


def extract_card_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text of the link and seven fields of every card, and whether it is valid."""
    return X.card_fields(_cards(spark, folder)[1])


def derive_source_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The site listing id derived from each distinct valid card link."""
    return X.derive_source_ids(_cards(spark, folder)[1])


def split_card_locations(spark: SparkSession, folder: str) -> DataFrame:
    """District and city of each distinct card location text."""
    return X.split_card_locations(_cards(spark, folder)[1])


def parse_card_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct price, area and room text of valid cards as a number."""
    return X.parse_card_numbers(_cards(spark, folder)[1])


def stop_at_empty_page(spark: SparkSession, folder: str) -> DataFrame:
    """Per search, the pages a sequential crawl would have kept."""
    return X.kept_pages(*_cards(spark, folder))


def card_extraction_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Per search: pages fetched and kept, cards and valid cards."""
    return X.card_extraction_yield(*_cards(spark, folder))


def listing_card_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """How often each listing link was shown: cards, pages, first and last day."""
    return X.listing_card_exposure(X.extract_listings(*_cards(spark, folder)))


def expand_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The result-page URLs 1..5 of each search start URL."""
    return X.expand_page_urls(result_pages(spark, folder))


def write_raw_listings(listings: DataFrame, path: str) -> None:
    """Land extracted rows in the 11-column raw schema (all text), so they
    feed the same cleaning job as landed drops.  An empty extraction still
    writes a typed, empty table."""
    listings.select(*[F.col(c).cast("string").alias(c) for c in RAW_LISTING_COLUMNS]).write.mode(
        "overwrite"
    ).parquet(path)


def land_raw_listings(
    spark: SparkSession,
    output_path: str,
    pages: DataFrame | None = None,
    sample_csv: str | None = None,
) -> DataFrame:
    """Land one raw drop: from fetched pages when given, else from a raw
    CSV sample.  Either way the output has the 11-column raw schema."""
    if pages is not None:
        listings = X.extract_listings(pages, X.cards(pages))
    elif sample_csv is not None:
        from estatelens.sources.csv import read_raw_listing_csv

        listings = read_raw_listing_csv(spark, sample_csv)
    else:
        raise ValueError("land_raw_listings needs fetched pages or a sample CSV")
    write_raw_listings(listings, output_path)
    return spark.read.parquet(output_path)


def extract_listings_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listing rows of all searches, also landed as a raw table."""
    listings = X.extract_listings(*_cards(spark, folder))
    out = work_folder(spark, "extracted-listings")
    staged = work_folder(spark, "extracted-cards")
    listings.write.mode("overwrite").parquet(staged)
    extracted = spark.read.parquet(staged)
    write_raw_listings(extracted, out)
    return extracted
