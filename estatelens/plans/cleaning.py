"""Cleaning and sighting-quality jobs over the landed raw drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import normalize as N
from estatelens.operators import properties as P
from estatelens.operators import sightings as S
from estatelens.session import work_folder
from estatelens.sources.tables import raw_listings


def write_clean_table(clean: DataFrame, path: str) -> None:
    """Clean listings as Parquet partitioned by drop; rewriting a drop
    replaces only its partition.  Each drop's rows are brought together first, so
    that it has few files."""
    (
        clean.hint("rebalance", "batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """A clean listing table written by `write_clean_table`."""
    from estatelens.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA

    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def normalize_listing_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clean listings of every valid drop, one per drop and lower-cased
    URL, written as a table partitioned by drop and read back."""
    out = work_folder(spark, "clean-listings")
    write_clean_table(N.normalize_listing_drops(raw_listings(spark, folder)), out)
    return read_clean_table(spark, out)


def failed_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Drops rejected whole because a row lacks a source URL, with counts."""
    return N.failed_drops(raw_listings(spark, folder))


def coerce_listing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row's numbers and date parsed strictly; bad dates default to the drop's date."""
    return N.coerce_values(raw_listings(spark, folder))


def clean_listing_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw title, city, district and type text with its cleaned form."""
    return N.clean_listing_text(raw_listings(spark, folder))


def rejected_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine: raw rows that cleaning drops, with the reason,
    written as its own table and read back."""
    out = work_folder(spark, "quarantine")
    N.rejected_sightings(raw_listings(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def drop_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One quality line per drop: rows, missing URLs, rejects, defaulted dates, clean rows."""
    return N.drop_quality_summary(raw_listings(spark, folder))


def latest_sighting_per_url(spark: SparkSession, folder: str) -> DataFrame:
    """The latest clean sighting of each lower-cased URL across all valid drops."""
    return N.latest_sighting_per_url(raw_listings(spark, folder))


def dedupe_by_listing_id(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop, the latest clean sighting per site listing id; rows without an id kept."""
    return N.dedupe_by_listing_id(raw_listings(spark, folder))


def dedupe_by_signature(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop, the latest clean sighting per property signature (text, area, rooms)."""
    return N.dedupe_by_signature(raw_listings(spark, folder))


def late_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings dated more than a week before their drop."""
    return N.late_sightings(raw_listings(spark, folder))


def url_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """URLs arriving in several spellings that differ only in case or padding."""
    return S.url_case_variants(raw_listings(spark, folder))


def cross_posted_site_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Site listing ids used with more than one URL."""
    return S.cross_posted_site_ids(raw_listings(spark, folder))


def listing_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """URLs grouped into properties through shared site ids, chains included."""
    return S.listing_identity_clusters(raw_listings(spark, folder))


def listing_lifecycle_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop: listings seen, first-time, returning, repriced and cut."""
    return S.listing_lifecycle_funnel(N.normalize_listing_drops(raw_listings(spark, folder)))


def listing_vanish_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop, the listings of the previous valid drop that it lacks."""
    return S.listing_vanish_report(raw_listings(spark, folder))


def consolidate_properties(spark: SparkSession, folder: str) -> DataFrame:
    """One record per property, merged from all its sightings under any URL."""
    return P.consolidate_properties(raw_listings(spark, folder))
