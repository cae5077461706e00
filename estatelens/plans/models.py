"""Model jobs over the warehouse and the raw drops of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import models as M
from estatelens.operators.normalize import clean_titles_and_types
from estatelens.plans.reports import current_listing_prices, price_history_enriched
from estatelens.sources.tables import raw_listings, read_table


def hedonic_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's expected price from a log-linear model of its features."""
    return M.hedonic_price_model(
        current_listing_prices(spark, folder), read_table(spark, folder, "dim_listing")
    )


def fair_price_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Listings priced well above or below their expected price."""
    return M.fair_price_flags(hedonic_price_model(spark, folder))


def district_price_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Market segments of districts by price per m², size and rooms."""
    clusters = M.district_price_clusters(
        current_listing_prices(spark, folder), read_table(spark, folder, "dim_listing")
    )
    location = read_table(spark, folder, "dim_location").select("location_id", "district")
    return clusters.join(location, "location_id", "left").select(
        "city", "district", "listings", "median_price_per_sqm", "mean_area_sqm", "mean_bedrooms",
        "segment",
    )


def price_per_sqm_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's weekly price per m² extended four weeks along its trend."""
    return M.price_per_sqm_forecast(price_history_enriched(spark, folder))


def property_type_from_title(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted property type of all sightings that lack one, from their titles."""
    return M.property_type_from_title(clean_titles_and_types(raw_listings(spark, folder)))


def near_duplicate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings under different URLs that look like one property."""
    return M.near_duplicate_listings(
        read_table(spark, folder, "dim_listing"),
        read_table(spark, folder, "dim_location"),
        read_table(spark, folder, "dim_property_type"),
    )
