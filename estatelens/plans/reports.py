"""Report jobs: each reads the star schema from a data folder and returns
one report as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import comparables as C
from estatelens.operators import market as M
from estatelens.operators import reports as R
from estatelens.sources.tables import read_table


def _tables(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, "fact_price_history"),
        read_table(spark, folder, "dim_listing"),
        read_table(spark, folder, "dim_location"),
        read_table(spark, folder, "dim_property_type"),
    )


def price_history_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Observations joined to listing, location and type: the base of all reports."""
    return R.price_history_enriched(*_tables(spark, folder))


def median_price_by_city_type(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median asking price and observations per city and type."""
    return R.median_price_by_city_type(price_history_enriched(spark, folder))


def weekly_price_per_sqm(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stored price per m² per Monday week, city and type."""
    return R.weekly_price_per_sqm(price_history_enriched(spark, folder))


def repeated_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Listings observed at more than one distinct price."""
    return R.repeated_price_changes(
        read_table(spark, folder, "fact_price_history"), read_table(spark, folder, "dim_listing")
    )


def weekly_new_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings first seen per Monday week."""
    return R.weekly_new_listings(read_table(spark, folder, "dim_listing"))


def current_listing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's latest stored price with its city and type."""
    return R.current_listing_prices(price_history_enriched(spark, folder))


def days_on_market_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """How long listings stay visible per city."""
    return R.days_on_market_by_city(
        read_table(spark, folder, "dim_listing"), read_table(spark, folder, "dim_location")
    )


def stale_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings not seen for more than 60 days as of 2024-12-31."""
    return R.stale_listings(read_table(spark, folder, "dim_listing"))


def listing_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each observation next to the listing's previous one, with the change."""
    return R.listing_price_changes(price_history_enriched(spark, folder)).select(
        "price_history_id",
        "listing_id",
        "observed_date",
        "price_egp",
        "prev_price",
        "change",
        "pct_change",
    )


def price_drop_events(spark: SparkSession, folder: str) -> DataFrame:
    """Observations whose price fell below the previous one."""
    return R.price_drop_events(R.listing_price_changes(price_history_enriched(spark, folder)))


def listing_relist_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's observations split at gaps longer than 30 days."""
    return R.listing_relist_episodes(read_table(spark, folder, "fact_price_history"))


def price_as_of_month_end(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's price as of every month end of its life."""
    return R.price_as_of_month_end(read_table(spark, folder, "fact_price_history"))


def monthly_median_price_per_sqm(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median price per m² per month and city."""
    return R.monthly_median_price_per_sqm(price_history_enriched(spark, folder))


def rolling_weekly_price_per_sqm(spark: SparkSession, folder: str) -> DataFrame:
    """Four-week trailing mean price per m² per city."""
    return R.rolling_weekly_price_per_sqm(price_history_enriched(spark, folder))


def price_per_sqm_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings far from their city and type median price per m²."""
    return R.price_per_sqm_outliers(current_listing_prices(spark, folder))


def top_districts_by_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The five districts with the most listings per city."""
    return R.top_districts_by_listings(
        read_table(spark, folder, "dim_listing"), read_table(spark, folder, "dim_location")
    )


def listing_activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Observations and listings per month, city and type, with subtotals."""
    return R.listing_activity_rollup(price_history_enriched(spark, folder))


def price_band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How current prices spread over fixed bands per city."""
    return R.price_band_distribution(current_listing_prices(spark, folder))


def month_over_month_price_per_sqm(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per m² per city and month, and its monthly change."""
    return R.month_over_month_price_per_sqm(price_history_enriched(spark, folder))


def approx_median_price_by_city_type(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based median price per city and type."""
    return R.approx_median_price_by_city_type(price_history_enriched(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based price deciles and quartiles per city."""
    return R.approx_price_quantiles(price_history_enriched(spark, folder))


def approx_distinct_listings_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct listings per city and month."""
    return R.approx_distinct_listings_by_city(price_history_enriched(spark, folder))


def stratified_listing_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A 10% sample of listings, the same fraction in every city."""
    return R.stratified_listing_sample(
        read_table(spark, folder, "dim_listing"), read_table(spark, folder, "dim_location")
    )


def title_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Title words per city: listings using each and total uses."""
    return R.title_keyword_counts(
        read_table(spark, folder, "dim_listing"), read_table(spark, folder, "dim_location")
    )


def warehouse_url_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored listing URLs that differ only in letter case."""
    return R.warehouse_url_collisions(read_table(spark, folder, "dim_listing"))


def repeat_sales_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly repeat-sales asking-price index per city."""
    return R.repeat_sales_price_index(price_history_enriched(spark, folder))


def comparable_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The five most comparable listings of every listing, with their prices."""
    return C.comparable_listings(current_listing_prices(spark, folder), read_table(spark, folder, "dim_listing"))


def listing_survival_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """How long listings take to leave each city's market."""
    return R.listing_survival_by_city(
        read_table(spark, folder, "dim_listing"), read_table(spark, folder, "dim_location")
    )


def weekly_market_report(spark: SparkSession, folder: str) -> DataFrame:
    """Listings on offer, new ones, price cuts and median prices per week and city."""
    fact, listing, location, _ = _tables(spark, folder)
    return M.weekly_market_report(fact, listing, location)
