"""The weekly state of each city's market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.dates import week_start


def _weeks(first: str, last: str) -> Column:
    """A row for each Monday from the first to the last."""
    return F.explode(F.sequence(F.col(first), F.col(last), F.expr("INTERVAL 7 DAYS")))


def _weekly_observations(fact: DataFrame) -> DataFrame:
    """Each listing's last observation of every week that has one, whether any
    observation of the week was a price cut, and the week of the next one.

    Windows run within a week first, so that the one over a listing's whole life
    holds a row per week only, however often it was observed."""
    rows = fact.select("listing_id", week_start("observed_date").alias("week"), "observed_date", "price_history_id", "price_egp", "price_per_sqm")
    in_week = Window.partitionBy("listing_id", "week").orderBy("observed_date", "price_history_id")
    weeks = rows.withColumn("cut", F.col("price_egp") < F.lag("price_egp").over(in_week)).groupBy("listing_id", "week").agg(
        F.max("cut").alias("cut"),
        F.min(F.struct("observed_date", "price_history_id", "price_egp")).alias("first"),
        F.max(F.struct("observed_date", "price_history_id", "price_egp", "price_per_sqm")).alias("last"),
    )
    life = Window.partitionBy("listing_id").orderBy("week")
    cut_since = F.col("first.price_egp") < F.lag("last.price_egp").over(life)
    return weeks.select(
        "listing_id",
        "week",
        F.lead("week").over(life).alias("next_week"),
        (F.coalesce("cut", F.lit(False)) | F.coalesce(cut_since, F.lit(False))).alias("cut"),
        "last.price_egp",
        "last.price_per_sqm",
    )


def weekly_market_report(fact: DataFrame, listing: DataFrame, location: DataFrame) -> DataFrame:
    """Per Monday week and city: listings on offer, new ones, those with a price
    cut, and the exact median price and price per m² of everything on offer.

    A listing is on offer from the week it was first seen to the week it was last
    seen.  Its price in a week is the last one observed until then, so each listing
    weighs the same, however often it was observed."""
    offers = (
        listing.join(location.select("location_id", "city"), "location_id")
        .select("listing_id", "city", week_start("first_seen_date").alias("from"), week_start("last_seen_date").alias("to"))
        .where(F.col("from") <= F.col("to"))
    )
    # Listings with the same city and weeks are counted together before the weeks are listed.
    stays = offers.groupBy("city", "from", "to").agg(F.count("*").alias("listings"))
    on_offer = (
        stays.withColumn("week_start", _weeks("from", "to"))
        .groupBy("week_start", "city")
        .agg(
            F.sum("listings").alias("active_listings"),
            F.sum(F.when(F.col("week_start") == F.col("from"), F.col("listings")).otherwise(0)).alias("new_listings"),
        )
    )

    since = F.greatest("week", "from")
    until = F.least(F.date_sub("next_week", 7), "to")
    current = _weekly_observations(fact).join(offers, "listing_id").withColumns({"since": since, "until": until})
    prices = (
        current.where("since <= until")
        .withColumn("week_start", _weeks("since", "until"))
        .groupBy("week_start", "city")
        .agg(
            F.count_if(F.col("cut") & (F.col("week") == F.col("week_start"))).alias("cut_listings"),
            F.percentile(F.col("price_egp").cast("double"), F.lit(0.5)).alias("median_price_egp"),
            F.percentile(F.col("price_per_sqm").cast("double"), F.lit(0.5)).alias("median_price_per_sqm"),
        )
    )
    return on_offer.join(prices, ["week_start", "city"], "left").select(
        "week_start", "city", "active_listings", "new_listings",
        F.coalesce("cut_listings", F.lit(0)).cast("bigint").alias("cut_listings"),
        "median_price_egp", "median_price_per_sqm",
    )
