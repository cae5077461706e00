"""How a series of loads revises the weekly price-per-m² report.

Loading drops one at a time and comparing the reports in between would read the
whole price history for every drop.  Here every value gets the drops between which
it held, and each drop's effect on a report line is the sum of what it adds and
takes away.  All drops are worked out together, in a fixed number of shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.dates import week_start
from estatelens.functions.numbers import half_away_cents_mean, to_cents
from estatelens.operators.warehouse import listing_ids_by_url

# Stands for the time before the first drop; drops are numbered yyyymmdd.
BEFORE = 0


def _periods(events: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For each key, the drops `since` and before `until` (null: still) which its
    values held.  Drops that leave them as they were begin no new period."""
    by_drop = Window.partitionBy(*keys).orderBy("since")
    held = F.struct(*values)
    begins = ~held.eqNullSafe(F.lag(held).over(by_drop))
    changes = events.withColumn("begins", begins).where("begins").drop("begins")
    return changes.withColumn("until", F.lead("since").over(by_drop))


def _listing_key(listing_id: str, url: str | None = None) -> Column:
    """A listing by its stored id or, where it has none yet, by its URL."""
    stored = F.concat(F.lit("id "), F.col(listing_id).cast("string"))
    return stored if url is None else F.coalesce(stored, F.concat(F.lit("url "), F.col(url)))


def weekly_report_revisions(tables: dict[str, DataFrame], drops: DataFrame) -> DataFrame:
    """Every line of the weekly price-per-m² report that a drop adds, changes or
    removes, with the mean before and after it (null: no such line).

    `tables` are the warehouse before the drops; `drops` are their clean rows in
    stored types, one per drop and URL, of the drops that can be loaded.  A drop
    counts with its new observations, with those it overwrites, and with the whole
    history of listings that it moves to another city or type."""
    listing, fact = tables["dim_listing"], tables["fact_price_history"]
    rows = drops.join(listing_ids_by_url(listing), "source_url", "left").select(
        _listing_key("listing_id", "source_url").alias("listing"), F.col("batch_id").alias("since"),
        "listing_date", "city", "property_type", to_cents("price_per_sqm").alias("cents"),
    )

    places = tables["dim_location"].select("location_id", "city")
    types = tables["dim_property_type"].select("property_type_id", "property_type")
    landed = listing.join(places, "location_id", "left").join(types, "property_type_id", "left")
    lines = ["city", "property_type"]
    described = landed.select(_listing_key("listing_id").alias("listing"), F.lit(BEFORE).alias("since"), *lines)
    described = _periods(described.unionByName(rows.select("listing", "since", *lines)), ["listing"], lines)

    # A landed history may hold several observations of a listing and day; a drop
    # overwrites them all, and they keep counting one by one.
    stored = fact.groupBy(_listing_key("listing_id").alias("listing"), F.col("observed_date").alias("day")).agg(
        F.coalesce(F.sum(to_cents("price_per_sqm")), F.lit(0)).alias("cents"),
        F.count("price_per_sqm").alias("n"),
        F.count("*").alias("copies"),
    )
    loaded = rows.withColumnRenamed("listing_date", "day").join(stored.select("listing", "day", "copies"), ["listing", "day"], "left")
    copies = F.when(F.col("cents").isNull(), 0).otherwise(F.coalesce("copies", F.lit(1)))
    loaded = loaded.select("listing", "day", "since", (F.coalesce("cents", F.lit(0)) * copies).alias("cents"), copies.alias("n"))
    observed = stored.drop("copies").withColumn("since", F.lit(BEFORE)).unionByName(loaded)
    observed = _periods(observed, ["listing", "day"], ["cents", "n"]).where("n > 0")

    # What an observation says and where its listing belongs hold together from the
    # later beginning to the earlier end.
    spans = observed.withColumnsRenamed({"since": "seen", "until": "unseen"}).join(described, "listing").select(
        week_start("day").alias("week_start"), *lines, "cents", "n",
        F.greatest("seen", "since").alias("since"), F.least("unseen", "until").alias("until"),
    )
    spans = spans.where("(until IS NULL OR since < until) AND city IS NOT NULL AND property_type IS NOT NULL")
    effects = F.array(
        F.struct(F.col("since").alias("batch_id"), F.col("cents").alias("cents"), F.col("n").alias("n")),
        F.struct(F.col("until").alias("batch_id"), (-F.col("cents")).alias("cents"), (-F.col("n")).alias("n")),
    )
    line = ["week_start", *lines]
    changes = spans.select(*line, F.inline(effects)).where("batch_id IS NOT NULL").groupBy("batch_id", *line).agg(
        F.sum("cents").alias("cents"), F.sum("n").alias("n")
    )
    by_drop = Window.partitionBy(*line).orderBy("batch_id")
    sums = changes.withColumns({"sum_cents": F.sum("cents").over(by_drop), "rows": F.sum("n").over(by_drop)})
    means = sums.withColumn("new_avg", F.when(F.col("rows") > 0, half_away_cents_mean("sum_cents", "rows")))
    revised = means.withColumn("old_avg", F.lag("new_avg").over(by_drop))
    return revised.where((F.col("batch_id") != BEFORE) & ~F.col("old_avg").eqNullSafe(F.col("new_avg"))).select(
        "batch_id", *line, "old_avg", "new_avg"
    )
