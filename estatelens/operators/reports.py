"""Reports over the star schema.

All reports start from `price_history_enriched` (fact → listing → location
and type) or from the dimensions.  Joins are plain equi-joins: the two small
dimensions are broadcast by the planner from their file size, or by adaptive
execution from runtime statistics, and fall back to sort-merge joins when
they are not small.  Exact medians use Spark's `percentile`, whose partial
aggregate keeps one count per distinct value, so a hot group costs memory in
its distinct prices, not in its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.dates import month_start, week_start
from estatelens.functions.numbers import half_away_cents_mean, to_cents


def price_history_enriched(
    fact: DataFrame, listing: DataFrame, location: DataFrame, ptype: DataFrame
) -> DataFrame:
    """Each observation with its listing's URL, title, current city,
    district and type; unknown listings, locations or types drop out."""
    listing_cols = listing.select(
        "listing_id", "source_url", "title", "location_id", "property_type_id"
    )
    return (
        fact.select("price_history_id", "listing_id", "observed_date", "price_egp", "price_per_sqm")
        .join(listing_cols, "listing_id")
        .join(location.select("location_id", "city", "district"), "location_id")
        .join(ptype.select("property_type_id", "property_type"), "property_type_id")
        .select(
            "price_history_id",
            "listing_id",
            "source_url",
            "title",
            "city",
            "district",
            "property_type",
            "observed_date",
            "price_egp",
            "price_per_sqm",
        )
    )


def median_price_by_city_type(enriched: DataFrame) -> DataFrame:
    """Exact interpolated median price and observation count per city and
    type, highest median first."""
    return (
        enriched.groupBy("city", "property_type")
        .agg(
            F.percentile(F.col("price_egp").cast("double"), F.lit(0.5)).alias("median_price_egp"),
            F.count(F.lit(1)).alias("observations"),
        )
        .orderBy(F.col("median_price_egp").desc())
    )


def _weekly_cents(enriched: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of stored price_per_sqm in cents and row count per week and keys."""
    return (
        enriched.where(F.col("price_per_sqm").isNotNull())
        .groupBy(week_start("observed_date").alias("week_start"), *keys)
        .agg(
            F.sum(to_cents("price_per_sqm")).alias("sum_cents"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def weekly_price_per_sqm(enriched: DataFrame) -> DataFrame:
    """Mean stored price per m² per Monday week, city and type, rounded half
    away from zero to 2 places once."""
    return (
        _weekly_cents(enriched, ["city", "property_type"])
        .select(
            "week_start",
            "city",
            "property_type",
            half_away_cents_mean("sum_cents", "n").alias("avg_price_per_sqm"),
        )
        .orderBy("week_start", "city", "property_type")
    )


def repeated_price_changes(fact: DataFrame, listing: DataFrame) -> DataFrame:
    """Listings (by URL and title) seen at more than one distinct price.

    Distinct prices are counted by a first aggregation on (url, title,
    price), so both steps are partial hash aggregates."""
    joined = fact.select("listing_id", "price_egp").join(
        listing.select("listing_id", "source_url", "title"), "listing_id"
    )
    per_price = joined.select("source_url", "title", "price_egp").distinct()
    return (
        per_price.groupBy("source_url", "title")
        .agg(
            F.count(F.lit(1)).alias("distinct_prices"),
            F.min("price_egp").alias("lowest_price"),
            F.max("price_egp").alias("highest_price"),
        )
        .where(F.col("distinct_prices") > 1)
        .orderBy(F.col("distinct_prices").desc())
    )


def weekly_new_listings(listing: DataFrame) -> DataFrame:
    """Listings first seen per Monday week."""
    return (
        listing.groupBy(week_start("first_seen_date").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("new_listings"))
        .orderBy("week_start")
    )


def current_listing_prices(enriched: DataFrame) -> DataFrame:
    """Each listing's latest observation (greatest date, then id)."""
    latest = enriched.groupBy("listing_id").agg(
        F.max(
            F.struct(
                "observed_date",
                "price_history_id",
                "source_url",
                "city",
                "property_type",
                "price_egp",
                "price_per_sqm",
            )
        ).alias("w")
    )
    return latest.select(
        "listing_id",
        "w.source_url",
        "w.city",
        "w.property_type",
        "w.observed_date",
        "w.price_egp",
        "w.price_per_sqm",
    )


def days_on_market_by_city(listing: DataFrame, location: DataFrame) -> DataFrame:
    """Count, exact median and mean of days between first and last sighting
    per city; listings with an unknown location fall under city null."""
    days = F.datediff("last_seen_date", "first_seen_date") + 1
    return (
        listing.select("location_id", days.alias("days"))
        .join(location.select("location_id", "city"), "location_id", "left")
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.percentile(F.col("days").cast("double"), F.lit(0.5)).alias("median_days"),
            F.avg("days").cast("double").alias("mean_days"),
        )
    )


def listing_survival_by_city(
    listing: DataFrame, location: DataFrame, as_of: str = "2024-12-31", max_gap: int = 60
) -> DataFrame:
    """The share of a city's listings still on the market after some number of
    days (the Kaplan-Meier estimate), at each number at which one left.

    A listing has left when it was last seen over `max_gap` days before `as_of`.
    Others are known to last their days so far, and count as at risk until then.
    Each city's window holds one row for each distinct number of days."""
    days = F.datediff("last_seen_date", "first_seen_date") + 1
    left = F.datediff(F.lit(as_of).cast("date"), "last_seen_date") > max_gap
    counts = (
        listing.select("location_id", days.alias("days"), left.alias("left"))
        .join(location.select("location_id", "city"), "location_id", "left")
        .groupBy("city", "days")
        .agg(F.count("*").alias("listings"), F.count_if("left").alias("left_market"))
    )
    by_days = Window.partitionBy("city").orderBy("days")
    from_here = by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = counts.withColumn("at_risk", F.sum("listings").over(from_here)).where("left_market > 0")
    stayed = 1 - F.col("left_market") / F.col("at_risk")
    share = F.product(stayed).over(by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.select("city", "days", "at_risk", "left_market", share.alias("share_listed"))



def stale_listings(listing: DataFrame, as_of: str = "2024-12-31", max_gap: int = 60) -> DataFrame:
    """Listings not seen for more than `max_gap` days as of `as_of`."""
    days = F.datediff(F.lit(as_of).cast("date"), F.col("last_seen_date"))
    return listing.select(
        "listing_id", "source_url", "last_seen_date", days.alias("days_since")
    ).where(F.col("days_since") > max_gap)


def listing_price_changes(enriched: DataFrame) -> DataFrame:
    """Each observation next to the listing's previous one.

    The window is per listing; its size is bounded by the listing's own
    history (one observation per listing and day)."""
    w = Window.partitionBy("listing_id").orderBy("observed_date", "price_history_id")
    prev = F.lag("price_egp").over(w)
    return (
        enriched.select("price_history_id", "listing_id", "observed_date", "price_egp", "city", "property_type")
        .withColumn("prev_price", prev)
        .withColumn("change", (F.col("price_egp") - F.col("prev_price")).cast("decimal(15,2)"))
        .withColumn(
            "pct_change",
            F.when(
                F.col("prev_price") != 0,
                F.col("change").cast("double") / F.col("prev_price").cast("double"),
            ),
        )
    )


def price_drop_events(changes: DataFrame) -> DataFrame:
    """Observations whose price fell below the previous observation."""
    return changes.where(
        F.col("prev_price").isNotNull() & (F.col("price_egp") < F.col("prev_price"))
    ).select(
        "price_history_id",
        "listing_id",
        "city",
        "property_type",
        "observed_date",
        "prev_price",
        "price_egp",
        (
            (F.col("prev_price") - F.col("price_egp")).cast("double")
            / F.col("prev_price").cast("double")
        ).alias("drop_pct"),
    )


def listing_relist_episodes(fact: DataFrame, max_gap: int = 30) -> DataFrame:
    """Episodes of each listing's observations separated by gaps longer
    than `max_gap` days."""
    w = Window.partitionBy("listing_id").orderBy("observed_date")
    gap = F.datediff("observed_date", F.lag("observed_date").over(w))
    starts = F.when(gap.isNull() | (gap > max_gap), 1).otherwise(0)
    episodes = (
        fact.select("listing_id", "observed_date", "price_egp")
        .withColumn("_start", starts)
        .withColumn(
            "episode",
            F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"),
        )
    )
    per_price = episodes.groupBy("listing_id", "episode", "price_egp").agg(
        F.min("observed_date").alias("s"),
        F.max("observed_date").alias("e"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_price.groupBy("listing_id", "episode").agg(
        F.min("s").alias("start_date"),
        F.max("e").alias("end_date"),
        F.sum("n").alias("observations"),
        F.count(F.lit(1)).alias("distinct_prices"),
    )


def price_as_of_month_end(fact: DataFrame) -> DataFrame:
    """Each listing's price as of every month end of its life, from its
    latest observation on or before that day (greatest id on a tie).

    Month ends are generated per listing from its first to its last
    observation's month, then merged with the observations in one window
    per listing, an as-of join bounded by the listing's own history."""
    obs = fact.select("listing_id", "observed_date", "price_history_id", "price_egp")
    spans = obs.groupBy("listing_id").agg(
        F.min("observed_date").alias("first"), F.max("observed_date").alias("last")
    )
    ends = spans.select(
        "listing_id",
        F.explode(
            F.sequence(month_start("first"), month_start("last"), F.expr("INTERVAL 1 MONTH"))
        ).alias("m"),
    ).select("listing_id", F.last_day("m").alias("day"))
    ends = ends.join(spans, "listing_id").where(F.col("day") >= F.col("first")).select("listing_id", "day")
    events = obs.select(
        "listing_id",
        F.col("observed_date").alias("day"),
        F.lit(0).alias("kind"),
        "price_history_id",
        F.struct("observed_date", "price_egp").alias("obs"),
    ).unionByName(
        ends.select(
            "listing_id",
            "day",
            F.lit(1).alias("kind"),
            F.lit(None).cast("bigint").alias("price_history_id"),
            F.lit(None).cast("struct<observed_date:date,price_egp:decimal(14,2)>").alias("obs"),
        )
    )
    w = Window.partitionBy("listing_id").orderBy("day", "kind", "price_history_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    asof = events.withColumn("latest", F.last("obs", ignorenulls=True).over(w))
    return asof.where(F.col("kind") == 1).select(
        "listing_id",
        F.col("day").alias("month_end"),
        F.col("latest.observed_date").alias("observed_date"),
        F.col("latest.price_egp").alias("price_egp"),
    )


def monthly_median_price_per_sqm(enriched: DataFrame) -> DataFrame:
    """Exact interpolated median stored price per m² per month and city."""
    return (
        enriched.where(F.col("price_per_sqm").isNotNull())
        .groupBy(month_start("observed_date").alias("month"), "city")
        .agg(
            F.percentile(F.col("price_per_sqm").cast("double"), F.lit(0.5)).alias(
                "median_price_per_sqm"
            ),
            F.count(F.lit(1)).alias("observations"),
        )
    )


def rolling_weekly_price_per_sqm(enriched: DataFrame) -> DataFrame:
    """Four-week trailing, observation-weighted mean price per m² per city.

    Weekly cent sums are aggregated first; the trailing window then runs
    over at most one row per city and week."""
    weekly = _weekly_cents(enriched, ["city"]).withColumn(
        "_week_no", F.floor(F.datediff("week_start", F.lit("1970-01-05").cast("date")) / 7)
    )
    w = Window.partitionBy("city").orderBy("_week_no").rangeBetween(-3, 0)
    rolled = weekly.select(
        "week_start",
        "city",
        F.sum("sum_cents").over(w).alias("s"),
        F.sum("n").over(w).alias("observations"),
    )
    return rolled.select(
        "week_start",
        "city",
        half_away_cents_mean("s", "observations").alias("rolling_avg"),
        "observations",
    )


def price_per_sqm_outliers(current: DataFrame, k: float = 3.0) -> DataFrame:
    """Current listings whose price per m² is more than k median absolute
    deviations from the median of their city and type."""
    rows = current.where(F.col("price_per_sqm").isNotNull()).withColumn(
        "x", F.col("price_per_sqm").cast("double")
    )
    medians = rows.groupBy("city", "property_type").agg(
        F.percentile("x", F.lit(0.5)).alias("group_median")
    )
    dev = rows.join(medians, ["city", "property_type"]).withColumn(
        "dev", F.abs(F.col("x") - F.col("group_median"))
    )
    mads = dev.groupBy("city", "property_type").agg(F.percentile("dev", F.lit(0.5)).alias("mad"))
    return (
        dev.join(mads, ["city", "property_type"])
        .where((F.col("mad") > 0) & (F.col("dev") > k * F.col("mad")))
        .select(
            "listing_id",
            "city",
            "property_type",
            "price_per_sqm",
            "group_median",
            "mad",
            ((F.col("x") - F.col("group_median")) / F.col("mad")).alias("score"),
        )
    )


def top_districts_by_listings(listing: DataFrame, location: DataFrame, top: int = 5) -> DataFrame:
    """The `top` districts with the most listings per city (ties by name)."""
    counts = (
        listing.select("location_id")
        .join(location.select("location_id", "city", "district"), "location_id")
        .groupBy("city", "district")
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    w = Window.partitionBy("city").orderBy(F.col("listings").desc(), F.col("district"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("city", "rank", "district", "listings")
    )


def listing_activity_rollup(enriched: DataFrame) -> DataFrame:
    """Observations and distinct listings per month, city and type with
    roll-ups to (month, city), (month) and the grand total.

    A listing is filed under exactly one current city and type, so the
    distinct listings of a roll-up group are the (month, city, type,
    listing) rows below it: one partial aggregation to that grain, then a
    roll-up of small sums instead of a distinct count per grouping set."""
    per_listing = enriched.groupBy(
        month_start("observed_date").alias("month"), "city", "property_type", "listing_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    rolled = per_listing.rollup("month", "city", "property_type").agg(
        F.sum("n").alias("observations"),
        F.count(F.lit(1)).alias("below"),
        F.grouping_id().alias("_gid"),
    )
    # Only the grand total rolls months up, and a listing spans months, so
    # its distinct count comes from one more (tiny, one-row) aggregate.
    grand = (
        per_listing.select("listing_id")
        .distinct()
        .agg(F.count(F.lit(1)).alias("all_listings"))
        .withColumn("level", F.lit(3))
    )
    return (
        rolled.withColumn("level", F.expr("bit_count(_gid)").cast("int"))
        .join(grand, "level", "left")
        .select(
            "level",
            "month",
            "city",
            "property_type",
            "observations",
            F.coalesce("all_listings", "below").alias("listings"),
        )
    )


PRICE_BANDS = (
    ("under 1M", 1_000_000),
    ("1M-2M", 2_000_000),
    ("2M-5M", 5_000_000),
    ("5M-10M", 10_000_000),
)


def price_band_distribution(current: DataFrame) -> DataFrame:
    """How current asking prices spread over fixed bands per city."""
    band = F.lit("10M+")
    for name, upper in reversed(PRICE_BANDS):
        band = F.when(F.col("price_egp") < upper, F.lit(name)).otherwise(band)
    counts = current.groupBy("city", band.alias("band")).agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy("city"))
    return counts.select(
        "city", "band", "listings", (F.col("listings") / total).cast("double").alias("share")
    )


def month_over_month_price_per_sqm(enriched: DataFrame) -> DataFrame:
    """Mean price per m² per city and month with the change from the
    calendar month just before (null when that month has no rows)."""
    monthly = (
        enriched.where(F.col("price_per_sqm").isNotNull())
        .groupBy("city", month_start("observed_date").alias("month"))
        .agg(F.sum("price_per_sqm").alias("s"), F.count(F.lit(1)).alias("n"))
        .select("city", "month", (F.col("s").cast("double") / F.col("n")).alias("mean_price_per_sqm"))
    )
    prev = monthly.select(
        "city",
        F.add_months("month", 1).alias("month"),
        F.col("mean_price_per_sqm").alias("prev"),
    )
    return monthly.join(prev, ["city", "month"], "left").select(
        "city",
        "month",
        "mean_price_per_sqm",
        ((F.col("mean_price_per_sqm") - F.col("prev")) / F.col("prev")).alias("pct_change"),
    )


def approx_median_price_by_city_type(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median price per city and type from a quantile sketch (rank error
    about observations / accuracy); the observation count is exact."""
    return enriched.groupBy("city", "property_type").agg(
        F.percentile_approx(F.col("price_egp").cast("double"), 0.5, accuracy).alias(
            "approx_median_price"
        ),
        F.count(F.lit(1)).alias("observations"),
    )


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_price_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Price deciles and quartiles per city in one pass of one sketch."""
    q = F.percentile_approx(F.col("price_egp").cast("double"), list(QUANTILES), accuracy)
    agg = enriched.groupBy("city").agg(q.alias("q"), F.count(F.lit(1)).alias("observations"))
    names = ["p10", "p25", "p50", "p75", "p90"]
    return agg.select(
        "city", *[F.col("q")[i].alias(n) for i, n in enumerate(names)], "observations"
    )


def approx_distinct_listings_by_city(enriched: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct listings per city and month from a theta sketch, in one pass.

    A sketch keeps 2^log_entries hashes: up to so many listings the count is
    exact, beyond that it is off by about 1%."""
    keyed = enriched.select("city", month_start("observed_date").alias("month"), "listing_id")
    sketch = F.theta_sketch_agg("listing_id", log_entries)
    return keyed.groupBy("city", "month").agg(
        F.theta_sketch_estimate(sketch).cast("double").alias("approx_listings")
    )


def stratified_listing_sample(
    listing: DataFrame, location: DataFrame, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Each listing kept independently with probability `fraction`.

    The draw is a hash of (listing_id, seed), so the sample does not depend
    on partitioning and the same seed and input give the same sample."""
    u = F.pmod(F.xxhash64(F.col("listing_id"), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (
        listing.select("listing_id", "location_id", "source_url")
        .join(location.select("location_id", "city"), "location_id")
        .where(u < fraction)
        .select("listing_id", "city", "source_url")
    )


# A token is a maximal run of Unicode letters or digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def title_keyword_counts(listing: DataFrame, location: DataFrame) -> DataFrame:
    """Per city and title token: listings using it and total occurrences."""
    tokens = (
        listing.select("listing_id", "location_id", "title")
        .join(location.select("location_id", "city"), "location_id")
        .select(
            "city",
            "listing_id",
            F.explode(F.regexp_extract_all(F.lower("title"), F.lit("(" + TOKEN_PATTERN + ")"), 1)).alias(
                "token"
            ),
        )
    )
    per_listing = tokens.groupBy("city", "token", "listing_id").agg(F.count(F.lit(1)).alias("n"))
    return per_listing.groupBy("city", "token").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("n").alias("occurrences")
    )


def warehouse_url_collisions(listing: DataFrame) -> DataFrame:
    """Lower-cased URLs stored under more than one exact spelling."""
    per_spelling = listing.groupBy(F.lower("source_url").alias("url_key"), "source_url").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_spelling.groupBy("url_key")
        .agg(F.sum("n").alias("listings"), F.count(F.lit(1)).alias("spellings"))
        .where(F.col("spellings") > 1)
    )


def repeat_sales_price_index(enriched: DataFrame, base: float = 100.0) -> DataFrame:
    """A weekly asking-price index per city from repeat observations of the
    same listing, so that a change in the mix of listings does not move it.

    Each listing's price in a week is its last observation of that week;
    each pair of consecutive observed weeks of one listing gives a log price
    ratio, filed under the later week.  The city's weekly change is the
    geometric mean of its ratios, and the index chains the changes from
    `base`.  Windows run per listing (its own history) and per city over at
    most one row per week."""
    weekly = enriched.groupBy("listing_id", "city", week_start("observed_date").alias("week_start")).agg(
        F.max(F.struct("observed_date", "price_history_id", "price_egp")).alias("last")
    )
    w = Window.partitionBy("listing_id").orderBy("week_start")
    pairs = (
        weekly.select(
            "listing_id",
            "city",
            "week_start",
            F.col("last.price_egp").cast("double").alias("price"),
        )
        .withColumn("prev", F.lag("price").over(w))
        .where(F.col("prev").isNotNull() & (F.col("prev") > 0) & (F.col("price") > 0))
        .withColumn("log_ratio", F.log(F.col("price") / F.col("prev")))
    )
    changes = pairs.groupBy("city", "week_start").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("log_ratio").alias("mean_log_ratio")
    )
    cw = Window.partitionBy("city").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "city",
        "week_start",
        "pairs",
        F.exp("mean_log_ratio").alias("weekly_change"),
        (F.lit(base) * F.exp(F.sum("mean_log_ratio").over(cw))).alias("index_value"),
    )
