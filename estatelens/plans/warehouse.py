"""Warehouse jobs: each starts from the landed tables of a data folder,
works on a private copy of the warehouse under the session's checkpoint
root, and returns what the job produced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.functions.dates import batch_date, week_start
from estatelens.operators import reports as R
from estatelens.operators import warehouse as W
from estatelens.operators.normalize import normalize_listing_drops
from estatelens.operators.revisions import weekly_report_revisions
from estatelens.plans.loading import (
    fact_with_urls,
    load_backlog,
    load_drop,
    load_fetched_pages,
    repair_warehouse,
    replay_drops,
    run_daily,
)
from estatelens.plans.withdrawal import withdraw_drop
from estatelens.schemas import WAREHOUSE_TABLES
from estatelens.session import work_folder
from estatelens.sources.tables import raw_listings, read_table, result_pages, warehouse_tables
from estatelens.sources.warehouse import FACT, WarehouseStore

DEFAULT_DROP = 20250101


def copy_of_warehouse(spark: SparkSession, folder: str) -> WarehouseStore:
    """A private, writable copy of the landed warehouse."""
    store = WarehouseStore(spark, work_folder(spark, "warehouse"))
    store.initialize_from(warehouse_tables(spark, folder))
    return store


def _drop(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    return raw_listings(spark, folder).where(F.col("batch_id") == batch_id)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_listing_drops(raw_listings(spark, folder))


# ---- operators over all clean drops, against the landed dimensions ------

def cast_for_storage(spark: SparkSession, folder: str) -> DataFrame:
    """Clean values of all valid drops in their stored types."""
    return W.cast_for_storage(_clean(spark, folder)).select(
        "batch_id", "source_url", "price_egp", "area_sqm", "price_per_sqm", "bedrooms", "bathrooms"
    )


def upsert_locations(spark: SparkSession, folder: str) -> DataFrame:
    """(city, district) pairs of the clean drops the location dimension lacks."""
    return W.new_locations(_clean(spark, folder), read_table(spark, folder, "dim_location"))


def upsert_property_types(spark: SparkSession, folder: str) -> DataFrame:
    """Property types of the clean drops the type dimension lacks."""
    return W.new_property_types(_clean(spark, folder), read_table(spark, folder, "dim_property_type"))


def resolve_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with the ids of their existing location, type and listing."""
    t = warehouse_tables(spark, folder)
    return W.resolve_foreign_keys(
        _clean(spark, folder), t["dim_location"], t["dim_property_type"], t["dim_listing"]
    ).select("batch_id", "source_url", "location_id", "property_type_id", "listing_id")


def assign_listing_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids for the URLs of all valid drops that the listing dimension lacks."""
    dim_listing = read_table(spark, folder, "dim_listing")
    new_urls = (
        _clean(spark, folder)
        .select("source_url")
        .distinct()
        .join(dim_listing.select("source_url"), "source_url", "left_anti")
    )
    keys = new_urls.select(F.lit("dim_listing").alias("kind"), F.col("source_url").alias("key"))
    numbered, _ = W.assign_ids_by_kind(keys, {"dim_listing": W.next_id(dim_listing, "listing_id")})
    return numbered.select(F.col("key").alias("source_url"), F.col("id").alias("listing_id"))


def check_warehouse_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts of the landed warehouse, written as a table."""
    out = work_folder(spark, "violations")
    W.check_constraints(warehouse_tables(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def repaired_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Repair a copy of the landed warehouse; every observation that remains,
    with its repaired listing."""
    store = copy_of_warehouse(spark, folder)
    repair_warehouse(store)
    t = store.tables()
    listings = W.describe_listings(t["dim_listing"], t["dim_location"], t["dim_property_type"])
    ids = t["dim_listing"].select("listing_id", "source_url")
    return t[FACT].drop("created_at").join(ids, "listing_id").join(listings, "source_url").select(
        "price_history_id", "listing_id", "observed_date", "price_egp", "price_per_sqm", *listings.columns
    )


def create_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Complete a warehouse that has only the landed dimensions, and describe
    the columns of its four tables as they were written."""
    store = WarehouseStore(spark, work_folder(spark, "warehouse"))
    landed = warehouse_tables(spark, folder)
    store.initialize_from({t: rows for t, rows in landed.items() if t != FACT})
    store.create_missing()
    return W.schema_table(spark, {t: store.written_columns(t) for t in WAREHOUSE_TABLES})


# ---- one drop ----------------------------------------------------------

def _load(spark: SparkSession, folder: str, batch_id: int):
    store = copy_of_warehouse(spark, folder)
    result = load_drop(
        store, _drop(spark, folder, batch_id), batch_id, raise_on_failure=False, keep_changes=True
    )
    return store, result


def load_listing_drop(spark: SparkSession, folder: str, batch_id: int = DEFAULT_DROP) -> DataFrame:
    """The listing dimension after loading one drop into a copy of the warehouse."""
    store, _ = _load(spark, folder, batch_id)
    t = store.tables()
    return W.describe_listings(t["dim_listing"], t["dim_location"], t["dim_property_type"])


def merge_price_history(spark: SparkSession, folder: str, batch_id: int = DEFAULT_DROP) -> DataFrame:
    """The price observations one drop inserts or updates."""
    store, result = _load(spark, folder, batch_id)
    urls = store.read("dim_listing").select("listing_id", "source_url")
    return result.fact_changes(spark).join(urls, "listing_id", "left").select(
        "source_url", "observed_date", "price_egp", "price_per_sqm", "action"
    )


def listing_audit_times(spark: SparkSession, folder: str, batch_id: int = DEFAULT_DROP) -> DataFrame:
    """Created and updated times of every listing after loading one drop."""
    store, _ = _load(spark, folder, batch_id)
    listing = store.read("dim_listing")
    matched = W.listing_ids_by_url(listing).join(listing, ["source_url", "listing_id"])
    return matched.select("source_url", "created_at", "updated_at")


def daily_market_run(spark: SparkSession, folder: str, batch_id: int = DEFAULT_DROP) -> DataFrame:
    """The daily run on a copy of the warehouse.  Its outcome is returned as one
    row (status 'failed' when the drop was rejected or loaded nothing)."""
    result = run_daily(copy_of_warehouse(spark, folder), _drop(spark, folder, batch_id), batch_id, raise_on_failure=False)
    return spark.createDataFrame(
        [(batch_id, result.raw_rows, result.clean_rows, result.processed, result.status)],
        "batch_id int, raw_rows bigint, clean_rows bigint, processed bigint, status string",
    )


def listings_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fetched pages of all days into a copy of the warehouse; every
    listing that some day loaded, with its latest price."""
    store = copy_of_warehouse(spark, folder)
    loaded = [result.clean for result in load_fetched_pages(store, result_pages(spark, folder)) if result.clean]
    schema = "source_url string, listing_date date"
    clean = spark.read.schema(schema).parquet(*loaded) if loaded else spark.createDataFrame([], schema)
    return loaded_listings(store, clean).drop("processed")


def batch_price_changes(spark: SparkSession, folder: str, batch_id: int = DEFAULT_DROP) -> DataFrame:
    """For one drop, listings whose new price differs from the latest stored
    price observed before the row's listing date."""
    drop = normalize_listing_drops(_drop(spark, folder, batch_id))
    stored = W.cast_for_storage(drop).select(
        "source_url", "listing_date", F.col("price_egp").alias("new_price")
    )
    ids = W.listing_ids_by_url(read_table(spark, folder, "dim_listing"))
    rows = stored.join(ids, "source_url")
    fact = read_table(spark, folder, FACT).select(
        "listing_id", "observed_date", "price_history_id", "price_egp"
    )
    prior = (
        rows.join(fact, "listing_id")
        .where(F.col("observed_date") < F.col("listing_date"))
        .groupBy("source_url")
        .agg(F.max(F.struct("observed_date", "price_history_id", "price_egp")).alias("p"))
        .select("source_url", F.col("p.price_egp").alias("old_price"))
    )
    return (
        rows.join(prior, "source_url")
        .where(F.col("old_price") != F.col("new_price"))
        .select(
            "source_url",
            "listing_date",
            "old_price",
            "new_price",
            (F.col("new_price") - F.col("old_price")).cast("decimal(15,2)").alias("change"),
        )
    )


def incremental_weekly_report_refresh(
    spark: SparkSession, folder: str, batch_id: int = DEFAULT_DROP
) -> DataFrame:
    """Keep a stored weekly price-per-m² report current after a load by
    recomputing only the weeks the drop affected.

    Affected weeks hold an observation the drop inserted or updated, or any
    observation of a listing whose city or type the drop changed.  The
    report's other weeks are copied as they are."""
    store = copy_of_warehouse(spark, folder)
    report_path = work_folder(spark, "weekly-report")
    before = R.weekly_price_per_sqm(R.price_history_enriched(*_star(store)))
    before.write.mode("overwrite").partitionBy("week_start").parquet(report_path)

    result = load_drop(
        store, _drop(spark, folder, batch_id), batch_id, raise_on_failure=False, keep_changes=True
    )
    fact = store.read(FACT)
    changed_listings = result.listing_changes(spark).where("dims_changed").select("listing_id")
    affected = (
        result.fact_changes(spark)
        .select(week_start("observed_date").alias("week_start"))
        .unionByName(
            fact.join(changed_listings, "listing_id", "left_semi").select(
                week_start("observed_date").alias("week_start")
            )
        )
        .distinct()
    )
    fact_in_weeks = fact.withColumn("week_start", week_start("observed_date")).join(
        affected, "week_start", "left_semi"
    ).drop("week_start")
    tables = _star(store)
    refreshed = R.weekly_price_per_sqm(R.price_history_enriched(fact_in_weeks, *tables[1:]))
    # A new version of the report: stored weeks the drop left alone, and the
    # affected ones anew.  An affected week without any ratio left disappears.
    stored = spark.read.parquet(report_path)
    untouched = stored.join(affected, "week_start", "left_anti").select(refreshed.columns)
    version = work_folder(spark, "weekly-report")
    untouched.unionByName(refreshed).write.partitionBy("week_start").parquet(version)
    return spark.read.parquet(version).select(
        "week_start", "city", "property_type", "avg_price_per_sqm"
    )


def _star(store: WarehouseStore):
    return (
        store.read(FACT),
        store.read("dim_listing"),
        store.read("dim_location"),
        store.read("dim_property_type"),
    )


# ---- clean files --------------------------------------------------------

def loaded_listings(store: WarehouseStore, clean: DataFrame) -> DataFrame:
    """What the warehouse holds about each URL of clean rows that were loaded:
    its listing, how many rows it had (processed), on how many dates
    (observations), and the price and ratio stored for the latest of these."""
    t = store.tables()
    counts = clean.groupBy("source_url").agg(
        F.count("*").alias("processed"),
        F.count_distinct("listing_date").alias("observations"),
        F.max("listing_date").alias("observed_date"),
    )
    ids = W.listing_ids_by_url(t["dim_listing"]).join(counts, "source_url")
    prices = ids.join(t[FACT], ["listing_id", "observed_date"]).groupBy("source_url").agg(
        F.max_by(F.struct("price_egp", "price_per_sqm"), "price_history_id").alias("price")
    )
    listings = W.describe_listings(t["dim_listing"], t["dim_location"], t["dim_property_type"])
    return listings.join(counts.drop("observed_date"), "source_url").join(
        prices.select("source_url", "price.*"), "source_url"
    )


# ---- every drop, in order ----------------------------------------------

def replayed_warehouse(spark: SparkSession, folder: str) -> WarehouseStore:
    """A copy of the landed warehouse with every drop loaded in batch order."""
    store = copy_of_warehouse(spark, folder)
    replay_drops(store, raw_listings(spark, folder))
    return store


def replay_listing_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Load every drop in batch order into a copy of the landed warehouse;
    the final price history with each listing's URL."""
    return fact_with_urls(replayed_warehouse(spark, folder))


def merge_listing_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The listing dimension after every valid drop, loaded in order."""
    t = replayed_warehouse(spark, folder).tables()
    return W.describe_listings(t["dim_listing"], t["dim_location"], t["dim_property_type"])


def withdraw_listing_drop(spark: SparkSession, folder: str, batch_id: int = 20250115) -> DataFrame:
    """Load every drop into a copy of the landed warehouse, then take one back out.
    For each of its clean rows, what the warehouse still holds about the listing and
    its price on that day."""
    store = copy_of_warehouse(spark, folder)
    load_backlog(store, raw_listings(spark, folder))
    return remaining_after(store, withdraw_drop(store, batch_id))


def remaining_after(store: WarehouseStore, withdrawn: DataFrame) -> DataFrame:
    """What the warehouse holds about the rows of a withdrawn drop."""
    t = store.tables()
    listings = W.describe_listings(t["dim_listing"], t["dim_location"], t["dim_property_type"])
    rows = withdrawn.withColumnRenamed("listing_date", "observed_date").join(
        W.listing_ids_by_url(t["dim_listing"]), "source_url", "left"
    )
    prices = rows.join(t[FACT], ["listing_id", "observed_date"]).groupBy("source_url").agg(
        F.min_by(F.struct("price_egp", "price_per_sqm"), "price_history_id").alias("price")
    )
    described = rows.join(listings, "source_url", "left").join(prices, "source_url", "left")
    return described.select(
        "source_url", F.col("listing_id").isNotNull().alias("kept"), *listings.columns[1:], "observed_date", "price.*"
    )


def report_revision_log(spark: SparkSession, folder: str) -> DataFrame:
    """What each drop would change in the published weekly price-per-m² report if
    all were loaded in batch order into the landed warehouse."""
    clean = work_folder(spark, "clean-drops")
    rows = _clean(spark, folder)
    rows.write.parquet(clean)
    drops = W.storable_drops(spark.read.schema(rows.schema).parquet(clean))
    return weekly_report_revisions(warehouse_tables(spark, folder), drops)


TRACKED = ("title", "city", "district", "property_type", "area_sqm", "bedrooms", "bathrooms")


def scd2_listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each listing URL's tracked attributes across the
    drops (type-2 history), which the overwrite-in-place dimension loses.

    Each URL's sequence is its landed state followed by its clean rows in
    drop order; a row opens a new version when its tracked values differ
    from the previous one (null equals null).  The window per URL is bounded
    by the number of drops, since each drop holds a URL once."""
    t = warehouse_tables(spark, folder)
    landed = W.describe_listings(t["dim_listing"], t["dim_location"], t["dim_property_type"])
    initial = landed.select(
        "source_url",
        F.col("first_seen_date").alias("valid_from"),
        F.lit(0).alias("seq"),
        *TRACKED,
    )
    drops = W.cast_for_storage(_clean(spark, folder)).select(
        "source_url",
        batch_date("batch_id").alias("valid_from"),
        F.col("batch_id").alias("seq"),
        *TRACKED,
    )
    events = initial.unionByName(drops)
    w = Window.partitionBy("source_url").orderBy("seq")
    attrs = F.struct(*TRACKED)
    prev = F.lag(attrs).over(w)
    opens = events.withColumn("_prev", prev).withColumn(
        "_open", F.when(F.col("_prev").isNull(), 1).when(~attrs.eqNullSafe(F.col("_prev")), 1).otherwise(0)
    )
    versions = opens.where(F.col("_open") == 1).drop("_prev", "_open")
    wv = Window.partitionBy("source_url").orderBy("seq")
    return versions.select(
        "source_url",
        F.row_number().over(wv).cast("int").alias("version"),
        "valid_from",
        F.lead("valid_from").over(wv).alias("valid_to"),
        *TRACKED,
    )
