"""Fetched pages loaded day by day, against the row-at-a-time loader."""

from __future__ import annotations

from pyspark.sql import functions as F

from estatelens.functions.dates import utc_date
from estatelens.operators import warehouse as W
from estatelens.operators.extract import cards, extract_listings
from estatelens.operators.normalize import normalize_listing_drops
from estatelens.plans.loading import fact_with_urls, load_fetched_pages
from estatelens.plans.warehouse import copy_of_warehouse
from estatelens.schemas import RAW_LISTING_COLUMNS
from estatelens.sources.tables import result_pages, warehouse_tables
from tests.test_warehouse_loads import as_dicts, brute_force


def test_each_day_of_pages_is_one_load(spark, sf0001):
    pages = result_pages(spark, sf0001)
    day = utc_date("fetched_at")
    shown = extract_listings(pages, cards(pages))
    days = [r[0] for r in shown.groupBy("listing_date").count().orderBy(F.desc("count"), "listing_date").limit(3).collect()]
    # On the middle day no card has a digit left, and so none has a price.
    empty = sorted(days)[1]
    html = F.when(day == F.lit(empty), F.regexp_replace("html", r"[0-9٠-٩]", "")).otherwise(F.col("html"))
    pages = pages.where(day.isin(days)).withColumn("html", html)

    store = copy_of_warehouse(spark, sf0001)
    results = load_fetched_pages(store, pages)
    batches = [int(f"{d:%Y%m%d}") for d in sorted(days)]
    assert [(r.batch_id, r.status) for r in results] == list(zip(batches, ["loaded", "failed", "loaded"]))
    reasons = {r.batch_id: r.reason for r in store.load_log().collect()}
    assert reasons == {batches[0]: None, batches[1]: "nothing to load", batches[2]: None}

    raw = extract_listings(pages, cards(pages)).withColumn("ingest_seq", F.struct("start_idx", "page_number", "card_idx"))
    raw = raw.withColumn("batch_id", F.date_format("listing_date", "yyyyMMdd").cast("int"))
    clean = {}
    for row in as_dicts(normalize_listing_drops(raw.withColumns({c: F.col(c).cast("string") for c in RAW_LISTING_COLUMNS}))):
        clean.setdefault(row["batch_id"], []).append(row)
    landed = {name: as_dicts(table) for name, table in warehouse_tables(spark, sf0001).items()}
    facts, listings = brute_force(landed, clean, batches)
    assert sorted((tuple(r) for r in fact_with_urls(store).collect()), key=repr) == facts
    t = store.tables()
    described = W.describe_listings(t["dim_listing"], t["dim_location"], t["dim_property_type"]).collect()
    assert {r.source_url: tuple(r)[1:] for r in described} == listings

    landed_rows = spark.read.parquet(f"{store.root}/_raw/{batches[0]}-*")
    assert set(RAW_LISTING_COLUMNS) < set(landed_rows.columns)
    assert landed_rows.count() == raw.where(F.col("batch_id") == batches[0]).count()
