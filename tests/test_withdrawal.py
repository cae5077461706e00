"""A backlog loaded at once, and a drop taken back out, against warehouses that
loaded their drops one at a time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estatelens.operators import warehouse as W
from estatelens.plans.loading import fact_with_urls, load_backlog, replay_drops
from estatelens.plans.warehouse import copy_of_warehouse
from estatelens.sources.tables import raw_listings

DROPS = [20250101, 20250102, 20250103, 20250214]  # the last one fails


def contents(store) -> list:
    """The four tables without ids and audit times."""
    t = store.tables()
    found = [
        t["dim_location"].select("city", "district"),
        t["dim_property_type"].select("property_type"),
        W.describe_listings(t["dim_listing"], t["dim_location"], t["dim_property_type"]),
        t["dim_listing"].select("source_url"),
        fact_with_urls(store),
    ]
    return [sorted((tuple(r) for r in rows.collect()), key=repr) for rows in found]


def ids(store) -> dict[str, set]:
    names = {"dim_location": ["location_id", "city", "district"], "dim_listing": ["listing_id", "source_url"],
             "fact_price_history": ["price_history_id", "listing_id", "observed_date"]}
    return {t: {tuple(r) for r in store.read(t).select(*columns).collect()} for t, columns in names.items()}


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    rows = raw_listings(spark, sf0001).where(F.col("batch_id").isin(DROPS))
    # An invented town and type that only the second drop names.
    odd = (F.col("batch_id") == 20250102) & (F.col("ingest_seq") % 5 == 0)
    return rows.withColumns({c: F.when(odd, F.lit("Nowhere")).otherwise(F.col(c)) for c in ("city", "property_type")})


@pytest.fixture(scope="module")
def without_second(spark, sf0001, raw):
    store = copy_of_warehouse(spark, sf0001)
    replay_drops(store, raw.where("batch_id != 20250102"))
    return contents(store)


def test_backlog_equals_single_loads(spark, sf0001, raw):
    one_by_one, at_once = copy_of_warehouse(spark, sf0001), copy_of_warehouse(spark, sf0001)
    replay_drops(one_by_one, raw)
    load_backlog(at_once, raw)
    assert contents(one_by_one) == contents(at_once)
    assert load_backlog(at_once, raw) == []
