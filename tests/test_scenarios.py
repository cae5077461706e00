"""End-to-end scenarios on small rows built here (made up for the test)."""

from __future__ import annotations

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from estatelens.operators import reports as R
from estatelens.operators import warehouse as W
from estatelens.operators.normalize import DropValidationError, normalize_listing_drops
from estatelens.plans.loading import load_drop
from estatelens.schemas import RAW_LISTING_COLUMNS
from estatelens.session import work_folder
from estatelens.sources.warehouse import WarehouseStore

COLS = ["ingest_seq", "batch_id", *RAW_LISTING_COLUMNS]


def raw(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = dict(
            listing_id=None, title="Flat", city="Alpha", district="North", property_type="Flat",
            price_egp="1000", area_sqm="10", bedrooms="2", bathrooms="1",
            listing_date="2024-03-10", source_url=f"/u/{i}", batch_id=20240401,
        )
        base.update(r)
        full.append(tuple([i, base["batch_id"]] + [base[c] for c in RAW_LISTING_COLUMNS]))
    schema = "ingest_seq bigint, batch_id int, " + ", ".join(f"{c} string" for c in RAW_LISTING_COLUMNS)
    return spark.createDataFrame(full, schema)


def test_latest_row_wins_and_ratio(spark):
    df = raw(spark, [
        dict(title="  apartment in new cairo ", price_egp="4200000", area_sqm="160",
             listing_date="2024-03-01", source_url="https://x.example/l/1"),
        dict(title="Apartment In New Cairo - Renovated", price_egp="4300000", area_sqm="160",
             listing_date="2024-03-02", source_url="https://x.example/l/1"),
    ])
    out = normalize_listing_drops(df).collect()
    assert len(out) == 1
    assert out[0].title == "Apartment In New Cairo - Renovated"
    assert out[0].price_egp == 4300000 and out[0].price_per_sqm == pytest.approx(26875)


def test_missing_columns_are_named(spark):
    df = spark.createDataFrame([("a",)], "title string")
    with pytest.raises(DropValidationError) as err:
        normalize_listing_drops(df)
    assert str(err.value) == (
        "Missing required columns: area_sqm, city, district, listing_date, price_egp, "
        "property_type, source_url"
    )


def test_edge_cases(spark):
    df = raw(spark, [
        dict(city="N/A", source_url="/a"),
        dict(title="  al-rehab   r7b ", source_url="/b"),
        dict(price_egp="1e3", source_url="/c"),
        dict(price_egp="1,200", source_url="/d"),
        dict(price_egp="12d", source_url="/e"),
        dict(price_egp="NaN", source_url="/f"),
        dict(area_sqm="big", source_url="/g"),
        dict(area_sqm="0", source_url="/h"),
        dict(listing_date="soon", source_url="/i"),
        dict(listing_date="2024-02-30", source_url="/j"),
        dict(source_url="/u/1"),
        dict(source_url="/U/1"),
        dict(source_url="/k", listing_date="2024-03-10", price_egp="500"),
        dict(source_url="/k", listing_date="2024-03-11", price_egp="0"),
        dict(source_url="/m", listing_date="soon", price_egp="600"),
        dict(source_url="/m", listing_date="2024-03-10", price_egp="700"),
        dict(source_url="/n/", price_egp="800"),
        dict(source_url="/n", price_egp="900"),
    ])
    rows = {r.source_url: r for r in normalize_listing_drops(df).collect()}
    run_day = datetime.date(2024, 4, 1)
    assert rows["/a"].city == "Unknown"
    assert rows["/b"].title == "Al-Rehab R7B"
    assert rows["/c"].price_egp == 1000
    assert not {"/d", "/e", "/f", "/h"} & set(rows)
    assert rows["/g"].area_sqm is None and rows["/g"].price_per_sqm is None
    assert rows["/i"].listing_date == run_day and rows["/j"].listing_date == run_day
    assert "/u/1" in rows and "/U/1" not in rows
    assert rows["/k"].price_egp == 500
    assert rows["/m"].price_egp == 600 and rows["/m"].listing_date == run_day
    assert rows["/n/"].price_egp == 800 and rows["/n"].price_egp == 900


def test_blank_url_fails_the_drop(spark):
    df = raw(spark, [dict(source_url="/a"), dict(source_url="   ", price_egp="0")])
    assert normalize_listing_drops(df).count() == 0


def test_storage_casts(spark):
    df = raw(spark, [
        dict(bedrooms="2.9", price_egp="1.005", source_url="/a"),
        dict(price_egp="0.004", source_url="/b"),
    ])
    rows = {r.source_url: r for r in W.cast_for_storage(normalize_listing_drops(df)).collect()}
    assert rows["/a"].bedrooms == 2 and rows["/a"].price_egp == decimal.Decimal("1.01")
    assert rows["/b"].price_egp == decimal.Decimal("0.00")
    huge = raw(spark, [dict(price_egp="1e12")])
    with pytest.raises(Exception):
        W.cast_for_storage(normalize_listing_drops(huge)).collect()


def test_three_batch_load(spark):
    store = WarehouseStore(spark, work_folder(spark, "test-three-batches"))
    store.create_missing()
    batches = {
        20240312: [
            dict(source_url="/u/1", listing_id="x-1", title="One", city="Alpha", district="North",
                 price_egp="1000", area_sqm="10", listing_date="2024-03-10"),
            dict(source_url="/u/2", title="Two", city="Alpha", district="South",
                 price_egp="3000", area_sqm=None, listing_date="2024-03-10"),
        ],
        20240313: [
            dict(source_url="/u/1", listing_id="x-9", title="One New", city="Alpha", district="North",
                 price_egp="1200", area_sqm="10", listing_date="2024-03-11"),
            dict(source_url="/u/2", listing_id="x-2", title="Two", city="Alpha", district="South",
                 price_egp="2500", area_sqm="20", listing_date="2024-03-10"),
        ],
        20240314: [
            dict(source_url="/u/1", listing_id="x-8", title="One Old", city="Beta", district="East",
                 price_egp="1000", area_sqm=None, listing_date="2024-03-01"),
            dict(source_url="/U/2", title="Two", city="Alpha", district="South",
                 price_egp="2000", area_sqm="20", listing_date="2024-03-11"),
        ],
    }
    for b, rows in batches.items():
        result = load_drop(store, raw(spark, [dict(r, batch_id=b) for r in rows]), b)
        assert result.processed == 2
    t = store.tables()
    assert t["dim_location"].count() == 3 and t["dim_property_type"].count() == 1
    listings = {
        r.source_url: r
        for r in W.describe_listings(t["dim_listing"], t["dim_location"], t["dim_property_type"]).collect()
    }
    d = datetime.date
    one = listings["/u/1"]
    assert (one.source_listing_id, one.title, one.city, one.area_sqm) == ("x-1", "One Old", "Beta", None)
    assert (one.first_seen_date, one.last_seen_date) == (d(2024, 3, 10), d(2024, 3, 11))
    two = listings["/u/2"]
    assert (two.source_listing_id, two.area_sqm, two.last_seen_date) == (None, 20, d(2024, 3, 10))
    assert listings["/U/2"].first_seen_date == d(2024, 3, 11)
    enriched = R.price_history_enriched(*[t[k] for k in ("fact_price_history", "dim_listing", "dim_location", "dim_property_type")])
    assert enriched.count() == 5
    medians = {(r.city): (r.median_price_egp, r.observations) for r in R.median_price_by_city_type(enriched).collect()}
    assert medians == {"Alpha": (2250.0, 2), "Beta": (1000.0, 3)}
    weekly = {(r.week_start, r.city): r.avg_price_per_sqm for r in R.weekly_price_per_sqm(enriched).collect()}
    assert weekly == {
        (d(2024, 3, 4), "Alpha"): decimal.Decimal("125.00"),
        (d(2024, 3, 4), "Beta"): decimal.Decimal("100.00"),
        (d(2024, 3, 11), "Alpha"): decimal.Decimal("100.00"),
        (d(2024, 3, 11), "Beta"): decimal.Decimal("120.00"),
    }
    repeated = R.repeated_price_changes(t["fact_price_history"], t["dim_listing"]).collect()
    assert [(r.source_url, r.title, r.distinct_prices, r.lowest_price, r.highest_price) for r in repeated] == [
        ("/u/1", "One Old", 2, decimal.Decimal("1000.00"), decimal.Decimal("1200.00"))
    ]
    new = {r.week_start: r.new_listings for r in R.weekly_new_listings(t["dim_listing"]).collect()}
    assert new == {d(2024, 3, 4): 2, d(2024, 3, 11): 1}
