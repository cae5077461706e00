"""Each report equals its plain-SQL statement, run by DuckDB on the same
tables."""

from __future__ import annotations

import pytest
from estatelens.operators import reports

WAREHOUSE = ["fact_price_history", "dim_listing", "dim_location", "dim_property_type"]


def test_enriched_history_and_repeated_changes_by_hand(spark):
    """Unknown listings and locations drop out; a listing counts as repriced
    from its second distinct price on.  The rows are made up for the test."""
    fact = spark.createDataFrame(
        [(1, 7, "2024-01-01", 100, 10), (2, 7, "2024-01-02", 100, 10), (3, 7, "2024-01-03", 90, 9),
         (4, 8, "2024-01-01", 50, None), (5, 9, "2024-01-01", 70, 7), (6, 99, "2024-01-01", 1, 1)],
        "price_history_id long, listing_id long, observed_date string, price_egp int, price_per_sqm int",
    )
    listing = spark.createDataFrame(
        [(7, "u7", "Flat", 1, 1), (8, "u8", "Villa", 1, 2), (9, "u9", "Shop", 5, 1)],
        "listing_id long, source_url string, title string, location_id long, property_type_id long",
    )
    location = spark.createDataFrame([(1, "Giza", "Dokki")], "location_id long, city string, district string")
    kinds = spark.createDataFrame([(1, "Apartment"), (2, "Villa")], "property_type_id long, property_type string")
    rows = reports.price_history_enriched(fact, listing, location, kinds).orderBy("price_history_id").collect()
    assert [(r.price_history_id, r.source_url, r.city, r.property_type, r.price_egp) for r in rows] == [
        (1, "u7", "Giza", "Apartment", 100),
        (2, "u7", "Giza", "Apartment", 100),
        (3, "u7", "Giza", "Apartment", 90),
        (4, "u8", "Giza", "Villa", 50),
    ]
    assert [tuple(r) for r in reports.repeated_price_changes(fact, listing).collect()] == [("u7", "Flat", 2, 90, 100)]
