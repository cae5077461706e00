"""Jobs whose results are checked by bounds, round trips, recomputation or
plain-Python versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from estatelens.operators import models as M
from estatelens.operators import reports as Rop
from estatelens.operators.normalize import clean_listing_text, clean_sightings, normalize_listing_drops
from estatelens.plans import models as PM
from estatelens.plans import reports as R
from estatelens.plans import warehouse as W
from estatelens.sources.tables import raw_listings, read_table
from tests.frames import assert_same_rows


def test_approx_median_and_quantiles_within_rank_bounds(spark, sf001):
    enriched = R.price_history_enriched(spark, sf001).toPandas()
    groups = enriched.groupby(["city", "property_type"])["price_egp"]
    approx = R.approx_median_price_by_city_type(spark, sf001).toPandas()
    for row in approx.itertuples():
        values = sorted(float(v) for v in groups.get_group((row.city, row.property_type)))
        n = len(values)
        assert row.observations == n
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == row.approx_median_price]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
    q = R.approx_price_quantiles(spark, sf001).toPandas()
    by_city = enriched.groupby("city")["price_egp"]
    for row in q.itertuples():
        values = sorted(float(v) for v in by_city.get_group(row.city))
        n = len(values)
        cols = [row.p10, row.p25, row.p50, row.p75, row.p90]
        assert cols == sorted(cols) and row.observations == n
        for p, value in zip((0.1, 0.25, 0.5, 0.75, 0.9), cols):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert min(abs(r - math.ceil(p * n)) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, sf001):
    enriched = R.price_history_enriched(spark, sf001).toPandas()
    enriched["month"] = pd.to_datetime(enriched.observed_date).dt.to_period("M").dt.start_time.dt.date
    exact = enriched.groupby(["city", "month"])["listing_id"].nunique()
    got = R.approx_distinct_listings_by_city(spark, sf001).toPandas()
    assert len(got) == len(exact)
    for row in got.itertuples():
        e = exact[(row.city, row.month)]
        if e < 100:
            assert row.approx_listings == e
        else:
            assert abs(row.approx_listings - e) <= 0.05 * e


def test_stratified_sample_bounds_and_repeatability(spark, sf001):
    listing = read_table(spark, sf001, "dim_listing")
    location = read_table(spark, sf001, "dim_location")
    a = Rop.stratified_listing_sample(listing, location, 0.3, seed=11).toPandas()
    b = Rop.stratified_listing_sample(listing.repartition(5), location, 0.3, seed=11).toPandas()
    assert sorted(a.listing_id) == sorted(b.listing_id)
    assert a.listing_id.is_unique
    joined = listing.join(location, "location_id").groupBy("city").count().toPandas()
    for row in joined.itertuples():
        n, f = row[2], 0.3
        k = (a.city == row.city).sum()
        assert abs(k - n * f) <= 3 * math.sqrt(n * f * (1 - f)) + 1


def test_incremental_refresh_equals_full_recompute(spark, sf0001):
    got = W.incremental_weekly_report_refresh(spark, sf0001, 20250101).toPandas()
    store, _ = W._load(spark, sf0001, 20250101)
    full = Rop.weekly_price_per_sqm(
        Rop.price_history_enriched(*W._star(store))
    ).toPandas()
    assert_same_rows(got, full)


def test_batch_price_changes_by_hand(spark, sf0001):
    got = W.batch_price_changes(spark, sf0001, 20250101).toPandas()
    drop = normalize_listing_drops(raw_listings(spark, sf0001).where("batch_id = 20250101")).toPandas()
    listing = read_table(spark, sf0001, "dim_listing").toPandas()
    fact = read_table(spark, sf0001, "fact_price_history").toPandas()
    ids = listing.groupby("source_url").listing_id.min()
    rows = []
    for r in drop.itertuples():
        if r.source_url not in ids:
            continue
        f = fact[(fact.listing_id == ids[r.source_url]) & (fact.observed_date < r.listing_date)]
        if f.empty:
            continue
        old = f.sort_values(["observed_date", "price_history_id"]).iloc[-1].price_egp
        new = type(old)(repr(r.price_egp)).quantize(type(old)("0.01"), rounding="ROUND_HALF_UP")
        if old != new:
            rows.append((r.source_url, r.listing_date, old, new, new - old))
    assert_same_rows(got, pd.DataFrame(rows, columns=list(got.columns)))


def test_scd2_history_by_hand(spark, sf0001):
    got = W.scd2_listing_history(spark, sf0001).toPandas()
    # every URL's versions are numbered 1.. with touching validity ranges
    for url, g in got.groupby("source_url"):
        g = g.sort_values("version")
        assert list(g.version) == list(range(1, len(g) + 1))
        assert g.valid_to.iloc[-1] is None or pd.isna(g.valid_to.iloc[-1])
        assert list(g.valid_to.iloc[:-1]) == list(g.valid_from.iloc[1:])
        tracked = g[["title", "city", "district", "property_type", "area_sqm", "bedrooms", "bathrooms"]]
        rows = [tuple(None if pd.isna(v) else v for v in t) for t in tracked.itertuples(index=False)]
        assert all(a != b for a, b in zip(rows, rows[1:]))


def test_hedonic_model_matches_numpy_least_squares(spark, sf001):
    current = R.current_listing_prices(spark, sf001)
    listing = read_table(spark, sf001, "dim_listing")
    rows = M.hedonic_training_rows(current, listing).toPandas()
    got = M.hedonic_price_model(current, listing).toPandas().set_index("listing_id")
    cities = sorted(rows.city.unique())[1:]
    types = sorted(rows.property_type.unique())[1:]
    X = np.column_stack(
        [np.ones(len(rows))]
        + [(rows.city == c).astype(float) for c in cities]
        + [(rows.property_type == t).astype(float) for t in types]
        + [rows.log_area, rows.bedrooms_d]
    )
    beta, *_ = np.linalg.lstsq(X, rows.log_price.values, rcond=None)
    expected = np.exp(X @ beta)
    np.testing.assert_allclose(got.loc[rows.listing_id, "predicted_price"].values, expected, rtol=1e-6)


def test_type_classifier_held_out_accuracy(spark, sf001):
    rows = clean_sightings(raw_listings(spark, sf001)).where(F.col("property_type") != "Unknown")
    test_part = F.pmod(F.xxhash64("ingest_seq"), F.lit(5)) == 0
    indexer, model = M.fit_type_classifier(rows.where(~test_part))
    scored = M.predict_types(indexer, model, rows.where(test_part)).toPandas()
    accuracy = (scored.predicted_type == scored.property_type).mean()
    assert accuracy > 0.8


def test_every_sighting_without_a_type_gets_a_prediction(spark, sf001):
    cleaned = clean_listing_text(raw_listings(spark, sf001)).where("column_name = 'property_type'")
    untyped = {r.raw_text for r in cleaned.where("clean_text = 'Unknown'").collect()}
    raw = raw_listings(spark, sf001).select("ingest_seq", "property_type").toPandas()
    expected = [r.ingest_seq for r in raw.itertuples() if r.property_type in untyped]
    got = PM.property_type_from_title(spark, sf001).toPandas()
    assert sorted(got.ingest_seq) == sorted(expected)
    assert got.predicted_type.notna().all()


def test_near_duplicates_are_groups_not_pairs(spark, sf001):
    got = PM.near_duplicate_listings(spark, sf001).toPandas()
    assert got.listing_id.is_unique
    for gid, g in got.groupby("group_id"):
        assert g.source_url.str.lower().nunique() > 1
        assert len(g) == g.group_size.iloc[0] and gid == g.listing_id.min()


def test_near_duplicates_without_a_known_location_or_type(spark):
    rows = [(1, "a", 1, 1), (2, "b", 1, 1), (3, "c", 8, 1), (4, "d", 8, 1), (5, "e", 9, 1), (6, "f", None, 7), (7, "g", None, 7)]
    listing = spark.createDataFrame(
        [(*r, "Flat", 90.0, 2, 1) for r in rows],
        "listing_id int, source_url string, location_id int, property_type_id int, title string, "
        "area_sqm double, bedrooms int, bathrooms int",
    )
    location = spark.createDataFrame([(1, "Cairo", "Maadi")], "location_id int, city string, district string")
    ptype = spark.createDataFrame([(1, "Apartment")], "property_type_id int, property_type string")
    got = M.near_duplicate_listings(listing, location, ptype).collect()
    assert {r.listing_id: r.group_id for r in got} == {1: 1, 2: 1, 3: 3, 4: 3, 6: 6, 7: 6}


def test_forecast_extends_each_city(spark, sf001):
    got = PM.price_per_sqm_forecast(spark, sf001).toPandas()
    assert set(got.groupby("city").horizon.apply(lambda h: tuple(sorted(h)))) == {(1, 2, 3, 4)}
    assert got.forecast_price_per_sqm.notna().all()
