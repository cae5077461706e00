"""Drop loads against a brute-force, row-at-a-time loader written from the
merge rules, on a subset of drops (one of them a failing drop)."""

from __future__ import annotations

import decimal
import math

import pytest
from pyspark.sql import functions as F

from estatelens.operators.normalize import normalize_listing_drops
from estatelens.plans.loading import fact_with_urls, load_drop, replay_drops
from estatelens.session import work_folder
from estatelens.sources.tables import raw_listings, warehouse_tables
from estatelens.sources.warehouse import WarehouseStore
from estatelens.operators import warehouse as W

D2 = decimal.Decimal("0.01")


def money(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return decimal.Decimal(repr(float(x))).quantize(D2, rounding=decimal.ROUND_HALF_UP)


def rooms(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return int(x)


def brute_force(tables, clean_rows, batches):
    loc = {}
    for r in tables["dim_location"]:
        loc.setdefault((r["city"], r["district"]), r["location_id"])
    typ = {}
    for r in tables["dim_property_type"]:
        typ.setdefault(r["property_type"], r["property_type_id"])
    listings = {r["listing_id"]: dict(r) for r in tables["dim_listing"]}
    url_id = {}
    for r in tables["dim_listing"]:
        url_id[r["source_url"]] = min(url_id.get(r["source_url"], r["listing_id"]), r["listing_id"])
    fact = [dict(r) for r in tables["fact_price_history"]]
    next_loc = max([v for v in loc.values()] + [0]) + 1
    next_typ = max([v for v in typ.values()] + [0]) + 1
    next_lid = max(list(listings) + [0]) + 1
    for b in batches:
        for row in clean_rows.get(b, []):
            key = (row["city"], row["district"])
            if key not in loc:
                loc[key] = next_loc
                next_loc += 1
            if row["property_type"] not in typ:
                typ[row["property_type"]] = next_typ
                next_typ += 1
            values = dict(
                title=row["title"], location_id=loc[key], property_type_id=typ[row["property_type"]],
                area_sqm=money(row["area_sqm"]), bedrooms=rooms(row["bedrooms"]),
                bathrooms=rooms(row["bathrooms"]),
            )
            url = row["source_url"]
            if url in url_id:
                lid = url_id[url]
                listing = listings[lid]
                listing.update(values)
                listing["last_seen_date"] = max(listing["last_seen_date"], row["listing_date"])
            else:
                lid = next_lid
                next_lid += 1
                url_id[url] = lid
                listings[lid] = dict(
                    listing_id=lid, source_listing_id=row["source_listing_id"], source_url=url,
                    first_seen_date=row["listing_date"], last_seen_date=row["listing_date"], **values,
                )
            price, ratio = money(row["price_egp"]), money(row["price_per_sqm"])
            hits = [f for f in fact if f["listing_id"] == lid and f["observed_date"] == row["listing_date"]]
            for f in hits:
                f["price_egp"], f["price_per_sqm"] = price, ratio
            if not hits:
                fact.append(dict(listing_id=lid, observed_date=row["listing_date"],
                                 price_egp=price, price_per_sqm=ratio))
    urls = {lid: l["source_url"] for lid, l in listings.items()}
    facts = sorted(
        ((urls.get(f["listing_id"]), f["observed_date"], f["price_egp"], f["price_per_sqm"]) for f in fact),
        key=repr,
    )
    names_loc = {v: k for k, v in loc.items()}
    names_typ = {v: k for k, v in typ.items()}
    described = {}
    for url, lid in url_id.items():
        l = listings[lid]
        city, district = names_loc.get(l["location_id"], (None, None))
        described[url] = (
            l["source_listing_id"], l["title"], city, district, names_typ.get(l["property_type_id"]),
            l["area_sqm"], l["bedrooms"], l["bathrooms"], l["first_seen_date"], l["last_seen_date"],
        )
    return facts, described


def as_dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder_name", ["sf0.001"])
def test_sequential_loads_match_brute_force(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    raw = raw_listings(spark, folder)
    batches = [20250101, 20250102, 20250103, 20250213, 20250214, 20250215]
    store = WarehouseStore(spark, work_folder(spark, "test-warehouse"))
    store.initialize_from(warehouse_tables(spark, folder))
    results = replay_drops(store, raw, batches)
    status = {r.batch_id: r.status for r in results}
    assert status[20250214] == "failed"
    assert all(s == "loaded" for b, s in status.items() if b != 20250214)

    landed = {k: as_dicts(v) for k, v in warehouse_tables(spark, folder).items()}
    clean = {}
    for r in as_dicts(normalize_listing_drops(raw.where(F.col("batch_id").isin(batches)))):
        clean.setdefault(r["batch_id"], []).append(r)
    exp_facts, exp_listings = brute_force(landed, clean, batches)

    got_facts = sorted(
        (tuple(r) for r in fact_with_urls(store).collect()), key=repr
    )
    assert got_facts == exp_facts
    t = store.tables()
    got = {
        r["source_url"]: tuple(r)[1:]
        for r in W.describe_listings(t["dim_listing"], t["dim_location"], t["dim_property_type"]).collect()
    }
    assert got == exp_listings

    # Reloading the last drop changes nothing but updated_at.
    before = sorted(tuple(r) for r in store.read("dim_listing").drop("updated_at").collect())
    facts_before = sorted((tuple(r) for r in store.read("fact_price_history").collect()), key=repr)
    load_drop(store, raw.where(F.col("batch_id") == 20250215), 20250215)
    after = sorted(tuple(r) for r in store.read("dim_listing").drop("updated_at").collect())
    facts_after = sorted((tuple(r) for r in store.read("fact_price_history").collect()), key=repr)
    assert before == after and facts_before == facts_after


def test_failing_drop_leaves_tables_untouched(spark, data_root):
    folder = f"{data_root}/sf0.001"
    store = WarehouseStore(spark, work_folder(spark, "test-warehouse"))
    store.initialize_from(warehouse_tables(spark, folder))
    before = {t: sorted(map(tuple, store.read(t).collect()), key=repr) for t in ("dim_listing", "fact_price_history")}
    drop = raw_listings(spark, folder).where(F.col("batch_id") == 20250214)
    with pytest.raises(ValueError):
        load_drop(store, drop, 20250214)
    # A price too large for decimal(14,2) fails the load before publishing.
    huge = raw_listings(spark, folder).where(F.col("batch_id") == 20250101).withColumn(
        "price_egp", F.lit("1e14")
    )
    with pytest.raises(Exception):
        load_drop(store, huge, 20250101)
    after = {t: sorted(map(tuple, store.read(t).collect()), key=repr) for t in ("dim_listing", "fact_price_history")}
    assert before == after
