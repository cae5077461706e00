"""Clean files loaded as one batch, against a row-by-row loader."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from estatelens.plans.loading import LoadRefusedError, load_clean_listings
from estatelens.plans.warehouse import copy_of_warehouse
from estatelens.schemas import CLEAN_SCHEMA
from estatelens.sources.warehouse import FACT

RUN = "2025-04-01 03:15:00+00:00"


def money(value):
    return None if value is None else Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.fixture(scope="module")
def rows(spark, sf0001) -> list[dict]:
    """Made-up clean rows: repeated URLs, some already in the warehouse, in the
    order of dates that go back and forth, with nulls and the text None."""
    rng = random.Random(8)
    known = spark.read.parquet(f"{sf0001}/dim_listing.parquet").groupBy("source_url").count()
    urls = [r[0] for r in known.orderBy(F.desc("count"), "source_url").limit(8).collect()] + [f"u{i}" for i in range(12)]
    made = []
    for i in range(150):
        area = rng.choice([None, 80.0, 99.995])
        price = float(rng.randint(1, 9) * 1_000_000)
        made.append(
            dict(
                batch_id=20250101 + i % 5, source_listing_id=rng.choice([None, f"s{i}"]), title=rng.choice(["None", f"T{i}"]),
                city=rng.choice(["Cairo", f"C{i % 7}"]), district="D, \"x\"\nnext", property_type=rng.choice(["Villa", "Hut"]),
                price_egp=price, area_sqm=area, bedrooms=rng.choice([None, 2.7]), bathrooms=None,
                listing_date=datetime.date(2024, 12, 1) + datetime.timedelta(rng.randint(0, 60)),
                price_per_sqm=price / area if area else None, source_url=rng.choice(urls),
            )
        )
    return made


def expected(landed: dict[str, list], rows: list[dict]) -> dict:
    places = {r.location_id: (r.city, r.district) for r in landed["dim_location"]}
    types = {r.property_type_id: r.property_type for r in landed["dim_property_type"]}
    listings, ids = {}, {}
    for r in sorted(landed["dim_listing"], key=lambda r: -r.listing_id):
        ids[r.source_url] = r.listing_id
        listings[r.source_url] = [
            r.source_listing_id, r.title, *places.get(r.location_id, (None, None)), types.get(r.property_type_id),
            r.area_sqm, r.bedrooms, r.bathrooms, r.first_seen_date, r.last_seen_date,
        ]
    prices, processed = defaultdict(dict), defaultdict(int)
    for r in rows:
        url, date = r["source_url"], r["listing_date"]
        old = listings.setdefault(url, [r["source_listing_id"], *[None] * 7, date, date])
        beds = None if r["bedrooms"] is None else int(r["bedrooms"])
        values = [r["title"], r["city"], r["district"], r["property_type"], money(r["area_sqm"]), beds, None]
        listings[url] = [old[0], *values, old[8], max(old[9], date)]
        prices[url][date] = money(r["price_egp"])
        processed[url] += 1
    return {u: (*listings[u], processed[u], len(prices[u]), prices[u][max(prices[u])]) for u in prices}


def contents(store) -> dict:
    return {
        name: sorted((tuple(r) for r in rows.drop("updated_at").collect()), key=repr)
        for name, rows in store.tables().items()
    }


@pytest.mark.parametrize("fault", [{"price_egp": 1e13}, {"title": None}, {"area_sqm": 1e9}])
def test_a_faulty_row_refuses_the_whole_file(spark, sf0001, rows, fault):
    store = copy_of_warehouse(spark, sf0001)
    before = contents(store)
    bad = [{**r, "row_no": i, **(fault if i == 70 else {})} for i, r in enumerate(rows)]
    table = spark.createDataFrame(bad, StructType([*CLEAN_SCHEMA.fields, StructField("row_no", LongType())]))
    with pytest.raises(LoadRefusedError):
        load_clean_listings(store, table, RUN)
    assert contents(store) == before and len(before[FACT])
