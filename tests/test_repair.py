"""Repairing a damaged warehouse, against a plain version that loads its rows
in the order of their ids."""

from __future__ import annotations

import datetime
import random
from decimal import Decimal

import pytest

from estatelens.operators.warehouse import check_constraints
from estatelens.plans.loading import repair_warehouse
from estatelens.schemas import WAREHOUSE_SCHEMAS
from estatelens.session import work_folder
from estatelens.sources.warehouse import FACT, WarehouseStore

AT = datetime.datetime(2024, 5, 1)


def damaged(with_unknown: bool) -> dict[str, list[tuple]]:
    """Made-up tables with repeated keys and lost references on every level."""
    rng = random.Random(6)
    day = lambda: datetime.date(2024, 1, 1) + datetime.timedelta(rng.randint(0, 90))
    places = [(i, f"C{i % 4}", f"D{i % 3}", AT) for i in range(1, 20)]
    types = [(i, f"T{i % 3}", AT) for i in range(1, 8)]
    if with_unknown:
        places += [(30, "Unknown", "Unknown", AT), (31, "Unknown", "Unknown", AT)]
        types += [(30, "Unknown", AT)]
    listings = []
    for i in range(1, 61):
        area = rng.choice([None, Decimal("80.50")])
        first = day()
        listings.append(
            (i, rng.choice([None, f"s{i}"]), f"u{rng.randint(1, 35)}", f"t{i}", rng.randint(1, 22), rng.randint(1, 9), area,
             rng.choice([None, 3]), None, first, first + datetime.timedelta(rng.randint(0, 99)), AT, AT)
        )
    facts = [
        (i, rng.randint(1, 66), day() if i % 9 else datetime.date(2024, 2, 1), Decimal(i), rng.choice([None, Decimal(i)]), AT)
        for i in range(1, 400)
    ]
    return {"dim_location": places, "dim_property_type": types, "dim_listing": listings, FACT: facts}


def expected(tables: dict[str, list[tuple]]) -> tuple[dict, dict, set]:
    places, types = ({r[0]: r[1:-1] for r in tables[t]} for t in ("dim_location", "dim_property_type"))
    listings, ids, facts, lost = {}, {}, {}, set()
    for i, site, url, title, place, kind, area, beds, baths, first, last, *_ in sorted(tables["dim_listing"]):
        old = listings.get(url, [i, site, first, last])
        ids[i] = old[0]
        named = (*places.get(place, ("Unknown", "Unknown")), *types.get(kind, ("Unknown",)))
        listings[url] = [old[0], old[1], old[2], max(old[3], last), title, named, area, beds, baths]
    for i, listing, date, price, ratio, _ in sorted(tables[FACT]):
        if listing not in ids:
            lost.add(i)
        else:
            key = ids[listing], date
            facts[key] = (facts.get(key, (i,))[0], price, ratio)
    return listings, facts, lost


@pytest.mark.parametrize("with_unknown", [True, False])
def test_repair_equals_loading_in_id_order(spark, with_unknown):
    rows = damaged(with_unknown)
    store = WarehouseStore(spark, work_folder(spark, "damaged"))
    store.initialize_from({t: spark.createDataFrame(rows[t], WAREHOUSE_SCHEMAS[t]) for t in rows})
    lost = repair_warehouse(store)
    listings, facts, orphans = expected(rows)
    assert {r.price_history_id for r in lost.collect()} == orphans
    assert {r.reason for r in lost.collect()} == {"the listing does not exist"}

    t = {name: table.collect() for name, table in store.tables().items()}
    places = {r.location_id: (r.city, r.district) for r in t["dim_location"]}
    types = {r.property_type_id: r.property_type for r in t["dim_property_type"]}
    found = {
        r.source_url: [
            r.listing_id, r.source_listing_id, r.first_seen_date, r.last_seen_date, r.title,
            (*places[r.location_id], types[r.property_type_id]), r.area_sqm, r.bedrooms, r.bathrooms,
        ]
        for r in t["dim_listing"]
    }
    assert found == listings
    assert {(r.listing_id, r.observed_date): (r.price_history_id, r.price_egp, r.price_per_sqm) for r in t[FACT]} == facts
    assert check_constraints(store.tables()).where("violations > 0").count() == 0

    assert repair_warehouse(store).count() == 0
    again = {name: sorted(map(tuple, table.collect()), key=repr) for name, table in store.tables().items()}
    assert again == {name: sorted(map(tuple, table), key=repr) for name, table in t.items()}
