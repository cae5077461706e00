"""A load becomes visible as a whole or not at all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estatelens.plans import loading
from estatelens.plans.loading import load_drop
from estatelens.plans.warehouse import copy_of_warehouse
from estatelens.session import work_folder
from estatelens.sources.tables import raw_listings, warehouse_tables
from estatelens.sources.warehouse import FACT, WarehouseStore


def contents(store):
    return {name: sorted(map(tuple, rows.collect()), key=repr) for name, rows in store.tables().items()}


def test_crash_between_table_writes_keeps_the_old_warehouse(spark, sf0001, monkeypatch):
    store = copy_of_warehouse(spark, sf0001)
    drop = raw_listings(spark, sf0001).where(F.col("batch_id") == 20250101)
    before = contents(store)
    write = WarehouseStore._write

    def crash_at_the_facts(self, table, rows, version):
        if table == FACT:
            raise OSError("lost the connection")
        return write(self, table, rows, version)

    monkeypatch.setattr(WarehouseStore, "_write", crash_at_the_facts)
    with pytest.raises(OSError):
        load_drop(store, drop, 20250101)
    monkeypatch.undo()
    restarted = WarehouseStore(spark, store.root)
    assert contents(restarted) == before and not restarted.done_batches()

    assert load_drop(restarted, drop, 20250101).status == "loaded"
    after = contents(WarehouseStore(spark, store.root))
    assert len(after[FACT]) > len(before[FACT])
    for name, rows in after.items():
        new_ids = [r[0] for r in rows if r not in before[name]]
        assert len(new_ids) == len(set(new_ids))


def test_only_the_asked_months_are_read(spark, sf0001):
    store = copy_of_warehouse(spark, sf0001)
    files = store.read(FACT, ["2024-05"]).inputFiles()
    assert files and all("observed_month=2024-05" in name for name in files)


def test_a_load_rewrites_only_the_listing_buckets_it_touches(spark, sf0001):
    store = WarehouseStore(spark, work_folder(spark, "many-buckets"), listing_buckets=50)
    store.initialize_from(warehouse_tables(spark, sf0001))

    def files() -> dict[str, set[str]]:
        found: dict[str, set[str]] = {}
        for name in store.read("dim_listing").inputFiles():
            found.setdefault(name.split("url_bucket=")[1].split("/")[0], set()).add(name)
        return found

    before, rows = files(), store.read("dim_listing").count()
    drop = raw_listings(spark, sf0001).where("batch_id = 20250101").limit(5)
    assert load_drop(store, drop, 20250101).status == "loaded"
    touched = {r[0] for r in store.read("dim_listing").where("updated_at >= '2025-01-01'").select(store.listing_bucket()).collect()}
    after = files()
    assert 0 < len(touched) <= 5
    assert {bucket for bucket in after if after[bucket] != before.get(bucket)} == touched
    assert rows <= store.read("dim_listing").count() <= rows + 5
    # The number of buckets is the warehouse's own, whatever a later reader asks for.
    assert WarehouseStore(spark, store.root, listing_buckets=3).read("dim_listing", ["0", "1"]).count() == sum(
        1 for r in store.read("dim_listing").select(store.listing_bucket()).collect() if r[0] in ("0", "1")
    )


@pytest.mark.parametrize("fault", ["repeated URL", "repeated id", "lost location", "lost listing"])
def test_a_load_that_would_break_a_rule_is_refused(spark, sf0001, monkeypatch, fault):
    store = copy_of_warehouse(spark, sf0001)
    before = contents(store)
    first_id, merge = store.next_id, loading.merge_rows

    def faulty(*args):
        merged = merge(*args)
        table = FACT if fault == "lost listing" else "dim_listing"
        rows = merged.tables[table]
        new = rows.where(F.col(rows.columns[0]) >= first_id)
        change = {
            "repeated URL": {"listing_id": F.col("listing_id") + 10**6},
            "repeated id": {"source_url": F.concat("source_url", F.lit("/again"))},
            "lost location": {"listing_id": F.col("listing_id") + 10**6, "location_id": F.lit(-1)},
            "lost listing": {"price_history_id": F.col("price_history_id") + 10**6, "listing_id": F.lit(-1)},
        }[fault]
        merged.tables[table] = rows.unionByName(new.withColumns(change))
        return merged

    monkeypatch.setattr(loading, "merge_rows", faulty)
    drop = raw_listings(spark, sf0001).where("batch_id = 20250101")
    with pytest.raises(loading.LoadRefusedError, match="would break rules"):
        load_drop(store, drop, 20250101)
    assert contents(store) == before
