"""A replay cleans all drops together, and still loads them one at a time."""

from __future__ import annotations

import threading

from estatelens.plans import loading
from estatelens.plans.loading import LoadRefusedError, fact_with_urls, load_drop, replay_drops
from estatelens.plans.warehouse import copy_of_warehouse
from estatelens.sources.tables import raw_listings
from tests.frames import assert_same_rows


def test_drops_are_cleaned_in_one_pass_and_published_one_by_one(spark, sf0001, monkeypatch):
    batches = [20250101, 20250102, 20250214]  # the last one fails
    raw = raw_listings(spark, sf0001)
    single = copy_of_warehouse(spark, sf0001)
    expected = [load_drop(single, raw.where(f"batch_id = {b}"), b, raise_on_failure=False) for b in batches]

    passes, normalize = [], loading.normalize_listing_drops
    monkeypatch.setattr(loading, "normalize_listing_drops", lambda *a, **k: passes.append(1) or normalize(*a, **k))
    store = copy_of_warehouse(spark, sf0001)
    results = replay_drops(store, raw, batches)
    assert len(passes) == 1

    def outcome(r):
        return r.batch_id, r.status, r.reason, r.raw_rows, r.clean_rows, r.processed

    assert [outcome(r) for r in results] == [outcome(r) for r in expected]
    # Each loaded drop has a log entry, rows and tables of its own.
    entries = [e for e in store.entries() if e.batch_id]
    assert [e.batch_id for e in entries] == batches
    assert len({e.position for e in entries}) == 3
    for entry, result in zip(entries[:2], results):
        rows = store.clean_rows([entry.clean])
        assert {r[0] for r in rows.select("batch_id").distinct().collect()} == {entry.batch_id}
        assert rows.count() == result.clean_rows
    assert replay_drops(store, raw, batches) == []


def test_next_drop_is_merged_while_one_is_checked(spark, sf0001, monkeypatch):
    """The first check waits for the second merge and then refuses its drop; the
    second drop ends up as if it had been loaded alone."""
    batches = [20250101, 20250102]
    raw = raw_listings(spark, sf0001)
    alone = copy_of_warehouse(spark, sf0001)
    replay_drops(alone, raw, batches[1:])

    merged, merge, check = threading.Semaphore(0), loading.merge_rows, loading.refuse_new_violations
    checks = []

    def refuse_first(*args):
        checks.append(args)
        if len(checks) > 1:
            return check(*args)
        overlapped = all(merged.acquire(timeout=60) for _ in batches)
        raise LoadRefusedError("overlapped" if overlapped else "one after another", 7)

    monkeypatch.setattr(loading, "merge_rows", lambda *args: merged.release() or merge(*args))
    monkeypatch.setattr(loading, "refuse_new_violations", refuse_first)
    store = copy_of_warehouse(spark, sf0001)
    first, second = replay_drops(store, raw, batches)
    assert (first.status, first.reason, first.clean_rows, second.status) == ("failed", "overlapped", 7, "loaded")
    assert [e.status for e in store.entries() if e.batch_id] == ["failed", "loaded"]
    assert_same_rows(fact_with_urls(store).toPandas(), fact_with_urls(alone).toPandas())
