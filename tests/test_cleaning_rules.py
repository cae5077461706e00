"""Cleaning and sighting-quality jobs against the row-by-row rules."""

from __future__ import annotations

import collections

import pytest

from estatelens.plans import cleaning as C
from tests import rules
from tests.frames import assert_same_rows

import pandas as pd

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def raw_rows(data_root):
    cache = {}

    def get(name):
        if name not in cache:
            df = pd.read_parquet(f"{data_root}/{name}/raw_listings.parquet")
            cache[name] = df.astype(object).where(df.notna(), None).to_dict("records")
        return cache[name]

    return get


def frame(rows, columns):
    return pd.DataFrame([{c: r[c] for c in columns} for r in rows], columns=columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalize(spark, data_root, raw_rows, folder):
    rows = rules.clean_rows(raw_rows(folder))
    kept = rules.latest(rows, lambda r: (r["batch_id"], r["source_url"].lower()))
    for r in kept:
        r["price_per_sqm"] = r["price_egp"] / r["area_sqm"] if r["area_sqm"] is not None else None
    got = C.normalize_listing_drops(spark, f"{data_root}/{folder}").toPandas()
    assert_same_rows(got, frame(kept, list(got.columns)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_failed_drops(spark, data_root, raw_rows, folder):
    raw = raw_rows(folder)
    bad = collections.Counter(r["batch_id"] for r in raw if rules.url_missing(r["source_url"]))
    total = collections.Counter(r["batch_id"] for r in raw)
    exp = pd.DataFrame([(b, n, total[b]) for b, n in bad.items()], columns=["batch_id", "bad_rows", "raw_rows"])
    got = C.failed_drops(spark, f"{data_root}/{folder}").toPandas()
    assert_same_rows(got, exp)


@pytest.mark.parametrize("folder", FOLDERS)
def test_coerce_values(spark, data_root, raw_rows, folder):
    exp = []
    for r in raw_rows(folder):
        d = rules.iso_date(r["listing_date"])
        exp.append(
            dict(
                ingest_seq=r["ingest_seq"], batch_id=r["batch_id"],
                source_listing_id=rules.token_null(r["listing_id"]),
                price_egp=rules.number(r["price_egp"]), area_sqm=rules.number(r["area_sqm"]),
                bedrooms=rules.number(r["bedrooms"]), bathrooms=rules.number(r["bathrooms"]),
                listing_date=d or rules.drop_date(r["batch_id"]), date_defaulted=d is None,
            )
        )
    got = C.coerce_listing_values(spark, f"{data_root}/{folder}").toPandas()
    assert_same_rows(got, frame(exp, list(got.columns)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_listing_text(spark, data_root, raw_rows, folder):
    seen = set()
    for r in raw_rows(folder):
        for c in ("title", "city", "district", "property_type"):
            seen.add((c, r[c]))
    exp = pd.DataFrame(
        [(c, v, rules.clean(v, "Untitled Listing" if c == "title" else "Unknown")) for c, v in seen],
        columns=["column_name", "raw_text", "clean_text"],
    )
    got = C.clean_listing_text(spark, f"{data_root}/{folder}").toPandas()
    assert_same_rows(got, exp)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rejected_and_quality(spark, data_root, raw_rows, folder):
    raw = raw_rows(folder)
    bad = rules.failed_batches(raw)
    exp = []
    for r in raw:
        p, a = rules.number(r["price_egp"]), rules.number(r["area_sqm"])
        reason = (
            "drop_failed" if r["batch_id"] in bad
            else "price" if p is None or p <= 0
            else "area" if a is not None and a <= 0
            else None
        )
        if reason:
            exp.append((r["ingest_seq"], r["batch_id"], reason, r["price_egp"], r["area_sqm"]))
    got = C.rejected_sightings(spark, f"{data_root}/{folder}").toPandas()
    assert_same_rows(got, pd.DataFrame(exp, columns=list(got.columns)))

    clean = collections.Counter(
        r["batch_id"]
        for r in rules.latest(rules.clean_rows(raw), lambda r: (r["batch_id"], r["source_url"].lower()))
    )
    lines = {}
    for r in raw:
        b = r["batch_id"]
        line = lines.setdefault(b, dict(raw_rows=0, missing_urls=0, bad_price=0, bad_area=0, defaulted_dates=0))
        p, a = rules.number(r["price_egp"]), rules.number(r["area_sqm"])
        line["raw_rows"] += 1
        line["missing_urls"] += rules.url_missing(r["source_url"])
        line["bad_price"] += p is None or p <= 0
        line["bad_area"] += (p is not None and p > 0) and a is not None and a <= 0
        line["defaulted_dates"] += rules.iso_date(r["listing_date"]) is None
    exp_q = pd.DataFrame(
        [
            (b, l["raw_rows"], l["missing_urls"], l["missing_urls"] == 0, l["bad_price"], l["bad_area"],
             l["defaulted_dates"], clean.get(b, 0))
            for b, l in lines.items()
        ],
        columns=["batch_id", "raw_rows", "missing_urls", "passed", "bad_price", "bad_area",
                 "defaulted_dates", "clean_rows"],
    )
    got_q = C.drop_quality_summary(spark, f"{data_root}/{folder}").toPandas()
    assert_same_rows(got_q, exp_q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedupes_and_latest(spark, data_root, raw_rows, folder):
    rows = rules.clean_rows(raw_rows(folder))
    folder_path = f"{data_root}/{folder}"

    with_id = [r for r in rows if r["source_listing_id"] is not None]
    by_id = rules.latest(with_id, lambda r: (r["batch_id"], r["source_listing_id"]))
    by_id += [r for r in rows if r["source_listing_id"] is None]
    got = C.dedupe_by_listing_id(spark, folder_path).toPandas()
    assert_same_rows(got, frame(by_id, list(got.columns)))

    sig = ("title", "city", "district", "property_type", "area_sqm", "bedrooms", "bathrooms")
    by_sig = rules.latest(rows, lambda r: (r["batch_id"],) + tuple(r[c] for c in sig))
    got = C.dedupe_by_signature(spark, folder_path).toPandas()
    assert_same_rows(got, frame(by_sig, list(got.columns)))

    last = rules.latest(rows, lambda r: r["source_url"].lower())
    for r in last:
        r["price_per_sqm"] = r["price_egp"] / r["area_sqm"] if r["area_sqm"] is not None else None
    got = C.latest_sighting_per_url(spark, folder_path).toPandas()
    assert_same_rows(got, frame(last, list(got.columns)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_and_identity(spark, data_root, raw_rows, folder):
    raw = raw_rows(folder)
    folder_path = f"{data_root}/{folder}"
    late = []
    for r in raw:
        d = rules.iso_date(r["listing_date"])
        if d is not None and (rules.drop_date(r["batch_id"]) - d).days > 7:
            late.append((r["ingest_seq"], r["batch_id"], d, (rules.drop_date(r["batch_id"]) - d).days))
    got = C.late_sightings(spark, folder_path).toPandas()
    assert_same_rows(got, pd.DataFrame(late, columns=list(got.columns)))

    spellings = collections.defaultdict(set)
    sightings = collections.Counter()
    for r in raw:
        if rules.url_missing(r["source_url"]):
            continue
        s = r["source_url"].strip()
        spellings[s.lower()].add(s)
        sightings[s.lower()] += 1
    exp = pd.DataFrame(
        [(k, len(v), sorted(v), sightings[k]) for k, v in spellings.items() if len(v) > 1],
        columns=["url_key", "spellings", "variants", "sightings"],
    )
    got = C.url_case_variants(spark, folder_path).toPandas()
    got["variants"] = got["variants"].map(list)
    assert sorted(map(tuple, got.astype(str).values)) == sorted(map(tuple, exp.astype(str).values))

    urls = collections.defaultdict(set)
    seen = collections.Counter()
    for r in raw:
        i = rules.token_null(r["listing_id"])
        if i is None or rules.url_missing(r["source_url"]) or not i.strip():
            continue
        urls[i.strip()].add(r["source_url"].strip().lower())
        seen[i.strip()] += 1
    exp = pd.DataFrame(
        [(i, len(u), seen[i]) for i, u in urls.items() if len(u) > 1],
        columns=["source_listing_id", "urls", "sightings"],
    )
    got = C.cross_posted_site_ids(spark, folder_path).toPandas()
    assert_same_rows(got, exp)

    # Connected components by union-find.
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, us in urls.items():
        us = sorted(us)
        for u in us:
            find(u)
        for u in us[1:]:
            a, b = find(us[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for u in parent:
        members[find(u)].append(u)
    exp = pd.DataFrame(
        [(u, min(m), len(m)) for m in members.values() for u in m],
        columns=["url_key", "cluster_id", "cluster_size"],
    )
    got = C.listing_identity_clusters(spark, folder_path).toPandas()
    assert_same_rows(got, exp)
