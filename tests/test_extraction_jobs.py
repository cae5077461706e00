"""Extraction jobs over the landed pages against plain-Python versions."""

from __future__ import annotations

import re

import pandas as pd

from estatelens.plans import extraction as X
from tests.frames import assert_same_rows


def test_yield_and_exposure_agree_with_extracted_rows(spark, sf001):
    rows = X.extract_listings_from_pages(spark, sf001).toPandas()
    yields = X.card_extraction_yield(spark, sf001).toPandas().set_index("start_idx")
    per_search = rows.groupby("start_idx").size()
    for start_idx, y in yields.iterrows():
        assert y.valid_cards == per_search.get(start_idx, 0)
        assert y.pages_kept <= y.pages_fetched and y.valid_cards <= y.cards
    exposure = X.listing_card_exposure(spark, sf001).toPandas()
    assert exposure.cards.sum() == len(rows)
    assert set(exposure.source_url) == set(rows.source_url)


def test_ids_locations_and_numbers_match_python(spark, sf001):
    fields = X.extract_card_fields(spark, sf001).toPandas()
    valid = fields[fields.valid]

    ids = X.derive_source_ids(spark, sf001).toPandas()
    exp_ids = pd.DataFrame(
        [(h, ("aq-" + m.group(0)) if (m := re.search(r"\d+", h)) else None) for h in valid.href.unique() if h],
        columns=["href", "listing_id"],
    )
    assert_same_rows(ids, exp_ids)

    def split(text):
        parts = [p.strip() for p in (text or "").split(",") if p.strip()]
        return (parts[0], parts[-1]) if parts else ("Unknown", "Unknown")

    locs = X.split_card_locations(spark, sf001).toPandas()
    exp_locs = pd.DataFrame(
        [(t, *split(t)) for t in valid.location_text.drop_duplicates()],
        columns=["location_text", "district", "city"],
    )
    assert_same_rows(locs, exp_locs)

    digits = str.maketrans("٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹", "01234567890123456789")

    def number(text):
        kept = re.sub(r"[^0-9.]", "", text.translate(digits))
        try:
            return float(kept) if kept else None
        except ValueError:
            return None

    nums = X.parse_card_numbers(spark, sf001).toPandas()
    exp_nums = []
    for field in ("price_text", "area_text", "bedrooms_text", "bathrooms_text"):
        for t in valid[field].dropna().unique():
            exp_nums.append((field, t, number(t)))
    assert_same_rows(nums, pd.DataFrame(exp_nums, columns=["field", "text", "value"]))


def test_page_urls_match_python(spark, sf001):
    got = X.expand_page_urls(spark, sf001).toPandas()
    starts = X.result_pages(spark, sf001).select("start_idx", "start_url").distinct().toPandas()

    def with_page(url, n):
        before, hashmark, fragment = url.partition("#")
        base, _, query = before.partition("?")
        params = [p for p in query.split("&") if "=" in p and p.split("=", 1)[1]]
        names = [p.split("=", 1)[0] for p in params]
        if "page" in names:
            first = names.index("page")
            params = [
                f"page={n}" if i == first else p
                for i, p in enumerate(params)
                if i == first or names[i] != "page"
            ]
        else:
            params.append(f"page={n}")
        return f"{base}?{'&'.join(params)}{hashmark}{fragment}"

    exp = pd.DataFrame(
        [(r.start_idx, n, with_page(r.start_url, n)) for r in starts.itertuples() for n in range(1, 6)],
        columns=["start_idx", "page_number", "page_url"],
    )
    assert_same_rows(got, exp)
