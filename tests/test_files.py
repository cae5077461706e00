"""File to file: a raw CSV drop to a clean CSV folder, and landing raw rows
from pages or a CSV sample (rows made up for the test)."""

from __future__ import annotations

import datetime

import pytest

from estatelens.plans.extraction import land_raw_listings
from estatelens.schemas import RAW_LISTING_COLUMNS
from estatelens.session import work_folder

CSV_TEXT = (
    "title,extra,city,district,property_type,price_egp,area_sqm,listing_date,source_url\n"
    '"  villa, sea view ",x,N/A,"West ""Bay""",villa,4200000,160,2024-03-01,/l/1\n'
    '"multi\nline",y,Alpha,North,Flat,4300000,160,soon,/l/1\n'
    "ok,z,Beta,East,Flat,0,10,2024-03-01,/l/2\n"
)


def write_text(folder: str, text: str) -> str:
    import os

    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "drop.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_land_raw_listings_from_sample(spark):
    src = write_text(work_folder(spark, "test-sample-csv"), CSV_TEXT)
    out = work_folder(spark, "test-landed")
    landed = land_raw_listings(spark, out, sample_csv=src)
    assert landed.columns == list(RAW_LISTING_COLUMNS)
    got = {r.title: r for r in landed.collect()}
    assert got["  villa, sea view "].city is None
    assert got["  villa, sea view "].district == 'West "Bay"'
    with pytest.raises(ValueError):
        land_raw_listings(spark, out)
