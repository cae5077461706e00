"""The lifecycle funnel and the repeat-sales index against pandas versions."""

from __future__ import annotations

import numpy as np
import pandas as pd

from estatelens.plans import cleaning as C
from estatelens.plans import reports as R
from tests.frames import assert_same_rows


def test_lifecycle_funnel(spark, sf001):
    clean = C.normalize_listing_drops(spark, sf001).toPandas()
    clean["url_key"] = clean.source_url.str.lower()
    clean = clean.sort_values(["url_key", "batch_id"])
    clean["prev_price"] = clean.groupby("url_key").price_egp.shift()
    seen = clean.prev_price.notna() | clean.duplicated("url_key")
    clean["seen"] = seen
    exp = clean.groupby("batch_id").apply(
        lambda g: pd.Series(
            dict(
                listings=len(g),
                new_listings=int((~g.seen).sum()),
                returning_listings=int(g.seen.sum()),
                price_changes=int((g.seen & (g.price_egp != g.prev_price)).sum()),
                price_cuts=int((g.seen & (g.price_egp < g.prev_price)).sum()),
            )
        ),
        include_groups=False,
    ).reset_index()
    got = C.listing_lifecycle_funnel(spark, sf001).toPandas()
    assert_same_rows(got, exp)


def test_repeat_sales_index(spark, sf001):
    e = R.price_history_enriched(spark, sf001).toPandas()
    e["week_start"] = pd.to_datetime(e.observed_date).dt.to_period("W-SUN").dt.start_time.dt.date
    e = e.sort_values(["listing_id", "week_start", "observed_date", "price_history_id"])
    weekly = e.groupby(["listing_id", "city", "week_start"]).tail(1).copy()
    weekly["price"] = weekly.price_egp.astype(float)
    weekly["prev"] = weekly.groupby("listing_id").price.shift()
    pairs = weekly[weekly.prev.notna()].copy()
    pairs["lr"] = np.log(pairs.price / pairs.prev)
    ch = pairs.groupby(["city", "week_start"]).lr.agg(["count", "mean"]).reset_index().sort_values(["city", "week_start"])
    ch["weekly_change"] = np.exp(ch["mean"])
    ch["index_value"] = 100 * np.exp(ch.groupby("city")["mean"].cumsum())
    exp = ch.rename(columns={"count": "pairs"})[["city", "week_start", "pairs", "weekly_change", "index_value"]]
    got = R.repeat_sales_price_index(spark, sf001).toPandas()
    assert_same_rows(got, exp, rel=1e-9)
