"""A drop with a value too large for its column fails alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from estatelens.plans.loading import replay_drops
from estatelens.plans.warehouse import copy_of_warehouse
from estatelens.sources.tables import raw_listings


def test_replay_goes_on_past_an_oversized_price(spark, sf0001):
    raw = raw_listings(spark, sf0001).where(F.col("batch_id").isin(20250101, 20250102))
    # An invented price beyond decimal(14,2), in the first drop only.
    price = F.when(F.col("batch_id") == 20250101, F.lit("9e15")).otherwise(F.col("price_egp"))
    store = copy_of_warehouse(spark, sf0001)
    results = replay_drops(store, raw.withColumn("price_egp", price))
    assert [r.status for r in results] == ["failed", "loaded"]
    assert store.load_log().where("status = 'failed'").count() == 1
