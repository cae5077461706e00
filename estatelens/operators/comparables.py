"""The listings most like each listing, for appraisals.

Listings of one city, type and area share their neighbours, so the search runs
over distinct areas, not listings.  Areas are cut into ranges that are searched
side by side; each range borrows from all others the few listings nearest to it."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import merge

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACE = ["city", "property_type"]
_FINEST = 1000  # ranges a city and type can have at most


def _enough(rows: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """Of each group the first rows in an order, as many as needed for k to be
    left whichever URL is then taken out."""
    of_url = Window.partitionBy(*group, "source_url").orderBy(*order)
    of_group = Window.partitionBy(*group).orderBy(*order)
    few = rows.withColumn("_n", F.row_number().over(of_url)).where(F.col("_n") <= k)
    return few.withColumn("_n", F.row_number().over(of_group)).where(F.col("_n") <= 2 * k).drop("_n")


def _with_ranges(shelf: DataFrame, areas_per_range: int) -> DataFrame:
    """The column range: the number of the range of areas that a row is in, and
    ranges: how many its city and type have."""
    steps = [i / _FINEST for i in range(1, _FINEST)]
    areas = shelf.select(*PLACE, "area").distinct().groupBy(*PLACE).agg(
        F.count("*").alias("n"), F.percentile_approx("area", steps, 10 * _FINEST).alias("steps")
    )
    ranges = F.least(F.ceil(F.col("n") / areas_per_range), F.lit(_FINEST)).cast("int")
    cuts = F.filter(
        F.transform("steps", lambda step, i: F.when((i + 1) * F.col("ranges") % _FINEST < F.col("ranges"), step)),
        lambda cut: cut.isNotNull(),
    )
    cut = areas.withColumn("ranges", ranges).select(*PLACE, F.array_distinct(cuts).alias("cuts"))
    number = F.size(F.filter("cuts", lambda c: c <= F.col("area")))
    return shelf.join(cut, PLACE).withColumns({"range": number, "ranges": F.size("cuts") + 1}).drop("cuts")


def _search(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For every own area of a range, the nearest listings of the whole city and
    type: as many as are needed whichever URL is taken out."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["area", "listing_id"])
        shelves = [(area, group.to_dict("records")) for area, group in rows.groupby("area")]

        def walk(places: range, area: int) -> Iterator[tuple[int, int, dict]]:
            for at in places:
                for row in shelves[at][1]:
                    yield abs(row["area"] - area), row["listing_id"], row

        found = []
        for at, (area, shelf) in enumerate(shelves):
            if not shelf[0]["own"]:
                continue
            near, of_url = [], {}
            for _, _, row in merge(walk(range(at, -1, -1), area), walk(range(at + 1, len(shelves)), area)):
                url = row["source_url"]
                of_url[url] = of_url.get(url, 0) + 1
                if of_url[url] <= k:
                    near.append({name: row[name] for name in ("listing_id", "source_url", "area", "price_egp", "price_per_sqm")})
                if len(near) == 2 * k:
                    break
            found.append((shelf[0]["city"], shelf[0]["property_type"], area, near))
        return pd.DataFrame(found, columns=[*PLACE, "area", "near"])

    return search


def comparable_listings(current: DataFrame, listing: DataFrame, k: int = 5, areas_per_range: int = 20_000) -> DataFrame:
    """The k listings of the same city and type, but another URL, that are
    nearest in area to each listing; of equally near ones those with the smaller
    id.  `current` are the current prices, `listing` holds the areas.

    Listings without an area have no comparables and are none.  The relation need
    not be mutual."""
    cents = (F.col("area_sqm") * 100).cast("long")
    rows = current.join(listing.where("area_sqm IS NOT NULL").select("listing_id", cents.alias("area")), "listing_id")
    columns = ["listing_id", "source_url", *PLACE, "area", "price_egp", "price_per_sqm"]
    shelf = _with_ranges(_enough(rows.select(*columns), [*PLACE, "area"], [F.col("listing_id")], k), areas_per_range)

    by_id, split = F.col("listing_id"), shelf.where("ranges > 1")
    lowest = _enough(split, [*PLACE, "range"], [F.col("area"), by_id], k)
    highest = _enough(split, [*PLACE, "range"], [F.desc("area"), by_id], k)
    below = F.when(F.col("range") > 0, F.sequence(F.lit(0), F.col("range") - 1))
    above = F.when(F.col("range") < F.col("ranges") - 1, F.sequence(F.col("range") + 1, F.col("ranges") - 1))
    lent = [part.withColumn("range", F.explode(to)) for part, to in ((lowest, below), (highest, above))]
    searched = shelf.withColumn("own", F.lit(True)).unionByName(lent[0].unionByName(lent[1]).withColumn("own", F.lit(False)))
    found = searched.drop("ranges").groupBy(*PLACE, "range").applyInPandas(
        _search(k),
        "city string, property_type string, area long, near array<struct<listing_id: long, source_url: string, "
        "area: long, price_egp: decimal(14,2), price_per_sqm: decimal(14,2)>>",
    )

    own = rows.select(by_id, F.col("source_url").alias("own_url"), *PLACE, "area")
    others = F.slice(F.filter("near", lambda n: n["source_url"] != F.col("own_url")), 1, k)
    ranked = own.join(found, [*PLACE, "area"]).select("listing_id", "area", F.posexplode(others).alias("at", "near"))
    return ranked.select(
        "listing_id",
        (F.col("at") + 1).alias("rank"),
        F.col("near.listing_id").alias("comparable_id"),
        ((F.col("near.area") - F.col("area")) / F.lit(100).cast("decimal(3,0)")).cast("decimal(11,2)").alias("area_difference"),
        F.col("near.price_egp").alias("comparable_price_egp"),
        F.col("near.price_per_sqm").alias("comparable_price_per_sqm"),
    )
