"""One record per property, merged from all its sightings.

A property can be posted under several URLs.  They are linked through shared site
ids, and through an equal description at an equal price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.text import UNKNOWN, UNTITLED, null_if_token, strip_ws
from estatelens.operators.normalize import SIGNATURE_COLUMNS, TEXT_DEFAULTS, usable_sightings, with_clean_text
from estatelens.operators.sightings import connected_components
from estatelens.session import work_folder


def _known(column: str) -> Column:
    """Whether a cleaned column says something about the property."""
    present = F.col(column).isNotNull()
    return present & ~F.col(column).isin(UNKNOWN, UNTITLED) if column in TEXT_DEFAULTS else present


def _states(raw: DataFrame) -> DataFrame:
    """What the valid drops say about each lower-cased URL: one row for each
    different description and price, with its sightings and the latest of them.

    Repeats are folded before their text is cleaned, and before any shuffle."""
    rows = usable_sightings(raw).withColumns(
        {"url_key": F.lower("source_url"), "site_id": null_if_token(strip_ws("source_listing_id"))}
    )
    folded = rows.groupBy("url_key", "site_id", *SIGNATURE_COLUMNS, "price_egp").agg(
        F.count("*").alias("sightings"),
        F.min("listing_date").alias("first_seen"),
        F.max(F.struct("listing_date", "source_url", "ingest_seq")).alias("latest"),
    )
    return with_clean_text(folded)


def _links(states: DataFrame) -> DataFrame:
    """Distinct (group, node) pairs: URLs with the same group are one property.
    Groups of a single URL are left out."""
    # Adding zero makes a negative zero equal to zero, as it is in comparisons.
    numbers = [(F.col(c) + F.lit(0.0)).alias(c) for c in ("area_sqm", "bedrooms", "bathrooms", "price_egp")]
    described = F.sha2(F.to_json(F.struct(*TEXT_DEFAULTS, *numbers)), 256)
    complete = F.forall(F.array(*[_known(c) for c in SIGNATURE_COLUMNS]), lambda known: known)
    groups = F.array(F.concat(F.lit("id "), "site_id"), F.when(complete, F.concat(F.lit("description "), described)))
    links = states.select(F.explode(groups).alias("group"), F.col("url_key").alias("node")).where("group IS NOT NULL")
    links = links.distinct()
    shared = links.groupBy("group").agg(F.count("*").alias("nodes")).where("nodes > 1")
    return links.join(shared, "group", "left_semi")


def consolidate_properties(raw: DataFrame) -> DataFrame:
    """One row per property over all valid drops.

    The price is that of its latest sighting; every other value comes from the
    latest sighting that knows it.  property_key is the smallest lower-cased URL."""
    folder = work_folder(raw.sparkSession, "sighting-states")
    states = _states(raw)
    states.write.parquet(folder)
    states = raw.sparkSession.read.schema(states.schema).parquet(folder)
    labels = connected_components(_links(states)).select(F.col("node").alias("url_key"), "label")
    # A URL's rows are brought together as they are: folded first, each would carry
    # its latest sighting once for every column.
    rows = states.repartition("url_key").join(labels, "url_key", "left").withColumn("property_key", F.coalesce("label", "url_key"))
    best = [F.max(F.when(_known(c), F.struct("latest", c))).alias(f"best_{c}") for c in SIGNATURE_COLUMNS]
    merged = rows.groupBy("property_key").agg(
        F.count_distinct("url_key").alias("urls"),
        F.sum("sightings").alias("sightings"),
        F.min("first_seen").alias("first_seen"),
        F.max(F.struct("latest", "price_egp", *SIGNATURE_COLUMNS)).alias("last"),
        *best,
    )
    # A column that no sighting knows is as the latest one has it.
    values = [F.coalesce(f"best_{c}.{c}", f"last.{c}").alias(c) for c in SIGNATURE_COLUMNS]
    return merged.select(
        "property_key", "urls", "sightings", "first_seen", F.col("last.latest.listing_date").alias("last_seen"),
        *values, "last.price_egp",
    )
