"""Repairing a warehouse whose tables break their unique and foreign-key rules.

The result is as if the rows had been loaded in the order of their ids: rows
with equal natural keys become one row under the smallest id, and references
follow.  Location and type ids are rewritten first, then listing ids, because
listings merge after their places and types have."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.text import UNKNOWN
from estatelens.schemas import PRIMARY_KEYS, UNIQUE_KEYS, WAREHOUSE_SCHEMAS


@dataclass
class Repair:
    tables: dict[str, DataFrame]
    quarantined: DataFrame  # rows of the price history, with the reason


def _merged(dim: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """A small dimension with one row for each natural key, and for every id of
    it the one that is kept (`id`, `kept`)."""
    keys, id_column = list(UNIQUE_KEYS[table]), PRIMARY_KEYS[table]
    others = [c for c in dim.columns if c not in (*keys, id_column)]
    first = dim.groupBy(*keys).agg(F.min(F.struct(id_column, *others)).alias("first"))
    kept = first.select(f"first.{id_column}", *keys, *[f"first.{c}" for c in others])
    ids = dim.join(kept.select(*keys, F.col(id_column).alias("kept")), keys).select(F.col(id_column).alias("id"), "kept")
    return kept, ids


def _mend_references(
    listings: DataFrame, dim: DataFrame, table: str, new_id: int
) -> tuple[DataFrame, DataFrame]:
    """Listings that refer to rows of the merged dimension only, and that
    dimension.  References to nothing go to the row whose keys are all Unknown; if
    there is none, it is added when needed, as old as the oldest such listing."""
    keys, id_column = UNIQUE_KEYS[table], PRIMARY_KEYS[table]
    kept, ids = _merged(dim, table)
    joined = listings.join(ids.withColumnRenamed("id", id_column), id_column, "left")
    unknown = kept.where(F.forall(F.array(*keys), lambda key: key == UNKNOWN)).select(id_column).first()
    if unknown is None:
        lost = joined.where("kept IS NULL").agg(F.min("created_at").alias("created_at")).where("created_at IS NOT NULL")
        named = {key: F.lit(UNKNOWN) for key in keys}
        kept = kept.unionByName(lost.withColumns({id_column: F.lit(new_id).cast("long"), **named}))
    fallback = F.lit(new_id if unknown is None else unknown[0])
    return joined.withColumn(id_column, F.coalesce("kept", fallback)).drop("kept"), kept


def _merge_listings(listings: DataFrame) -> DataFrame:
    """One row for each exact URL: first seen as its smallest id has it, last
    seen at the greatest date, all else (nulls too) from the greatest id."""
    founding = ("source_listing_id", "first_seen_date", "created_at")
    latest = ("title", "location_id", "property_type_id", "area_sqm", "bedrooms", "bathrooms")
    merged = listings.groupBy("source_url").agg(
        F.min(F.struct("listing_id", *founding)).alias("first"),
        F.max(F.struct("listing_id", *latest)).alias("last"),
        F.max("last_seen_date").alias("last_seen_date"),
        F.max("updated_at").alias("updated_at"),
    )
    columns = {c: F.col(f"first.{c}") for c in ("listing_id", *founding)} | {c: F.col(f"last.{c}") for c in latest}
    return merged.withColumns(columns).select(*WAREHOUSE_SCHEMAS["dim_listing"].names)


def repair_tables(tables: dict[str, DataFrame], next_id: int) -> Repair:
    """The four tables without repeated keys and lost references.

    Ids must be unique within each table, and required values present, but for
    the price history: its rows that lack one, or whose listing doesn't exist, are
    quarantined.  Ids from `next_id` on are free for new rows."""
    listings, locations = _mend_references(tables["dim_listing"], tables["dim_location"], "dim_location", next_id)
    listings, types = _mend_references(listings, tables["dim_property_type"], "dim_property_type", next_id)
    merged = _merge_listings(listings)
    kept = merged.select("source_url", F.col("listing_id").alias("kept"))
    ids = tables["dim_listing"].select("listing_id", "source_url").join(kept, "source_url").select("listing_id", "kept")

    schema = WAREHOUSE_SCHEMAS["fact_price_history"]
    incomplete = F.greatest(*[F.col(f.name).isNull() for f in schema.fields if not f.nullable])
    reason = F.when(incomplete, "a required value is missing").when(F.col("kept").isNull(), "the listing does not exist")
    facts = tables["fact_price_history"].join(ids, "listing_id", "left").withColumn("reason", reason)
    sound = facts.where("reason IS NULL").groupBy(F.col("kept").alias("listing_id"), "observed_date").agg(
        F.min(F.struct("price_history_id", "created_at")).alias("first"),
        F.max(F.struct("price_history_id", "price_egp", "price_per_sqm")).alias("last"),
    )
    history = sound.select(
        "first.price_history_id", "listing_id", "observed_date", "last.price_egp", "last.price_per_sqm", "first.created_at"
    )
    return Repair(
        {"dim_location": locations, "dim_property_type": types, "dim_listing": merged, "fact_price_history": history},
        facts.where("reason IS NOT NULL").select(*schema.names, "reason"),
    )
