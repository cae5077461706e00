"""Schemas of raw, clean and warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns a raw drop must carry, and the ones it may carry.
REQUIRED_RAW_COLUMNS = (
    "title",
    "city",
    "district",
    "property_type",
    "price_egp",
    "area_sqm",
    "listing_date",
    "source_url",
)
OPTIONAL_RAW_COLUMNS = ("listing_id", "bedrooms", "bathrooms")

# The 11 raw listing columns in landing order (all text).
RAW_LISTING_COLUMNS = (
    "listing_id",
    "title",
    "city",
    "district",
    "property_type",
    "price_egp",
    "area_sqm",
    "bedrooms",
    "bathrooms",
    "listing_date",
    "source_url",
)

# raw_listings as landed: bookkeeping columns plus the 11 text columns.
RAW_DROP_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in RAW_LISTING_COLUMNS]
)

# Clean listing columns in their fixed order (batch_id first).
CLEAN_COLUMNS = (
    "batch_id",
    "source_listing_id",
    "title",
    "city",
    "district",
    "property_type",
    "price_egp",
    "area_sqm",
    "bedrooms",
    "bathrooms",
    "listing_date",
    "price_per_sqm",
    "source_url",
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("source_listing_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("price_egp", T.DoubleType()),
        T.StructField("area_sqm", T.DoubleType()),
        T.StructField("bedrooms", T.DoubleType()),
        T.StructField("bathrooms", T.DoubleType()),
        T.StructField("listing_date", T.DateType()),
        T.StructField("price_per_sqm", T.DoubleType()),
        T.StructField("source_url", T.StringType()),
    ]
)

MONEY = T.DecimalType(14, 2)
AREA = T.DecimalType(10, 2)


def _f(name, dtype, nullable=False):
    return T.StructField(name, dtype, nullable)


# The star schema.  Nullability follows the declared NOT NULL rules; Parquet
# does not enforce it, so check_warehouse_constraints reports violations.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_location": T.StructType(
        [
            _f("location_id", T.LongType()),
            _f("city", T.StringType()),
            _f("district", T.StringType()),
            _f("created_at", T.TimestampType()),
        ]
    ),
    "dim_property_type": T.StructType(
        [
            _f("property_type_id", T.LongType()),
            _f("property_type", T.StringType()),
            _f("created_at", T.TimestampType()),
        ]
    ),
    "dim_listing": T.StructType(
        [
            _f("listing_id", T.LongType()),
            _f("source_listing_id", T.StringType(), True),
            _f("source_url", T.StringType()),
            _f("title", T.StringType()),
            _f("location_id", T.LongType()),
            _f("property_type_id", T.LongType()),
            _f("area_sqm", AREA, True),
            _f("bedrooms", T.IntegerType(), True),
            _f("bathrooms", T.IntegerType(), True),
            _f("first_seen_date", T.DateType()),
            _f("last_seen_date", T.DateType()),
            _f("created_at", T.TimestampType()),
            _f("updated_at", T.TimestampType()),
        ]
    ),
    "fact_price_history": T.StructType(
        [
            _f("price_history_id", T.LongType()),
            _f("listing_id", T.LongType()),
            _f("observed_date", T.DateType()),
            _f("price_egp", MONEY),
            _f("price_per_sqm", MONEY, True),
            _f("created_at", T.TimestampType()),
        ]
    ),
}

WAREHOUSE_TABLES = tuple(WAREHOUSE_SCHEMAS)

# Natural keys of the warehouse tables.
UNIQUE_KEYS = {
    "dim_location": ("city", "district"),
    "dim_property_type": ("property_type",),
    "dim_listing": ("source_url",),
    "fact_price_history": ("listing_id", "observed_date"),
}
PRIMARY_KEYS = {
    "dim_location": "location_id",
    "dim_property_type": "property_type_id",
    "dim_listing": "listing_id",
    "fact_price_history": "price_history_id",
}
FOREIGN_KEYS = (
    ("dim_listing", "location_id", "dim_location", "location_id"),
    ("dim_listing", "property_type_id", "dim_property_type", "property_type_id"),
    ("fact_price_history", "listing_id", "dim_listing", "listing_id"),
)
