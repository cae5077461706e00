"""Validation, cleaning, coercion and deduplication of raw listing drops.

A drop is one `batch_id` (a day, yyyymmdd); its run date is that day.  The
operators work on any number of drops at once and never look at the clock.

Deduplication keeps "the latest" row per key by taking `max(struct(...))`
over the ordering columns followed by the payload.  That is an aggregate
with a map-side partial step, so a hot key (one sponsored listing may be a
tenth of all rows) is folded before the shuffle instead of being sorted in a
single window task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.dates import batch_date, parse_iso_date
from estatelens.functions.numbers import parse_plain_number
from estatelens.functions.text import (
    UNKNOWN,
    UNTITLED,
    clean_text,
    is_missing_text,
    null_if_token,
    strip_ws,
)
from estatelens.schemas import CLEAN_COLUMNS, OPTIONAL_RAW_COLUMNS, REQUIRED_RAW_COLUMNS
from estatelens.session import spread_rows

MISSING_COLUMNS_MESSAGE = "Missing required columns: "


class DropValidationError(ValueError):
    """A drop (or input) that must be rejected as a whole."""


def missing_required_columns(columns) -> list[str]:
    """Required raw columns absent from `columns`, sorted (case-sensitive)."""
    present = set(columns)
    return sorted(c for c in REQUIRED_RAW_COLUMNS if c not in present)


def require_columns(df: DataFrame) -> DataFrame:
    """Raise before any row is read when a required column is absent."""
    missing = missing_required_columns(df.columns)
    if missing:
        raise DropValidationError(MISSING_COLUMNS_MESSAGE + ", ".join(missing))
    return df


def with_optional_columns(df: DataFrame) -> DataFrame:
    """Absent optional columns (site id, room counts) become null text."""
    absent = {c: F.lit(None).cast("string") for c in OPTIONAL_RAW_COLUMNS if c not in df.columns}
    return df.withColumns(absent) if absent else df


def url_missing(col: str = "source_url") -> Column:
    """A URL is missing when null, a null token, or only whitespace."""
    return is_missing_text(col)


def failed_drops(raw: DataFrame) -> DataFrame:
    """Drops that must be rejected whole because a row lacks a source URL.

    Columns: batch_id, bad_rows, raw_rows.  One aggregate per drop; every
    row counts, including rows later dropped for price or area."""
    return (
        raw.groupBy("batch_id")
        .agg(
            F.count_if(url_missing()).alias("bad_rows"),
            F.count(F.lit(1)).alias("raw_rows"),
        )
        .where(F.col("bad_rows") > 0)
    )


def valid_drop_rows(raw: DataFrame) -> DataFrame:
    """Rows of the drops that pass URL validation.

    The failed-drop set has one row per drop at most, so the anti join is
    planned as a broadcast by adaptive execution once its size is known."""
    bad = raw.where(url_missing()).select("batch_id").distinct()
    return raw.join(bad, "batch_id", "left_anti")


def require_valid_drop(raw: DataFrame) -> None:
    """Eager whole-input check: raise when a required column is absent or
    any row lacks a source URL.  It runs as its own action on the unfiltered
    input, so no later filter or projection can skip it."""
    require_columns(raw)
    if not raw.where(url_missing()).isEmpty():
        raise DropValidationError("source_url is required for every listing")


def coerce_values(raw: DataFrame) -> DataFrame:
    """Typed values of every raw row: strict numbers, ISO dates with the
    drop's date as default, and the site id with null tokens as null."""
    raw = spread_rows(with_optional_columns(raw))
    parsed_date = parse_iso_date("listing_date")
    return raw.select(
        "ingest_seq",
        "batch_id",
        null_if_token("listing_id").alias("source_listing_id"),
        parse_plain_number("price_egp").alias("price_egp"),
        parse_plain_number("area_sqm").alias("area_sqm"),
        parse_plain_number("bedrooms").alias("bedrooms"),
        parse_plain_number("bathrooms").alias("bathrooms"),
        F.coalesce(parsed_date, batch_date("batch_id")).alias("listing_date"),
        parsed_date.isNull().alias("date_defaulted"),
    )


TEXT_DEFAULTS = {"title": UNTITLED, "city": UNKNOWN, "district": UNKNOWN, "property_type": UNKNOWN}


def usable_sightings(raw: DataFrame, validate: bool = True) -> DataFrame:
    """Sightings with a usable price and area, their numbers, dates and URLs
    parsed and their descriptive text as it came.

    Choosing the latest sighting needs no more than this, so the text of the
    others is never cleaned.  Keeps `ingest_seq` and `batch_id`.  With `validate`,
    rows of drops with a missing URL are removed first.  Price must be > 0 and
    area null or > 0."""
    require_columns(raw)
    raw = with_optional_columns(raw)
    if validate:
        raw = valid_drop_rows(raw)
    rows = raw.select(
        "ingest_seq",
        "batch_id",
        null_if_token("listing_id").alias("source_listing_id"),
        *TEXT_DEFAULTS,
        parse_plain_number("price_egp").alias("price_egp"),
        parse_plain_number("area_sqm").alias("area_sqm"),
        parse_plain_number("bedrooms").alias("bedrooms"),
        parse_plain_number("bathrooms").alias("bathrooms"),
        F.coalesce(parse_iso_date("listing_date"), batch_date("batch_id")).alias(
            "listing_date"
        ),
        strip_ws(null_if_token("source_url")).alias("source_url"),
    )
    return rows.where(
        (F.col("price_egp") > 0) & (F.col("area_sqm").isNull() | (F.col("area_sqm") > 0))
    )


def with_clean_text(rows: DataFrame) -> DataFrame:
    """Rows with those of the descriptive text columns that they have cleaned."""
    return rows.withColumns({c: clean_text(c, d) for c, d in TEXT_DEFAULTS.items() if c in rows.columns})


def clean_sightings(raw: DataFrame, validate: bool = True) -> DataFrame:
    """Cleaned and filtered sightings, before deduplication (see
    `usable_sightings`)."""
    return with_clean_text(usable_sightings(spread_rows(raw), validate))


def clean_titles_and_types(raw: DataFrame) -> DataFrame:
    """Cleaned title and property type of every raw row, whatever its other
    values and its drop are like."""
    return spread_rows(raw).select(
        "ingest_seq",
        "batch_id",
        clean_text("title", UNTITLED).alias("title"),
        clean_text("property_type", UNKNOWN).alias("property_type"),
    )


def latest_per_key(rows: DataFrame, keys: list[Column | str], key_names: list[str]) -> DataFrame:
    """Keep, per key, the row with the greatest listing_date, then
    source_url (case-sensitive), then ingest_seq."""
    order = ["listing_date", "source_url", "ingest_seq"]
    payload = [c for c in rows.columns if c not in order]
    winner = F.max(F.struct(*order, *payload)).alias("w")
    group_cols = [
        k.alias(n) if isinstance(k, Column) else F.col(k) for k, n in zip(keys, key_names)
    ]
    grouped = rows.groupBy(*group_cols).agg(winner)
    return grouped.select(*[F.col(f"w.{c}").alias(c) for c in rows.columns])


def with_price_per_sqm(df: DataFrame) -> DataFrame:
    """Price ÷ area, unrounded; null without an area."""
    return df.withColumn("price_per_sqm", F.try_divide(F.col("price_egp"), F.col("area_sqm")))


def dedupe_by_url(rows: DataFrame) -> DataFrame:
    """One row per drop and lower-cased URL."""
    return latest_per_key(
        rows, ["batch_id", F.lower(F.col("source_url"))], ["_batch", "_url_key"]
    )


def normalize_listing_drops(
    raw: DataFrame, keep_ingest_seq: bool = False, validate: bool = True
) -> DataFrame:
    """Validate and clean every drop into typed clean listings, one row per
    drop and lower-cased URL; drops with a missing URL yield nothing.

    `validate=False` skips the per-drop URL check for input that was
    already validated eagerly (see `require_valid_drop`)."""
    latest = dedupe_by_url(usable_sightings(raw, validate=validate))
    clean = with_price_per_sqm(with_clean_text(latest))
    cols = list(CLEAN_COLUMNS) + (["ingest_seq"] if keep_ingest_seq else [])
    return clean.select(*cols)


def clean_listing_text(raw: DataFrame) -> DataFrame:
    """Every distinct raw value of the four descriptive columns with its
    cleaned form.  Columns: column_name, raw_text, clean_text."""
    stacked = raw.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text"))
                    for c in ("title", "city", "district", "property_type")
                ]
            )
        ).alias("v")
    ).select("v.*").distinct()
    return stacked.select(
        "column_name",
        "raw_text",
        F.when(F.col("column_name") == "title", clean_text("raw_text", UNTITLED))
        .otherwise(clean_text("raw_text", UNKNOWN))
        .alias("clean_text"),
    )


def rejected_sightings(raw: DataFrame) -> DataFrame:
    """Rows that cleaning drops, with the reason: 'drop_failed' for every
    row of a failed drop, else 'price' or 'area'.  Rows lost only to the URL
    dedupe are not rejected."""
    bad = raw.where(url_missing()).select("batch_id").distinct().withColumn("_failed", F.lit(True))
    price = parse_plain_number("price_egp")
    area = parse_plain_number("area_sqm")
    reason = (
        F.when(F.col("_failed"), F.lit("drop_failed"))
        .when(price.isNull() | (price <= 0), F.lit("price"))
        .when(area.isNotNull() & (area <= 0), F.lit("area"))
    )
    return (
        raw.join(bad, "batch_id", "left")
        .select(
            "ingest_seq",
            "batch_id",
            reason.alias("reason"),
            F.col("price_egp").alias("price_text"),
            F.col("area_sqm").alias("area_text"),
        )
        .where(F.col("reason").isNotNull())
    )


def drop_quality_summary(raw: DataFrame) -> DataFrame:
    """One quality line per drop."""
    raw = spread_rows(with_optional_columns(raw))
    price = parse_plain_number("price_egp")
    area = parse_plain_number("area_sqm")
    good_price = price.isNotNull() & (price > 0)
    counts = raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(url_missing()).alias("missing_urls"),
        F.count_if(price.isNull() | (price <= 0)).alias("bad_price"),
        F.count_if(good_price & area.isNotNull() & (area <= 0)).alias("bad_area"),
        F.count_if(parse_iso_date("listing_date").isNull()).alias("defaulted_dates"),
    )
    # Clean rows are one per drop and lower-cased URL among the rows that
    # pass the price and area filters in valid drops; counting them needs
    # no text cleaning.
    kept = valid_drop_rows(raw).where(
        good_price & (area.isNull() | (area > 0))
    )
    clean = (
        kept.select("batch_id", F.lower(strip_ws(null_if_token("source_url"))).alias("k"))
        .distinct()
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("clean_rows"))
    )
    return counts.join(clean, "batch_id", "left").select(
        "batch_id",
        "raw_rows",
        "missing_urls",
        (F.col("missing_urls") == 0).alias("passed"),
        "bad_price",
        "bad_area",
        "defaulted_dates",
        F.coalesce(F.col("clean_rows"), F.lit(0).cast("bigint")).alias("clean_rows"),
    )


def latest_sighting_per_url(raw: DataFrame, per_drop: bool = False) -> DataFrame:
    """Across all valid drops at once, or with `per_drop` in each of them, the
    latest clean sighting per lower-cased URL; the winner keeps its own casing."""
    rows = usable_sightings(raw).select(
        "ingest_seq", "batch_id", "title", "city", "price_egp", "area_sqm", "listing_date",
        "source_url",
    )
    latest = dedupe_by_url(rows) if per_drop else latest_per_key(rows, [F.lower(F.col("source_url"))], ["_url_key"])
    return with_price_per_sqm(with_clean_text(latest)).select(
        "source_url",
        "batch_id",
        "ingest_seq",
        "title",
        "city",
        "price_egp",
        "area_sqm",
        "listing_date",
        "price_per_sqm",
    )


def dedupe_by_listing_id(raw: DataFrame) -> DataFrame:
    """Within each drop, the latest clean sighting per site listing id
    (exact); sightings without an id are all kept."""
    rows = usable_sightings(raw).select(
        "ingest_seq", "batch_id", "source_listing_id", "source_url", "listing_date", "price_egp"
    )
    with_id = rows.where(F.col("source_listing_id").isNotNull())
    without_id = rows.where(F.col("source_listing_id").isNull())
    kept = latest_per_key(with_id, ["batch_id", "source_listing_id"], ["_batch", "_id"])
    cols = ["ingest_seq", "batch_id", "source_listing_id", "source_url", "listing_date", "price_egp"]
    return kept.select(*cols).unionByName(without_id.select(*cols))


SIGNATURE_COLUMNS = ("title", "city", "district", "property_type", "area_sqm", "bedrooms", "bathrooms")


def dedupe_by_signature(raw: DataFrame) -> DataFrame:
    """Within each drop, the latest clean sighting per property signature
    (cleaned text, area and room counts; nulls match nulls)."""
    rows = clean_sightings(raw)
    # Grouping treats nulls as equal, which is the signature's rule.
    keys = ["batch_id", *SIGNATURE_COLUMNS]
    kept = latest_per_key(rows, keys, [f"_k{i}" for i in range(len(keys))])
    return kept.select("ingest_seq", "batch_id", "source_url", "title", "listing_date", "price_egp")


def late_sightings(raw: DataFrame, max_lag: int = 7) -> DataFrame:
    """Rows whose parsed listing date is more than `max_lag` days before the
    drop's date; defaulted dates are never late."""
    parsed = parse_iso_date("listing_date")
    days = F.datediff(batch_date("batch_id"), parsed)
    return raw.select(
        "ingest_seq", "batch_id", parsed.alias("listing_date"), days.alias("days_late")
    ).where(F.col("listing_date").isNotNull() & (F.col("days_late") > max_lag))


def check_inputs(spark, inputs: dict[str, DataFrame]) -> DataFrame:
    """One line per named input: the required columns it lacks and the
    error a load of it raises (before reading any row)."""
    lines = []
    for name, df in inputs.items():
        try:
            require_columns(df)
            lines.append((name, "", None))
        except DropValidationError as exc:
            lines.append((name, ", ".join(missing_required_columns(df.columns)), str(exc)))
    return spark.createDataFrame(lines, "input_name string, missing string, message string")
