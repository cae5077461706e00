"""Listings from fetched search-result pages.

The only Python step is the card parser, run once per page batch with
`mapInPandas` (a few pages at a time, no per-row UDF).  It emits one narrow row per
card; deduplication, validation, the per-search page cut-off, ids, locations
and numbers are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions.dates import utc_date
from estatelens.functions.numbers import parse_card_number
from estatelens.session import bound_batches, ship_package, spread_rows
from estatelens.functions.text import UNKNOWN
from estatelens.functions.urls import (
    SOURCE_ID_PREFIX,
    city_from_location,
    district_from_location,
    source_id_from_link,
    with_page_parameter,
)

CARD_SCHEMA = T.StructType(
    [
        T.StructField("start_idx", T.LongType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("card_idx", T.IntegerType()),
        T.StructField("card_html", T.StringType()),
        T.StructField("href", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("location_text", T.StringType()),
        T.StructField("type_text", T.StringType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("area_text", T.StringType()),
        T.StructField("bedrooms_text", T.StringType()),
        T.StructField("bathrooms_text", T.StringType()),
    ]
)

FIELD_COLUMNS = (
    "href",
    "title",
    "location_text",
    "type_text",
    "price_text",
    "area_text",
    "bedrooms_text",
    "bathrooms_text",
)


# Pages whose cards a task holds at once; a batch may have hundreds of pages.
PAGES_AT_ONCE = 50


def _card_parser(with_html: bool):
    def parse_batches(batches):
        import pandas as pd

        from estatelens.functions.html_cards import page_cards

        columns = [f.name for f in CARD_SCHEMA.fields]
        for batch in batches:
            for low in range(0, len(batch), PAGES_AT_ONCE):
                pdf = batch.iloc[low : low + PAGES_AT_ONCE]
                rows = []
                for start_idx, page_number, fetched_at, page in zip(
                    pdf["start_idx"], pdf["page_number"], pdf["fetched_at"], pdf["html"]
                ):
                    for idx, card_html, fields in page_cards(page, with_html):
                        rows.append(
                            (start_idx, page_number, fetched_at, idx, card_html)
                            + tuple(fields[c] for c in FIELD_COLUMNS)
                        )
                yield pd.DataFrame(rows, columns=columns)

    return parse_batches


def cards(pages: DataFrame, with_html: bool = False) -> DataFrame:
    """One row per card per page, with the raw text of its fields.

    Pages repeated in the input are copies, so repeated cards are dropped
    after parsing (on the narrow card rows, not on the page HTML)."""
    ship_package(pages.sparkSession)
    bound_batches(pages.sparkSession)
    parsed = spread_rows(pages.select("start_idx", "page_number", "fetched_at", "html")).mapInPandas(
        _card_parser(with_html), CARD_SCHEMA
    )
    return parsed.dropDuplicates(["start_idx", "page_number", "card_idx"])


def valid_flag() -> F.Column:
    """A card is valid when its link and title are non-empty."""
    return (
        F.col("href").isNotNull()
        & (F.col("href") != "")
        & F.col("title").isNotNull()
        & (F.col("title") != "")
    )


def card_fields(card_rows: DataFrame) -> DataFrame:
    """The raw field texts of every card with its validity."""
    return card_rows.select(
        "start_idx", "page_number", "card_idx", *FIELD_COLUMNS, valid_flag().alias("valid")
    )


def valid_cards(card_rows: DataFrame) -> DataFrame:
    """Cards with a non-empty link and title."""
    return card_rows.where(valid_flag())


def derive_source_ids(card_rows: DataFrame, prefix: str = SOURCE_ID_PREFIX) -> DataFrame:
    """Each distinct valid card link with the site id derived from it."""
    hrefs = valid_cards(card_rows).select("href").distinct()
    return hrefs.select("href", source_id_from_link(F.col("href"), prefix).alias("listing_id"))


def split_card_locations(card_rows: DataFrame) -> DataFrame:
    """Each distinct location text of valid cards, split into district and city."""
    texts = valid_cards(card_rows).select("location_text").distinct()
    loc = F.col("location_text")
    return texts.select(
        "location_text",
        district_from_location(loc).alias("district"),
        city_from_location(loc).alias("city"),
    )


NUMBER_FIELDS = ("price_text", "area_text", "bedrooms_text", "bathrooms_text")


def parse_card_numbers(card_rows: DataFrame) -> DataFrame:
    """Each distinct number text of valid cards, tagged by field, parsed."""
    stacked = valid_cards(card_rows).select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("text")) for c in NUMBER_FIELDS])
        ).alias("v")
    ).select("v.*")
    texts = stacked.where(F.col("text").isNotNull()).distinct()
    return texts.select("field", "text", parse_card_number(F.col("text")).alias("value"))


def kept_pages(pages: DataFrame, card_rows: DataFrame) -> DataFrame:
    """Per search, the pages before the first page without a valid card (a
    missing page counts as one), with their valid-card counts.

    Only pages with valid cards are ranked; a page is kept when its number
    equals its rank, i.e. no empty or missing page came before it.  The
    window is per search, bounded by its page count."""
    counts = (
        valid_cards(card_rows)
        .groupBy("start_idx", "page_number")
        .agg(F.count(F.lit(1)).alias("valid_cards"))
    )
    present = pages.select("start_idx", "page_number").distinct()
    ranked = counts.join(present, ["start_idx", "page_number"], "left_semi").where(
        F.col("page_number") >= 1
    )
    w = Window.partitionBy("start_idx").orderBy("page_number")
    return (
        ranked.withColumn("_rank", F.row_number().over(w))
        .where(F.col("page_number") == F.col("_rank"))
        .select("start_idx", "page_number", "valid_cards")
    )


def extract_listings(pages: DataFrame, card_rows: DataFrame, prefix: str = SOURCE_ID_PREFIX) -> DataFrame:
    """Raw listing rows from the valid cards of the kept pages."""
    kept = kept_pages(pages, card_rows).select("start_idx", "page_number")
    rows = valid_cards(card_rows).join(kept, ["start_idx", "page_number"], "left_semi")
    loc = F.col("location_text")
    type_text = F.col("type_text")
    return rows.select(
        "start_idx",
        "page_number",
        "card_idx",
        source_id_from_link(F.col("href"), prefix).alias("listing_id"),
        "title",
        city_from_location(loc).alias("city"),
        district_from_location(loc).alias("district"),
        F.when(type_text.isNull() | (type_text == ""), F.lit(UNKNOWN))
        .otherwise(type_text)
        .alias("property_type"),
        parse_card_number(F.col("price_text")).alias("price_egp"),
        parse_card_number(F.col("area_text")).alias("area_sqm"),
        parse_card_number(F.col("bedrooms_text")).alias("bedrooms"),
        parse_card_number(F.col("bathrooms_text")).alias("bathrooms"),
        utc_date(F.col("fetched_at")).alias("listing_date"),
        F.col("href").alias("source_url"),
    )


def card_extraction_yield(pages: DataFrame, card_rows: DataFrame) -> DataFrame:
    """Per search: pages fetched and kept, all cards, valid cards on kept pages."""
    fetched = (
        pages.select("start_idx", "page_number")
        .distinct()
        .groupBy("start_idx")
        .agg(F.count(F.lit(1)).alias("pages_fetched"))
    )
    kept = kept_pages(pages, card_rows).groupBy("start_idx").agg(
        F.count(F.lit(1)).alias("pages_kept"), F.sum("valid_cards").alias("valid_cards")
    )
    all_cards = card_rows.groupBy("start_idx").agg(F.count(F.lit(1)).alias("cards"))
    zero = F.lit(0).cast("bigint")
    return (
        fetched.join(kept, "start_idx", "left")
        .join(all_cards, "start_idx", "left")
        .select(
            "start_idx",
            "pages_fetched",
            F.coalesce("pages_kept", zero).alias("pages_kept"),
            F.coalesce("cards", zero).alias("cards"),
            F.coalesce("valid_cards", zero).alias("valid_cards"),
        )
    )


def listing_card_exposure(listings: DataFrame) -> DataFrame:
    """Per link as written: cards, distinct pages, first and last day shown."""
    per_page = listings.groupBy("source_url", "start_idx", "page_number").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("listing_date").alias("first"),
        F.max("listing_date").alias("last"),
    )
    return per_page.groupBy("source_url").agg(
        F.sum("n").alias("cards"),
        F.count(F.lit(1)).alias("pages"),
        F.min("first").alias("first_shown"),
        F.max("last").alias("last_shown"),
    )


def expand_page_urls(pages: DataFrame, max_pages: int = 5) -> DataFrame:
    """Each search's start URL set to pages 1..max_pages."""
    searches = pages.select("start_idx", "start_url").distinct()
    expanded = searches.select(
        "start_idx",
        "start_url",
        F.explode(F.sequence(F.lit(1), F.lit(max_pages))).alias("page_number"),
    )
    return expanded.select(
        "start_idx",
        F.col("page_number").cast("int").alias("page_number"),
        with_page_parameter(F.col("start_url"), F.col("page_number")).alias("page_url"),
    )
