"""Readers for the landed tables of a data folder (one Parquet per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """`<folder>/<name>.parquet` as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listing sightings as landed."""
    return read_table(spark, folder, "raw_listings")


def result_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched search-result pages."""
    return read_table(spark, folder, "result_pages")


def warehouse_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four star-schema tables as landed in `folder`."""
    from estatelens.schemas import WAREHOUSE_TABLES

    return {name: read_table(spark, folder, name) for name in WAREHOUSE_TABLES}
