"""Readers for the claim tables as they land (Parquet, all claim fields text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CLAIM_FEED = "claim_feed"
CLAIM_FEED_LINES = "claim_feed_lines"
PROVINCE_ALIASES = "province_aliases"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named Parquet table.  Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_claim_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily claim extract rows: load columns plus fifteen raw text fields."""
    return read_table(spark, data_dir, CLAIM_FEED)


def read_claim_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of the weekly broker CSV files, unparsed."""
    return read_table(spark, data_dir, CLAIM_FEED_LINES)


def read_province_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup from a lower-case province spelling to a province name."""
    return read_table(spark, data_dir, PROVINCE_ALIASES)
