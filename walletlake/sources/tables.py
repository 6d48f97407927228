"""Typed access to the raw tables of one landing folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.schemas import TABLES


def scan_table(spark: SparkSession, path: str, schema=None, partition: dict | None = None) -> DataFrame:
    """Read a Parquet table, optionally one partition of it.

    Partition values become filters on the partition columns, so Spark prunes
    the directories instead of reading them; a partition with no files gives
    an empty frame rather than an error.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    for column, value in (partition or {}).items():
        df = df.where(F.col(column) == F.lit(value))
    return df


class Tables:
    """The raw tables under ``root`` (``<root>/<name>.parquet``), read lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return scan_table(self.spark, f"{self.root}/{name}.parquet", TABLES.get(name))

    @cached_property
    def activities(self) -> DataFrame:
        return self.read("activities")

    @cached_property
    def app_users(self) -> DataFrame:
        return self.read("app_users")

    @cached_property
    def user_accounts(self) -> DataFrame:
        return self.read("user_accounts")

    @cached_property
    def crypto_purchases(self) -> DataFrame:
        return self.read("crypto_purchases")

    @cached_property
    def crypto_sales(self) -> DataFrame:
        return self.read("crypto_sales")

    @cached_property
    def trade_fees(self) -> DataFrame:
        return self.read("trade_fees")

    @cached_property
    def wallets(self) -> DataFrame:
        return self.read("wallets")

    @cached_property
    def price_quotes(self) -> DataFrame:
        return self.read("price_quotes")

    @cached_property
    def card_requests(self) -> DataFrame:
        return self.read("card_requests")

    @cached_property
    def card_feed_lines(self) -> DataFrame:
        return self.read("card_feed_lines")

    @cached_property
    def attribution_events(self) -> DataFrame:
        return self.read("attribution_events")

    @cached_property
    def fx_sheet_rows(self) -> DataFrame:
        return self.read("fx_sheet_rows")
