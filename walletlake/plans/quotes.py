"""Live price quotes: USD price per asset and minute snapshots.

Quotes are a small dimension (one row per currency pair), so they are
reduced to one row per pair and broadcast to the fact tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake import config as cfg
from walletlake.functions.money import as_double, reciprocal
from walletlake.functions.timefn import trunc_ts, ts_literal
from walletlake.session import new_run_folder
from walletlake.sinks.writers import sink_overwrite
from walletlake.sources.tables import Tables


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """One quote per (base, quote) pair: the most recently updated."""
    return (quotes.groupBy("base_currency", "quote_currency")
            .agg(F.max_by(F.struct("buy_price", "sell_price", "updated_at"), "updated_at").alias("q"))
            .select("base_currency", "quote_currency", "q.buy_price", "q.sell_price",
                    "q.updated_at"))


def usd_prices(quotes: DataFrame, assets: list[str] | None = None) -> DataFrame:
    """(asset, usd_price, source): direct quote, else 1 / inverse quote, else 1.

    More than one quote in the same direction for an asset raises an error.
    """
    direct = (quotes.where(F.col("quote_currency") == cfg.USD)
              .groupBy(F.col("base_currency").alias("asset"))
              .agg(F.count(F.lit(1)).alias("n_direct"), F.first("buy_price").alias("direct")))
    inverse = (quotes.where(F.col("base_currency") == cfg.USD)
               .groupBy(F.col("quote_currency").alias("asset"))
               .agg(F.count(F.lit(1)).alias("n_inverse"), F.first("buy_price").alias("inverse")))
    if assets is None:
        names = (quotes.select(F.col("base_currency").alias("asset"))
                 .unionByName(quotes.select(F.col("quote_currency").alias("asset")))
                 .where(F.col("asset") != cfg.USD).distinct())
    else:
        names = quotes.sparkSession.createDataFrame([(a,) for a in assets], "asset string")
    joined = names.join(direct, "asset", "left").join(inverse, "asset", "left")
    ambiguous = (F.coalesce("n_direct", F.lit(0)) > 1) | (F.coalesce("n_inverse", F.lit(0)) > 1)
    price = (F.when(ambiguous, F.raise_error(F.concat(F.lit("several quotes for "), "asset")))
             .when(F.col("n_direct") >= 1, as_double("direct"))
             .when(F.col("n_inverse") >= 1, reciprocal("inverse"))
             .otherwise(F.lit(1.0)))
    source = (F.when(F.col("n_direct") >= 1, F.lit("direct"))
              .when(F.col("n_inverse") >= 1, F.lit("inverse")).otherwise(F.lit("default")))
    return joined.select("asset", price.cast("double").alias("usd_price"), source.alias("source"))


def quote_usd_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return usd_prices(Tables(spark, source_dir).price_quotes)


def time_parts(ts: Column, with_minute: bool) -> list[Column]:
    parts = [F.year(ts).alias("year"), F.month(ts).alias("month"),
             F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour")]
    if with_minute:
        parts.append(F.minute(ts).alias("minute"))
    return parts


def quote_snapshot(quotes: DataFrame, as_of) -> DataFrame:
    """USD-quoted pairs stamped with ``as_of`` truncated to the minute."""
    minute = trunc_ts(ts_literal(as_of), "minute")
    usd_side = (F.col("base_currency") == cfg.USD) | (F.col("quote_currency") == cfg.USD)
    asset = F.when(F.col("base_currency") == cfg.USD, F.col("quote_currency")).otherwise(
        F.col("base_currency"))
    return quotes.where(usd_side).select(
        asset.alias("asset"), "base_currency", "quote_currency", "buy_price", "sell_price",
        minute.alias("as_of_minute"), *time_parts(minute, True))


def export_quote_snapshot(quotes: DataFrame, as_of, target: str) -> DataFrame:
    """Write the minute snapshot partitioned by time and asset; a rerun replaces it.

    Returns that minute's rows read back from the export.
    """
    minute = as_datetime(as_of).replace(second=0, microsecond=0)
    parts = {"year": minute.year, "month": minute.month, "day": minute.day,
             "hour": minute.hour, "minute": minute.minute}
    # The whole minute is written anew, so an asset that is no longer quoted goes.
    folder = "/".join(f"{name}={value}" for name, value in parts.items())
    sink_overwrite(quote_snapshot(quotes, as_of).drop(*parts), f"{target}/{folder}", ["asset"])
    back = quotes.sparkSession.read.option("basePath", target).parquet(target)
    for name, value in parts.items():
        back = back.where(F.col(name) == F.lit(value))
    return back.select("asset", "base_currency", "quote_currency", "buy_price", "sell_price",
                       "as_of_minute", *[F.col(c).cast("int").alias(c) for c in parts])


def as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def _default_as_of(quotes: DataFrame) -> dt.datetime:
    return quotes.agg(F.max("updated_at")).first()[0]


def quote_minute_snapshot(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Snapshot of USD quotes at ``as_of`` (default: the latest quote update)."""
    quotes = Tables(spark, source_dir).price_quotes
    as_of = as_of or _default_as_of(quotes)
    target = f"{new_run_folder(spark, 'quote_minute_snapshot')}/quotes"
    return export_quote_snapshot(quotes, as_of, target)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
QUOTE_USD_PRICE_SQL = """
WITH assets AS (
    SELECT base_currency AS asset FROM price_quotes UNION SELECT quote_currency FROM price_quotes),
d AS (SELECT base_currency AS asset, count(*) AS n, max(buy_price) AS p
      FROM price_quotes WHERE quote_currency = 'USD' GROUP BY 1),
i AS (SELECT quote_currency AS asset, count(*) AS n, max(buy_price) AS p
      FROM price_quotes WHERE base_currency = 'USD' GROUP BY 1)
SELECT a.asset,
       CASE WHEN d.n >= 1 THEN CAST(d.p AS DOUBLE)
            WHEN i.n >= 1 THEN CASE WHEN i.p <> 0 THEN 1.0 / CAST(i.p AS DOUBLE) END
            ELSE 1.0 END AS usd_price,
       CASE WHEN d.n >= 1 THEN 'direct' WHEN i.n >= 1 THEN 'inverse' ELSE 'default' END AS source
FROM assets a LEFT JOIN d USING (asset) LEFT JOIN i USING (asset)
WHERE a.asset <> 'USD'
"""

QUOTE_MINUTE_SNAPSHOT_SQL = """
WITH t AS (SELECT date_trunc('minute', max(updated_at)) AS m FROM price_quotes)
SELECT CASE WHEN base_currency = 'USD' THEN quote_currency ELSE base_currency END AS asset,
       base_currency, quote_currency, buy_price, sell_price, t.m AS as_of_minute,
       year(t.m) AS year, month(t.m) AS month, day(t.m) AS day, hour(t.m) AS hour,
       minute(t.m) AS minute
FROM price_quotes, t WHERE base_currency = 'USD' OR quote_currency = 'USD'
"""
