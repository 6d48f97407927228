"""Exchange trading rules: tradable pairs, a flat rule table, and drift
between the rules we apply and the exchange's.

The exchange catalogue is landed JSON: an object with a ``symbols`` array,
each symbol carrying an array of filter objects.  Filter values are kept as
strings, as the exchange publishes them, so '0.10' and '0.1' differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILTER = T.MapType(T.StringType(), T.StringType())
SYMBOL = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("baseAsset", T.StringType()),
    T.StructField("quoteAsset", T.StringType()),
    T.StructField("filters", T.ArrayType(FILTER)),
])
CATALOGUE = T.StructType([T.StructField("symbols", T.ArrayType(SYMBOL))])
LOCAL_RULES = T.StructType([T.StructField("symbol", T.StringType()),
                            T.StructField("filters", T.ArrayType(FILTER))])


def scan_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """One row per symbol from landed catalogue documents (one JSON object per file)."""
    docs = spark.read.schema(CATALOGUE).option("multiLine", True).json(path)
    return docs.select(F.explode("symbols").alias("s")).select("s.*")


def scan_local_rules(spark: SparkSession, path: str) -> DataFrame:
    """Our own rules: a JSON array of (symbol, filters) objects per file."""
    return spark.read.schema(LOCAL_RULES).option("multiLine", True).json(path)


def tradable(symbols: DataFrame, currencies: DataFrame) -> DataFrame:
    """TRADING symbols whose base and quote assets are both supported (``currencies.asset``)."""
    assets = currencies.select(F.col("asset")).distinct()
    return (symbols.where(F.col("status") == "TRADING")
            .join(assets.withColumnRenamed("asset", "baseAsset"), "baseAsset", "left_semi")
            .join(assets.withColumnRenamed("asset", "quoteAsset"), "quoteAsset", "left_semi")
            .select("symbol", F.col("baseAsset").alias("base"), F.col("quoteAsset").alias("quote")))


def _filter_of(kind: str) -> Column:
    """The first filter object of type ``kind`` (NULL when absent)."""
    return F.try_element_at(F.filter("filters", lambda f: f["filterType"] == F.lit(kind)), F.lit(1))


def rule_table(symbols: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Lot-size, market-lot-size and minimum-notional rules per BASE_QUOTE pair."""
    if wanted is not None:
        symbols = symbols.join(wanted.select("symbol").distinct(), "symbol", "left_semi")
    lot, market, notional = _filter_of("LOT_SIZE"), _filter_of("MARKET_LOT_SIZE"), _filter_of("MIN_NOTIONAL")

    def dec(m: Column, key: str) -> Column:
        return m[key].try_cast("decimal(36,8)")

    return symbols.select(
        F.concat_ws("_", "baseAsset", "quoteAsset").alias("pair"), "symbol",
        dec(lot, "minQty").alias("min_qty"), dec(lot, "maxQty").alias("max_qty"),
        dec(lot, "stepSize").alias("step_size"),
        dec(market, "minQty").alias("market_min_qty"), dec(market, "maxQty").alias("market_max_qty"),
        dec(market, "stepSize").alias("market_step_size"),
        dec(notional, "minNotional").alias("min_notional"),
        notional["applyToMarket"].try_cast("boolean").alias("notional_applies_to_market"),
        notional["avgPriceMins"].try_cast("int").alias("avg_price_mins"))


def rule_drift(local: DataFrame, exchange: DataFrame) -> DataFrame:
    """Each local (symbol, filter type): same, outdated, filter_missing or symbol_missing.

    Filters are compared as whole objects: their sorted entries must match.
    """
    def per_filter(df: DataFrame, name: str) -> DataFrame:
        return (df.select("symbol", F.explode("filters").alias("f"))
                .select("symbol", F.col("f")["filterType"].alias("filter_type"),
                        F.array_sort(F.map_entries("f")).alias(name)))

    mine = per_filter(local, "local_entries")
    theirs = per_filter(exchange, "exchange_entries")
    known = exchange.select("symbol").distinct().withColumn("listed", F.lit(True))
    joined = (mine.join(theirs, ["symbol", "filter_type"], "left")
              .join(known, "symbol", "left"))
    status = (F.when(F.col("listed").isNull(), F.lit("symbol_missing"))
              .when(F.col("exchange_entries").isNull(), F.lit("filter_missing"))
              .when(F.col("local_entries") == F.col("exchange_entries"), F.lit("same"))
              .otherwise(F.lit("outdated")))
    return joined.select("symbol", "filter_type", status.alias("status"),
                         F.to_json(F.map_from_entries("local_entries")).alias("local"),
                         F.to_json(F.map_from_entries("exchange_entries")).alias("exchange"))
