"""Hourly mean trade prices per crypto currency, emitted once per hour.

Sales and purchases stream from their landing folders.  Event time is the
trade's ``created_at``; an hour is emitted, and never revised, once the
watermark (latest event time minus the lateness allowance) has passed its
end.  Rows later than that are dropped by Spark's state cleanup.

A landed row whose currency is NULL is a clock tick: it moves event time
forward (for example to close the last hours at the end of an input) and
contributes to no hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from walletlake.schemas import TABLES
from walletlake.sinks.writers import read_or_none


def trade_points(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """(ts, currency, sale_price, purchase_price) from both trade tables."""
    s = sales.select(F.col("created_at").cast("timestamp").alias("ts"), "currency",
                     F.col("crypto_sale_price_amount").cast("double").alias("sale_price"),
                     F.lit(None).cast("double").alias("purchase_price"))
    p = purchases.select(F.col("created_at").cast("timestamp").alias("ts"),
                         F.col("purchase_currency").alias("currency"),
                         F.lit(None).cast("double").alias("sale_price"),
                         F.col("purchase_price_amount").cast("double").alias("purchase_price"))
    return s.unionByName(p)


def hourly_prices(points: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Watermarked hourly aggregate; works on batch frames too (no watermark effect)."""
    # Ticks are removed by a filter on an aggregate value: a filter on the
    # currency itself would be pushed through the aggregate and the watermark
    # into the file scan, and the ticks would never move event time.
    windowed = (points.withWatermark("ts", lateness)
                .groupBy(F.window("ts", "1 hour"), "currency")
                .agg(F.avg("sale_price").alias("sale_price"),
                     F.avg("purchase_price").alias("purchase_price"),
                     F.count(F.lit(1)).alias("trades"),
                     F.count("currency").alias("_priced"))
                .where(F.col("_priced") > 0))
    return windowed.select(F.col("window.start").cast("timestamp_ntz").alias("hour"), "currency",
                           "sale_price", "purchase_price", "trades")


def start_hourly_rates(spark: SparkSession, sales_dir: str, purchases_dir: str, output: str,
                       checkpoint: str, lateness: str = "1 hour",
                       files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    def read(path: str, table: str) -> DataFrame:
        reader = spark.readStream.schema(TABLES[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path)

    points = trade_points(read(sales_dir, "crypto_sales"), read(purchases_dir, "crypto_purchases"))
    writer = (hourly_prices(points, lateness).writeStream.outputMode("append")
              .format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def write_clock_tick(spark: SparkSession, sales_dir: str, at: dt.datetime) -> None:
    """Land one tick row (NULL currency) at event time ``at`` in the sales folder."""
    fields = TABLES["crypto_sales"].fieldNames()
    row = {f: None for f in fields}
    row["created_at"] = at
    spark.createDataFrame([row], TABLES["crypto_sales"]).write.mode("append").parquet(sales_dir)


def emitted_hours(spark: SparkSession, output: str) -> DataFrame:
    df = read_or_none(spark, output)
    if df is None:
        return spark.createDataFrame([], "hour timestamp_ntz, currency string, sale_price double, "
                                         "purchase_price double, trades long")
    return df.select("hour", "currency", "sale_price", "purchase_price", "trades")
