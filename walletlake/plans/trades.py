"""Customers' crypto trades: realised gains by oldest lots first, and what lot sizes leave unexecuted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletlake import config as cfg
from walletlake.functions.money import as_double
from walletlake.functions.timefn import hour_of, month_of
from walletlake.session import new_run_folder
from walletlake.sources.tables import Tables

KEY = ["user_id", "currency"]


def exact(c) -> Column:
    """Units with all decimals, one digit short of the widest type so that a difference keeps them."""
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(37,8)")


def unit_ranges(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per trade with the range of units (``start``, ``end``] that it adds or takes.

    The units that a user ever bought of a currency form a line, oldest first.  A purchase
    covers the next piece of it, and so does a sale, because sales take the oldest
    units left.  A sale that asks for more than is left takes what there is; the
    shortfall is never made up.  The shortfall so far is the highest value that demand
    minus supply has reached.

    Running values are taken within an hour first and then over the hours, so one
    very busy user never lands in one task: a task sorts one hour of a user's trades, or one row per hour.
    """
    bought = purchases.dropDuplicates(["purchase_id"]).select(
        "user_id", F.col("purchase_currency").alias("currency"), "created_at", F.lit(0).alias("is_sale"),
        F.col("purchase_id").alias("id"), F.col("purchased_amount").alias("amount"), F.col("purchase_price_amount").alias("price"))
    sold = sales.dropDuplicates(["sale_id"]).select(
        *KEY, "created_at", F.lit(1).alias("is_sale"), F.col("sale_id").alias("id"), "amount",
        F.col("crypto_sale_price_amount").alias("price"))
    units = exact(F.greatest("amount", F.lit(0)))
    trades = bought.unionByName(sold).withColumn("hour", hour_of("created_at")).withColumn(
        "supply", F.when(F.col("is_sale") == 0, units).otherwise(exact(F.lit(0)))).withColumn(
        "demand", F.when(F.col("is_sale") == 1, units).otherwise(exact(F.lit(0))))

    in_hour = Window.partitionBy(*KEY, "hour").orderBy("created_at", "is_sale", "id")
    so_far = in_hour.rowsBetween(Window.unboundedPreceding, 0)
    running = (trades.withColumn("supplied", exact(F.sum("supply").over(so_far)))
               .withColumn("demanded", exact(F.sum("demand").over(so_far)))
               .withColumn("excess", exact(F.col("demanded") - F.col("supplied")))
               .withColumn("peak", F.max("excess").over(so_far)))

    earlier = Window.partitionBy(*KEY).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    zero = exact(F.lit(0))
    hours = (running.groupBy(*KEY, "hour").agg(exact(F.sum("supply")).alias("s"), exact(F.sum("demand")).alias("d"), F.max("peak").alias("p"))
             .withColumn("supply_before", F.coalesce(exact(F.sum("s").over(earlier)), zero))
             .withColumn("demand_before", F.coalesce(exact(F.sum("d").over(earlier)), zero))
             .withColumn("excess_before", exact(F.col("demand_before") - F.col("supply_before")))
             .withColumn("short_before", F.greatest(zero, F.max(exact(F.col("excess_before") + F.col("p"))).over(earlier)))
             .drop("s", "d", "p"))
    short = F.greatest("short_before", exact(F.col("excess_before") + F.col("peak")))
    placed = running.join(hours, [*KEY, "hour"]).withColumn("short", short).withColumn(
        "newly_short", exact(F.col("short") - F.coalesce(F.lag("short").over(in_hour), F.col("short_before"))))
    end = F.when(F.col("is_sale") == 1, exact(F.col("demand_before") + F.col("demanded")) - F.col("short")).otherwise(
        F.col("supply_before") + F.col("supplied"))
    length = F.when(F.col("is_sale") == 1, F.col("demand") - F.col("newly_short")).otherwise(F.col("supply"))
    return placed.withColumn("end", exact(end)).select(
        *KEY, "hour", "created_at", "is_sale", "id", "amount", "price", exact(F.col("end") - exact(length)).alias("start"), "end")


def common_pieces(ends: DataFrame, keys: list[str]) -> DataFrame:
    """Cut a line at the ends of its lots and sales; each piece (``start``, ``end``] gets the lot and sale it lies in.

    ``ends`` holds one row per lot or sale with its ``end``, its value in the column ``lot`` or
    ``sale`` (the other is NULL), and the line's own ``start``.  Pieces without a lot or a sale are left out.
    """
    down = Window.partitionBy(*keys).orderBy(F.desc("end"))
    nearest = down.rowsBetween(Window.unboundedPreceding, 0)
    return ends.select(*keys, F.coalesce(F.lead("end").over(down), "start").alias("start"), "end",
                       F.last("lot", True).over(nearest).alias("lot"), F.last("sale", True).over(nearest).alias("sale")).where(
        (F.col("end") > F.col("start")) & F.col("lot").isNotNull() & F.col("sale").isNotNull())


def fifo_gains(ranges: DataFrame) -> DataFrame:
    """Cost, proceeds and gain in USD of every sale, from the ranges of ``unit_ranges``.

    Lots and sales are matched by the hour first.  Each pair of hours with units in common is then a
    group of its own, so no group holds more than one hour of a user's purchases and one of their sales.
    """
    taken = ranges.where(F.col("end") > F.col("start"))
    is_sale = F.col("is_sale") == 1
    hours = taken.groupBy(*KEY, "is_sale", "hour").agg(F.max("end").alias("end"))
    pairs = common_pieces(hours.select(
        *KEY, exact(F.lit(0)).alias("start"), "end", F.when(~is_sale, F.col("hour")).alias("lot"), F.when(is_sale, F.col("hour")).alias("sale")), KEY)

    def within_pairs(trades: DataFrame, side: str, **values: Column) -> DataFrame:
        pair = pairs.select(*KEY, F.col(side).alias("hour"), F.col("lot").alias("lot_hour"), F.col("sale").alias("sale_hour"),
                            F.col("start").alias("pair_start"), F.col("end").alias("pair_end"))
        return (trades.join(pair, [*KEY, "hour"]).where((F.col("start") < F.col("pair_end")) & (F.col("end") > F.col("pair_start")))
                .select(*KEY, "lot_hour", "sale_hour", F.col("pair_start").alias("start"), F.least("end", "pair_end").alias("end"),
                        *[v.alias(k) for k, v in values.items()]))

    lot, no_lot = F.struct("price"), F.lit(None).cast("struct<price:decimal(36,8)>")
    ends = within_pairs(taken.where(~is_sale), "lot", lot=lot, sale=F.lit(None).cast("long")).unionByName(
        within_pairs(taken.where(is_sale), "sale", lot=no_lot, sale=F.col("id")))
    pieces = common_pieces(ends, [*KEY, "lot_hour", "sale_hour"])
    price = F.col("lot.price")
    costs = pieces.groupBy(F.col("sale").alias("id")).agg(
        F.sum(as_double(F.col("end") - F.col("start")) * as_double(price)).alias("cost"),
        F.count_if(price.isNull() | (price <= 0)).alias("unpriced"))
    covered = F.col("end") - F.col("start")
    cost = F.when(F.col("unpriced") > 0, None).otherwise(F.coalesce("cost", F.lit(0.0)))
    return (ranges.where(is_sale).join(costs, "id", "left").withColumn("cost_usd", cost)
            .withColumn("proceeds_usd", as_double(covered) * as_double("price"))
            .select(F.col("id").alias("sale_id"), *KEY, F.col("created_at").alias("sold_at"), covered.cast("decimal(38,8)").alias("covered"),
                    (exact("amount") - exact(covered)).cast("decimal(38,8)").alias("uncovered"), "cost_usd", "proceeds_usd",
                    (F.col("proceeds_usd") - F.col("cost_usd")).alias("gain_usd")))


def sale_gains_fifo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Realised gain of every sale, its cost taken from the user's oldest purchases not yet sold."""
    t = Tables(spark, source_dir)
    # Several steps read the ranges, so they are written once.
    ranges = f"{new_run_folder(spark, 'sale_gains_fifo')}/ranges"
    unit_ranges(t.crypto_purchases, t.crypto_sales).write.parquet(ranges)
    return fifo_gains(spark.read.parquet(ranges))


def lot_leftovers(purchases: DataFrame, sales: DataFrame, steps: dict[str, str] = cfg.LOT_STEPS) -> DataFrame:
    """Per month, asset and side: the units that whole multiples of the exchange's step leave, and the commission.

    ``steps`` maps each asset to its lot step; other assets are left out.
    """
    bought = purchases.dropDuplicates(["purchase_id"]).select(
        "created_at", F.col("purchase_currency").alias("asset"), F.lit("purchase").alias("side"),
        F.col("purchased_amount").alias("units"), F.col("purchase_price_amount").alias("price"),
        F.lit(cfg.PURCHASE_COMMISSION).alias("commission"))
    sold = sales.dropDuplicates(["sale_id"]).select(
        "created_at", F.col("currency").alias("asset"), F.lit("sale").alias("side"), F.col("amount").alias("units"),
        F.col("crypto_sale_price_amount").alias("price"), F.lit(cfg.SALE_COMMISSION).alias("commission"))
    step = F.coalesce(*[F.when(F.col("asset") == asset, F.lit(size).cast("decimal(18,8)")) for asset, size in steps.items()])
    trades = bought.unionByName(sold).where(F.col("asset").isin(*steps) & (F.col("units") > 0)).withColumn("left", F.col("units") % step)
    return trades.groupBy(month_of("created_at").alias("month"), "asset", "side").agg(
        F.count("*").alias("trades"), F.sum("left").cast("decimal(38,8)").alias("leftover_units"),
        F.coalesce(F.sum(as_double("left") * as_double("price")), F.lit(0.0)).alias("leftover_usd"),
        F.coalesce(F.sum(as_double("units") * as_double("price") * F.col("commission")), F.lit(0.0)).alias("commission_usd"))


def lot_size_leftovers(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the exchange's lot sizes leave of customers' trades, against the commission earned on them."""
    t = Tables(spark, source_dir)
    return lot_leftovers(t.crypto_purchases, t.crypto_sales)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
LOT_SIZE_LEFTOVERS_SQL = """
WITH steps(asset, step) AS (VALUES ('BTC', 0.00001), ('ETH', 0.0001), ('UNI', 0.01), ('AXS', 0.01), ('SOL', 0.01),
                                   ('ADA', 0.1), ('SLP', 1), ('MANA', 1), ('SAND', 1)),
t AS (SELECT DISTINCT ON (purchase_id) created_at, purchase_currency AS asset, 'purchase' AS side, purchased_amount AS units,
             purchase_price_amount AS price, 0.01 AS rate FROM crypto_purchases
      UNION ALL SELECT DISTINCT ON (sale_id) created_at, currency, 'sale', amount, crypto_sale_price_amount, 0.005 FROM crypto_sales)
SELECT date_trunc('month', created_at)::DATE AS month, asset, side, count(*) AS trades,
       sum(units - floor(units / step) * step)::DECIMAL(38,8) AS leftover_units,
       coalesce(sum((units - floor(units / step) * step)::DOUBLE * price::DOUBLE), 0) AS leftover_usd,
       coalesce(sum(units::DOUBLE * price::DOUBLE * rate), 0) AS commission_usd
FROM t JOIN steps USING (asset) WHERE units > 0 GROUP BY ALL
"""
