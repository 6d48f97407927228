"""Assets under custody, wallet snapshots and treasury reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake import config as cfg
from walletlake.functions.money import as_double, mid, reciprocal
from walletlake.functions.timefn import time_of_parts, trunc_ts, ts_literal
from walletlake.operators.joins import latest_versions
from walletlake.plans.fx import FX_FILLED_RATES_SQL, filled_rates, latest_rate, observed_rates
from walletlake.plans.quotes import as_datetime, latest_quotes, time_parts, usd_prices
from walletlake.session import new_run_folder
from walletlake.sinks.writers import sink_partitioned
from walletlake.sources.tables import Tables


def _quote_price(quotes: DataFrame, base: str, quote: str, column: str = "buy_price"):
    """One quote's price as a scalar column (NULL when the pair is missing)."""
    return (quotes.where((F.col("base_currency") == base) & (F.col("quote_currency") == quote))
            .agg(F.max(column)).scalar())


def custody_value(wallets: DataFrame, users: DataFrame, quotes: DataFrame,
                  house_users=cfg.HOUSE_USERS) -> DataFrame:
    """Balance, USD and peso value and holders per (asset, country)."""
    q = latest_quotes(quotes)
    crypto = (q.where(F.col("quote_currency") == cfg.USD)
              .select(F.col("base_currency").alias("asset"), F.col("buy_price").alias("price"),
                      F.lit(False).alias("inverse")))
    fiat = (q.where((F.col("base_currency") == cfg.USD) & F.col("quote_currency").isin(*cfg.FIAT))
            .select(F.col("quote_currency").alias("asset"), F.col("buy_price").alias("price"),
                    F.lit(True).alias("inverse")))
    prices = crypto.where(~F.col("asset").isin(*cfg.FIAT)).unionByName(fiat)
    peso_per_usd = _quote_price(q, cfg.USD, cfg.PESO)
    peso_mid = (q.where((F.col("base_currency") == cfg.USD) & (F.col("quote_currency") == cfg.PESO))
                .agg(F.max(mid("buy_price", "sell_price"))).scalar())
    held = (wallets.where((F.col("balance") > 0) & ~F.col("userid").isin(*house_users))
            .join(users.select(F.col("id").alias("userid"),
                               F.col("operation_country").alias("country")), "userid", "inner")
            .join(prices.withColumnRenamed("asset", "assettypeid"), "assettypeid",
                  "inner"))
    usd = F.when(F.col("inverse"), F.try_divide(as_double("balance"), as_double("price"))).otherwise(
        as_double("balance") * as_double("price"))
    valued = held.withColumn("usd_value", usd).withColumn(
        "ars_value", F.when(F.col("assettypeid") == cfg.PESO, as_double("balance"))
        .otherwise(F.col("usd_value") * as_double(peso_per_usd)))
    return valued.groupBy(F.col("assettypeid").alias("asset"), "country").agg(
        F.sum("balance").cast("decimal(38,8)").alias("balance"),
        F.sum("usd_value").alias("usd_value"), F.sum("ars_value").alias("ars_value"),
        F.count_distinct("userid").alias("holders"),
        F.first(peso_mid).alias("price_usd"))


def custody_by_asset(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return custody_value(t.wallets, t.app_users, t.price_quotes)


def single_fiat_custody(wallets: DataFrame, quotes: DataFrame, rates: DataFrame,
                        currency: str = cfg.REAL, house_users=cfg.HOUSE_USERS) -> DataFrame:
    """One row: a fiat's custody balance, values, holders and latest hourly rate."""
    q = latest_quotes(quotes)
    per_usd = _quote_price(q, cfg.USD, currency)
    peso_per_usd = _quote_price(q, cfg.USD, cfg.PESO)
    held = wallets.where((F.col("assettypeid") == currency) & (F.col("balance") > 0)
                         & ~F.col("userid").isin(*house_users))
    total = held.agg(F.coalesce(F.sum("balance"), F.lit(0)).cast("decimal(38,8)").alias("balance"),
                     F.count_distinct("userid").alias("holders"))
    usd_value = F.try_divide(as_double("balance"), as_double(per_usd))
    return total.select(
        "balance", usd_value.alias("usd_value"),
        (usd_value * as_double(peso_per_usd)).alias("ars_value"), "holders",
        as_double(latest_rate(rates, currency, "rate_purchase")).alias("rate"))


def custody_brl(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    rates = filled_rates(observed_rates(t.activities, t.crypto_sales, t.crypto_purchases,
                                        t.app_users), t.activities)
    return single_fiat_custody(t.wallets, t.price_quotes, rates)


def wallet_values(wallets: DataFrame, quotes: DataFrame, as_of,
                  excluded_users=cfg.SNAPSHOT_EXCLUDED_USERS) -> DataFrame:
    """USD value of every wallet whose asset is USD-quoted, or pesos, at ``as_of``."""
    q = latest_quotes(quotes)
    direct = (q.where(F.col("quote_currency") == cfg.USD)
              .select(F.col("base_currency").alias("asset"), as_double("buy_price").alias("rate")))
    peso = (q.where((F.col("base_currency") == cfg.USD) & (F.col("quote_currency") == cfg.PESO))
            .select(F.col("quote_currency").alias("asset"), reciprocal("buy_price").alias("rate")))
    rates = direct.where(F.col("asset") != cfg.PESO).unionByName(peso)
    hour = trunc_ts(ts_literal(as_of), "hour")
    return (wallets.where(~F.col("userid").isin(*excluded_users))
            .join(rates.withColumnRenamed("asset", "assettypeid"), "assettypeid",
                  "inner")
            .select(F.col("id").alias("wallet_id"), F.col("userid").alias("user_id"),
                    F.col("assettypeid").alias("asset"), F.col("balance").alias("amount"),
                    (as_double("balance") * F.col("rate")).alias("usd_amount"), "rate",
                    *time_parts(hour, False)))


def balance_snapshot(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Hourly wallet snapshot exported by (year, month, day, hour); a rerun replaces the hour."""
    t = Tables(spark, source_dir)
    as_of = as_datetime(as_of or t.wallets.agg(F.max("updatedat")).first()[0])
    target = f"{new_run_folder(spark, 'balance_snapshot')}/balances"
    snap = wallet_values(t.wallets, t.price_quotes, as_of)
    sink_partitioned(snap, target, ["year", "month", "day", "hour"])
    back = spark.read.option("basePath", target).parquet(target)
    for name, value in (("year", as_of.year), ("month", as_of.month), ("day", as_of.day),
                        ("hour", as_of.hour)):
        back = back.where(F.col(name) == F.lit(value))
    return back.select("wallet_id", "user_id", "asset", "amount", "usd_amount", "rate",
                       *[F.col(c).cast("int").alias(c) for c in ("year", "month", "day", "hour")])


def duplicate_asset_wallets(wallets: DataFrame) -> DataFrame:
    """Users with more than one wallet for the same asset."""
    return (wallets.groupBy(F.col("userid").alias("user_id"), F.col("assettypeid").alias("asset"))
            .agg(F.count(F.lit(1)).alias("wallets"),
                 F.array_sort(F.collect_list("id")).alias("wallet_ids"),
                 F.sum("balance").cast("decimal(38,8)").alias("total_balance"))
            .where(F.col("wallets") > 1))


def wallet_duplicate_assets(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_asset_wallets(Tables(spark, source_dir).wallets)


def latest_holdings(holdings: DataFrame) -> DataFrame:
    """What each venue holds by the latest load of every token, with all rows of that load.

    ``holdings`` has ``venue_id``, ``venue``, ``token``, ``loaded_at``, ``holding_id`` and ``units``.
    A venue without a name can't be placed: one row per token shows it, without holdings.
    """
    return latest_versions(holdings, ["venue_id", "venue", "token"], "loaded_at")


def reconcile(holdings: DataFrame, wallets: DataFrame, quotes: DataFrame, house_users=cfg.HOUSE_USERS,
              excluded_assets=cfg.FIAT) -> DataFrame:
    """Per token: what the venues hold by their latest loads, customer liabilities and surplus.

    Liabilities are the wallet balances of all users but the house's.  Surplus is holdings
    minus liabilities, in units and in USD at the direct quote, else one over the
    inverse quote, else 1.
    """
    venues = latest_holdings(holdings).groupBy("token").agg(
        F.sum("units").alias("assets"), F.count_distinct(F.when(F.col("units") != 0, F.col("venue_id"))).alias("venues"))
    owed = wallets.where(~F.col("userid").isin(*house_users)).groupBy(F.col("assettypeid").alias("token")).agg(
        F.sum("balance").alias("customer"))
    # Narrow before subtracting so that the difference keeps all eight decimals.
    assets, customer = (F.coalesce(c, F.lit(0)).cast("decimal(37,8)") for c in ("assets", "customer"))
    surplus = (assets - customer).cast("decimal(38,8)")
    price = F.coalesce("usd_price", F.lit(1.0))
    return (venues.join(owed, "token", "full").where(~F.col("token").isin(*excluded_assets))
            .join(usd_prices(quotes).withColumnRenamed("asset", "token"), "token", "left").select(
                "token", F.coalesce("venues", F.lit(0)).alias("venues"), assets.cast("decimal(38,8)").alias("assets_units"),
                customer.cast("decimal(38,8)").alias("customer_units"), surplus.alias("surplus_units"),
                price.alias("usd_price"), (as_double(surplus) * price).alias("surplus_usd")))


def house_holdings(history: DataFrame, house_users=cfg.HOUSE_USERS) -> DataFrame:
    """Balance snapshots of the house's own accounts, each of them one venue."""
    return history.where(F.col("user_id").isin(*house_users)).select(
        F.col("user_id").alias("venue_id"), F.col("user_id").cast("string").alias("venue"), F.col("asset").alias("token"),
        time_of_parts(hour="hour").alias("loaded_at"), F.col("snapshot_id").alias("holding_id"), F.col("amount").alias("units")).where(
        "loaded_at IS NOT NULL")


def treasury_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return reconcile(house_holdings(t.read("balance_history")), t.wallets, t.price_quotes)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
_LATEST_QUOTES_SQL = """
SELECT * FROM price_quotes
QUALIFY row_number() OVER (PARTITION BY base_currency, quote_currency ORDER BY updated_at DESC) = 1
"""

CUSTODY_BY_ASSET_SQL = f"""
WITH q AS ({_LATEST_QUOTES_SQL}),
prices AS (
    SELECT base_currency AS asset, buy_price AS price, false AS inverse FROM q
    WHERE quote_currency = 'USD' AND base_currency NOT IN ('MONEY', 'BRL')
    UNION ALL
    SELECT quote_currency, buy_price, true FROM q
    WHERE base_currency = 'USD' AND quote_currency IN ('MONEY', 'BRL')),
peso AS (SELECT max(CAST(buy_price AS DOUBLE)) AS px,
                max((CAST(buy_price AS DOUBLE) + CAST(sell_price AS DOUBLE)) / 2) AS mid
         FROM q WHERE base_currency = 'USD' AND quote_currency = 'MONEY'),
v AS (
    SELECT w.assettypeid AS asset, u.operation_country AS country, w.balance, w.userid,
           CASE WHEN p.inverse THEN CASE WHEN p.price <> 0
                THEN CAST(w.balance AS DOUBLE) / CAST(p.price AS DOUBLE) END
                ELSE CAST(w.balance AS DOUBLE) * CAST(p.price AS DOUBLE) END AS usd_value
    FROM wallets w JOIN app_users u ON u.id = w.userid JOIN prices p ON p.asset = w.assettypeid
    WHERE w.balance > 0 AND w.userid NOT IN (1001, 1002, 1003, 1004))
SELECT asset, country, CAST(sum(balance) AS DECIMAL(38,8)) AS balance, sum(usd_value) AS usd_value,
       sum(CASE WHEN asset = 'MONEY' THEN CAST(balance AS DOUBLE)
                ELSE usd_value * (SELECT px FROM peso) END) AS ars_value,
       count(DISTINCT userid) AS holders, (SELECT mid FROM peso) AS price_usd
FROM v GROUP BY asset, country
"""

CUSTODY_BRL_SQL = f"""
WITH q AS ({_LATEST_QUOTES_SQL}),
rates AS ({FX_FILLED_RATES_SQL}),
w AS (SELECT coalesce(sum(balance), 0) AS balance, count(DISTINCT userid) AS holders
      FROM wallets WHERE assettypeid = 'BRL' AND balance > 0
        AND userid NOT IN (1001, 1002, 1003, 1004)),
brl AS (SELECT max(CAST(buy_price AS DOUBLE)) AS px FROM q
        WHERE base_currency = 'USD' AND quote_currency = 'BRL'),
peso AS (SELECT max(CAST(buy_price AS DOUBLE)) AS px FROM q
         WHERE base_currency = 'USD' AND quote_currency = 'MONEY')
SELECT CAST(w.balance AS DECIMAL(38,8)) AS balance,
       CAST(w.balance AS DOUBLE) / brl.px AS usd_value,
       CAST(w.balance AS DOUBLE) / brl.px * peso.px AS ars_value, w.holders,
       (SELECT arg_max(rate_purchase, hour) FROM rates WHERE currency = 'BRL') AS rate
FROM w, brl, peso
"""

WALLET_DUPLICATE_ASSETS_SQL = """
SELECT userid AS user_id, assettypeid AS asset, count(*) AS wallets,
       list_sort(list(id)) AS wallet_ids, CAST(sum(balance) AS DECIMAL(38,8)) AS total_balance
FROM wallets GROUP BY userid, assettypeid HAVING count(*) > 1
"""

BALANCE_SNAPSHOT_SQL = f"""
WITH q AS ({_LATEST_QUOTES_SQL}),
r AS (
    SELECT base_currency AS asset, CAST(buy_price AS DOUBLE) AS rate FROM q
    WHERE quote_currency = 'USD' AND base_currency <> 'MONEY'
    UNION ALL
    SELECT quote_currency, CASE WHEN buy_price <> 0 THEN 1.0 / CAST(buy_price AS DOUBLE) END FROM q
    WHERE base_currency = 'USD' AND quote_currency = 'MONEY'),
t AS (SELECT max(updatedat) AS ts FROM wallets)
SELECT w.id AS wallet_id, w.userid AS user_id, w.assettypeid AS asset, w.balance AS amount,
       CAST(w.balance AS DOUBLE) * r.rate AS usd_amount, r.rate,
       year(t.ts) AS year, month(t.ts) AS month, day(t.ts) AS day, hour(t.ts) AS hour
FROM wallets w JOIN r ON r.asset = w.assettypeid, t
WHERE w.userid NOT IN (1001, 1002)
"""
