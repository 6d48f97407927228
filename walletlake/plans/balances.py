"""Balances of users: agreement with the ledger, month-end custody and idle savings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake import config as cfg
from walletlake.functions.timefn import month_of
from walletlake.operators.ledger import current_rows
from walletlake.plans.users import month_spine, monthly_balances
from walletlake.sources.tables import Tables

# Ledger rows that make a user active in a month, whatever became of them.
ACTIVITY_TYPES = ["CARD_PAYMENT", "CRYPTO_SWAP", "CRYPTO_PURCHASE", "CRYPTO_SALE", "VIRTUAL_DEPOSIT",
                  "VIRTUAL_WITHDRAWAL", "CASH_IN_CRYPTO", "WALLET_TO_EXTERNAL_CRYPTO_WALLET", "WALLET_TO_WALLET"]
MONEY_TYPE = "decimal(38,8)"


def reconcile_wallets(wallets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Wallet balance, ledger balance and their difference per user and asset."""
    held = wallets.groupBy(F.col("userid").alias("user_id"), F.col("assettypeid").alias("asset")).agg(
        F.sum("balance").cast(MONEY_TYPE).alias("wallet_balance"), F.lit(True).alias("has_wallet"))
    signed = F.when(F.col("operation_type") == "CREDIT", F.col("amount")).when(
        F.col("operation_type") == "DEBIT", -F.col("amount"))
    moved = current_rows(ledger).where(F.col("state") == "DONE").groupBy("user_id", F.col("currency").alias("asset")).agg(
        F.coalesce(F.sum(signed), F.lit(0)).cast(MONEY_TYPE).alias("ledger_balance"), F.lit(True).alias("has_ledger"))
    both = held.join(moved, ["user_id", "asset"], "full").fillna({"has_wallet": False, "has_ledger": False})
    # One digit less before the point, so that the difference keeps all decimals.
    wallet, booked = (F.coalesce(c, F.lit(0)).cast("decimal(37,8)") for c in ("wallet_balance", "ledger_balance"))
    status = (F.when(~F.col("has_wallet"), "no_wallet").when(~F.col("has_ledger"), "no_ledger")
              .when(wallet == booked, "match").otherwise("mismatch"))
    return both.select("user_id", "asset", wallet.cast(MONEY_TYPE).alias("wallet_balance"), booked.cast(MONEY_TYPE).alias("ledger_balance"),
                       (wallet - booked).cast(MONEY_TYPE).alias("difference"), status.alias("status"))


def wallet_ledger_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mark each user's assets whose wallets disagree with the ledger."""
    t = Tables(spark, source_dir)
    return reconcile_wallets(t.wallets, t.activities)


def snapshot_day() -> Column:
    """The day of a balance snapshot, NULL if its parts form no date."""
    return F.try_to_timestamp(F.format_string("%04d-%02d-%02d", "year", "month", "day"), F.lit("yyyy-MM-dd")).cast("date")


def month_end_balances(history: DataFrame, users: DataFrame, country: str, fiat: str,
                       first_month: str = "2022-01-01") -> DataFrame:
    """Balances in ``fiat`` and in all other assets of a country's users at each month's close, in USD.

    A month closes on its last calendar day, the latest month on its latest day.  Of
    the closing day only the last hour with a snapshot counts.
    """
    dated = history.withColumn("snapshot_day", snapshot_day()).where("snapshot_day IS NOT NULL")
    hours = dated.groupBy("snapshot_day").agg(F.max("hour").alias("hour"))  # one row per day
    latest = hours.agg(F.max("snapshot_day")).scalar()
    closing = hours.where((F.col("snapshot_day") == F.last_day("snapshot_day")) | (F.col("snapshot_day") == latest))
    owners = users.where((F.col("operation_country") == country) & ~F.col("id").isin(*cfg.HOUSE_USERS)).select(
        F.col("id").alias("user_id"))
    counted = (dated.where(F.col("amount") > 0).join(closing, ["snapshot_day", "hour"], "left_semi")
               .join(owners, "user_id", "left_semi"))
    is_fiat = F.coalesce(F.col("asset") == fiat, F.lit(False))
    return counted.groupBy(F.trunc("snapshot_day", "month").alias("month")).agg(
        F.sum(F.when(is_fiat, F.col("usd_amount"))).cast(MONEY_TYPE).alias("fiat_usd"),
        F.sum(F.when(~is_fiat, F.col("usd_amount"))).cast(MONEY_TYPE).alias("crypto_usd")).where(
        F.col("month") >= F.lit(first_month).cast("date"))


def custody_month_end_brazil(spark: SparkSession, source_dir: str) -> DataFrame:
    """Real and crypto custody of Brazilian users in USD at each month's close."""
    t = Tables(spark, source_dir)
    return month_end_balances(t.read("balance_history"), t.app_users, "BRA", cfg.REAL).withColumnRenamed("fiat_usd", "brl_usd")


def idle_savers(ledger: DataFrame, history: DataFrame, min_usd: int = 25) -> DataFrame:
    """Users without activity in a month whose daily balance averages at least ``min_usd``."""
    months = month_spine(ledger).select("user_id", "month")
    active = ledger.where(F.col("transaction_type").isin(*ACTIVITY_TYPES)).select(
        "user_id", month_of("createdat").alias("month")).distinct()
    earning = ledger.where(F.col("transaction_type") == cfg.INTEREST).select("user_id").distinct().withColumn("earns", F.lit(1))
    idle = (months.join(active, ["user_id", "month"], "left_anti").join(monthly_balances(history, min_usd).where("over_25"), ["user_id", "month"])
            .join(earning, "user_id", "left").groupBy("month").agg(
                F.count("earns").alias("with_interest"), F.count_if(F.col("earns").isNull()).alias("without_interest")))
    return months.select("month").distinct().join(idle, "month", "left").fillna(0, ["with_interest", "without_interest"])


def kpi_idle_savers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly idle users who keep savings, with and without interest."""
    t = Tables(spark, source_dir)
    return idle_savers(t.activities, t.read("balance_history"))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
WALLET_LEDGER_CHECK_SQL = """
WITH c AS (SELECT * FROM activities WHERE updated_by_id IS NULL
           QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY loaded_at DESC) = 1),
w AS (SELECT userid AS user_id, assettypeid AS asset, sum(balance) AS b FROM wallets GROUP BY ALL),
l AS (SELECT user_id, currency AS asset, sum(CASE operation_type WHEN 'CREDIT' THEN amount ELSE -amount END) AS b
      FROM c WHERE state = 'DONE' GROUP BY ALL)
SELECT user_id, asset, coalesce(w.b, 0) AS wallet_balance, coalesce(l.b, 0) AS ledger_balance,
       coalesce(w.b, 0) - coalesce(l.b, 0) AS difference,
       CASE WHEN w.b IS NULL THEN 'no_wallet' WHEN l.b IS NULL THEN 'no_ledger' WHEN w.b = l.b THEN 'match' ELSE 'mismatch' END AS status
FROM w FULL JOIN l USING (user_id, asset)
"""

CUSTODY_MONTH_END_BRAZIL_SQL = """
WITH h AS (SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS d FROM balance_history),
t AS (SELECT d, max(hour) AS hour FROM h WHERE d IS NOT NULL GROUP BY d),
c AS (SELECT * FROM t WHERE d = last_day(d) OR d = (SELECT max(d) FROM t))
SELECT date_trunc('month', d)::DATE AS month, sum(usd_amount) FILTER (asset = 'BRL') AS brl_usd,
       sum(usd_amount) FILTER (asset <> 'BRL') AS crypto_usd
FROM h JOIN c USING (d, hour)
WHERE amount > 0 AND user_id IN (SELECT id FROM app_users WHERE operation_country = 'BRA') AND user_id NOT IN (1001, 1002, 1003, 1004)
AND d >= DATE '2022-01-01' GROUP BY 1
"""
