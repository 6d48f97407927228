"""User segmentation: the user x month spine, monthly engagement flags and
categories, and the 30-day tiering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake import config as cfg
from walletlake.functions.money import as_double, reciprocal
from walletlake.functions.timefn import date_literal, hour_of, month_of, time_of_parts
from walletlake.operators.ledger import is_settled
from walletlake.plans.quotes import latest_quotes
from walletlake.sources.tables import Tables


def observed_months(ledger: DataFrame):
    """Every month with a ledger row, as one sorted array (a scalar column).

    The list is bounded by the calendar span, not by the data volume.
    """
    return (ledger.select(month_of("createdat").alias("month")).distinct()
            .agg(F.array_sort(F.collect_list("month"))).scalar())


def month_spine(ledger: DataFrame) -> DataFrame:
    """(user_id, month) for every observed month from the user's first ledger month.

    Each user's first month is a grouped minimum; the months from it on are
    taken from the observed-month list, so no join is needed at all.
    """
    months = observed_months(ledger)
    first = ledger.groupBy("user_id").agg(month_of(F.min("createdat")).alias("first"))
    return (first.select("user_id", "first", F.explode(months).alias("month"))
            .where(F.col("month") >= F.col("first")).drop("first"))


def user_month_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    return month_spine(Tables(spark, source_dir).activities)


FLAG_COLUMNS = ["kyc", "rtu_tx", "ctu_tx", "active", "login", "balance", "over_25", "earn"]


def monthly_balances(history: DataFrame, min_usd: int = 25) -> DataFrame:
    """Mean daily balance in USD per user and month, and whether it reaches ``min_usd``.

    A day's balance is the sum of all its snapshots.  Days without one don't count.
    """
    days = history.select("user_id", F.to_date(time_of_parts()).alias("day"), "usd_amount").where("day IS NOT NULL").groupBy(
        "user_id", "day").agg(F.sum("usd_amount").alias("usd"))
    months = days.groupBy(F.trunc("day", "month").alias("month"), "user_id").agg(
        F.count("*").alias("days"), F.sum("usd").alias("usd"))
    return months.select("month", "user_id", "days", (as_double("usd") / F.col("days")).alias("mean_usd"),
                         (F.col("usd") >= F.col("days") * min_usd).alias("over_25"))


def user_month_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's mean daily balance per month."""
    return monthly_balances(Tables(spark, source_dir).read("balance_history"))


def month_flags(ledger: DataFrame, accounts: DataFrame, balances: DataFrame) -> DataFrame:
    """Eight 0/1 flags per user and month since the user's first ledger month.

    ``kyc``: the user owns an ENABLED account.  ``rtu_tx``: a trade or card
    row that month; ``ctu_tx``: a deposit, withdrawal or transfer row;
    ``active``: either.  ``login``: any ledger row that month (the ledger
    stands in for the login log).  ``balance``: a balance snapshot of that month
    (``balances``, see ``monthly_balances``); ``over_25``: its mean daily total is at
    least 25 USD; ``earn``: an interest payment that month (the stand-in for a
    fund subscription).
    """
    tx = F.col("transaction_type")
    activity = (ledger.groupBy("user_id", month_of("createdat").alias("month")).agg(
        F.max(F.when(tx.isin(*cfg.TRADES_AND_CARD), 1).otherwise(0)).alias("rtu_tx"),
        F.max(F.when(tx.isin(*cfg.TRANSFER_TYPES), 1).otherwise(0)).alias("ctu_tx"),
        F.max(F.when(tx == cfg.INTEREST, 1).otherwise(0)).alias("earn"),
        F.lit(1).alias("login")))
    kyc = (accounts.where(F.col("state") == "ENABLED")
           .select(F.col("owner_id").alias("user_id")).distinct().withColumn("kyc", F.lit(1)))
    held = balances.select("user_id", "month", F.lit(1).alias("balance"), F.col("over_25").cast("int").alias("over_25"))
    flags = (month_spine(ledger).join(activity, ["user_id", "month"], "left")
             .join(kyc, "user_id", "left").join(held, ["user_id", "month"], "left")
             .fillna(0, [c for c in FLAG_COLUMNS if c != "active"]))
    return flags.withColumn("active", F.greatest("rtu_tx", "ctu_tx")).select("user_id", "month", *FLAG_COLUMNS)


def user_month_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return month_flags(t.activities, t.user_accounts, user_month_balances(spark, source_dir))


def month_categories(flags: DataFrame) -> DataFrame:
    """Engagement categories under the old and new definitions (0/1 each).

    ``rtu`` traded or paid by card; ``ctu`` only moved money and holds a
    balance; idle holders split by login, balance size and interest.
    """
    c = {k: F.col(k) == 1 for k in FLAG_COLUMNS}
    idle = ~c["active"]

    def flag(cond):
        return F.when(cond, 1).otherwise(0)

    rtu = flag(c["rtu_tx"])
    ctu = flag(c["ctu_tx"] & ~c["rtu_tx"] & c["balance"])
    hiu_holder = flag(idle & c["balance"] & ~c["over_25"] & c["login"])
    hiu_inactive = flag(idle & c["balance"] & ~c["over_25"] & ~c["login"])
    hiu_rtu = flag(idle & c["over_25"] & c["earn"])
    hiu_ctu = flag(idle & c["over_25"] & ~c["earn"])
    ctu_old = flag((ctu == 1) | (idle & ~c["earn"] & c["balance"]))
    hiu_old = flag(idle & c["earn"] & c["balance"])
    return flags.select(
        "user_id", "month", rtu.alias("rtu"), ctu.alias("ctu"), hiu_holder.alias("hiu_holder"),
        hiu_inactive.alias("hiu_inactive"), hiu_rtu.alias("hiu_rtu"), hiu_ctu.alias("hiu_ctu"),
        ctu_old.alias("ctu_old"), hiu_old.alias("hiu_old"),
        (rtu + ctu_old + hiu_old).alias("mtu_old"),
        (rtu + ctu + hiu_holder + hiu_inactive + hiu_rtu + hiu_ctu).alias("mtu_new"))


def user_month_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return month_categories(user_month_flags(spark, source_dir))


def tiers(ledger: DataFrame, purchases: DataFrame, wallets: DataFrame, quotes: DataFrame,
          today, staff_users: DataFrame | None = None) -> DataFrame:
    """Tier 1-4 per active user from 30-day USD volumes and current balances."""
    end = date_literal(today).cast("timestamp_ntz")
    start = (date_literal(today) - F.expr("INTERVAL 30 DAYS")).cast("timestamp_ntz")
    tx = F.col("transaction_type")
    hour = hour_of("createdat")
    rows = (ledger.where(is_settled()
                         & (((tx.isin(*cfg.TRADES)) & (F.col("operation_type") == "DEBIT"))
                            | tx.isin(cfg.CARD, cfg.INTEREST)))
            .withColumn("hour", hour)
            .where((F.col("hour") > start) & (F.col("hour") < end)))
    crypto_px = purchases.groupBy(hour_of("created_at").alias("hour"),
                                  F.col("purchase_currency").alias("currency")).agg(
        as_double(F.avg("purchase_price_amount")).alias("px"))
    peso_px = (purchases.groupBy(hour_of("created_at").alias("hour"))
               .agg(F.avg(reciprocal("usd_price_in_spending_fiat_currency")).alias("px"))
               .withColumn("currency", F.lit(cfg.PESO)))
    prices = crypto_px.where(F.col("currency") != cfg.PESO).unionByName(peso_px)
    priced = rows.join(prices, ["hour", "currency"], "inner").withColumn(
        "usd", as_double("amount") * F.col("px"))
    kinds = {"purchase": cfg.PURCHASE, "sale": cfg.SALE, "swap": cfg.SWAP, "card": cfg.CARD}
    # Sum per transaction first, then per user: distinct transactions are
    # counted without copying each ledger row once per product.
    per_tx = priced.groupBy("user_id", "transaction_type", "transaction_id").agg(
        F.sum("usd").alias("usd"))
    volumes = per_tx.groupBy("user_id").agg(
        *[F.sum(F.when(tx == v, F.col("usd")).otherwise(0.0)).alias(f"{k}_usd")
          for k, v in kinds.items()],
        *[F.count_if((tx == v) & F.col("transaction_id").isNotNull()).alias(f"{k}_count")
          for k, v in kinds.items()])
    q = latest_quotes(quotes)
    sell_px = (q.where(F.col("quote_currency") == cfg.USD)
               .select(F.col("base_currency").alias("assettypeid"), as_double("sell_price").alias("sp")))
    peso_buy = (q.where((F.col("base_currency") == cfg.USD) & (F.col("quote_currency") == cfg.PESO))
                .agg(F.max(as_double("buy_price"))).scalar())
    bal = (wallets.join(sell_px, "assettypeid", "left")
           .withColumn("usd", F.when(F.col("assettypeid") == cfg.PESO,
                                     F.try_divide(as_double("balance"), peso_buy))
                       .otherwise(as_double("balance") * F.col("sp")))
           .groupBy(F.col("userid").alias("user_id")).agg(
               F.sum("usd").alias("balance_usd"),
               F.sum(F.when(F.col("assettypeid").isin(*cfg.EARN_ASSETS), F.col("usd")))
               .alias("earn_balance_usd")))
    out = volumes.join(bal, "user_id", "inner").where(
        F.col("balance_usd").isNotNull() & F.col("earn_balance_usd").isNotNull())
    if staff_users is not None:
        out = out.join(staff_users, "user_id", "left_anti")
    trade = F.col("sale_usd") + F.col("purchase_usd")
    tier = F.lit(4)
    for level, earn, swap, sale_purchase, card in reversed(cfg.TIER_THRESHOLDS):
        cond = ((F.col("earn_balance_usd") >= earn) | (F.col("swap_usd") >= swap)
                | (trade >= sale_purchase))
        if card is not None:
            cond = cond & (F.col("card_usd") >= card)
        tier = F.when(cond, F.lit(level)).otherwise(tier)
    return out.select("user_id", "purchase_usd", "sale_usd", "swap_usd", "card_usd",
                      "purchase_count", "sale_count", "swap_count", "card_count", "balance_usd",
                      "earn_balance_usd", tier.cast("int").alias("tier"),
                      date_literal(today).alias("day"))


def staff_by_tax_id(users: DataFrame, staff_tax_ids: DataFrame) -> DataFrame:
    """User ids whose tax id (digits only) is on the staff list."""
    digits = F.regexp_replace("tax_id", "[^0-9]", "")
    return (users.select(F.col("id").alias("user_id"), digits.alias("tax"))
            .join(staff_tax_ids.select(F.regexp_replace("tax_id", "[^0-9]", "").alias("tax")),
                  "tax", "left_semi").select("user_id"))


def user_tiers(spark: SparkSession, source_dir: str, today: str | dt.date | None = None) -> DataFrame:
    """Tiers as of ``today`` (default: the day after the latest ledger row)."""
    t = Tables(spark, source_dir)
    if today is None:
        today = t.activities.agg(F.date_add(F.to_date(F.max("createdat")), 1)).first()[0]
    return tiers(t.activities, t.crypto_purchases, t.wallets, t.price_quotes, today)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
USER_MONTH_SPINE_SQL = """
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', createdat) AS DATE) AS month FROM activities),
f AS (SELECT user_id, CAST(date_trunc('month', min(createdat)) AS DATE) AS first
      FROM activities GROUP BY user_id)
SELECT f.user_id, m.month FROM f JOIN m ON m.month >= f.first
"""

USER_TIERS_SQL = """
WITH today AS (SELECT CAST(max(createdat) AS DATE) + 1 AS d FROM activities),
rows AS (
    SELECT a.*, date_trunc('hour', a.createdat) AS hour FROM activities a, today
    WHERE updated_by_id IS NULL AND user_id NOT IN (1001, 1002, 1003, 1004)
      AND (state = 'DONE' OR (state = 'PENDING' AND transaction_type IN
           ('VIRTUAL_WITHDRAWAL', 'WALLET_TO_BANK', 'WALLET_TO_EXTERNAL_WALLET')))
      AND ((transaction_type IN ('CRYPTO_PURCHASE', 'CRYPTO_SALE', 'CRYPTO_SWAP')
            AND operation_type = 'DEBIT') OR transaction_type IN ('CARD_PAYMENT', 'INTEREST_EARNING'))
      AND date_trunc('hour', a.createdat) > CAST(today.d - INTERVAL 30 DAY AS TIMESTAMP)
      AND date_trunc('hour', a.createdat) < CAST(today.d AS TIMESTAMP)),
px AS (
    SELECT date_trunc('hour', created_at) AS hour, purchase_currency AS currency,
           CAST(avg(purchase_price_amount) AS DOUBLE) AS px
    FROM crypto_purchases WHERE purchase_currency <> 'MONEY' GROUP BY 1, 2
    UNION ALL
    SELECT date_trunc('hour', created_at), 'MONEY',
           avg(CASE WHEN usd_price_in_spending_fiat_currency <> 0
                    THEN 1.0 / CAST(usd_price_in_spending_fiat_currency AS DOUBLE) END)
    FROM crypto_purchases GROUP BY 1),
priced AS (SELECT r.*, CAST(r.amount AS DOUBLE) * px.px AS usd
           FROM rows r JOIN px ON px.hour = r.hour AND px.currency = r.currency),
vol AS (
    SELECT user_id,
      sum(CASE WHEN transaction_type = 'CRYPTO_PURCHASE' THEN usd ELSE 0 END) AS purchase_usd,
      sum(CASE WHEN transaction_type = 'CRYPTO_SALE' THEN usd ELSE 0 END) AS sale_usd,
      sum(CASE WHEN transaction_type = 'CRYPTO_SWAP' THEN usd ELSE 0 END) AS swap_usd,
      sum(CASE WHEN transaction_type = 'CARD_PAYMENT' THEN usd ELSE 0 END) AS card_usd,
      count(DISTINCT CASE WHEN transaction_type = 'CRYPTO_PURCHASE' THEN transaction_id END) AS purchase_count,
      count(DISTINCT CASE WHEN transaction_type = 'CRYPTO_SALE' THEN transaction_id END) AS sale_count,
      count(DISTINCT CASE WHEN transaction_type = 'CRYPTO_SWAP' THEN transaction_id END) AS swap_count,
      count(DISTINCT CASE WHEN transaction_type = 'CARD_PAYMENT' THEN transaction_id END) AS card_count
    FROM priced GROUP BY user_id),
q AS (SELECT * FROM price_quotes
      QUALIFY row_number() OVER (PARTITION BY base_currency, quote_currency ORDER BY updated_at DESC) = 1),
bal AS (
    SELECT w.userid AS user_id,
           sum(CASE WHEN w.assettypeid = 'MONEY'
                    THEN CAST(w.balance AS DOUBLE) / (SELECT max(CAST(buy_price AS DOUBLE)) FROM q
                         WHERE base_currency = 'USD' AND quote_currency = 'MONEY')
                    ELSE CAST(w.balance AS DOUBLE) * CAST(s.sell_price AS DOUBLE) END) AS balance_usd,
           sum(CASE WHEN w.assettypeid IN ('USDT', 'DAI', 'USDC', 'BTC', 'ETH', 'ADA', 'SOL', 'DOT')
                    THEN CASE WHEN w.assettypeid = 'MONEY' THEN NULL
                              ELSE CAST(w.balance AS DOUBLE) * CAST(s.sell_price AS DOUBLE) END
               END) AS earn_balance_usd
    FROM wallets w LEFT JOIN q s ON s.base_currency = w.assettypeid AND s.quote_currency = 'USD'
    GROUP BY w.userid)
SELECT v.*, b.balance_usd, b.earn_balance_usd,
       CAST(CASE WHEN earn_balance_usd >= 40000 OR swap_usd >= 100000 OR sale_usd + purchase_usd >= 60000 THEN 1
                 WHEN earn_balance_usd >= 4000 OR swap_usd >= 20000 OR sale_usd + purchase_usd >= 6000 THEN 2
                 WHEN (earn_balance_usd >= 1000 OR swap_usd >= 4000 OR sale_usd + purchase_usd >= 1500)
                      AND card_usd >= 90 THEN 3
                 ELSE 4 END AS INTEGER) AS tier,
       (SELECT d FROM today) AS day
FROM vol v JOIN bal b USING (user_id)
WHERE b.balance_usd IS NOT NULL AND b.earn_balance_usd IS NOT NULL
"""

USER_MONTH_BALANCES_SQL = """
WITH d AS (SELECT user_id, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS day, sum(usd_amount) AS usd
           FROM balance_history GROUP BY ALL)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, user_id, count(*) AS days, CAST(sum(usd) AS DOUBLE) / count(*) AS mean_usd,
       sum(usd) >= 25 * count(*) AS over_25
FROM d WHERE day IS NOT NULL GROUP BY ALL
"""
