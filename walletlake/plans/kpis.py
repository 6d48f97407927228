"""Monthly KPIs and the finance and product reports built from them.

The ledger is read once per KPI table and reduced to one row per user and
month (or per month) before anything is joined, so reports join small
month-keyed tables only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletlake import config as cfg
from walletlake.functions.money import as_double
from walletlake.functions.timefn import day_of, month_of
from walletlake.operators.ledger import current_rows, is_current, is_customer, is_done, relabel_autoswap
from walletlake.operators.timeseries import fill_forward_on_spine
from walletlake.plans.acquisition import KYC_EVENTS, SIGNUP
from walletlake.plans.cards import (AUTHORIZATION_RECORDS_SQL, CARD_SETTLEMENT_NET_DAILY_SQL,
                                    authorization_records, net_daily, settlement_records)
from walletlake.plans.fx import observed_rates
from walletlake.plans.quotes import usd_prices
from walletlake.plans.volume import VOLUME_DAILY_NET_SQL, daily_net_volume
from walletlake.sources.sheets import monthly_rates, official_daily
from walletlake.sources.tables import Tables

PRODUCT_GROUP_NAMES = ["trade_or_card", "any_trade", "purchase", "sale", "autoswap", "swap",
                       "interest", "card"]


def product_group(name: str) -> Column:
    """Predicate on a ledger row for one product group."""
    rules = {
        "trade_or_card": lambda tx: tx.isin(*cfg.TRADES_AND_CARD),
        "any_trade": lambda tx: tx.isin(*cfg.TRADES),
        "purchase": lambda tx: tx == cfg.PURCHASE,
        "sale": lambda tx: tx == cfg.SALE,
        "autoswap": lambda tx: relabel_autoswap() == cfg.AUTOSWAP,
        "swap": lambda tx: tx == cfg.SWAP,
        "interest": lambda tx: tx == cfg.INTEREST,
        "card": lambda tx: tx == cfg.CARD,
    }
    return rules[name](F.col("transaction_type"))


def country_users(users: DataFrame, country: str | None) -> DataFrame:
    u = users.select(F.col("id").alias("user_id"), "operation_country",
                     F.col("createdat").alias("user_created"))
    if country is not None:
        u = u.where(F.col("operation_country") == F.lit(country))
    return u.drop("operation_country")


def users_per_period(rows: DataFrame, period: Column, period_name: str,
                     groups: list[str]) -> DataFrame:
    """Distinct users per period for each product group (NULL instead of 0).

    Rows are first reduced to one row per user and period holding one flag
    per group, then flags are counted per period.  Counting distinct users
    per group directly would copy every ledger row once per group before the
    shuffle; the two-step form shuffles each (user, period) once, after
    map-side combining, so a user with a huge share of the ledger sends one
    partial row per task.
    """
    per_user = rows.groupBy("user_id", period.alias(period_name)).agg(
        *[F.bool_or(product_group(g)).alias(g) for g in groups])
    return per_user.groupBy(period_name).agg(
        *[F.nullif(F.count_if(F.col(g)), F.lit(0)).alias(g) for g in groups])


def growth(accounts: DataFrame, users: DataFrame, requests: DataFrame, country: str) -> DataFrame:
    owners = country_users(users, country).select(F.col("user_id").alias("owner_id"))
    acc = accounts.join(owners, "owner_id", "left_semi").withColumn("month", month_of("created_at"))
    monthly = acc.groupBy("month").agg(F.count_distinct("owner_id").alias("new_users"),
                                       F.count(F.lit(1)).alias("accounts"))
    cumulative = F.sum("accounts").over(
        Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    cards = (requests.groupBy("card_account_id").agg(month_of(F.min("created_at")).alias("month"))
             .groupBy("month").agg(F.count_distinct("card_account_id").alias("new_card_accounts")))
    return (monthly.withColumn("cumulative_accounts", cumulative.cast("long"))
            .join(cards, "month", "left")
            .select("month", "new_users", "cumulative_accounts", "new_card_accounts"))


def kpi_growth(spark: SparkSession, source_dir: str, country: str = "ARG") -> DataFrame:
    t = Tables(spark, source_dir)
    return growth(t.user_accounts, t.app_users, t.card_requests, country)


def active_users(ledger: DataFrame, users: DataFrame, country: str,
                 groups: list[str] | None = None) -> DataFrame:
    groups = groups or PRODUCT_GROUP_NAMES
    done = ledger.where(is_done()).join(country_users(users, country), "user_id", "left_semi")
    return users_per_period(done, month_of("createdat"), "month", groups)


def kpi_active_users(spark: SparkSession, source_dir: str, country: str = "ARG") -> DataFrame:
    t = Tables(spark, source_dir)
    return active_users(t.activities, t.app_users, country)


def first_time_users(ledger: DataFrame, users: DataFrame, country: str) -> DataFrame:
    done = (ledger.where(is_done() & F.col("transaction_type").isin(*cfg.TRADES_AND_CARD))
            .join(country_users(users, country), "user_id", "left_semi"))
    first = done.groupBy("user_id").agg(month_of(F.min("createdat")).alias("month"))
    return first.groupBy("month").agg(F.count(F.lit(1)).alias("first_time_users"))


def kpi_first_time_users(spark: SparkSession, source_dir: str, country: str = "ARG") -> DataFrame:
    t = Tables(spark, source_dir)
    return first_time_users(t.activities, t.app_users, country)


ACTIVATION_GROUPS = ["trade_or_card", "any_trade", "purchase", "sale", "swap", "interest", "card"]


def within_days_of_signup(days: int = 30, time: str = "createdat") -> Column:
    """``time`` is at most ``days`` after the user was created (no lower bound)."""
    return F.col(time) <= F.col("user_created") + F.make_dt_interval(F.lit(days))


def activation(ledger: DataFrame, users: DataFrame, country: str, days: int = 30) -> DataFrame:
    """Per sign-up month, users who used each product within ``days`` of sign-up.

    Use before sign-up counts too, so a user's first use of each product decides, and
    the ledger is reduced to one row per user before it meets the users.
    """
    first_use = ledger.where(is_current() & (F.col("state") == "DONE")).groupBy("user_id").agg(
        *[F.min(F.when(product_group(g), F.col("createdat"))).alias(g) for g in ACTIVATION_GROUPS])
    cohort = country_users(users, country).join(first_use, "user_id", "left")
    return cohort.groupBy(month_of("user_created").alias("cohort_month")).agg(
        *[F.nullif(F.count_if(within_days_of_signup(days, g)), F.lit(0)).alias(g) for g in ACTIVATION_GROUPS])


def kpi_activation_30d(spark: SparkSession, source_dir: str, country: str = "ARG") -> DataFrame:
    t = Tables(spark, source_dir)
    return activation(t.activities, t.app_users, country)


def product_mix(ledger: DataFrame, users: DataFrame, country: str, days: int = 30) -> DataFrame:
    """Users per month in four exclusive segments, for all and for new users."""
    done = (ledger.where(is_done()).join(country_users(users, country), "user_id", "inner")
            .withColumn("new", within_days_of_signup(days)))
    tx = F.col("transaction_type")
    trade = tx.isin(*cfg.TRADES)
    card = tx == cfg.CARD
    interest = tx == cfg.INTEREST

    def any_of(cond):
        return F.max(F.when(cond, 1).otherwise(0))

    per_user = done.groupBy("user_id", month_of("createdat").alias("month")).agg(
        any_of(trade).alias("t"), any_of(card).alias("c"), any_of(interest).alias("i"),
        any_of(trade & F.col("new")).alias("nt"), any_of(card & F.col("new")).alias("nc"),
        any_of(interest & F.col("new")).alias("ni"))

    def segments(t, c, i, prefix):
        t, c, i = F.col(t) == 1, F.col(c) == 1, F.col(i) == 1
        return [F.count_if(t & ~c).alias(f"{prefix}trade_only"),
                F.count_if(c & ~t).alias(f"{prefix}card_only"),
                F.count_if(t & c).alias(f"{prefix}both"),
                F.count_if(i & ~t & ~c).alias(f"{prefix}interest_only")]

    return per_user.groupBy("month").agg(*segments("t", "c", "i", ""),
                                         *segments("nt", "nc", "ni", "new_"))


def kpi_product_mix(spark: SparkSession, source_dir: str, country: str = "ARG") -> DataFrame:
    t = Tables(spark, source_dir)
    return product_mix(t.activities, t.app_users, country)


def volume_monthly(daily: DataFrame, settlement_days: DataFrame,
                   authorizations: DataFrame) -> DataFrame:
    vol = daily.groupBy(F.trunc("day", "month").alias("month"), "type").agg(
        F.sum("volume_usd").alias("volume_usd"), F.sum("tx_count").cast("long").alias("tx_count"))
    sett = settlement_days.groupBy(F.trunc("business_day", "month").alias("month")).agg(
        F.sum("ars").cast("decimal(38,4)").alias("settlement_ars"),
        F.sum("usd").cast("decimal(38,4)").alias("settlement_usd"))
    req = F.trim("request_id")
    auth = (authorizations.where(req != "")
            .groupBy(month_of("processed_at").alias("month"))
            .agg(F.count_distinct(req).alias("authorizations")))
    return vol.join(sett, "month", "left").join(auth, "month", "left")


def _daily_net(t: Tables) -> DataFrame:
    rates = observed_rates(t.activities, t.crypto_sales, t.crypto_purchases, t.app_users)
    return daily_net_volume(t.activities, t.app_users, rates, settlement_records(t.card_feed_lines),
                            monthly_rates(t.fx_sheet_rows), official_daily(t.fx_sheet_rows))


def kpi_volume_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    lines = t.card_feed_lines
    return volume_monthly(_daily_net(t), net_daily(settlement_records(lines)),
                          authorization_records(lines))


def month_end_custody(ledger: DataFrame, wallets: DataFrame, quotes: DataFrame,
                      house_users=cfg.HOUSE_USERS) -> DataFrame:
    """Peso and crypto (USD) custody on each month's closing day.

    The closing day is the date of the month's last ledger row.  Balances on
    that day are rebuilt from the current wallets by removing the done ledger
    movements after it: current total minus (all movements minus movements
    up to the closing day).  Movements are reduced to one row per asset and
    day first, so the per-asset running sums run over the calendar, not the
    ledger.  Replicated copies of a ledger row count once.
    """
    closing = ledger.groupBy(month_of("createdat").alias("month")).agg(
        day_of(F.max("createdat")).alias("day"))
    signed = F.when(F.col("operation_type") == "CREDIT", as_double("amount")).otherwise(
        -as_double("amount"))
    flows = (current_rows(ledger).where(is_customer(house_users) & (F.col("state") == "DONE"))
             .groupBy(F.col("currency").alias("asset"), day_of("createdat").alias("day"))
             .agg(F.sum(signed).alias("flow")))
    w = Window.partitionBy("asset").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cum = flows.withColumn("cum", F.sum("flow").over(w))
    totals = flows.groupBy("asset").agg(F.sum("flow").alias("all_flows"))
    at_close = fill_forward_on_spine(cum.select("asset", "day", "cum"), closing.select("day"),
                                     key="asset", period="day", step="DAY", values=["cum"])
    current = (wallets.where(~F.col("userid").isin(*house_users))
               .groupBy(F.col("assettypeid").alias("asset"))
               .agg(F.sum(as_double("balance")).alias("current")))
    prices = usd_prices(quotes)
    balances = (current.join(totals, "asset", "left").join(at_close, "asset", "inner")
                .withColumn("units", F.col("current")
                            - (F.coalesce("all_flows", F.lit(0.0)) - F.col("cum")))
                .join(prices, "asset", "left"))
    per_month = balances.join(closing, "day", "inner").groupBy("month", "day").agg(
        F.sum(F.when(F.col("asset") == cfg.PESO, F.col("units"))).alias("fiat_ars"),
        F.sum(F.when(F.col("asset") != cfg.PESO,
                     F.col("units") * F.coalesce("usd_price", F.lit(1.0)))).alias("crypto_usd"))
    return per_month.select("month", F.col("day").alias("closing_day"), "fiat_ars", "crypto_usd")


def kpi_month_end_custody(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return month_end_custody(t.activities, t.wallets, t.price_quotes)


def money_flows(ledger: DataFrame) -> DataFrame:
    """Users who move money in or out per month; sellers count whatever became of their sale."""
    def done(kind: str, leg: str, currency: str | None = None) -> Column:
        rule = is_done() & (F.col("transaction_type") == kind) & (F.col("operation_type") == leg)
        return rule if currency is None else rule & (F.col("currency") == currency)

    figures = {"fiat_in_users": done("VIRTUAL_DEPOSIT", "CREDIT", cfg.PESO),
               "fiat_out_users": done("VIRTUAL_WITHDRAWAL", "DEBIT", cfg.PESO),
               "crypto_in_users": done("CASH_IN_CRYPTO", "CREDIT"),
               "crypto_out_users": done("WALLET_TO_EXTERNAL_CRYPTO_WALLET", "DEBIT"),
               "sale_users": F.col("transaction_type") == cfg.SALE}
    # One row of flags per user and month, then a count of users for each flag.
    flags = ledger.groupBy("user_id", month_of("createdat").alias("month")).agg(
        *[F.max(F.when(rule, 1)).alias(name) for name, rule in figures.items()])
    months = flags.groupBy("month").agg(*[F.sum(name).alias(name) for name in figures])
    return months.where(F.coalesce(*figures).isNotNull())


def kpi_money_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly users who move pesos or crypto in and out, and users who sell."""
    return money_flows(Tables(spark, source_dir).activities)


def retention(ledger: DataFrame, users: DataFrame, country: str) -> DataFrame:
    """Share of each sign-up month's users who trade or pay by card in each later month."""
    cohort = users.where((F.col("operation_country") == country) & ~F.col("id").isin(*cfg.HOUSE_USERS)).select(
        F.col("id").alias("user_id"), month_of("createdat").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count("*").alias("cohort_users"))
    active = ledger.where(is_done() & F.col("transaction_type").isin(*cfg.TRADES_AND_CARD)).select(
        "user_id", month_of("createdat").alias("month")).distinct()
    since = F.months_between("month", "cohort_month").cast("int")
    used = active.join(cohort, "user_id").select("cohort_month", since.alias("months_since")).where(
        F.col("months_since") >= 0).groupBy("cohort_month", "months_since").agg(F.count("*").alias("active_users"))
    return used.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def user_retention_monthly(spark: SparkSession, source_dir: str, country: str = "ARG") -> DataFrame:
    """Monthly retention of a country's users by sign-up month."""
    t = Tables(spark, source_dir)
    return retention(t.activities, t.app_users, country)


def kyc_and_cards(events: DataFrame, requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Users who ask for and pass the identity check, and cards requested and activated, per month.

    Signing up asks for the check.  A user counts in the month of the first such event,
    a card in the month of its first request; it is active if its account is enabled.
    """
    user = F.coalesce("customer_user_id", "appsflyer_id")

    def first_events(names: tuple[str, ...], name: str) -> DataFrame:
        first = events.where(F.col("event_name").isin(*names)).groupBy(user.alias("user")).agg(F.min("event_time").alias("at"))
        return first.groupBy(month_of("at").alias("month")).agg(F.count("*").alias(name))

    enabled = accounts.where(F.col("state") == "ENABLED").select(F.col("id").alias("user_account_id"), F.lit(True).alias("enabled"))
    cards = (requests.join(enabled, "user_account_id", "left").groupBy("card_account_id")
             .agg(F.min("created_at").alias("at"), F.bool_or("enabled").alias("enabled"))
             .groupBy(month_of("at").alias("month"))
             .agg(F.count("*").alias("cards_requested"), F.count_if("enabled").alias("cards_activated")))
    months = first_events((SIGNUP,), "kyc_requested").join(first_events(KYC_EVENTS, "kyc_validated"), "month", "full").join(
        cards, "month", "full").fillna(0)
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row per month
    return months.select("*", *[F.sum(c).over(running).alias(f"cumulative_{c}") for c in months.columns if c != "month"])


def kpi_kyc_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly and cumulative identity checks and cards."""
    t = Tables(spark, source_dir)
    return kyc_and_cards(t.attribution_events, t.card_requests, t.user_accounts)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
_DONE_ARG = """
    updated_by_id IS NULL AND user_id NOT IN (1001, 1002, 1003, 1004) AND state = 'DONE'
    AND user_id IN (SELECT id FROM app_users WHERE operation_country = 'ARG')"""

_GROUP_SQL = {
    "trade_or_card": "transaction_type IN ('CRYPTO_PURCHASE', 'CRYPTO_SALE', 'CRYPTO_SWAP', 'CARD_PAYMENT')",
    "any_trade": "transaction_type IN ('CRYPTO_PURCHASE', 'CRYPTO_SALE', 'CRYPTO_SWAP')",
    "purchase": "transaction_type = 'CRYPTO_PURCHASE'",
    "sale": "transaction_type = 'CRYPTO_SALE'",
    "autoswap": "transaction_type = 'CRYPTO_SALE' AND visible = 0",
    "swap": "transaction_type = 'CRYPTO_SWAP'",
    "interest": "transaction_type = 'INTEREST_EARNING'",
    "card": "transaction_type = 'CARD_PAYMENT'",
}


def _distinct_users_sql(groups) -> str:
    return ",\n       ".join(
        f"nullif(count(DISTINCT CASE WHEN {_GROUP_SQL[g]} THEN user_id END), 0) AS {g}"
        for g in groups)


KPI_GROWTH_SQL = """
WITH acc AS (
    SELECT owner_id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM user_accounts
    WHERE owner_id IN (SELECT id FROM app_users WHERE operation_country = 'ARG')),
m AS (SELECT month, count(DISTINCT owner_id) AS new_users, count(*) AS n FROM acc GROUP BY month),
c AS (SELECT month, count(DISTINCT card_account_id) AS new_card_accounts FROM (
        SELECT card_account_id, CAST(date_trunc('month', min(created_at)) AS DATE) AS month
        FROM card_requests GROUP BY card_account_id) GROUP BY month)
SELECT m.month, m.new_users,
       CAST(sum(m.n) OVER (ORDER BY m.month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_accounts,
       c.new_card_accounts
FROM m LEFT JOIN c USING (month)
"""

KPI_ACTIVE_USERS_SQL = f"""
SELECT CAST(date_trunc('month', createdat) AS DATE) AS month,
       {_distinct_users_sql(PRODUCT_GROUP_NAMES)}
FROM activities WHERE {_DONE_ARG}
GROUP BY 1
"""

KPI_FIRST_TIME_USERS_SQL = f"""
SELECT month, count(*) AS first_time_users FROM (
    SELECT user_id, CAST(date_trunc('month', min(createdat)) AS DATE) AS month FROM activities
    WHERE {_DONE_ARG}
      AND transaction_type IN ('CRYPTO_PURCHASE', 'CRYPTO_SALE', 'CRYPTO_SWAP', 'CARD_PAYMENT')
    GROUP BY user_id)
GROUP BY month
"""

KPI_ACTIVATION_30D_SQL = f"""
WITH u AS (SELECT id, createdat AS user_created,
                  CAST(date_trunc('month', createdat) AS DATE) AS cohort_month
           FROM app_users WHERE operation_country = 'ARG'),
used AS (
    SELECT u.cohort_month, {_distinct_users_sql(ACTIVATION_GROUPS)}
    FROM activities a JOIN u ON u.id = a.user_id
    WHERE a.updated_by_id IS NULL AND a.state = 'DONE'
      AND a.createdat <= u.user_created + INTERVAL 30 DAY
    GROUP BY 1)
SELECT m.cohort_month, {", ".join(ACTIVATION_GROUPS)}
FROM (SELECT DISTINCT cohort_month FROM u) m LEFT JOIN used USING (cohort_month)
"""

KPI_PRODUCT_MIX_SQL = f"""
WITH d AS (
    SELECT a.*, a.createdat <= u.createdat + INTERVAL 30 DAY AS new
    FROM activities a JOIN app_users u ON u.id = a.user_id
    WHERE {_DONE_ARG}),
p AS (
    SELECT user_id, CAST(date_trunc('month', createdat) AS DATE) AS month,
      bool_or(transaction_type IN ('CRYPTO_PURCHASE', 'CRYPTO_SALE', 'CRYPTO_SWAP')) AS t,
      bool_or(transaction_type = 'CARD_PAYMENT') AS c,
      bool_or(transaction_type = 'INTEREST_EARNING') AS i,
      bool_or(transaction_type IN ('CRYPTO_PURCHASE', 'CRYPTO_SALE', 'CRYPTO_SWAP') AND new) AS nt,
      bool_or(transaction_type = 'CARD_PAYMENT' AND new) AS nc,
      bool_or(transaction_type = 'INTEREST_EARNING' AND new) AS ni
    FROM d GROUP BY 1, 2)
SELECT month,
       count(*) FILTER (WHERE t AND NOT c) AS trade_only,
       count(*) FILTER (WHERE c AND NOT t) AS card_only,
       count(*) FILTER (WHERE t AND c) AS both,
       count(*) FILTER (WHERE i AND NOT t AND NOT c) AS interest_only,
       count(*) FILTER (WHERE nt AND NOT nc) AS new_trade_only,
       count(*) FILTER (WHERE nc AND NOT nt) AS new_card_only,
       count(*) FILTER (WHERE nt AND nc) AS new_both,
       count(*) FILTER (WHERE ni AND NOT nt AND NOT nc) AS new_interest_only
FROM p GROUP BY month
"""

KPI_VOLUME_MONTHLY_SQL = f"""
WITH v AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month, type, sum(volume_usd) AS volume_usd,
           CAST(sum(tx_count) AS BIGINT) AS tx_count
    FROM ({VOLUME_DAILY_NET_SQL}) d GROUP BY 1, 2),
s AS (
    SELECT CAST(date_trunc('month', business_day) AS DATE) AS month,
           CAST(sum(ars) AS DECIMAL(38,4)) AS settlement_ars,
           CAST(sum(usd) AS DECIMAL(38,4)) AS settlement_usd
    FROM ({CARD_SETTLEMENT_NET_DAILY_SQL}) n GROUP BY 1),
a AS (
    SELECT CAST(date_trunc('month', processed_at) AS DATE) AS month,
           count(DISTINCT trim(request_id)) AS authorizations
    FROM ({AUTHORIZATION_RECORDS_SQL}) x WHERE trim(request_id) <> '' GROUP BY 1)
SELECT v.*, s.settlement_ars, s.settlement_usd, a.authorizations
FROM v LEFT JOIN s USING (month) LEFT JOIN a USING (month)
"""

KPI_MONEY_FLOWS_SQL = """
WITH a AS (SELECT *, date_trunc('month', createdat)::DATE AS month,
                  updated_by_id IS NULL AND state = 'DONE' AND user_id NOT IN (1001, 1002, 1003, 1004) AS ok FROM activities),
f AS (SELECT month,
    count(DISTINCT user_id) FILTER (ok AND transaction_type = 'VIRTUAL_DEPOSIT' AND operation_type = 'CREDIT' AND currency = 'MONEY') AS a,
    count(DISTINCT user_id) FILTER (ok AND transaction_type = 'VIRTUAL_WITHDRAWAL' AND operation_type = 'DEBIT' AND currency = 'MONEY') AS b,
    count(DISTINCT user_id) FILTER (ok AND transaction_type = 'CASH_IN_CRYPTO' AND operation_type = 'CREDIT') AS c,
    count(DISTINCT user_id) FILTER (ok AND transaction_type = 'WALLET_TO_EXTERNAL_CRYPTO_WALLET' AND operation_type = 'DEBIT') AS d,
    count(DISTINCT user_id) FILTER (transaction_type = 'CRYPTO_SALE') AS e FROM a GROUP BY month)
SELECT month, nullif(a, 0) AS fiat_in_users, nullif(b, 0) AS fiat_out_users, nullif(c, 0) AS crypto_in_users,
       nullif(d, 0) AS crypto_out_users, nullif(e, 0) AS sale_users FROM f WHERE a + b + c + d + e > 0
"""

USER_RETENTION_MONTHLY_SQL = """
WITH u AS (SELECT id, date_trunc('month', createdat)::DATE AS cohort_month FROM app_users
           WHERE operation_country = 'ARG' AND id NOT IN (1001, 1002, 1003, 1004)),
n AS (SELECT cohort_month, count(*) AS cohort_users FROM u GROUP BY 1),
a AS (SELECT DISTINCT user_id, date_trunc('month', createdat)::DATE AS month FROM activities
      WHERE updated_by_id IS NULL AND state = 'DONE'
        AND transaction_type IN ('CRYPTO_PURCHASE', 'CRYPTO_SALE', 'CRYPTO_SWAP', 'CARD_PAYMENT'))
SELECT cohort_month, datediff('month', cohort_month, month) AS months_since, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users, count(*) / any_value(cohort_users) AS retention
FROM u JOIN a ON a.user_id = u.id JOIN n USING (cohort_month) WHERE month >= cohort_month GROUP BY ALL
"""
