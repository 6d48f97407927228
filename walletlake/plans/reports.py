"""Monthly finance and product reports, one row per month.

Everything about users comes from one small table, written once per run: each
user's first done ledger row per month and type.  Volumes come from the
monthly sums per type.  So the ledger is read a few times, not once per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletlake import config as cfg
from walletlake.functions.timefn import month_of
from walletlake.operators.ledger import is_done, relabel_autoswap
from walletlake.plans.balances import month_end_balances
from walletlake.plans.cards import authorization_records, business_date, net_daily, settlement_records
from walletlake.plans.fx import filled_rates, observed_rates
from walletlake.plans.kpis import country_users, product_mix
from walletlake.plans.revenue import interchange_from_tables
from walletlake.plans.users import monthly_balances
from walletlake.plans.volume import card_net_volume, hourly_volume
from walletlake.session import new_run_folder
from walletlake.sources.sheets import monthly_rates, official_daily
from walletlake.sources.tables import Tables

CRYPTO = [cfg.PURCHASE, cfg.SALE, cfg.AUTOSWAP, cfg.SWAP]
PRODUCTS = {"purchase": [cfg.PURCHASE], "sale": [cfg.SALE], "autoswap": [cfg.AUTOSWAP], "swap": [cfg.SWAP],
            "earn": [cfg.INTEREST]}
GROUPS = {"transacting": [*CRYPTO, cfg.CARD], "active": [*CRYPTO, cfg.CARD, cfg.INTEREST], "crypto": CRYPTO, **PRODUCTS,
          "total_sale": [cfg.SALE, cfg.AUTOSWAP], "card": [cfg.CARD]}
FLOWS = {"transfer_in": ["VIRTUAL_DEPOSIT"], "transfer_out": ["VIRTUAL_WITHDRAWAL"], "crypto_in": ["CASH_IN_CRYPTO"],
         "crypto_out": ["WALLET_TO_EXTERNAL_CRYPTO_WALLET"]}
APPROVED = ["tx_kycApproved", "KycValidatedEvent"]
NEW_DAYS = 30

GROWTH = ["new_users", "cumulative_users"]
USERS_BY_PRODUCT = [f"{new}{name}_users" for new in ("new_", "") for name in PRODUCTS]
SHARED_COLUMNS = [
    "month", *GROWTH, "cumulative_kyc", "new_kyc", "transacting_users", "new_transacting_users", "new_crypto_users",
    "crypto_users", *USERS_BY_PRODUCT, "new_cards", "cumulative_cards", "card_users", "new_card_users",
    *[f"{name}_{figure}" for name in ("crypto", *PRODUCTS) for figure in ("volume_usd", "count")]]
FINANCE_COLUMNS = [
    *SHARED_COLUMNS, "card_volume_usd", "card_volume_ars", "card_volume_total_usd", "card_settlements", "card_authorizations",
    "custody_fiat_usd", "custody_crypto_usd", "funded_transacting_users", "interchange_usd", "interchange_ars",
    "interchange_total_usd", "users_above_25_usd"]
BRAZIL_COLUMNS = [*SHARED_COLUMNS, "custody_fiat_usd", "custody_crypto_usd", "funded_transacting_users"]
PRODUCT_GROUPS = ["crypto", "purchase", "sale", "autoswap", "total_sale", "swap", "earn"]
PRODUCT_TYPES = ["purchase", "sale", "autoswap", "swap", *FLOWS]
SEGMENTS = ["trade_only", "interest_only", "both", "card_only"]
PRODUCT_COLUMNS = [
    "month", "cumulative_users", "new_users", "new_kyc", "transacting_users", "new_transacting_users", "active_users",
    "new_active_users", "new_cards", "cumulative_cards", "cards_requested", "cards_activated", "card_users", "new_card_users",
    *[f"new_{name}_users" for name in PRODUCT_GROUPS], *[f"{name}_users" for name in [*PRODUCT_GROUPS, *FLOWS]],
    "card_count", *[f"{name}_count" for name in PRODUCT_TYPES], "card_gross_volume_usd", "card_net_volume_usd",
    *[f"{name}_volume_usd" for name in PRODUCT_TYPES], *SEGMENTS, *[f"new_{name}" for name in SEGMENTS]]


def running(column: str) -> Column:
    """Sum up to each month; the frame has one row per month."""
    return F.sum(column).over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))


def first_uses(ledger: DataFrame) -> DataFrame:
    """Each user's first done ledger row per month and type, kept as a table of this run."""
    folder = new_run_folder(ledger.sparkSession, "first-uses")
    ledger.where(is_done()).groupBy("user_id", month_of("createdat").alias("month"), relabel_autoswap().alias("type")).agg(
        F.min("createdat").alias("first_at")).write.parquet(folder)
    return ledger.sparkSession.read.parquet(folder)


def users_by_group(uses: DataFrame, cohort: DataFrame, groups: dict[str, list[str]]) -> list[DataFrame]:
    """Users of each group per month, and per sign-up month those who used it within 30 days."""
    own = uses.join(cohort, "user_id")
    first = {name: F.min(F.when(F.col("type").isin(types), F.col("first_at"))).alias(name) for name, types in groups.items()}
    monthly = own.groupBy("user_id", "month").agg(*first.values()).groupBy("month").agg(
        *[F.count(name).alias(f"{name}_users") for name in groups])
    soon = F.col("user_created") + F.make_dt_interval(F.lit(NEW_DAYS))
    new = own.groupBy("user_id", "user_created").agg(*first.values()).groupBy(month_of("user_created").alias("month")).agg(
        *[F.count_if(F.col(name) <= soon).alias(f"new_{name}_users") for name in groups])
    return [monthly, new]


def growth(t: Tables, cohort: DataFrame, uses: DataFrame) -> list[DataFrame]:
    """New users, approved identity checks and cards per month, with running totals."""
    users = cohort.groupBy(month_of("user_created").alias("month")).agg(F.count("*").alias("new_users"))
    approved = (t.attribution_events.where(F.col("event_name").isin(APPROVED))
                .groupBy(F.col("customer_user_id").try_cast("long").alias("user_id")).agg(F.min("event_time").alias("at"))
                .join(cohort, "user_id", "left_semi").groupBy(month_of("at").alias("month")).agg(F.count("*").alias("new_kyc")))
    owners = t.user_accounts.select(F.col("id").alias("user_account_id"), F.col("owner_id").alias("user_id")).join(
        cohort, "user_id", "left_semi")
    requests = t.card_requests.join(owners, "user_account_id").groupBy("card_account_id").agg(
        F.min("created_at").alias("at"), F.count("*").alias("requests"))
    cards = requests.groupBy(month_of("at").alias("month")).agg(
        F.count("*").alias("new_cards"), F.sum("requests").alias("cards_requested"))
    activated = uses.where(F.col("type") == cfg.CARD).join(cohort, "user_id", "left_semi").groupBy("user_id").agg(
        F.min("month").alias("month")).groupBy("month").agg(F.count("*").alias("cards_activated"))
    return [users, approved, cards, activated]


def volumes(hourly: DataFrame) -> DataFrame:
    """Monthly volume and count of each product and flow, one pair of columns each."""
    groups = {"crypto": CRYPTO, **PRODUCTS, **FLOWS, "card": [cfg.CARD]}
    figures = []
    for name, types in groups.items():
        chosen = F.col("type").isin(types)
        figures += [F.sum(F.when(chosen, F.col("volume_usd"))).alias("card_gross_volume_usd" if name == "card" else f"{name}_volume_usd"),
                    F.sum(F.when(chosen, F.col("tx_count"))).alias(f"{name}_count")]
    return hourly.groupBy(month_of("hour").alias("month")).agg(*figures)


def card_volumes(t: Tables) -> DataFrame:
    """Net card settlements per month in pesos, dollars and total dollars."""
    daily = card_net_volume(net_daily(settlement_records(t.card_feed_lines)), monthly_rates(t.fx_sheet_rows),
                            official_daily(t.fx_sheet_rows), "business_day")
    return daily.groupBy(F.trunc("business_day", "month").alias("month")).agg(
        F.sum("usd").alias("card_volume_usd"), F.sum("ars").alias("card_volume_ars"),
        F.sum("volume_usd").alias("card_volume_total_usd"), F.sum("settlements").alias("card_settlements"))


def custody(t: Tables, uses: DataFrame, cohort: DataFrame, country: str, fiat: str) -> list[DataFrame]:
    """Month-end custody, users who hold at least 25 USD, and those of them who trade or pay by card."""
    history = t.read("balance_history")
    held = month_end_balances(history, t.app_users, country, fiat).select(
        "month", F.col("fiat_usd").alias("custody_fiat_usd"), F.col("crypto_usd").alias("custody_crypto_usd"))
    active = uses.where(F.col("type").isin(GROUPS["transacting"])).select("user_id", "month", F.lit(1).alias("active")).distinct()
    funded = monthly_balances(history).where("over_25").join(cohort, "user_id", "left_semi").join(active, ["user_id", "month"], "left").groupBy("month").agg(
        F.count("*").alias("users_above_25_usd"), F.count("active").alias("funded_transacting_users"))
    return [held, funded]


def assemble(parts: list[DataFrame], columns: list[str], first_month: str) -> DataFrame:
    """Join one-row-per-month parts; running totals include the months before the report starts."""
    months = reduce(lambda a, b: a.join(b, "month", "full"), parts).where("month IS NOT NULL")
    return months.withColumns({"cumulative_users": running("new_users"), "cumulative_kyc": running("new_kyc"),
                               "cumulative_cards": running("new_cards")}).where(
        F.col("month") >= F.lit(first_month).cast("date")).select(columns)


def report_finance(spark: SparkSession, source_dir: str, first_month: str = "2021-11-01") -> DataFrame:
    """Monthly finance report for Argentina."""
    t = Tables(spark, source_dir)
    uses, cohort = first_uses(t.activities), country_users(t.app_users, "ARG")
    rates = observed_rates(t.activities, t.crypto_sales, t.crypto_purchases, t.app_users)
    interchange = interchange_from_tables(t, "finance").groupBy(F.trunc("business_day", "month").alias("month")).agg(
        F.sum("revenue_usd").alias("interchange_usd"), F.sum("revenue_ars").alias("interchange_ars"),
        F.sum("total_usd").alias("interchange_total_usd"))
    authorizations = authorization_records(t.card_feed_lines).where(business_date().isNotNull()).groupBy(
        F.trunc(business_date(), "month").alias("month")).agg(
        F.count("*").alias("card_authorizations"))
    return assemble([*growth(t, cohort, uses), *users_by_group(uses, cohort, GROUPS),
                     volumes(hourly_volume(t.activities, t.app_users, rates, "ARG")), card_volumes(t), authorizations,
                     *custody(t, uses, cohort, "ARG", cfg.PESO), interchange], FINANCE_COLUMNS, first_month)


def report_finance_brazil(spark: SparkSession, source_dir: str, first_month: str = "2022-01-01") -> DataFrame:
    """Monthly finance report for Brazil; house accounts are no users."""
    t = Tables(spark, source_dir)
    cohort = country_users(t.app_users.where(~F.col("id").isin(*cfg.HOUSE_USERS)), "BRA")
    uses = first_uses(t.activities)
    rates = filled_rates(observed_rates(t.activities, t.crypto_sales, t.crypto_purchases, t.app_users), t.activities)
    return assemble([*growth(t, cohort, uses), *users_by_group(uses, cohort, GROUPS),
                     volumes(hourly_volume(t.activities, t.app_users, rates, "BRA")),
                     *custody(t, uses, cohort, "BRA", cfg.REAL)], BRAZIL_COLUMNS, first_month)


def report_product(spark: SparkSession, source_dir: str, first_month: str = "2022-01-01") -> DataFrame:
    """Monthly product report for Argentina."""
    t = Tables(spark, source_dir)
    uses, cohort = first_uses(t.activities), country_users(t.app_users, "ARG")
    rates = observed_rates(t.activities, t.crypto_sales, t.crypto_purchases, t.app_users)
    net_card = card_volumes(t).select("month", F.col("card_volume_total_usd").alias("card_net_volume_usd"))
    return assemble([*growth(t, cohort, uses), *users_by_group(uses, cohort, GROUPS | FLOWS),
                     volumes(hourly_volume(t.activities, t.app_users, rates, "ARG")), net_card,
                     product_mix(t.activities, t.app_users, "ARG")], PRODUCT_COLUMNS, first_month)
