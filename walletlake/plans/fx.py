"""Exchange rates: hourly USD rates observed from trades, gap-filled rates,
the official daily peso rate and the monthly market-rate sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake import config as cfg
from walletlake.functions.money import as_double, reciprocal
from walletlake.functions.timefn import hour_of
from walletlake.operators.quality import check_duplicates, check_newer, check_nulls
from walletlake.operators.timeseries import fill_forward_on_spine
from walletlake.session import new_run_folder
from walletlake.sinks.writers import new_keys, read_or_none, sink_checked_publish
from walletlake.sources.sheets import monthly_rates, official_daily
from walletlake.sources.tables import Tables

RATE_COLUMNS = ["hour", "currency", "rate_sale", "rate_purchase"]


def ledger_hour_currency(ledger: DataFrame) -> DataFrame:
    """Distinct (hour, currency) pairs with at least one ledger row."""
    return ledger.select(hour_of("createdat").alias("hour"), "currency").distinct()


def trade_price_means(sales: DataFrame, purchases: DataFrame, users: DataFrame,
                      fiat=cfg.FIAT) -> DataFrame:
    """Hourly mean sale-side and purchase-side USD prices per currency.

    Crypto prices are USD per unit; fiat prices are fiat per USD, so the
    reciprocal of their mean is taken.  Each trade table is scanned once: a
    trade contributes one row for its crypto currency and one for its fiat
    currency, and a single aggregation computes every mean.
    """
    known_sales = sales.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    sale_points = known_sales.select(
        hour_of("created_at").alias("hour"),
        F.inline(F.array(
            F.struct(F.col("currency").alias("currency"),
                     F.col("crypto_sale_price_amount").alias("s"),
                     F.lit(None).cast("decimal(36,8)").alias("p"),
                     F.lit(False).alias("fiat_side")),
            F.struct(F.col("destination_currency").alias("currency"),
                     F.col("usd_sale_price_amount").alias("s"),
                     F.lit(None).cast("decimal(36,8)").alias("p"),
                     F.lit(True).alias("fiat_side")),
        )))
    purchase_points = purchases.select(
        hour_of("created_at").alias("hour"),
        F.inline(F.array(
            F.struct(F.col("purchase_currency").alias("currency"),
                     F.lit(None).cast("decimal(36,8)").alias("s"),
                     F.col("purchase_price_amount").alias("p"),
                     F.lit(False).alias("fiat_side")),
            F.struct(F.col("spending_money_currency").alias("currency"),
                     F.lit(None).cast("decimal(36,8)").alias("s"),
                     F.col("usd_price_in_spending_fiat_currency").alias("p"),
                     F.lit(True).alias("fiat_side")),
        )))
    points = sale_points.unionByName(purchase_points).where(
        F.col("fiat_side") == F.col("currency").isin(*fiat))
    means = points.groupBy("hour", "currency").agg(
        as_double(F.avg("s")).alias("s"), as_double(F.avg("p")).alias("p"))
    is_fiat = F.col("currency").isin(*fiat)
    return means.select(
        "hour", "currency",
        F.when(is_fiat, reciprocal("s")).otherwise(F.col("s")).alias("s"),
        F.when(is_fiat, reciprocal("p")).otherwise(F.col("p")).alias("p"))


def observed_rates(ledger: DataFrame, sales: DataFrame, purchases: DataFrame,
                   users: DataFrame, default_currency: str = cfg.REAL,
                   default_rate: float = cfg.BRL_DEFAULT_RATE, fiat=cfg.FIAT) -> DataFrame:
    """Hourly USD rate per currency observed from customer trades.

    Only (hour, currency) pairs present in the ledger are reported, plus
    ``default_currency`` for every ledger hour, which falls back to
    ``default_rate``.  The sale and purchase sides fall back on each other.
    Rows with no rate, and other currencies whose sale rate equals the
    default exactly, are dropped.
    """
    pairs = ledger_hour_currency(ledger)
    default_rows = pairs.select("hour").distinct().withColumn("currency", F.lit(default_currency))
    spine = pairs.unionByName(default_rows).distinct()
    means = trade_price_means(sales, purchases, users, fiat)
    joined = spine.join(means, ["hour", "currency"], "left")
    is_default = F.col("currency") == F.lit(default_currency)
    sale = F.coalesce("s", "p")
    purchase = F.coalesce("p", "s")
    rates = joined.select(
        "hour", "currency",
        F.when(is_default, F.coalesce(sale, F.lit(default_rate))).otherwise(sale).alias("rate_sale"),
        F.when(is_default, F.coalesce(purchase, F.lit(default_rate))).otherwise(purchase)
        .alias("rate_purchase"))
    return rates.where(
        F.col("rate_sale").isNotNull()
        & (is_default | (F.col("rate_sale") != F.lit(default_rate))))


def filled_rates(observed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Observed rates on every ledger hour for every ledger currency.

    A currency's rows start at its first observed hour; later hours without
    an observation carry the last observed rates.  Hours without any ledger
    row are not reported.
    """
    pairs = ledger_hour_currency(ledger)
    hours = pairs.select("hour").distinct()
    currencies = pairs.select("currency").distinct()
    filled = fill_forward_on_spine(observed, hours, key="currency", period="hour", step="HOUR",
                                   values=["rate_sale", "rate_purchase"])
    return filled.join(currencies, "currency", "left_semi").select(*RATE_COLUMNS)


def latest_rate(rates: DataFrame, currency: str, column: str = "rate_purchase"):
    """The rate of ``currency`` in its latest hour, as a scalar column."""
    return (rates.where(F.col("currency") == F.lit(currency))
            .agg(F.max_by(column, "hour")).scalar())


def fx_observed_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly observed USD rates per currency from the raw tables."""
    t = Tables(spark, source_dir)
    return observed_rates(t.activities, t.crypto_sales, t.crypto_purchases, t.app_users)


def rates_from_tables(t: Tables) -> DataFrame:
    """Gap-free hourly USD rates from the raw tables."""
    observed = observed_rates(t.activities, t.crypto_sales, t.crypto_purchases, t.app_users)
    return filled_rates(observed, t.activities)


def fx_filled_rates(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Publish the gap-free hourly rates and return the published table.

    Only hours that ``target`` lacks are appended, and only if the new hours pass
    their checks.  Without a ``target`` the table is new.
    """
    target = target or f"{new_run_folder(spark, 'fx_filled_rates')}/rates"
    publish_new_hours(rates_from_tables(Tables(spark, source_dir)), target, f"{new_run_folder(spark, 'fx_filled_rates')}/staging")
    return spark.read.parquet(target).select(*RATE_COLUMNS)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
FX_OBSERVED_RATES_SQL = """
WITH pairs AS (
    SELECT DISTINCT date_trunc('hour', createdat) AS hour, currency FROM activities),
spine AS (
    SELECT hour, currency FROM pairs
    UNION SELECT DISTINCT hour, 'BRL' FROM pairs),
known_sales AS (
    SELECT * FROM crypto_sales WHERE user_id IN (SELECT id FROM app_users)),
points AS (
    SELECT date_trunc('hour', created_at) AS hour, currency,
           crypto_sale_price_amount AS s, CAST(NULL AS DECIMAL(36,8)) AS p
    FROM known_sales WHERE currency NOT IN ('MONEY', 'BRL')
    UNION ALL
    SELECT date_trunc('hour', created_at), destination_currency, usd_sale_price_amount, NULL
    FROM known_sales WHERE destination_currency IN ('MONEY', 'BRL')
    UNION ALL
    SELECT date_trunc('hour', created_at), purchase_currency, NULL, purchase_price_amount
    FROM crypto_purchases WHERE purchase_currency NOT IN ('MONEY', 'BRL')
    UNION ALL
    SELECT date_trunc('hour', created_at), spending_money_currency, NULL,
           usd_price_in_spending_fiat_currency
    FROM crypto_purchases WHERE spending_money_currency IN ('MONEY', 'BRL')),
means AS (
    SELECT hour, currency, CAST(avg(s) AS DOUBLE) AS s, CAST(avg(p) AS DOUBLE) AS p
    FROM points GROUP BY hour, currency),
sides AS (
    SELECT hour, currency,
           CASE WHEN currency IN ('MONEY', 'BRL') THEN CASE WHEN s <> 0 THEN 1.0 / s END ELSE s END AS s,
           CASE WHEN currency IN ('MONEY', 'BRL') THEN CASE WHEN p <> 0 THEN 1.0 / p END ELSE p END AS p
    FROM means),
rates AS (
    SELECT sp.hour, sp.currency,
           CASE WHEN sp.currency = 'BRL' THEN coalesce(s, p, 0.2) ELSE coalesce(s, p) END AS rate_sale,
           CASE WHEN sp.currency = 'BRL' THEN coalesce(p, s, 0.2) ELSE coalesce(p, s) END AS rate_purchase
    FROM spine sp LEFT JOIN sides USING (hour, currency))
SELECT hour, currency, rate_sale, rate_purchase FROM rates
WHERE rate_sale IS NOT NULL AND (currency = 'BRL' OR rate_sale <> 0.2)
"""

FX_FILLED_RATES_SQL = f"""
WITH observed AS ({FX_OBSERVED_RATES_SQL}),
hours AS (SELECT DISTINCT date_trunc('hour', createdat) AS hour FROM activities),
currencies AS (SELECT DISTINCT currency FROM activities),
spine AS (SELECT hours.hour, currencies.currency FROM hours CROSS JOIN currencies),
marked AS (
    SELECT sp.hour, sp.currency,
           max(CASE WHEN o.rate_sale IS NOT NULL THEN sp.hour END) OVER (
               PARTITION BY sp.currency ORDER BY sp.hour ROWS UNBOUNDED PRECEDING) AS source_hour
    FROM spine sp LEFT JOIN observed o USING (hour, currency))
SELECT m.hour, m.currency, o.rate_sale, o.rate_purchase
FROM marked m JOIN observed o ON o.currency = m.currency AND o.hour = m.source_hour
"""


def fx_monthly_sheet_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly market/invoice rate sheet as typed rows."""
    return monthly_rates(Tables(spark, source_dir).fx_sheet_rows)


def fx_official_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The official selling rate for every calendar day."""
    return official_daily(Tables(spark, source_dir).fx_sheet_rows)


FX_MONTHLY_SHEET_CLEAN_SQL = """
WITH r AS (
    SELECT row_no, date_trunc('month', try_strptime(trim(fecha), '%Y-%m-%d'))::DATE AS month,
           CASE WHEN trim(ccl) IN ('N/A', '') THEN NULL ELSE TRY_CAST(trim(ccl) AS DECIMAL(36,8)) END AS ccl,
           CASE WHEN trim(tc_factura) IN ('N/A', '') THEN NULL
                ELSE TRY_CAST(trim(tc_factura) AS DECIMAL(36,8)) END AS tc_factura
    FROM fx_sheet_rows WHERE sheet = 'monthly')
SELECT month, arg_max(ccl, row_no) AS ccl, arg_max(tc_factura, row_no) AS tc_factura
FROM r WHERE month IS NOT NULL GROUP BY month
"""

FX_OFFICIAL_DAILY_SQL = """
WITH r AS (
    SELECT row_no, try_strptime(trim(fecha), '%d/%m/%Y')::DATE AS day,
           TRY_CAST(replace(replace(trim(billete_venta), '.', ''), ',', '.') AS DECIMAL(36,8)) AS sell,
           TRY_CAST(replace(replace(trim(billete_compra), '.', ''), ',', '.') AS DECIMAL(36,8)) AS buy
    FROM fx_sheet_rows WHERE sheet = 'official'),
v AS (SELECT day, arg_max(sell, row_no) AS sell, arg_max(buy, row_no) AS buy
      FROM r WHERE day IS NOT NULL AND sell IS NOT NULL GROUP BY day),
cal AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM v),
m AS (SELECT cal.day, max(v.day) AS src FROM cal JOIN v ON v.day <= cal.day GROUP BY cal.day)
SELECT m.day, round(v.sell, 2)::DECIMAL(36,2) AS rate, round(v.buy, 2)::DECIMAL(36,2) AS buy_rate
FROM m JOIN v ON v.day = m.src
"""


def publish_new_hours(rates: DataFrame, target: str, staging: str) -> DataFrame:
    """Append the hours the published rates table lacks, only if the batch passes its checks.

    Checks on the staged batch: no repeated (hour, currency), no NULL sale
    rate, and the batch ends after the published table.  Returns the rows
    appended (none when a check failed; the table is then unchanged).
    """
    spark = rates.sparkSession
    batch = new_keys(rates, read_or_none(spark, target), ["hour", "currency"])
    checks = [
        lambda b, _t: check_duplicates(b, ["hour", "currency"], "duplicate_hours"),
        lambda b, _t: check_nulls(b, ["rate_sale"], "null_rates"),
        lambda b, t: check_newer(b, t, "hour", "newer_hours"),
    ]
    appended, _results = sink_checked_publish(batch, target, staging, checks)
    return appended.select(*RATE_COLUMNS)


def checked_rates_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish gap-filled rates into a fresh rates table through the checked append."""
    folder = new_run_folder(spark, "checked_rates_publish")
    return publish_new_hours(rates_from_tables(Tables(spark, source_dir)), f"{folder}/rates",
                             f"{folder}/staging")


# From an empty rates table every gap-filled hour is published.
CHECKED_RATES_PUBLISH_SQL = FX_FILLED_RATES_SQL
