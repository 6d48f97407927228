"""The table of transactions: one row each, with both sides, their USD values and the fee."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.functions.money import as_double
from walletlake.functions.timefn import hour_of
from walletlake.operators.ledger import current_rows
from walletlake.operators.quality import source_freshness
from walletlake.plans.fx import FX_FILLED_RATES_SQL, rates_from_tables
from walletlake.session import new_run_folder
from walletlake.sinks.writers import sink_overwrite
from walletlake.sources.tables import Tables


def transactions(ledger: DataFrame, fees: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per transaction of the current ledger rows.

    A side is NULL unless exactly one row holds it, and so is a type or state on which the rows
    differ.  USD values use the rates of the hour in which the transaction began.  The fee is 0
    without fee rows and NULL if one of them has no rate.
    """
    def agreed(column: str) -> Column:
        return F.when(F.min(column) == F.max(column), F.min(column)).alias(column)

    def side(operation: str) -> Column:
        here = F.col("operation_type") == operation
        row = F.max(F.when(here, F.struct("user_id", "currency", "amount")))
        return F.when(F.count_if(here) == 1, row).alias(operation.lower())

    facts = current_rows(ledger).groupBy("transaction_id").agg(
        F.min("createdat").alias("created_at"), agreed("transaction_type"), agreed("state"), side("DEBIT"), side("CREDIT")
    ).withColumn("hour", hour_of("created_at"))

    def rate(column: str, prefix: str) -> DataFrame:
        return rates.select("hour", F.col("currency").alias(f"{prefix}_currency"), F.col(column).alias(f"{prefix}_rate"))

    charged = (fees.dropDuplicates(["fee_id"]).select("transaction_id", "fee_currency", "fee_amount")
               .join(facts.select("transaction_id", "hour"), "transaction_id")
               .join(rate("rate_sale", "fee"), ["hour", "fee_currency"], "left")
               .groupBy("transaction_id").agg(
                   F.sum(as_double("fee_amount") * F.col("fee_rate")).alias("fee"), F.count_if(F.col("fee_rate").isNull()).alias("unpriced")))
    columns = ["transaction_id", "created_at", "transaction_type", "state", "hour"]
    sides = facts.select(*columns, *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in ("debit", "credit") for c in ("user_id", "currency", "amount")])
    priced = (sides.join(rate("rate_sale", "debit"), ["hour", "debit_currency"], "left")
              .join(rate("rate_purchase", "credit"), ["hour", "credit_currency"], "left")
              .join(charged, "transaction_id", "left"))
    fee = F.when(F.col("unpriced") > 0, None).otherwise(F.coalesce("fee", F.lit(0.0)))
    return priced.select(
        *columns[:4], "debit_user_id", "debit_currency", "debit_amount", (as_double("debit_amount") * F.col("debit_rate")).alias("debit_usd"),
        "credit_user_id", "credit_currency", "credit_amount", (as_double("credit_amount") * F.col("credit_rate")).alias("credit_usd"),
        fee.alias("fee_usd"))


def transaction_facts(spark: SparkSession, source_dir: str, target: str | None = None, warn_hours: int = 24,
                      error_hours: int | None = None) -> DataFrame:
    """Refresh the table of transactions and return it, after a look at how fresh its sources are.

    The report on the sources is written to ``<target>_freshness``.  A source that lags more than
    ``error_hours`` behind the newest one stops the run before anything else is written.
    """
    t = Tables(spark, source_dir)
    target = target or f"{new_run_folder(spark, 'transaction_facts')}/transactions"
    report = source_freshness({
        "activities": (t.activities, "createdat"), "trade_fees": (t.trade_fees, "created_at"),
        "crypto_purchases": (t.crypto_purchases, "created_at"), "crypto_sales": (t.crypto_sales, "created_at")}, warn_hours, error_hours)
    sink_overwrite(report, f"{target}_freshness")
    stale = [row.source for row in spark.read.parquet(f"{target}_freshness").where("status = 'error'").collect()]
    if stale:
        raise ValueError(f"more than {error_hours} hours behind: {', '.join(sorted(stale))}")
    sink_overwrite(transactions(t.activities, t.trade_fees, rates_from_tables(t)), target)
    return spark.read.parquet(target)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
TRANSACTION_FACTS_SQL = f"""
WITH rates AS MATERIALIZED ({FX_FILLED_RATES_SQL}),
c AS (SELECT * FROM activities WHERE updated_by_id IS NULL
      QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY loaded_at DESC) = 1),
d AS (SELECT transaction_id, any_value(user_id) AS debit_user_id, any_value(currency) AS debit_currency, any_value(amount) AS debit_amount
      FROM c WHERE operation_type = 'DEBIT' GROUP BY 1 HAVING count(*) = 1),
k AS (SELECT transaction_id, any_value(user_id) AS credit_user_id, any_value(currency) AS credit_currency, any_value(amount) AS credit_amount
      FROM c WHERE operation_type = 'CREDIT' GROUP BY 1 HAVING count(*) = 1),
x AS (SELECT transaction_id, min(createdat) AS created_at, date_trunc('hour', min(createdat)) AS hour,
             CASE WHEN count(DISTINCT transaction_type) = 1 THEN min(transaction_type) END AS transaction_type,
             CASE WHEN count(DISTINCT state) = 1 THEN min(state) END AS state FROM c GROUP BY 1),
f AS (SELECT x.transaction_id, CASE WHEN count(r.rate_sale) = count(*) THEN sum(f.fee_amount::DOUBLE * r.rate_sale) END AS fee
      FROM (SELECT DISTINCT * FROM trade_fees) f JOIN x USING (transaction_id)
      LEFT JOIN rates r ON r.hour = x.hour AND r.currency = f.fee_currency GROUP BY 1)
SELECT x.transaction_id, x.created_at, x.transaction_type, x.state, debit_user_id, debit_currency, debit_amount,
       debit_amount::DOUBLE * s.rate_sale AS debit_usd, credit_user_id, credit_currency, credit_amount,
       credit_amount::DOUBLE * p.rate_purchase AS credit_usd, CASE WHEN f.transaction_id IS NULL THEN 0 ELSE f.fee END AS fee_usd
FROM x LEFT JOIN d USING (transaction_id) LEFT JOIN k USING (transaction_id) LEFT JOIN f USING (transaction_id)
LEFT JOIN rates s ON s.hour = x.hour AND s.currency = debit_currency
LEFT JOIN rates p ON p.hour = x.hour AND p.currency = credit_currency
"""
