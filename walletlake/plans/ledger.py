"""Ledger maintenance jobs: current rows and data-quality checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.functions.timefn import ts_literal
from walletlake.operators.ledger import current_rows
from walletlake.operators.quality import duplicate_summary, newer_than, null_counts
from walletlake.sources.tables import Tables

LEDGER_REQUIRED = ["activity_id", "transaction_id", "user_id", "currency", "amount", "createdat"]


def ledger_current_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per activity id from the replicated ledger."""
    return current_rows(Tables(spark, source_dir).activities)


def check_ledger_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated activity ids and repeated whole rows in the ledger."""
    return duplicate_summary(Tables(spark, source_dir).activities, "activity_id")


def check_required_nulls(spark: SparkSession, source_dir: str, table: str = "activities",
                         columns: list[str] | None = None) -> DataFrame:
    """NULL counts of a table's required columns."""
    return null_counts(Tables(spark, source_dir).read(table), columns or LEDGER_REQUIRED)


def check_batch_newer(spark: SparkSession, source_dir: str, cut: str | dt.datetime | None = None,
                      column: str = "createdat") -> DataFrame:
    """Does a new ledger batch end after the table it is appended to?

    The ledger is split at ``cut`` (default: the midpoint of its time span):
    rows at or after the cut are the batch, earlier rows the target.
    """
    ledger = Tables(spark, source_dir).activities
    if cut is None:
        span = ledger.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
        cut_col = span.select(
            (F.col("lo") + (F.col("hi") - F.col("lo")) / 2).alias("cut")).scalar()
    else:
        cut_col = ts_literal(cut)
    batch = ledger.where(F.col(column) >= cut_col)
    target = ledger.where(F.col(column) < cut_col)
    return newer_than(batch, target, column)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
LEDGER_CURRENT_ROWS_SQL = """
SELECT activity_id, transaction_id, user_id, account_id, transaction_type, operation_type, state,
       currency, amount, visible, createdat
FROM activities WHERE updated_by_id IS NULL
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY loaded_at DESC) = 1
"""

CHECK_LEDGER_DUPLICATES_SQL = """
WITH k AS (SELECT activity_id, count(*) AS c FROM activities GROUP BY activity_id HAVING count(*) > 1),
r AS (SELECT *, count(*) AS c FROM activities GROUP BY ALL HAVING count(*) > 1)
SELECT (SELECT count(*) FROM k) AS key_groups,
       (SELECT CAST(coalesce(sum(c), 0) AS BIGINT) FROM k) AS key_rows,
       (SELECT count(*) FROM r) AS row_groups,
       (SELECT count(*) FROM k) = 0 AS passed
"""

CHECK_REQUIRED_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM activities"
    for c in LEDGER_REQUIRED)

CHECK_BATCH_NEWER_SQL = """
WITH span AS (SELECT min(createdat) AS lo, max(createdat) AS hi FROM activities),
cut AS (SELECT lo + (hi - lo) / 2 AS c FROM span),
b AS (SELECT max(createdat) AS m FROM activities, cut WHERE createdat >= c),
t AS (SELECT max(createdat) AS m FROM activities, cut WHERE createdat < c)
SELECT b.m AS batch_max, t.m AS target_max,
       b.m IS NULL OR t.m IS NULL OR b.m > t.m AS passed
FROM b, t
"""
