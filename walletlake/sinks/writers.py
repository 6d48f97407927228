"""Table writers over plain Parquet folders.

Plain Parquet has no transactions, so every writer is built to make reruns
safe: appends of new keys anti-join the target first, period replacement
writes straight into the period's folder, and checked publication stages
the batch and checks the staged rows before appending them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def sink_overwrite(df: DataFrame, target: str, partition_by: Iterable[str] = ()) -> None:
    """Full refresh of ``target``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    writer.parquet(target)


def sink_append(df: DataFrame, target: str, partition_by: Iterable[str] = ()) -> None:
    """Append, columns matched by name; columns that the table lacks are an error, missing ones become NULL."""
    existing = read_or_none(df.sparkSession, target)
    if existing is not None:
        unknown = [c for c in df.columns if c not in existing.columns]
        if unknown:
            raise ValueError(f"the table at {target} has no column {', '.join(unknown)}")
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


# Every value is quoted and nothing trimmed, so text comes back as it was.  NULL is
# written as a sign that the Latin-1 source files can't contain.
CSV_FORMAT = {"header": True, "quoteAll": True, "escape": '"', "nullValue": "\u2205", "emptyValue": "",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def sink_csv(df: DataFrame, target: str, partition_by: Iterable[str] = ()) -> None:
    """CSV export with a header row; a rerun replaces only the partitions it writes."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**CSV_FORMAT)
     .partitionBy(*partition_by).csv(target))


def read_csv_export(spark: SparkSession, target: str, schema) -> DataFrame:
    """The rows that ``sink_csv`` wrote; values may span lines."""
    return spark.read.schema(schema).options(**CSV_FORMAT).option("multiLine", True).csv(target)


def new_keys(df: DataFrame, target: DataFrame | None, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose key the target lacks (a NULL key in the target blocks nothing)."""
    if target is None:
        return df
    return df.join(target.select(*keys).distinct(), keys, "left_anti")


def sink_append_new_keys(df: DataFrame, target: str, keys: list[str]) -> DataFrame:
    """Append only rows whose key is not in ``target``; returns the rows appended.

    The batch is written to a staging folder first so the anti-join is not
    re-evaluated against the target it is modifying.
    """
    spark = df.sparkSession
    existing = read_or_none(spark, target)
    batch = new_keys(df, existing, keys)
    staged = f"{target}__staging"
    batch.write.mode("overwrite").parquet(staged)
    staged_df = spark.read.parquet(staged)
    staged_df.write.mode("append").parquet(target)
    return spark.read.parquet(staged)


def sink_replace_period(df: DataFrame, target: str, column: str, value: str) -> None:
    """Replace one partition (``column=value``) of ``target`` with ``df``'s rows of it.

    Writing into the partition folder itself empties the period even when
    the new rows are none, unlike a dynamic overwrite, which would leave an
    old period untouched when given no rows for it.
    """
    rows = df.where(F.col(column) == F.lit(value).cast(df.schema[column].dataType)).drop(column)
    rows.write.mode("overwrite").parquet(f"{target}/{column}={value}")


def sink_partitioned(df: DataFrame, target: str, partition_by: list[str]) -> None:
    """Export partitioned Parquet; a rerun replaces only the partitions it writes."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(target))


CheckFn = Callable[[DataFrame, DataFrame | None], DataFrame]


def sink_checked_publish(df: DataFrame, target: str, staging: str,
                         checks: list[CheckFn]) -> tuple[DataFrame, DataFrame]:
    """Stage ``df``, run ``checks`` on the staged rows, append only if all pass.

    Each check takes (staged batch, current target or None) and returns
    rows of (check, violations, passed).  Returns (appended rows, check
    results); the appended rows are empty when any check failed, and the
    target is then left unchanged.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    existing = read_or_none(spark, target)
    results = checks[0](staged, existing)
    for check in checks[1:]:
        results = results.unionByName(check(staged, existing))
    # One row per check: small enough to bring to the driver and decide on.
    outcome = results.collect()
    results = spark.createDataFrame(outcome, results.schema)
    if all(row["passed"] for row in outcome):
        staged.write.mode("append").parquet(target)
        return spark.read.parquet(staging), results
    return staged.where(F.lit(False)), results
