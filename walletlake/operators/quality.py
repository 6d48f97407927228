"""Data-quality checks.  Each returns rows of (check, violations, passed)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_duplicates(df: DataFrame, keys: list[str] | None = None,
                     name: str = "duplicates") -> DataFrame:
    """Fails if a key (or a whole row when ``keys`` is None) repeats.

    ``violations`` counts repeated groups.  NULLs compare equal, as grouping does.
    """
    cols = keys or df.columns
    repeated = df.groupBy(*cols).count().where(F.col("count") > 1)
    return repeated.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(name).alias("check"), "violations", (F.col("violations") == 0).alias("passed"))


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: (column, nulls, passed) in a single pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls")) for c in columns])
    return counts.select(F.inline(pairs)).withColumn("passed", F.col("nulls") == 0)


def check_nulls(df: DataFrame, columns: list[str], name: str = "nulls") -> DataFrame:
    """Fails if any of ``columns`` holds a NULL."""
    return null_counts(df, columns).agg(F.sum("nulls").alias("violations")).select(
        F.lit(name).alias("check"), F.coalesce("violations", F.lit(0)).alias("violations"),
        (F.coalesce("violations", F.lit(0)) == 0).alias("passed"))


def newer_than(batch: DataFrame, target: DataFrame | None, column: str) -> DataFrame:
    """(batch_max, target_max, passed): the batch must end after the target.

    Either side empty passes; equal maxima fail.  Both maxima are scalar
    aggregates, so nothing but two values leaves the executors.
    """
    b = batch.agg(F.max(column).alias("batch_max"))
    if target is None:
        return b.select("batch_max", F.lit(None).cast(b.schema["batch_max"].dataType)
                        .alias("target_max"), F.lit(True).alias("passed"))
    t_max = target.agg(F.max(column)).scalar()
    return b.select("batch_max", t_max.alias("target_max")).withColumn(
        "passed", F.col("batch_max").isNull() | F.col("target_max").isNull()
        | (F.col("batch_max") > F.col("target_max")))


def check_newer(batch: DataFrame, target: DataFrame | None, column: str,
                name: str = "newer") -> DataFrame:
    return newer_than(batch, target, column).select(
        F.lit(name).alias("check"),
        F.when(F.col("passed"), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("violations"),
        "passed")


def duplicate_summary(df: DataFrame, key: str) -> DataFrame:
    """(key_groups, key_rows, row_groups, passed) for a table with a business key."""
    by_key = df.groupBy(key).count().where(F.col("count") > 1).agg(
        F.count(F.lit(1)).alias("key_groups"), F.sum("count").alias("key_rows"))
    by_row = df.groupBy(*df.columns).count().where(F.col("count") > 1).agg(
        F.count(F.lit(1)).alias("row_groups")).scalar()
    return by_key.select(
        F.col("key_groups").cast("long"),
        F.coalesce(F.col("key_rows"), F.lit(0)).cast("long").alias("key_rows"),
        by_row.cast("long").alias("row_groups"),
        (F.col("key_groups") == 0).alias("passed"))


def load_audit(batch: DataFrame, feed: str, loaded_at) -> DataFrame:
    """(feed, rows, loaded_at) for one loaded batch."""
    return batch.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(feed).alias("feed"), "rows", F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"))


def source_freshness(sources: dict[str, tuple[DataFrame, str]], warn_hours: int, error_hours: int | None = None) -> DataFrame:
    """(source, latest, lag_hours, status) for each table, by the latest value of its time column.

    The lag is counted from the newest source, so a late run over complete data passes.  An empty
    source has no lag and counts as the worst status asked for: ``error`` with ``error_hours``, else ``warn``.
    """
    latest = None
    for name, (df, column) in sources.items():
        row = df.agg(F.max(column).cast("timestamp_ntz").alias("latest")).select(F.lit(name).alias("source"), "latest")
        latest = row if latest is None else latest.unionByName(row)
    newest = latest.agg(F.max("latest")).scalar()
    lag = F.timestamp_diff("HOUR", F.col("latest"), newest)
    too_old = F.lit(False) if error_hours is None else F.col("lag_hours").isNull() | (F.col("lag_hours") > error_hours)
    return latest.withColumn("lag_hours", lag).withColumn(
        "status", F.when(too_old, "error").when(F.col("lag_hours").isNull() | (F.col("lag_hours") > warn_hours), "warn").otherwise("pass"))
