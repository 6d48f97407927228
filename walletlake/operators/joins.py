"""Joins that keep or drop rows by what another table knows of their key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """All rows of each key's highest ``version``: rows that tie stay.

    A key with a NULL in it can't be matched to its rows.  It stays as one row with
    its highest version and no other values, so that a missing name shows.
    """
    newest = df.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max(version).alias("_version"))
    same = F.col(version) == F.col("_version")
    for key in keys:
        same &= F.col(key) == F.col(f"_{key}")
    values = [c for c in df.columns if c not in (*keys, version)]
    return df.join(newest, same, "right").select(
        *[F.col(f"_{k}").alias(k) for k in keys], F.col("_version").alias(version), *values)


def anti_join(df: DataFrame, known: DataFrame, key: str, null_aware: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in ``known``.

    By default a NULL key equals nothing: such rows stay, and a NULL in ``known`` drops
    none.  With ``null_aware`` it may equal anything, as in SQL's ``NOT IN``: rows without a
    key go unless ``known`` is empty, and a single NULL in ``known`` leaves no rows.
    """
    missing = df.join(known.select(key).distinct(), key, "left_anti").select(df.columns)
    if not null_aware:
        return missing
    # Two numbers decide, so the join itself stays an ordinary one.
    counts = known.agg(F.struct(F.count("*").alias("rows"), F.count_if(F.col(key).isNull()).alias("nulls"))).scalar()
    return missing.where((counts["rows"] == 0) | (counts["nulls"] == 0) & F.col(key).isNotNull())
