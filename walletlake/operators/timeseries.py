"""Time-series operators: gap filling against a spine of observed periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_forward_on_spine(observed: DataFrame, spine: DataFrame, key: str, period: str,
                          step: str, values: list[str]) -> DataFrame:
    """Carry each key's last observed values forward onto the spine periods.

    ``observed`` has one row per (key, period) with non-NULL ``values``;
    ``spine`` lists the periods to report (one column ``period``).  Every key
    gets a row for each spine period from its first observation on, holding
    the values of the latest observation at or before that period.

    Rather than crossing every period with every key, each observation is
    expanded over the periods up to the key's next observation (at ``step``
    granularity) and equi-joined to the spine, so the work is bounded by the
    calendar span times the number of keys and needs no Cartesian product.
    The per-key window runs over the observations only, which are already
    aggregated to one row per period.
    """
    last_period = spine.agg(F.max(period)).scalar()
    by_key = Window.partitionBy(key).orderBy(period)
    interval = F.expr(f"INTERVAL 1 {step}")
    spans = (
        observed
        .withColumn("_next", F.lead(period).over(by_key))
        .withColumn("_stop", F.coalesce(F.col("_next") - interval, last_period))
        .where(F.col("_stop") >= F.col(period))
        .select(key, *values,
                F.explode(F.sequence(F.col(period), F.col("_stop"), interval)).alias(period))
    )
    return spans.join(spine, on=period, how="inner")


def last_value_fill(df: DataFrame, key: str | None, order: str, columns: list[str]) -> DataFrame:
    """Replace NULLs with the last non-NULL value in ``order`` (per ``key``)."""
    w = Window.orderBy(order) if key is None else Window.partitionBy(key).orderBy(order)
    w = w.rowsBetween(Window.unboundedPreceding, 0)
    return df.select(
        *[F.last(c, ignorenulls=True).over(w).alias(c) if c in columns else F.col(c)
          for c in df.columns])
