"""Ledger row selection: current, done and settled rows and volume legs.

The ledger holds one row per DEBIT or CREDIT leg of a transaction.  A row
with a non-NULL ``updated_by_id`` was superseded by a later version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake import config as cfg


def is_current() -> Column:
    return F.col("updated_by_id").isNull()


def is_customer(house_users=cfg.HOUSE_USERS) -> Column:
    return ~F.col("user_id").isin(*house_users)


def is_done(house_users=cfg.HOUSE_USERS) -> Column:
    """Current, non-house and DONE."""
    return is_current() & is_customer(house_users) & (F.col("state") == "DONE")


def is_settled(house_users=cfg.HOUSE_USERS, pending_types=cfg.PENDING_SETTLED_TYPES) -> Column:
    """Done, or PENDING for the withdrawal types that count at once."""
    pending = (F.col("state") == "PENDING") & F.col("transaction_type").isin(*pending_types)
    return is_current() & is_customer(house_users) & ((F.col("state") == "DONE") | pending)


def volume_rows(ledger: DataFrame, house_users=cfg.HOUSE_USERS,
                pending_types=cfg.PENDING_SETTLED_TYPES) -> DataFrame:
    """Rows that count toward payment volume, with their reporting type.

    Purchases must be done and are priced at the purchase rate (both legs
    count); every other type must be settled and is priced at the sale rate,
    sales and swaps on their DEBIT leg only; cashback never counts.  A sale
    hidden from the user (``visible = 0``) is reported as AUTOSWAP.  Adds
    ``type`` and ``rate_side`` ('purchase' or 'sale').
    """
    tx_type = F.col("transaction_type")
    purchase = (tx_type == cfg.PURCHASE) & is_done(house_users)
    other = (
        (tx_type != cfg.PURCHASE)
        & (tx_type != cfg.CASHBACK)
        & is_settled(house_users, pending_types)
        & (~tx_type.isin(cfg.SALE, cfg.SWAP) | (F.col("operation_type") == "DEBIT"))
    )
    return (
        ledger.where(purchase | other)
        .withColumn("type", relabel_autoswap())
        .withColumn("rate_side", F.when(tx_type == cfg.PURCHASE, F.lit("purchase"))
                    .otherwise(F.lit("sale")))
    )


def relabel_autoswap() -> Column:
    """A sale with ``visible = 0`` becomes AUTOSWAP; NULL stays a sale."""
    return (F.when((F.col("transaction_type") == cfg.SALE) & (F.col("visible") == 0),
                   F.lit(cfg.AUTOSWAP))
            .otherwise(F.col("transaction_type")))


def current_rows(ledger: DataFrame) -> DataFrame:
    """One row per activity id: the latest replicated version, superseded rows removed.

    Aggregating with ``max_by`` over a struct keeps map-side partial
    aggregation (no full sort of each key group) and copes with one key
    holding many versions.
    """
    keep = [c for c in ledger.columns if c not in ("activity_id", "updated_by_id", "loaded_at")]
    latest = (
        ledger.where(is_current())
        .groupBy("activity_id")
        .agg(F.max_by(F.struct(*keep), F.col("loaded_at")).alias("row"))
    )
    return latest.select("activity_id", *[F.col("row")[c].alias(c) for c in keep])


def latest_versions(ledger: DataFrame) -> DataFrame:
    """One row per activity id: the version with the latest ``loaded_at``."""
    keep = [c for c in ledger.columns if c != "activity_id"]
    latest = ledger.groupBy("activity_id").agg(
        F.max_by(F.struct(*keep), F.col("loaded_at")).alias("row"))
    return latest.select("activity_id", *[F.col("row")[c].alias(c) for c in keep])
