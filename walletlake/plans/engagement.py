"""How users come and go, use their cards and are paid interest."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletlake import config as cfg
from walletlake.functions.money import as_double
from walletlake.functions.timefn import month_of, time_of_parts
from walletlake.operators.ledger import current_rows


def login_growth(logins: DataFrame) -> DataFrame:
    """Users per month by login: new, retained from the month before, returned after a pause, and lost.

    ``logins`` holds ``user_id`` and ``time``.  A user is lost in the month after one with a login if
    that month has none; months after the latest login aren't reported.
    """
    months = logins.select("user_id", month_of("time").alias("month")).distinct()
    latest = months.agg(F.max("month")).scalar()
    by_user = Window.partitionBy("user_id").orderBy("month")
    seen = months.select("month", F.lag("month").over(by_user).alias("last_seen"), F.lead("month").over(by_user).alias("next_seen"))
    after = F.add_months("month", 1)
    state = F.when(F.col("last_seen").isNull(), "new").when(F.col("last_seen") == F.add_months("month", -1), "retained").otherwise("returned")
    gone = (F.col("next_seen").isNull() | (F.col("next_seen") > after)) & (after <= latest)
    events = F.array_compact(F.array(F.struct(F.col("month").alias("month"), state.alias("state")),
                                     F.when(gone, F.struct(after.alias("month"), F.lit("lost").alias("state")))))
    return seen.select(F.inline(events)).groupBy("month").agg(
        F.count_if(F.col("state") != "lost").alias("active_users"),
        *[F.count_if(F.col("state") == s).alias(f"{s}_users") for s in ("new", "retained", "returned", "lost")])


def digits(column: str) -> Column:
    """The digits of a document number, NULL without any."""
    return F.nullif(F.regexp_replace(column, "[^0-9]", ""), F.lit(""))


def card_use(deliveries: DataFrame, users: DataFrame, ledger: DataFrame, days: int = 30) -> DataFrame:
    """Delivered cards per delivery month and region, and how many were used within ``days`` (at least 2).

    ``deliveries`` holds ``delivery_id``, ``delivered_at``, ``region`` and ``document``.  A delivery
    belongs to all users with the same document digits, and is used if one of them pays by card from the
    delivery to exactly ``days`` later.

    Payments shrink to the first and last of each document and day before the join.  As a day is
    shorter than the window, one of the two lies in the window whenever their span touches it.
    """
    owners = users.select(F.col("id").alias("user_id"), digits("identity_document_value").alias("document")).where("document IS NOT NULL")
    payments = (ledger.where((F.col("transaction_type") == cfg.CARD) & F.col("updated_by_id").isNull() & (F.col("state") == "DONE"))
                .groupBy("user_id", F.to_date("createdat").alias("day")).agg(F.min("createdat").alias("first"), F.max("createdat").alias("last"))
                .join(owners, "user_id").groupBy("document", "day").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    cards = deliveries.select("delivery_id", "delivered_at", "region", digits("document").alias("document"))
    until = F.col("delivered_at") + F.make_dt_interval(F.lit(days))
    known = owners.select("document").distinct().withColumn("matched", F.lit(1))
    used = cards.join(payments, "document").where((F.col("last") >= F.col("delivered_at")) & (F.col("first") <= until)).select(
        "delivery_id").distinct().withColumn("used", F.lit(1))
    return (cards.join(known, "document", "left").join(used, "delivery_id", "left")
            .groupBy(month_of("delivered_at").alias("month"), "region").agg(
                F.count("*").alias("deliveries"), F.count("matched").alias("matched"), F.count("used").alias("used"))
            .withColumn("used_share", F.try_divide(as_double("used"), as_double("matched"))))


def interest_due(ledger: DataFrame, history: DataFrame, subscriptions: DataFrame, rates: dict[str, str]) -> DataFrame:
    """Interest paid per month and asset against what subscribed balances should have earned.

    ``subscriptions`` holds one row per ``user_id`` and ``asset`` with the month ``since`` which it
    counts; ``rates`` is the yearly rate of each asset.  A balance is the mean of a user's hourly
    totals in the month.  Balances of 0 or less earn nothing.
    """
    paid = interest_payments(ledger).where(F.col("asset").isin(*rates)).groupBy("month", "asset").agg(F.sum("amount").alias("paid"))
    hourly = (history.where(F.col("asset").isin(*rates)).withColumn("date", F.to_date(time_of_parts())).where("date IS NOT NULL")
              .groupBy("user_id", "asset", "date", "hour").agg(F.sum("amount").alias("amount")))
    balances = hourly.groupBy("user_id", "asset", F.trunc("date", "month").alias("month")).agg(
        (as_double(F.sum("amount")) / F.count("*")).alias("balance")).where("balance > 0")
    rate = F.coalesce(*[F.when(F.col("asset") == asset, F.lit(Decimal(value)).cast("double")) for asset, value in rates.items()])
    due = (balances.join(subscriptions, ["user_id", "asset"]).where(F.col("month") >= F.col("since"))
           .groupBy("month", "asset").agg(F.sum(F.col("balance") * rate / 12).alias("due")))
    return paid.join(due, ["month", "asset"], "full").select(
        "month", "asset", F.coalesce("paid", F.lit(0)).cast("decimal(38,8)").alias("paid"), F.coalesce("due", F.lit(0.0)).alias("due")).withColumn(
        "difference", as_double("paid") - F.col("due"))


def interest_payments(ledger: DataFrame) -> DataFrame:
    """Interest that users received: ``user_id``, ``asset``, ``month`` and ``amount`` of each payment."""
    return current_rows(ledger).where(
        (F.col("state") == "DONE") & (F.col("transaction_type") == cfg.INTEREST) & (F.col("operation_type") == "CREDIT")).select(
        "user_id", F.col("currency").alias("asset"), month_of("createdat").alias("month"), "amount")
