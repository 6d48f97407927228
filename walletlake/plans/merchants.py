"""Merchant catalogue from the card feeds, canonical names and categories.

Name rules come from a hand-kept table, category lists are constants; they are
turned into one CASE expression each, so classifying merchants needs no
join, and the first matching rule wins.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletlake import config as cfg
from walletlake.operators.joins import anti_join
from walletlake.operators.quality import check_duplicates, check_nulls
from walletlake.plans.cards import (AUTHORIZATION_RECORDS_SQL, SETTLEMENT_RECORDS_SQL,
                                    authorization_records, settlement_records)
from walletlake.session import new_run_folder
from walletlake.sinks.writers import read_or_none, sink_checked_publish, sink_overwrite
from walletlake.sources.tables import Tables

# Category by brand (canonical name), checked before the category code lists.
BRAND_CATEGORIES = [
    ("ENTERTAINMENT", ["STREAMFLIX", "MUSICBOX", "GAMESTORE"]),
    ("TRAVEL", ["AEROLINEA SUR"]),
    ("TRANSPORT", ["RIDEGO"]),
    ("FOOD", ["DELIVERY YA", "OTROS - CAFES"]),
    ("GROCERIES", ["OTROS - SUPERMERCADOS"]),
    ("HEALTH", ["OTROS - FARMACIAS"]),
    ("FUEL", ["OTROS - ESTACIONES DE SERVICIO"]),
]

# Category by merchant category code; the first list holding the code wins.
MCC_CATEGORIES = [
    ("FOOD", ["5812", "5813", "5814"]),
    ("GROCERIES", ["5411", "5499"]),
    ("FUEL", ["5541", "5542"]),
    ("TRAVEL", ["4511", "4111", "4121", "7011"]),
    ("TRANSPORT", ["4121", "4131"]),
    ("ENTERTAINMENT", ["7832", "7841", "5815", "5816", "4899"]),
    ("HEALTH", ["5912", "8011", "8062"]),
    ("SHOPPING", ["5311", "5651", "5691", "5732", "5942"]),
    ("SERVICES", ["7210", "7211", "7216"]),
]

OTHER = "OTHER"


def merchants_seen(settlements: DataFrame, authorizations: DataFrame) -> DataFrame:
    """Distinct (code, name, mcc) across both feeds; rows without a code category dropped."""
    cols = [F.col("merchant_code").alias("code"), F.rtrim("merchant_name").alias("name"),
            F.trim("mcc").alias("mcc")]
    return (settlements.select(*cols).unionByName(authorizations.select(*cols))
            .where(F.col("mcc").isNotNull()).distinct())


def merchant_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = Tables(spark, source_dir).card_feed_lines
    return merchants_seen(settlement_records(lines), authorization_records(lines))


def ordered_rules(rules: DataFrame) -> DataFrame:
    """Hand-kept name rules as one clean row per (rule, kind, text), numbered in the order they apply.

    Texts are lower-cased, and empty and repeated ones dropped; a rule that has no
    text to include or to equal is dropped.
    """
    texts = None
    for kind in ("contains", "excludes", "equals"):
        part = rules.select("rule_id", "priority", "merchant", F.lit(kind).alias("kind"),
                            F.explode(F.array_distinct(F.transform(kind, F.lower))).alias("text"))
        texts = part if texts is None else texts.unionByName(part)
    texts = texts.where("text <> ''")
    # One row per rule of a hand-kept table.
    order = texts.where("kind <> 'excludes'").select("rule_id", "priority").distinct().select(
        "rule_id", F.row_number().over(Window.orderBy("priority", "rule_id")).cast("long").alias("rule_order"))
    return texts.join(order, "rule_id").select("rule_order", "rule_id", "merchant", "kind", "text")


def merchant_rules_table(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the clean rules to ``target`` (by default a new table) and return them."""
    target = target or f"{new_run_folder(spark, 'merchant_rules')}/rules"
    sink_overwrite(ordered_rules(Tables(spark, source_dir).read("merchant_rules")), target)
    return spark.read.parquet(target)


def canonical_name(name: Column, rules: DataFrame) -> Column:
    """The merchant of the first rule that the lower-cased name fits; else the upper-cased name.

    A name fits if it equals a text, or includes one and none of the excluded ones.
    The rules are a small hand-kept table and become one CASE expression.
    """
    by_rule: dict[int, dict] = {}
    for row in rules.collect():
        rule = by_rule.setdefault(row.rule_order, {"merchant": row.merchant, "contains": [], "excludes": [], "equals": []})
        rule[row.kind].append(row.text)
    lowered, out = F.lower(name), F.upper(name)

    def includes(texts: list[str]) -> Column:
        return reduce(or_, [lowered.contains(F.lit(text)) for text in texts], F.lit(False))

    for _, rule in sorted(by_rule.items(), reverse=True):
        fits = lowered.isin(rule["equals"]) | includes(rule["contains"]) & ~includes(rule["excludes"])
        out = F.when(fits, F.lit(rule["merchant"])).otherwise(out)
    return F.when(name.isNotNull(), out)


def normalize(merchants: DataFrame, rules: DataFrame) -> DataFrame:
    return merchants.withColumn("canonical_name", canonical_name(F.col("name"), rules))


def merchant_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every merchant of the card feeds with its canonical name."""
    return normalize(merchant_catalog(spark, source_dir), merchant_rules_table(spark, source_dir)).select(
        "code", "name", "mcc", "canonical_name")


def spend_by_merchant(settlements: DataFrame, rules: DataFrame) -> DataFrame:
    """Monthly signed card spend, settlements and refunds per canonical merchant."""
    refund = F.coalesce(F.col("compensation_sign") == "-", F.lit(False))
    amount = F.when(refund, -F.col("amount")).otherwise(F.col("amount"))

    def spent(currency: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("currency_code") == currency, amount)), F.lit(0)).cast("decimal(38,4)")

    # Names are matched once per distinct name and month, not once per settlement.
    per_name = settlements.where("presentation_date IS NOT NULL").groupBy(
        F.trunc(F.date_sub("presentation_date", 1), "month").alias("month"), F.rtrim("merchant_name").alias("name")).agg(
        spent(cfg.CARD_PESO_CODE).alias("ars"), spent(cfg.CARD_DOLLAR_CODE).alias("usd"),
        F.count("*").alias("settlements"), F.count_if(refund).alias("refunds"))
    return per_name.groupBy("month", canonical_name(F.col("name"), rules).alias("merchant")).agg(
        *[F.sum(c).cast("decimal(38,4)").alias(c) for c in ("ars", "usd")],
        *[F.sum(c).alias(c) for c in ("settlements", "refunds")])


def merchant_spend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly card spend and refunds per canonical merchant."""
    t = Tables(spark, source_dir)
    return spend_by_merchant(settlement_records(t.card_feed_lines), merchant_rules_table(spark, source_dir))


def category(canonical: Column, mcc: Column, brands=BRAND_CATEGORIES,
             codes=MCC_CATEGORIES) -> Column:
    out = F.lit(OTHER)
    for cat, values in reversed(codes):
        out = F.when(mcc.isin(*values), F.lit(cat)).otherwise(out)
    for cat, values in reversed(brands):
        out = F.when(canonical.isin(*values), F.lit(cat)).otherwise(out)
    return out


def categorize(merchants: DataFrame, rules: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Canonical name and category per merchant; codes already in ``known`` are skipped, as by SQL's ``NOT IN``."""
    named = normalize(merchants, rules)
    if known is not None:
        named = anti_join(named, known, "code", null_aware=True)
    return named.select("code", "canonical_name", "mcc",
                        category(F.col("canonical_name"), F.col("mcc")).alias("category")).distinct()


def merchant_categorize(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Add the merchants whose code the category table at ``target`` lacks (by default a new table), and return it.

    Merchants without a code are left out: one of them in the table would keep all others from being added.
    """
    target = target or f"{new_run_folder(spark, 'merchant_categories')}/merchants"
    merchants = merchant_catalog(spark, source_dir).where("code IS NOT NULL")
    new = categorize(merchants, merchant_rules_table(spark, source_dir), read_or_none(spark, target))
    sink_checked_publish(new, target, f"{new_run_folder(spark, 'merchant_categories')}/staged", [
        lambda batch, _: check_duplicates(batch), lambda batch, _: check_nulls(batch, ["code", "category"])])
    return spark.read.schema(new.schema).parquet(target)


def first_week_merchants(settlements: DataFrame, rules: DataFrame) -> DataFrame:
    """(code, merchant, mcc, category, first_week) of every merchant code, as its first week of settlements shows it."""
    named = settlements.select(
        F.col("merchant_code").alias("code"), F.rtrim("merchant_name").alias("name"), F.trim("mcc").alias("mcc"),
        F.trunc("presentation_date", "week").alias("week")).where(
        "trim(code) <> '' AND name <> '' AND mcc <> '' AND week IS NOT NULL")
    # Few rows are left for each code, so a busy merchant is no burden to the window.
    seen = named.groupBy("code", "name", "mcc").agg(F.min("week").alias("week"))
    first = F.min("week").over(Window.partitionBy("code"))
    found = seen.withColumn("first_week", first).where("week = first_week").select(
        "code", canonical_name(F.col("name"), rules).alias("merchant"), "mcc", "first_week").distinct()
    return found.select("code", "merchant", "mcc", category(F.col("merchant"), F.col("mcc")).alias("category"), "first_week")


def update_merchants(settlements: DataFrame, rules: DataFrame, target: str) -> DataFrame:
    """Add the codes that the merchant table at ``target`` lacks; returns the results of the checks.

    What the table holds never changes.  ``settlements`` may span several weeks: each code
    is taken as its first one shows it, just as if the weeks had come one by one.  Nothing
    is added unless the new rows are free of repeated keys and NULLs.
    """
    spark = settlements.sparkSession
    new = first_week_merchants(settlements, rules)
    known = read_or_none(spark, target)
    if known is not None:
        new = anti_join(new, known, "code")
    _, checks = sink_checked_publish(new, target, f"{new_run_folder(spark, 'merchant_table')}/staged", [
        lambda batch, _: check_duplicates(batch, ["code", "merchant", "mcc"]), lambda batch, _: check_nulls(batch, batch.columns)])
    return checks


def merchant_table_update(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Bring the merchant table up to date with all settlements and return it."""
    target = target or f"{new_run_folder(spark, 'merchant_table')}/merchants"
    settlements = settlement_records(Tables(spark, source_dir).card_feed_lines)
    update_merchants(settlements, merchant_rules_table(spark, source_dir), target)
    return spark.read.parquet(target)


MERCHANT_CATALOG_SQL = f"""
SELECT DISTINCT merchant_code AS code, rtrim(merchant_name) AS name, trim(mcc) AS mcc
FROM (SELECT merchant_code, merchant_name, mcc FROM ({SETTLEMENT_RECORDS_SQL}) s
      UNION ALL
      SELECT merchant_code, merchant_name, mcc FROM ({AUTHORIZATION_RECORDS_SQL}) a) m
WHERE mcc IS NOT NULL
"""
