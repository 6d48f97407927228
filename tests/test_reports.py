"""Reports and merchant rules on small made-up rows."""

import pytest

from tests.helpers import activity, dec, table, ts
from walletlake.plans.balances import reconcile_wallets
from walletlake.plans.merchants import canonical_name, merchant_spend_monthly, ordered_rules
from walletlake.plans.cards import card_settlement_net_daily
from walletlake.plans.kpis import country_users
from walletlake.plans.reports import (BRAZIL_COLUMNS, FINANCE_COLUMNS, PRODUCT_COLUMNS, first_uses,
                                      report_finance, users_by_group)


def test_report_columns():
    for columns, n in ((FINANCE_COLUMNS, 47), (BRAZIL_COLUMNS, 38), (PRODUCT_COLUMNS, 59)):
        assert len(columns) == len(set(columns)) == n


def test_users_by_group_counts_users_once_and_new_ones_within_thirty_days(spark):
    ledger = table(spark, "activities", [
        activity(1, 7, "CRYPTO_PURCHASE", "CREDIT", "BTC", 1, "2022-01-20T10:00:00"),
        activity(2, 7, "CRYPTO_PURCHASE", "CREDIT", "BTC", 1, "2022-01-21T10:00:00"),
        activity(3, 8, "CRYPTO_PURCHASE", "CREDIT", "BTC", 1, "2022-03-20T10:00:00"),
        activity(4, 8, "CRYPTO_PURCHASE", "CREDIT", "BTC", 1, "2022-01-20T10:00:00", state="FAILED")])
    users = table(spark, "app_users", [{"id": i, "operation_country": "ARG", "createdat": ts("2022-01-05T00:00:00")} for i in (7, 8)])
    monthly, new = users_by_group(first_uses(ledger), country_users(users, "ARG"), {"purchase": ["CRYPTO_PURCHASE"]})
    assert sorted((str(r.month), r.purchase_users) for r in monthly.collect()) == [("2022-01-01", 1), ("2022-03-01", 1)]
    assert [(str(r.month), r.new_purchase_users) for r in new.collect()] == [("2022-01-01", 1)]


def test_finance_report_totals_only_grow(spark, sf001):
    rows = report_finance(spark, sf001).orderBy("month").collect()
    assert str(rows[0].month) == "2021-11-01"
    for name in ("cumulative_users", "cumulative_kyc", "cumulative_cards"):
        totals = [row[name] for row in rows]
        assert totals == sorted(totals)


RULES = [(1, 20, "CAFE", ["Cafe", "", None, "cafe"], ["kiosco"], None), (2, 10, "BAR", None, None, ["El Cafe"]),
         (3, 5, "NONE", [], ["x"], None)]
RULE_SCHEMA = "rule_id long, priority int, merchant string, contains array<string>, excludes array<string>, equals array<string>"


def test_merchant_rules_apply_in_order(spark):
    rules = ordered_rules(spark.createDataFrame(RULES, RULE_SCHEMA))
    assert sorted(tuple(r) for r in rules.collect()) == [
        (1, 2, "BAR", "equals", "el cafe"), (2, 1, "CAFE", "contains", "cafe"), (2, 1, "CAFE", "excludes", "kiosco")]
    names = spark.createDataFrame([("EL CAFE",), ("mi cafe",), ("kiosco cafe",), (None,)], "name string")
    assert [r[0] for r in names.select(canonical_name(names.name, rules)).collect()] == ["BAR", "CAFE", "KIOSCO CAFE", None]


def test_merchant_spend_adds_up_to_all_settlements(spark, sf001):
    spend = merchant_spend_monthly(spark, sf001).selectExpr("sum(ars)", "sum(usd)", "sum(settlements)").first()
    assert spend == card_settlement_net_daily(spark, sf001).selectExpr("sum(ars)", "sum(usd)", "sum(settlements)").first()


def test_wallets_are_compared_exactly(spark):
    wallets = table(spark, "wallets", [{"userid": 7, "assettypeid": "BTC", "balance": dec("0.30000001")}])
    ledger = table(spark, "activities", [activity(1, 7, "CRYPTO_PURCHASE", "CREDIT", "BTC", "0.3", "2022-01-20T10:00:00"),
                                         activity(2, 8, "CRYPTO_PURCHASE", "CREDIT", "ETH", 1, "2022-01-20T10:00:00")])
    found = {r.asset: (r.difference, r.status) for r in reconcile_wallets(wallets, ledger).collect()}
    assert found == {"BTC": (dec("0.00000001"), "mismatch"), "ETH": (dec("-1.00000000"), "no_wallet")}
