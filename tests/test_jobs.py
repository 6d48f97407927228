"""Exports, acquisition costs, deposits to repeat and card KPIs on small made-up rows."""

import datetime as dt
import json
import tempfile

import pytest

from tests.helpers import activity, table, ts
from walletlake.plans.acquisition import CohortCosts, amount_from_text, channel_spend, payback
from walletlake.plans.kpis import activation, kyc_and_cards
from walletlake.plans.operations import failed_credits
from walletlake.sinks.writers import read_csv_export, sink_csv
from walletlake.sources.tables import Tables

SPEND = "week date, media_source string, campaign string, total_cost string"


def test_csv_export_keeps_text_and_replaces_only_its_days(spark):
    target = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/export"
    texts = [" a, b ", 'say "x\\"', "\\", "Ñandú", "", None, "two\nlines", "cr\rhere", "null", "#x"]
    first = spark.createDataFrame([(i, t, dt.date(2022, 1, 1)) for i, t in enumerate(texts)], "n int, t string, day date")
    sink_csv(first, target, ["day"])
    other = spark.createDataFrame([(99, "later", dt.date(2022, 1, 2)), (98, "undated", None)], first.schema)
    sink_csv(other, target, ["day"])
    sink_csv(other, target, ["day"])
    rows = sorted(map(tuple, read_csv_export(spark, target, first.schema).collect()))
    assert rows == sorted(map(tuple, first.union(other).collect()))


def test_spend_is_read_from_text_and_split_by_campaign(spark):
    monday = dt.date(2022, 3, 7)
    spend = spark.createDataFrame([(monday, "restricted", "brand", " 10.5 "), (monday, "Facebook Ads", None, "N/A"),
                                   (monday, "net", "Retarget_x", "3"), (monday, "retarget_alpha_int", None, "4")], SPEND)
    assert {(r.source, r.spend) for r in channel_spend(spend).collect()} == {("Facebook Ads", 10.5)}
    assert {(r.source, r.spend) for r in channel_spend(spend, True).collect()} == {("net", 3.0), ("retarget_alpha_int", 4.0)}
    texts = spark.createDataFrame([("-1.5",), ("1e3",), ("",), (None,), (".5",), ("1,5",)], "c string")
    assert [r[0] for r in texts.select(amount_from_text("c")).collect()] == [-1.5, 0, 0, 0, 0.5, 0]


def test_payback_keeps_months_with_spend_or_users_only(spark):
    sources = spark.createDataFrame([(1, "net", ts("2022-03-01T02:00:00")), (2, "organic", ts("2022-03-05T00:00:00"))],
                                    "user_id long, source string, signup_time timestamp_ntz")
    spend = spark.createDataFrame([(dt.date(2022, 2, 7), "net", "a", "8"), (dt.date(2022, 4, 4), "net", "a", "5")], SPEND)
    revenue = spark.createDataFrame([(1, 1.0), (1, 3.0), (9, 50.0)], "user_id long, total double")
    got = {(r.source, str(r.month)): (r.signups, r.spend_usd, r.revenue_usd, r.payback)
           for r in payback(sources, spend, revenue).collect()}
    assert got == {("net", "2022-02-01"): (1, 8.0, 4.0, 0.5), ("net", "2022-04-01"): (0, 5.0, 0.0, 0.0),
                   ("organic", "2022-03-01"): (1, 0.0, 0.0, None)}


def test_young_cohorts_have_no_cost_yet(spark, sf001):
    latest = CohortCosts(Tables(spark, sf001), "2022-06-15").signup().selectExpr("max(week)").first()[0]
    assert latest == dt.date(2022, 5, 9)


def test_deposits_are_sent_again_unless_they_succeeded_or_are_open(spark):
    def call(number, deposit, state, hour, **more):
        return activity(number, 7, "CASH_IN_CRYPTO", "CREDIT", "BTC", 2, f"2022-01-01T{hour:02}:00:00", state, deposit, **more)

    ledger = table(spark, "activities", [
        call(1, "failed", "FAILED", 1), call(2, "failed", "FAILED", 2), call(2, "failed", "FAILED", 2, loaded="2022-02-01T00:00:00"),
        call(3, "repaired", "FAILED", 1), call(4, "repaired", "DONE", 2), call(5, "open", "FAILED", 1), call(6, "open", "PENDING", 2),
        call(7, "never failed", "PENDING", 1)])
    got = {r.transaction_id: r for r in failed_credits(ledger).collect()}
    assert set(got) == {"failed", "open"}
    assert (got["failed"].attempts, got["failed"].failures, got["open"].request) == (2, 2, None)
    assert json.loads(got["failed"].request)["externalId"] == "failed"


def test_kyc_and_cards_count_each_user_and_card_once(spark):
    def event(name, user, day):
        return {"appsflyer_id": f"d{user}", "platform": "ios", "event_name": name, "customer_user_id": user,
                "event_time": ts(day), "install_time": ts(day)}

    events = table(spark, "attribution_events", [
        event("tx_signUp", "1", "2022-01-05T00:00:00"), event("KycValidatedEvent", "1", "2022-02-05T00:00:00"),
        event("tx_kycApproved", "1", "2022-03-05T00:00:00"), event("tx_signUp", "2", "2022-02-05T00:00:00")])
    requests = table(spark, "card_requests", [
        {"id": i, "card_account_id": card, "user_account_id": card, "created_at": ts("2022-02-01T00:00:00")}
        for i, card in enumerate([10, 10, 11])])
    accounts = table(spark, "user_accounts", [{"id": 10, "state": "ENABLED"}, {"id": 11, "state": "BLOCKED"}])
    rows = kyc_and_cards(events, requests, accounts).orderBy("month").collect()
    assert [(r.kyc_requested, r.kyc_validated, r.cards_requested, r.cards_activated) for r in rows] == [(1, 0, 0, 0), (1, 1, 2, 1)]
    assert rows[-1].cumulative_kyc_requested == 2


def test_activation_counts_a_first_use_within_thirty_days(spark):
    users = table(spark, "app_users", [{"id": i, "operation_country": "ARG", "createdat": ts("2022-01-01T00:00:00")} for i in (5, 6, 7)])
    ledger = table(spark, "activities", [
        activity(1, 5, "CARD_PAYMENT", "DEBIT", "MONEY", 1, "2022-01-31T00:00:00"),
        activity(2, 6, "CARD_PAYMENT", "DEBIT", "MONEY", 1, "2022-01-31T00:00:01"),
        activity(3, 7, "CRYPTO_SWAP", "DEBIT", "BTC", 1, "2021-12-01T00:00:00")])
    row = activation(ledger, users, "ARG").first()
    assert (row.card, row.swap, row.any_trade, row.trade_or_card, row.purchase) == (1, 1, 1, 2, None)
