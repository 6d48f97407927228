"""Hand-computed cases for the business rules (inputs are made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import activity, dec, table, ts
from walletlake.functions.money import implied_decimal
from walletlake.functions.timefn import from_epoch_millis
from walletlake.operators.quality import newer_than
from walletlake.plans import acquisition, fx, kpis, operations, users


def test_implied_decimal_and_zero_is_null(spark):
    df = spark.createDataFrame([("00000001234500",), ("00000000000000",), ("              ",)], "d string")
    got = [r[0] for r in df.select(implied_decimal("d", 4)).collect()]
    assert got == [Decimal("123.4500"), None, None]


def test_fill_forward_carries_last_observed_hour(spark):
    # BTC in four ledger hours: no trade, sale at 10, no trade, purchase at 12.
    hours = ["2022-01-01 00:10:00", "2022-01-01 01:10:00", "2022-01-01 02:10:00",
             "2022-01-01 03:10:00"]
    ledger = table(spark, "activities", [
        activity(i, 5, "CRYPTO_SALE", "DEBIT", "BTC", 1, h) for i, h in enumerate(hours)])
    users_df = table(spark, "app_users", [{"id": 5, "createdat": ts("2021-01-01 00:00:00")}])
    sales = table(spark, "crypto_sales", [{
        "sale_id": 1, "created_at": ts("2022-01-01 01:20:00"), "user_id": 5, "currency": "BTC",
        "crypto_sale_price_amount": dec(10)}])
    purchases = table(spark, "crypto_purchases", [{
        "purchase_id": 1, "created_at": ts("2022-01-01 03:20:00"), "purchase_currency": "BTC",
        "purchase_price_amount": dec(12)}])
    observed = fx.observed_rates(ledger, sales, purchases, users_df)
    filled = fx.filled_rates(observed, ledger).where("currency = 'BTC'").orderBy("hour").collect()
    assert [(r.hour.hour, r.rate_sale, r.rate_purchase) for r in filled] == [
        (1, 10.0, 10.0), (2, 10.0, 10.0), (3, 12.0, 12.0)]


def test_reciprocal_of_mean_for_fiat(spark):
    ledger = table(spark, "activities", [activity(1, 5, "CRYPTO_PURCHASE", "DEBIT", "MONEY", 1,
                                                  "2022-01-01 00:10:00")])
    users_df = table(spark, "app_users", [{"id": 5, "createdat": ts("2021-01-01 00:00:00")}])
    purchases = table(spark, "crypto_purchases", [
        {"purchase_id": i, "created_at": ts("2022-01-01 00:20:00"), "purchase_currency": "BTC",
         "spending_money_currency": "MONEY", "usd_price_in_spending_fiat_currency": dec(p)}
        for i, p in ((1, 100), (2, 400))])
    sales = table(spark, "crypto_sales", [])
    rates = fx.observed_rates(ledger, sales, purchases, users_df).where("currency = 'MONEY'")
    assert rates.first().rate_purchase == pytest.approx(0.004)


def _tier_case(spark, earn_usd, card_usd):
    today = "2022-02-01"
    ledger = table(spark, "activities", [
        activity(1, 5, "CARD_PAYMENT", "DEBIT", "USDT", card_usd, "2022-01-20 10:00:00")])
    purchases = table(spark, "crypto_purchases", [{
        "purchase_id": 1, "created_at": ts("2022-01-20 10:30:00"), "purchase_currency": "USDT",
        "purchase_price_amount": dec(1)}])
    wallets = table(spark, "wallets", [{"id": 1, "userid": 5, "assettypeid": "USDT",
                                        "balance": dec(earn_usd)}])
    quotes = table(spark, "price_quotes", [
        {"id": 1, "base_currency": "USDT", "quote_currency": "USD", "buy_price": dec(1),
         "sell_price": dec(1), "updated_at": ts("2022-01-31 00:00:00")},
        {"id": 2, "base_currency": "USD", "quote_currency": "MONEY", "buy_price": dec(200),
         "sell_price": dec(190), "updated_at": ts("2022-01-31 00:00:00")}])
    return users.tiers(ledger, purchases, wallets, quotes, today).first().tier


@pytest.mark.parametrize("earn,card,tier", [(4000, 1, 2), (1000, 90, 3), ("1000", "89.99", 4)])
def test_tier_thresholds(spark, earn, card, tier):
    assert _tier_case(spark, earn, card) == tier


def test_activation_window_is_inclusive(spark):
    users_df = table(spark, "app_users", [
        {"id": 1, "operation_country": "ARG", "createdat": ts("2022-01-01 00:00:00")},
        {"id": 2, "operation_country": "ARG", "createdat": ts("2022-01-01 00:00:00")}])
    ledger = table(spark, "activities", [
        activity(1, 1, "CARD_PAYMENT", "DEBIT", "MONEY", 1, "2022-01-31 00:00:00"),
        activity(2, 2, "CARD_PAYMENT", "DEBIT", "MONEY", 1, "2022-01-31 00:00:01")])
    row = kpis.activation(ledger, users_df, "ARG").first()
    assert row.card == 1


def test_signup_cost_spreads_spend(spark):
    events = table(spark, "attribution_events", [
        *[{"appsflyer_id": f"d{i}", "platform": "ios", "event_name": "install",
           "event_time": ts("2022-03-07 12:00:00"), "install_time": ts("2022-03-07 12:00:00"),
           "media_source": "paid_net"} for i in range(3)],
        *[{"appsflyer_id": f"d{i}", "platform": "ios", "event_name": "tx_signUp",
           "customer_user_id": str(100 + i), "event_time": ts("2022-03-08 12:00:00"),
           "install_time": ts("2022-03-07 12:00:00"), "media_source": "paid_net"}
          for i in range(3)],
        {"appsflyer_id": "o", "platform": "ios", "event_name": "install",
         "event_time": ts("2022-03-07 12:00:00"), "install_time": ts("2022-03-07 12:00:00")},
        {"appsflyer_id": "o", "platform": "ios", "event_name": "tx_signUp",
         "customer_user_id": "200", "event_time": ts("2022-03-08 12:00:00"),
         "install_time": ts("2022-03-07 12:00:00")},
    ])
    spend = spark.createDataFrame([("2022-03-07", "paid_net", 90.0)],
                                  "week string, source string, spend double") \
        .withColumn("week", F.to_date("week"))
    got = {r.user_id: r.cost for r in acquisition.signup_cost(events, spend).collect()}
    assert got == {100: 30.0, 101: 30.0, 102: 30.0, 200: 0.0}


def test_sale_limit_at_exact_limit_is_not_returned(spark):
    accounts = table(spark, "user_accounts", [
        {"id": 1, "owner_id": 10, "level_id": "L1", "state": "DISABLED"},
        {"id": 2, "owner_id": 20, "level_id": "L1", "state": "DISABLED"}])
    levels = spark.createDataFrame([("L1", dec(1000), dec(5000))],
                                   "level_id string, monthly_limit decimal(36,8), "
                                   "yearly_limit decimal(36,8)")
    sales = table(spark, "crypto_sales", [
        {"sale_id": 1, "account_id": 1, "destination_currency": "MONEY", "income_amount": dec(1000),
         "created_at": ts("2022-06-02 00:00:00")},
        {"sale_id": 2, "account_id": 2, "destination_currency": "MONEY", "income_amount": dec(999),
         "created_at": ts("2022-06-02 00:00:00")}])
    got = operations.under_sale_limits(accounts, levels, sales, None, "2022-06-10 00:00:00")
    assert [r.account_id for r in got.collect()] == [2]


def test_stuck_contract_one_minute_boundary(spark):
    contracts = spark.createDataFrame(
        [(1, "FILLED", ts("2022-06-10 00:00:59"), None)],
        "id long, state string, created_at timestamp_ntz, updated_at timestamp_ntz")
    got = operations.stuck(contracts, "2022-06-10 00:01:01").collect()
    assert [(r.id, r.action) for r in got] == [(1, "complete")]


def test_newer_check_equal_maxima_fail_and_empty_passes(spark):
    a = spark.createDataFrame([(ts("2022-01-01 00:00:00"),)], "t timestamp_ntz")
    empty = spark.createDataFrame([], "t timestamp_ntz")
    assert newer_than(a, a, "t").first().passed is False
    assert newer_than(empty, a, "t").first().passed is True


def test_batches_round_robin_and_contiguous(spark):
    df = spark.range(0, 10).withColumnRenamed("id", "k").repartition(3)
    rr = {r.k: r.batch for r in operations.assign_batches(df, "k", 4, "round_robin").collect()}
    cg = {r.k: r.batch for r in operations.assign_batches(df, "k", 4, "contiguous").collect()}
    assert rr == {i: i % 3 for i in range(10)}
    assert cg == {i: i // 4 for i in range(10)}


def test_ordinal_within_matches_row_number_with_a_hot_key(spark):
    rows = [(1, i, 100 - i) for i in range(40)] + [(2, 0, 5), (2, 1, 3), (None, 0, 1), (None, 1, 0)]
    df = spark.createDataFrame(rows, "k int, a int, b int").repartition(5)
    got = {(r.k, r.a): r.n for r in operations.ordinal_within(df, "k", ["b"]).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: r[2])
        expected.update({(r[0], r[1]): i + 1 for i, r in enumerate(ordered)})
    assert got == expected


def test_delivery_times_pairs_nth_request_with_nth_delivery(spark):
    base = dt.datetime(2022, 3, 1, 1, 30)
    # Person 7 holds most requests; person 8 has more requests than deliveries;
    # person 9 has no delivery; one request has no person.
    requests = ([(7, f"r{i:02d}", base + dt.timedelta(hours=5 * i)) for i in range(30)]
                + [(8, "a", base), (8, "b", base + dt.timedelta(days=1)), (9, "c", base),
                   (None, "d", base)])
    deliveries = ([(7, base + dt.timedelta(days=i, hours=2), True) for i in range(30)]
                  + [(8, base + dt.timedelta(days=3), False), (None, base, True)])
    req = spark.createDataFrame(requests, "person int, request_id string, requested_at timestamp_ntz")
    dlv = spark.createDataFrame(deliveries, "person int, delivered_at timestamp_ntz, activated boolean")
    got = {r.request_id: (r.delivered_at, r.activated, r.delay_days)
           for r in operations.delivery_times(req.repartition(4), dlv.repartition(3)).collect()}
    expected = {}
    for person in {r[0] for r in requests if r[0] is not None}:
        rs = sorted((r for r in requests if r[0] == person), key=lambda r: (r[2], r[1]))
        ds = sorted((d for d in deliveries if d[0] == person), key=lambda d: (d[1], d[2]))
        for r, d in zip(rs, ds):
            local_day = (r[2] - dt.timedelta(hours=3)).date()
            expected[r[1]] = (d[1], d[2], (d[1].date() - local_day).days)
    assert got == expected


def test_epoch_millis_to_whole_seconds(spark):
    df = spark.createDataFrame([(1646101872999,), (0,), (None,), (-1,)], "ms long")
    got = [r[0] for r in df.select(from_epoch_millis("ms")).collect()]
    assert got == [dt.datetime(2022, 3, 1, 2, 31, 12), dt.datetime(1970, 1, 1), None,
                   dt.datetime(1969, 12, 31, 23, 59, 59)]
