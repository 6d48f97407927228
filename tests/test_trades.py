"""Realised gains against a plain queue of lots, transactions, engagement and the daily close on small made-up rows."""

import random
from collections import defaultdict, deque
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.helpers import activity, dec, table, ts
from walletlake.operators.quality import source_freshness
from walletlake.plans.engagement import card_use, interest_due, login_growth
from walletlake.plans.trades import fifo_gains, unit_ranges
from walletlake.plans.transactions import transactions


def bought(i, user, currency, units, price, time):
    return {"purchase_id": i, "user_id": user, "purchase_currency": currency, "purchased_amount": units, "purchase_price_amount": price, "created_at": time}


def sold(i, user, currency, units, price, time):
    return {"sale_id": i, "user_id": user, "currency": currency, "amount": units, "crypto_sale_price_amount": price, "created_at": time}


def queue_gains(purchases, sales):
    """What each sale takes from a first-in first-out queue: {sale_id: (covered, cost)}."""
    trades = [(p["created_at"], 0, p["purchase_id"], p["user_id"], p["purchase_currency"], p["purchased_amount"], p["purchase_price_amount"]) for p in purchases]
    trades += [(s["created_at"], 1, s["sale_id"], s["user_id"], s["currency"], s["amount"], None) for s in sales]
    lots, result = defaultdict(deque), {}
    for _, is_sale, i, user, currency, units, price in sorted(set(trades), key=lambda t: t[:3]):
        queue = lots[user, currency]
        if not is_sale:
            queue.append([max(units, 0), price])
            continue
        covered, cost = Decimal(0), 0.0
        while queue and covered < units:
            take = min(units - covered, queue[0][0])
            if take > 0:
                bad = queue[0][1] is None or queue[0][1] <= 0
                cost = None if bad or cost is None else cost + float(take) * float(queue[0][1])
            covered += take
            queue[0][0] -= take
            if queue[0][0] == 0:
                queue.popleft()
        result[i] = (covered, cost)
    return result


@pytest.mark.parametrize("seed", range(3))
def test_gains_match_a_queue_of_lots(spark, seed):
    rng = random.Random(seed)
    start = ts("2022-01-01T00:00:00")

    def trade(make, i):
        # Few distinct times, amounts and prices, so that ties, zero amounts and bad prices are common.
        time = start + timedelta(minutes=20 * rng.randrange(60))
        return make(i, rng.choice([1, 1, 1, 2]), rng.choice(["BTC", "BTC", "ETH"]), dec(rng.choice([0, 1, 1, 2, 5, "0.00000001"])),
                    rng.choice([None, dec(0), *map(dec, range(10, 20))]), time)

    purchases = [trade(bought, i) for i in range(150)]
    sales = [trade(sold, i) for i in range(150)]
    rows = fifo_gains(unit_ranges(table(spark, "crypto_purchases", purchases + purchases[:9]), table(spark, "crypto_sales", sales + sales[:9]))).collect()
    expected = queue_gains(purchases, sales)
    prices = {s["sale_id"]: s["crypto_sale_price_amount"] for s in sales}
    assert len(rows) == len(sales)
    for row in rows:
        covered, cost = expected[row.sale_id]
        assert (row.covered, row.cost_usd) == (covered, pytest.approx(cost))
        assert row.covered + row.uncovered == next(s["amount"] for s in sales if s["sale_id"] == row.sale_id)
        proceeds = None if prices[row.sale_id] is None else float(covered * prices[row.sale_id])
        assert row.proceeds_usd == pytest.approx(proceeds)
        assert row.gain_usd == pytest.approx(None if None in (proceeds, cost) else proceeds - cost)


def test_transactions_need_one_row_a_side_and_a_rate_for_every_fee(spark):
    hour = "2022-01-10T10:05:00"
    ledger = table(spark, "activities", [
        activity(1, 7, "CRYPTO_SWAP", "DEBIT", "BTC", 2, hour, tx_id="swap"), activity(1, 7, "CRYPTO_SWAP", "DEBIT", "BTC", 2, hour, tx_id="swap", loaded="2022-01-11"),
        activity(2, 8, "CRYPTO_SWAP", "CREDIT", "ETH", 3, hour, tx_id="swap", state="PENDING"),
        activity(3, 7, "CARD_PAYMENT", "DEBIT", "BTC", 1, hour, tx_id="card"), activity(4, 7, "CARD_PAYMENT", "DEBIT", "BTC", 1, hour, tx_id="card")])
    fee = {"fee_amount": dec(1), "created_at": ts(hour)}
    fees = table(spark, "trade_fees", [{**fee, "fee_id": 1, "transaction_id": "swap", "fee_currency": "BTC"}] * 2 + [
        {**fee, "fee_id": 2, "transaction_id": "card", "fee_currency": "BTC"}, {**fee, "fee_id": 3, "transaction_id": "card", "fee_currency": "XYZ"},
        {**fee, "fee_id": 4, "transaction_id": "gone", "fee_currency": "BTC"}])
    rates = spark.createDataFrame([(ts("2022-01-10T10:00:00"), "BTC", 100.0, 90.0)], "hour timestamp_ntz, currency string, rate_sale double, rate_purchase double")
    rows = {r.transaction_id: r for r in transactions(ledger, fees, rates).collect()}
    assert set(rows) == {"swap", "card"}
    swap, card = rows["swap"], rows["card"]
    assert (swap.state, swap.debit_usd, swap.credit_user_id, swap.credit_usd, swap.fee_usd) == (None, 200.0, 8, None, 100.0)
    assert (card.state, card.debit_user_id, card.credit_user_id, card.fee_usd) == ("DONE", None, None, None)


def test_sources_that_lag_are_reported(spark):
    def times(*values):
        return spark.createDataFrame([(ts(v),) for v in values], "t timestamp_ntz"), "t"

    sources = {"new": times("2022-01-10"), "old": times("2022-01-08", "2022-01-01"), "older": times("2022-01-02"), "empty": times()}
    assert {r.source: r.status for r in source_freshness(sources, 24, 72).collect()} == {"new": "pass", "old": "warn", "older": "error", "empty": "error"}
    assert {r.status for r in source_freshness(sources, 24).collect()} == {"pass", "warn"}


def test_users_come_back_and_are_lost(spark):
    logins = [(1, "2022-01-05"), (1, "2022-01-06"), (1, "2022-02-01"), (1, "2022-05-01"), (2, "2022-02-01"), (3, "2022-05-31")]
    rows = login_growth(spark.createDataFrame([(u, ts(t)) for u, t in logins], "user_id long, time timestamp_ntz")).collect()
    assert sorted((r.month.month, r.active_users, r.new_users, r.retained_users, r.returned_users, r.lost_users) for r in rows) == [
        (1, 1, 1, 0, 0, 0), (2, 2, 1, 1, 0, 0), (3, 0, 0, 0, 0, 2), (5, 2, 1, 0, 1, 0)]


def test_cards_are_used_within_exactly_thirty_days(spark):
    users = table(spark, "app_users", [{"id": 1, "identity_document_value": "12.345"}, {"id": 2, "identity_document_value": "12345"},
                                       {"id": 3, "identity_document_value": "n/a"}, {"id": 4, "identity_document_value": "9"}])
    ledger = table(spark, "activities", [
        activity(1, 2, "CARD_PAYMENT", "DEBIT", "MONEY", 1, "2022-01-31T12:00:00"), activity(2, 3, "CARD_PAYMENT", "DEBIT", "MONEY", 1, "2022-01-05"),
        activity(3, 4, "CARD_PAYMENT", "DEBIT", "MONEY", 1, "2022-01-01T11:59:59"), activity(4, 4, "CARD_PAYMENT", "DEBIT", "MONEY", 1, "2022-01-31T12:00:01")])
    at = ts("2022-01-01T12:00:00")
    deliveries = spark.createDataFrame([(1, at, "A", "1-2345"), (2, at, "A", "9"), (3, at, "A", "n/a"), (4, at, None, None)],
                                       "delivery_id long, delivered_at timestamp_ntz, region string, document string")
    rows = {r.region: tuple(r)[2:] for r in card_use(deliveries, users, ledger).collect()}
    assert rows == {"A": (3, 2, 1, 0.5), None: (1, 0, 0, None)}


def test_interest_is_due_on_mean_balances_since_the_subscription(spark):
    ledger = table(spark, "activities", [activity(1, 7, "INTEREST_EARNING", "CREDIT", "BTC", 2, "2022-02-03")] * 2)
    snapshot = {"user_id": 7, "asset": "BTC", "year": 2022, "hour": 0}
    history = spark.createDataFrame([{**snapshot, "month": m, "day": d, "amount": dec(a)} for m, d, a in (
        (1, 1, 50), (2, 1, 100), (2, 1, 20), (2, 2, 0), (2, 30, 999), (3, 1, 12))], "user_id long, asset string, year int, month int, day int, hour int, amount decimal(36,8)")
    since = spark.createDataFrame([(7, "BTC", date(2022, 2, 1))], "user_id long, asset string, since date")
    rows = sorted(interest_due(ledger, history, since, {"BTC": "0.1"}).collect())
    assert [(r.month.month, float(r.paid), r.due) for r in rows] == [(2, 2.0, pytest.approx(0.5)), (3, 0.0, pytest.approx(0.1))]
