"""Jobs that build on what earlier runs left, and balances by time, on made-up rows with hand-computed results."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import activity, dec, table, ts
from walletlake.operators.joins import anti_join, latest_versions
from walletlake.plans import acquisition, custody, kpis, merchants, operations, users

RULES = "rule_order long, rule_id long, merchant string, kind string, text string"
HISTORY = "snapshot_id long, year int, month int, day int, hour int, user_id long, asset string, amount decimal(36,8), usd_amount decimal(36,8), rate decimal(36,8)"


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def quotes(spark):
    return table(spark, "price_quotes", [{"id": 1, "base_currency": "BTC", "quote_currency": "USD", "buy_price": dec(10), "sell_price": dec(10),
                                          "refreshable": True, "created_at": ts("2022-01-01"), "updated_at": ts("2022-01-01")}])


@pytest.mark.parametrize("known,aware,expected", [
    (["a"], False, ["b", None]), (["a", None], False, ["b", None]), ([], False, ["a", "b", None]),
    (["a"], True, ["b"]), (["a", None], True, []), ([], True, ["a", "b", None])])
def test_anti_join_with_missing_keys(spark, known, aware, expected):
    rows = spark.createDataFrame([("a",), ("b",), (None,)], "code string")
    got = anti_join(rows, spark.createDataFrame([(k,) for k in known], "code string"), "code", aware).collect()
    assert sorted((r.code for r in got), key=str) == sorted(expected, key=str)


def test_latest_versions_keep_ties_and_show_missing_keys(spark):
    rows = spark.createDataFrame([("a", 1, 5), ("a", 2, 6), ("a", 2, 6), (None, 1, 7), (None, 3, 8)], "k string, v int, x int")
    got = latest_versions(rows, ["k"], "v").collect()
    assert sorted(map(tuple, got), key=str) == [("a", 2, 6), ("a", 2, 6), (None, 3, None)]


def test_treasury_takes_each_tokens_latest_load(spark):
    history = spark.createDataFrame(
        [(1, 2022, 1, 1, 0, 1001, "BTC", dec(9), dec(0), dec(0)), (2, 2022, 1, 2, 0, 1001, "BTC", dec(3), dec(0), dec(0)),
         (3, 2022, 1, 2, 0, 1001, "BTC", dec(3), dec(0), dec(0)), (4, 2022, 1, 1, 0, 1002, "BTC", dec(1), dec(0), dec(0)),
         (5, 2022, 13, 1, 0, 1002, "BTC", dec(50), dec(0), dec(0)), (6, 2022, 1, 9, 0, 7, "BTC", dec(50), dec(0), dec(0))], HISTORY)
    wallets = table(spark, "wallets", [{"id": 1, "userid": 7, "assettypeid": "BTC", "balance": dec(2)},
                                       {"id": 2, "userid": 1001, "assettypeid": "BTC", "balance": dec(99)},
                                       {"id": 3, "userid": 7, "assettypeid": "ETH", "balance": dec(1)}])
    got = {r.token: r for r in custody.reconcile(custody.house_holdings(history), wallets, quotes(spark)).collect()}
    assert (got["BTC"].venues, got["BTC"].assets_units, got["BTC"].customer_units, got["BTC"].surplus_usd) == (2, 7, 2, 50.0)
    assert (got["ETH"].venues, got["ETH"].surplus_units) == (0, -1)


def settlements(spark, rows):
    return spark.createDataFrame([(code, name, mcc, dt.date.fromisoformat(day) if day else None) for code, name, mcc, day in rows],
                                 "merchant_code string, merchant_name string, mcc string, presentation_date date")


def test_merchant_table_grows_by_unseen_codes_only(spark):
    rules = spark.createDataFrame([(1, 1, "CAFE UNO", "contains", "uno")], RULES)
    rows = [("1", "Uno sur  ", " 5812 ", "2022-01-05"), ("1", "UNO norte", "5812", "2022-01-06"), ("1", "Otro", "9999", "2022-01-12"),
            ("2", "Dos", "5411", "2022-01-12"), ("2", "Dos", "5411", "2022-01-12"), (None, "Tres", "5411", "2022-01-05"),
            ("3", "  ", "5411", "2022-01-05"), ("3", "Tres", "4511", "2022-01-13"), ("4", "Uno", "1", None)]
    expected = {("1", "CAFE UNO", "5812", "FOOD", dt.date(2022, 1, 3)), ("2", "DOS", "5411", "GROCERIES", dt.date(2022, 1, 10)),
                ("3", "TRES", "4511", "TRAVEL", dt.date(2022, 1, 10))}
    at_once, weekly = f"{folder()}/merchants", f"{folder()}/merchants"
    for _ in range(2):
        merchants.update_merchants(settlements(spark, rows), rules, at_once)
    for first, last in (("2022-01-03", "2022-01-09"), ("2022-01-10", "2022-01-16"), ("2022-01-10", "2022-01-16")):
        week = [r for r in rows if r[3] and first <= r[3] <= last]
        assert all(r.passed for r in merchants.update_merchants(settlements(spark, week), rules, weekly).collect())
    for target in (at_once, weekly):
        got = spark.read.parquet(target).collect()
        assert {tuple(r) for r in got} == expected and len(got) == 3


def test_merchant_categories_skip_known_codes(spark, odd):
    target = f"{folder()}/categories"
    first = merchants.merchant_categorize(spark, odd, target).count()
    assert first > 0 and merchants.merchant_categorize(spark, odd, target).count() == first


def test_calls_go_to_new_and_failed_keys_only(spark):
    keys = spark.createDataFrame([(1, ts("2022-01-10")), (2, ts("2022-01-10")), (3, ts("2022-02-10"))], "key long, created_at timestamp_ntz")
    log = folder()
    call = lambda rows: rows.withColumn("succeeded", (F.col("key") != 2) | (F.col("attempt") > 2))
    for month in (2, 2, 3, 3):
        operations.run_calls(keys, dt.date(2022, month, 1), log, call)
    assert {(r.run_date.month, r.key, r.attempt, r.succeeded) for r in operations.past_calls(spark, log).collect()} == {
        (2, 1, 1, True), (2, 2, 1, False), (3, 2, 2, False), (3, 3, 1, True)}
    assert operations.past_calls(spark, log).count() == 4
    assert [tuple(r) for r in operations.still_failing(operations.past_calls(spark, log)).collect()] == [(2, 2)]


def test_outbox_lists_keys_that_no_call_reached(spark):
    actions = spark.createDataFrame([(k, "credit", "{}") for k in "abc"], "key string, action string, payload string")
    results = spark.createDataFrame([("a", False), ("a", True), ("b", False)], "key string, ok boolean")
    assert {r.key: r.failed for r in operations.outbox(actions, results).collect()} == {"a": False, "b": True, "c": None}


def test_open_contracts_count_towards_sale_limits(spark):
    accounts = table(spark, "user_accounts", [{"id": 1, "owner_id": 10, "level_id": "L1", "state": "DISABLED"}])
    levels = spark.createDataFrame([("L1", dec(1000), dec(5000))], "level_id string, monthly_limit decimal(36,8), yearly_limit decimal(36,8)")
    sales, as_of = table(spark, "crypto_sales", []), "2022-06-10 00:00:00"
    schema = "account_id long, state string, created_at timestamp_ntz, amount decimal(36,8)"
    for state, created, expected in (("FILLED", "2022-06-02", []), ("COMPLETED", "2022-06-02", [1]), ("FILLED", "2022-05-31", [1])):
        contracts = spark.createDataFrame([(1, state, ts(created), dec(1000))], schema)
        got = operations.under_sale_limits(accounts, levels, sales, operations.locked_amounts(contracts, as_of), as_of)
        assert [r.account_id for r in got.collect()] == expected


def test_users_are_rich_only_in_their_rich_months(spark):
    ledger = table(spark, "activities", [activity(i, 5, "CARD_PAYMENT", "DEBIT", "MONEY", 1, f"2022-0{i}-05") for i in (2, 3, 4)])
    history = spark.createDataFrame(
        [(1, 2022, 2, 28, 0, 5, "BTC", dec(1), dec("24.99"), dec(1)), (2, 2022, 3, 10, 0, 5, "BTC", dec(1), dec(40), dec(1)),
         (3, 2022, 3, 31, 0, 5, "BTC", dec(1), dec(6), dec(1)), (4, 2022, 3, 31, 1, 5, "ETH", dec(1), dec(4), dec(1)),
         (5, 2022, 4, 31, 0, 5, "BTC", dec(1), dec(90), dec(1))], HISTORY)
    accounts = table(spark, "user_accounts", [{"id": 1, "owner_id": 5, "state": "ENABLED"}])
    flags = users.month_flags(ledger, accounts, users.monthly_balances(history)).orderBy("month").collect()
    assert [(r.balance, r.over_25, r.kyc, r.rtu_tx, r.active, r.earn) for r in flags] == [(1, 0, 1, 1, 1, 0), (1, 1, 1, 1, 1, 0), (0, 0, 1, 1, 1, 0)]


def test_categories_follow_from_flags(spark):
    month = dt.date(2022, 3, 1)
    #        kyc rtu_tx ctu_tx active login balance over_25 earn
    rows = [(1, month, 1, 0, 0, 0, 1, 1, 0, 0), (2, month, 1, 0, 0, 0, 0, 1, 1, 1), (3, month, 1, 0, 1, 1, 1, 1, 0, 0)]
    flags = spark.createDataFrame(rows, ["user_id", "month", *users.FLAG_COLUMNS])
    got = {r.user_id: {k for k, v in r.asDict().items() if v == 1 and k != "user_id"} for r in users.month_categories(flags).collect()}
    assert got == {1: {"hiu_holder", "ctu_old", "mtu_old", "mtu_new"}, 2: {"hiu_rtu", "hiu_old", "mtu_old", "mtu_new"},
                   3: {"ctu", "ctu_old", "mtu_old", "mtu_new"}}


def test_repeated_ledger_rows_leave_month_end_custody_alone(spark):
    rows = [activity(1, 5, "VIRTUAL_DEPOSIT", "CREDIT", "MONEY", 70, "2022-01-20"), activity(2, 5, "VIRTUAL_DEPOSIT", "CREDIT", "MONEY", 30, "2022-02-03")]
    again = activity(2, 5, "VIRTUAL_DEPOSIT", "CREDIT", "MONEY", 30, "2022-02-03", loaded="2022-02-05")
    wallets = table(spark, "wallets", [{"id": 1, "userid": 5, "assettypeid": "MONEY", "balance": dec(100)}])
    for ledger in (rows, rows + [again]):
        got = kpis.month_end_custody(table(spark, "activities", ledger), wallets, quotes(spark)).orderBy("month").collect()
        assert [(r.month.month, r.fiat_ars) for r in got] == [(1, 70.0), (2, 100.0)]


def settlement_line(presented, amount):
    line = [" "] * 1500
    for at, text in ((194, presented), (234, f"{amount:014d}")):
        line[at:at + len(text)] = text
    return "".join(line)


def test_only_the_newest_export_is_read(spark):
    exports = folder()
    for name, cost in (("a.csv", "5"), ("b.csv", "N/A")):
        with open(f"{exports}/{name}", "w") as out:
            out.write(f'spend_id,week,media_source,campaign,total_cost\n1,2022-01-03,"x, y",,{cost}\n')
    assert [tuple(r) for r in acquisition.spend_from_export(spark, exports).collect()] == [(1, dt.date(2022, 1, 3), "x, y", None, "N/A")]
    with pytest.raises(FileNotFoundError):
        acquisition.spend_from_export(spark, f"{exports}/none")
