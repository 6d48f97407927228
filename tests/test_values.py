"""Costs, trading rules, subscriptions and statements against values worked out by hand (all rows are made up)."""

from datetime import date

from tests.helpers import activity, dec, table, ts
from walletlake.plans.acquisition import cost_per_user, kyc_cost, monthly_source_cost, retargeting_cost
from walletlake.plans.balances import idle_savers
from walletlake.plans.markets import LOCAL_RULES, SYMBOL, rule_drift, rule_table, tradable
from walletlake.plans.operations import missing_postcode, subscriptions_to_create

WEEK = date(2022, 6, 6)  # a Monday


def event(device, name, user=None, source=None, time="2022-06-07T12:00:00", campaign=None):
    return {"appsflyer_id": device, "platform": "ios", "event_name": name, "customer_user_id": user, "media_source": source,
            "event_time": ts(time), "install_time": ts(time), "campaign": campaign}


def spend(spark, *rows):
    return spark.createDataFrame([(WEEK, source, usd) for source, usd in rows], "week date, source string, spend double")


def test_retargeting_spend_goes_to_users_won_back(spark):
    alpha, beta = "retarget_alpha_int", "retarget_beta_int"
    events = table(spark, "attribution_events", [
        event("a", "install"), event("a", "tx_signUp", "1", alpha),                                            # won back at sign-up
        event("b", "install"), event("b", "tx_signUp", "2"), event("b", "tx_kycApproved", "2", beta), event("b", "tx_kycApproved", "2", alpha),
        event("c", "install", source=alpha), event("c", "tx_signUp", "3", alpha),                              # installed by the network itself
        event("d", "install"), event("d", "tx_signUp", "4"), event("d", "tx_kycApproved", "4", beta, "2022-06-14T12:00:00")])  # a week too late
    rows = retargeting_cost(events, spend(spark, (alpha, 30.0), (beta, 50.0))).collect()
    assert sorted((r.user_id, r.network, r.stage, r.cost) for r in rows) == [(1, alpha, "signup", 15.0), (2, alpha, "kyc", 15.0)]


def test_identity_check_cost_uses_the_signup_source(spark):
    events = table(spark, "attribution_events", [
        event("a", "tx_signUp", "1", "ads_a"), event("a", "tx_kycApproved", "1", "other"),
        event("b", "tx_signUp", "2", "ads_a"), event("b", "tx_kycApproved", "2"),
        event("c", "tx_signUp", "3"), event("c", "tx_kycApproved", "3"),                     # organic
        event("d", "tx_kycApproved", "4", "restricted"), event("e", "tx_kycApproved", "5", "ads_a"),  # no sign-up
        event("f", "tx_signUp", "6", "ads_a"), event("f", "tx_kycApproved", "6", campaign="Summer Retargeting")])
    rows = kyc_cost(events, spend(spark, ("ads_a", 30.0), ("Facebook Ads", 7.0))).collect()
    assert sorted((r.user_id, r.source, r.cost) for r in rows) == [(1, "ads_a", 15.0), (2, "ads_a", 15.0), (3, "organic", 0.0), (4, "Facebook Ads", 7.0)]


def test_cost_per_user_adds_up_both_stages(spark):
    signup = spark.createDataFrame([(1, 10.0), (2, 4.0)], "user_id long, cost double")
    kyc = spark.createDataFrame([(1, 20.0), (3, 8.0)], "user_id long, cost double")
    again = spark.createDataFrame([(1, "signup", 1.0), (3, "kyc", 2.0), (9, "kyc", 5.0)], "user_id long, stage string, cost double")
    gifts = spark.createDataFrame([(1, 0.5)], "user_id long, gift_usd double")
    rows = {r.user_id: (r.signup_total, r.kyc_total) for r in cost_per_user(signup, kyc, again, gifts).collect()}
    assert rows == {1: (11.5, 20.5), 2: (4.0, 0.0), 3: (0.0, 10.0)}


def test_monthly_cost_is_split_over_checked_users(spark):
    events = table(spark, "attribution_events", [e for device, user, checked in (("a", "1", True), ("b", "2", True), ("c", "3", False)) for e in (
        event(device, "install", source="ads_a"), event(device, "tx_signUp", user), *([event(device, "tx_kycApproved", user)] if checked else []))])
    users = table(spark, "app_users", [{"id": i, "createdat": ts("2022-06-07")} for i in (1, 2, 3)])
    cost = spark.createDataFrame([(date(2022, 6, 1), "ads_a", 30.0), (date(2022, 6, 1), "ads_a", 10.0)], "month date, source string, cost double")
    row, = monthly_source_cost(events, users, cost, spark.createDataFrame([(1, 3.0)], "user_id long, gift_usd double")).collect()
    assert tuple(row) == (date(2022, 6, 1), "ads_a", 2, 40.0, 20.0, 3.0)


def lot(step):
    return {"filterType": "LOT_SIZE", "minQty": "0.1", "maxQty": "9", "stepSize": step}


def test_trading_rules(spark):
    notional = {"filterType": "MIN_NOTIONAL", "minNotional": "10", "applyToMarket": "true", "avgPriceMins": "5"}
    symbols = spark.createDataFrame([("BTCUSDT", "TRADING", "BTC", "USDT", [lot("0.10"), notional]), ("ETHUSDT", "BREAK", "ETH", "USDT", [lot("1")]),
                                     ("XYZUSDT", "TRADING", "XYZ", "USDT", [])], SYMBOL)
    assets = spark.createDataFrame([("BTC",), ("ETH",), ("USDT",), ("USDT",)], "asset string")
    assert [tuple(r) for r in tradable(symbols, assets).collect()] == [("BTCUSDT", "BTC", "USDT")]
    rules = {r.pair: r for r in rule_table(symbols).collect()}
    btc = rules["BTC_USDT"]
    assert (btc.step_size, btc.market_step_size, btc.min_notional, btc.notional_applies_to_market, btc.avg_price_mins) == (dec("0.1"), None, 10, True, 5)
    assert (rules["XYZ_USDT"].min_qty, len(rules)) == (None, 3)
    local = spark.createDataFrame([("BTCUSDT", [lot("0.1"), notional]), ("ETHUSDT", [lot("1"), notional]), ("GONE", [lot("1")])], LOCAL_RULES)
    assert sorted((r.symbol, r.filter_type, r.status) for r in rule_drift(local, symbols).collect()) == [
        ("BTCUSDT", "LOT_SIZE", "outdated"), ("BTCUSDT", "MIN_NOTIONAL", "same"), ("ETHUSDT", "LOT_SIZE", "same"),
        ("ETHUSDT", "MIN_NOTIONAL", "filter_missing"), ("GONE", "LOT_SIZE", "symbol_missing")]


def test_funded_wallets_get_missing_subscriptions(spark):
    wallets = table(spark, "wallets", [{"id": i, "userid": user, "assettypeid": asset, "balance": dec(balance)} for i, user, asset, balance in (
        (1, 1, "BTC", 5), (2, 1, "ETH", 5), (3, 2, "BTC", 5), (4, 3, "BTC", 0), (5, 3, "ADA", 5), (6, 4, "BTC", 1))])
    funds = spark.createDataFrame([(1, "BTC", 0.1), (2, "ETH", 0.1), (3, "ADA", 0.0)], "id long, currency string, apy double")
    have = spark.createDataFrame([(1, 1, 1, False), (7, 2, 2, False), (8, 2, 2, True)], "wallet_id long, user_id long, interest_fund_id long, enabled boolean")
    rows = subscriptions_to_create(wallets, funds, have).collect()
    assert sorted((r.wallet_id, r.enabled, r.missing_for_asset) for r in rows) == [(2, False, 1), (3, True, 2), (6, True, 2)]
    assert len({r.subscription_id for r in rows}) == 3


def test_accounts_without_postcode_are_sampled_repeatably(spark):
    users = table(spark, "app_users", [{"id": 1, "operation_country": "ARG"}, {"id": 2, "operation_country": "BRA"}])
    accounts = table(spark, "user_accounts", [
        {"id": 1, "owner_id": 1, "street": "Sol"}, {"id": 2, "owner_id": 1, "street": "Sol", "argentinian_postal_code": "X"},
        {"id": 3, "owner_id": 1, "street": "Sol", "argentinian_postal_code": "B1636"}, {"id": 4, "owner_id": 1}, {"id": 5, "owner_id": 2, "street": "Sol"}])
    assert sorted(r.id for r in missing_postcode(accounts, users).collect()) == [1, 2]
    one = [missing_postcode(df, users, n=1).first().id for df in (accounts, accounts.orderBy("id"), accounts.repartition(3))]
    assert len(set(one)) == 1


def test_idle_savers_hold_money_but_do_nothing(spark):
    ledger = table(spark, "activities", [
        activity(1, 1, "CRYPTO_PURCHASE", "CREDIT", "BTC", 1, "2022-01-05"), activity(2, 2, "INTEREST_EARNING", "CREDIT", "BTC", 1, "2022-01-05"),
        activity(3, 3, "CARD_PAYMENT", "DEBIT", "BTC", 1, "2022-02-05"), activity(4, 4, "CARD_CASHBACK", "CREDIT", "BTC", 1, "2022-01-05")])
    history = spark.createDataFrame([(user, 2022, month, 1, dec(usd)) for user, month, usd in (
        (1, 1, 90), (1, 2, 25), (2, 1, 25), (2, 2, "24.99"), (3, 2, 90), (4, 1, 30))], "user_id long, year int, month int, day int, usd_amount decimal(36,8)")
    assert sorted((r.month.month, r.with_interest, r.without_interest) for r in idle_savers(ledger, history).collect()) == [(1, 1, 1), (2, 0, 1)]
