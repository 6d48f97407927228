"""Operational tables: accounts to fix or act on, backfill batches and
missing wallets."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletlake.functions.timefn import local_time
from walletlake.operators.ledger import is_current
from walletlake.session import ensure_checkpoint_dir, new_run_folder
from walletlake.sinks.writers import read_or_none, sink_append_new_keys
from walletlake.sources.tables import Tables

ADDRESS_FIELDS = ["street", "number", "locality", "province", "zip_code"]


def without_postcode(accounts: DataFrame, users: DataFrame, country: str = "ARG") -> DataFrame:
    """A country's accounts with some address but no postal code."""
    owners = users.where(F.col("operation_country") == country).select(F.col("id").alias("owner_id"))
    postcode = F.col("argentinian_postal_code")
    has_address = F.greatest(*[F.col(c).isNotNull() for c in ADDRESS_FIELDS])
    return accounts.where((postcode.isNull() | (postcode == "X")) & has_address).join(owners, "owner_id", "left_semi")


def missing_postcode(accounts: DataFrame, users: DataFrame, n: int = 10, seed: int = 0,
                     country: str = "ARG") -> DataFrame:
    """A repeatable sample of ``n`` accounts with some address but no postal code.

    The sample is the ``n`` smallest hashes of (seed, account id): the same
    seed and input give the same accounts, and Spark computes it as a
    top-k per partition instead of a full sort.
    """
    key = F.xxhash64(F.lit(seed), F.col("id"))
    return (without_postcode(accounts, users, country).select("id", "owner_id", *ADDRESS_FIELDS, key.alias("_k"))
            .orderBy("_k", "id").limit(n).drop("_k"))


def accounts_missing_postcode(spark: SparkSession, source_dir: str, n: int = 10,
                              seed: int = 0) -> DataFrame:
    t = Tables(spark, source_dir)
    return missing_postcode(t.user_accounts, t.app_users, n, seed)


DEFAULT_WALLET_CURRENCIES = ["MONEY", "BTC", "ETH", "USDT"]


def wallets_to_create(accounts: DataFrame, wallets: DataFrame, currencies: list[str]) -> DataFrame:
    """A zero-balance wallet for each (account, listed currency) that has none.

    The currency list is a literal array exploded per account, so no join
    with a currency table is needed; existing wallets are removed with an
    anti join on (account, asset).
    """
    wanted = accounts.select(F.col("id").alias("account_id"), F.col("owner_id").alias("user_id"),
                             F.explode(F.array(*[F.lit(c) for c in currencies])).alias("asset"))
    have = wallets.select("account_id", F.col("assettypeid").alias("asset"))
    return (wanted.join(have, ["account_id", "asset"], "left_anti")
            .select("account_id", "user_id", "asset",
                    F.lit(0).cast("decimal(36,8)").alias("balance")))


def missing_wallets(spark: SparkSession, source_dir: str,
                    currencies: list[str] | None = None, target: str | None = None) -> DataFrame:
    """Append the missing wallets to the table of wallets to create at ``target`` and return the new ones.

    A second run against the same ``target`` adds nothing.  By default the table is new.
    """
    t = Tables(spark, source_dir)
    target = target or f"{new_run_folder(spark, 'missing_wallets')}/wallets"
    wanted = wallets_to_create(t.user_accounts, t.wallets, currencies or DEFAULT_WALLET_CURRENCIES)
    return sink_append_new_keys(wanted, target, ["account_id", "asset"])


def global_position(df: DataFrame, order: str | list[str]) -> DataFrame:
    """Add ``position``: the 0-based rank of each row by ``order`` (unique).

    Rows are range-partitioned and sorted within partitions, and the sorted
    frame is checkpointed so partition contents are fixed.  A small table of
    per-partition counts (one row per partition) gives each partition's
    offset, so no single task ever sees all rows.
    """
    cols = [order] if isinstance(order, str) else list(order)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranged = (df.repartitionByRange(*cols).sortWithinPartitions(*cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint())
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ranged.join(offsets, "_pid", "inner")
            .withColumn("position", F.col("_off") + local)
            .drop("_pid", "_mid", "_off"))


def ordinal_within(df: DataFrame, key: str, order: list[str], name: str = "n") -> DataFrame:
    """Add ``name``: the 1-based number of each row within its ``key`` by ``order``.

    The same numbers as ``row_number()`` over a window per key, but a key
    holding a large share of the rows is not sorted in one task: rows are
    numbered by one global range-partitioned sort on (key, order), and each
    key's first position (a per-key minimum, combined map-side) is
    subtracted.  ``order`` should make rows unique within a key.
    """
    positioned = global_position(df, [key, *order])
    first = positioned.groupBy(F.col(key).alias("_key")).agg(F.min("position").alias("_first"))
    return (positioned.join(first, F.col(key).eqNullSafe(F.col("_key")), "inner")
            .withColumn(name, (F.col("position") - F.col("_first") + 1).cast("int"))
            .drop("position", "_key", "_first"))


def assign_batches(df: DataFrame, order: str, size: int = 50000,
                   mode: str = "round_robin") -> DataFrame:
    """Bounded batches: contiguous runs of ``size`` rows, or round-robin over ceil(n/size)."""
    if mode not in ("round_robin", "contiguous"):
        raise ValueError("mode must be 'round_robin' or 'contiguous'")
    positioned = global_position(df, order)
    if mode == "contiguous":
        batch = F.floor(F.col("position") / F.lit(size))
    else:
        n_batches = F.ceil(df.agg(F.count(F.lit(1))).scalar() / F.lit(size))
        batch = F.pmod(F.col("position"), n_batches)
    return positioned.withColumn("batch", batch.cast("long"))


def account_batches(spark: SparkSession, source_dir: str, size: int = 50000,
                    mode: str = "round_robin") -> DataFrame:
    accounts = Tables(spark, source_dir).user_accounts.select("id")
    return assign_batches(accounts, "id", size, mode).select("id", "batch")


def under_sale_limits(accounts: DataFrame, levels: DataFrame, sales: DataFrame,
                      locked: DataFrame | None, as_of, peso: str = "MONEY") -> DataFrame:
    """Disabled accounts whose peso sales are now below both sale limits.

    Month-to-date and year-to-date sales are the peso income of the
    account's crypto sales up to ``as_of``; ``locked`` (account_id, locked)
    adds amounts held in open contracts.  Missing sums count as 0, and an
    account exactly at a limit is not returned.
    """
    as_of_ts = F.lit(str(as_of)).cast("timestamp_ntz")
    month_start = F.trunc(F.to_date(as_of_ts), "month").cast("timestamp_ntz")
    year_start = F.trunc(F.to_date(as_of_ts), "year").cast("timestamp_ntz")
    peso_sales = sales.where((F.col("destination_currency") == peso)
                             & (F.col("created_at") >= year_start)
                             & (F.col("created_at") <= as_of_ts))
    sums = peso_sales.groupBy("account_id").agg(
        F.sum(F.when(F.col("created_at") >= month_start, F.col("income_amount"))).alias("month_sales"),
        F.sum("income_amount").alias("year_sales"))
    disabled = accounts.where(F.col("state") == "DISABLED").select(
        F.col("id").alias("account_id"), "owner_id", "level_id")
    out = (disabled.join(levels, "level_id", "inner").join(sums, "account_id", "left"))
    if locked is not None:
        out = out.join(locked, "account_id", "left")
    else:
        out = out.withColumn("locked", F.lit(None).cast("decimal(36,8)"))
    zero = F.lit(0).cast("decimal(36,8)")
    locked_col = F.coalesce("locked", zero)
    month = locked_col + F.coalesce("month_sales", zero)
    year = locked_col + F.coalesce("year_sales", zero)
    return (out.where((month < F.col("monthly_limit")) & (year < F.col("yearly_limit")))
            .select("account_id", "owner_id", "level_id", month.alias("month_total"),
                    year.alias("year_total"), "monthly_limit", "yearly_limit"))


def locked_amounts(contracts: DataFrame, as_of, open_states=("FILLED",)) -> DataFrame:
    """(account_id, locked): amounts held in the contracts of this month that are still open."""
    as_of_ts = F.lit(str(as_of)).cast("timestamp_ntz")
    month_start = F.trunc(F.to_date(as_of_ts), "month").cast("timestamp_ntz")
    held = F.col("state").isin(*open_states) & F.col("created_at").between(month_start, as_of_ts)
    return contracts.where(held).groupBy("account_id").agg(F.sum("amount").cast("decimal(36,8)").alias("locked"))


RETRY_ACTIONS = {"FILLED": "complete", "PENDING_ROLLBACK": "roll_back",
                 "PENDING_CANCELLATION": "cancel"}


def stuck(contracts: DataFrame, as_of, lookback_days: int = 3) -> DataFrame:
    """Unfinished contracts touched since midnight ``lookback_days`` ago, with their retry action.

    A contract must be at least one minute boundary old (so 00:00:59 is
    old enough at 00:01:01).
    """
    as_of_ts = F.lit(str(as_of)).cast("timestamp_ntz")
    since = F.date_sub(F.to_date(as_of_ts), lookback_days).cast("timestamp_ntz")
    action = None
    for state, act in RETRY_ACTIONS.items():
        cond = F.col("state") == state
        action = F.when(cond, F.lit(act)) if action is None else action.when(cond, F.lit(act))
    touched = F.greatest("created_at", F.coalesce("updated_at", "created_at"))
    minutes_old = F.timestamp_diff(
        "MINUTE", F.date_trunc("minute", F.col("created_at")).cast("timestamp_ntz"),
        F.date_trunc("minute", as_of_ts).cast("timestamp_ntz"))
    return (contracts.where(F.col("state").isin(*RETRY_ACTIONS) & (touched >= since)
                            & (minutes_old >= 1) & (F.col("created_at") <= as_of_ts))
            .withColumn("action", action))


def uuid_from(*cols) -> Column:
    """A UUID-shaped id from the md5 of a natural key, so reruns give the same id."""
    h = F.md5(F.concat_ws("|", *[F.col(c).cast("string") for c in cols]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def subscriptions_to_create(wallets: DataFrame, funds: DataFrame,
                            subscriptions: DataFrame) -> DataFrame:
    """Interest subscriptions missing for funded wallets, with counts per asset.

    A wallet needs one when its balance is positive, a fund of its asset
    pays a positive APY, and it has no subscription to that fund.  The new
    subscription is disabled only when the user already has subscriptions
    and all of them are disabled.
    """
    live_funds = funds.where(F.col("apy") > 0).select(F.col("id").alias("fund_id"),
                                                      F.col("currency").alias("assettypeid"))
    candidates = (wallets.where(F.col("balance") > 0)
                  .join(live_funds, "assettypeid", "inner")
                  .select(F.col("id").alias("wallet_id"), F.col("userid").alias("user_id"),
                          F.col("assettypeid").alias("asset"), "fund_id"))
    have = subscriptions.select("wallet_id", F.col("interest_fund_id").alias("fund_id"))
    missing = candidates.join(have, ["wallet_id", "fund_id"], "left_anti")
    per_user = (subscriptions.groupBy("user_id")
                .agg(F.bool_and(~F.col("enabled")).alias("all_disabled")))
    counts = missing.groupBy("asset").agg(F.count(F.lit(1)).alias("missing_for_asset"))
    return (missing.join(per_user, "user_id", "left").join(counts, "asset", "inner")
            .select(uuid_from("wallet_id", "fund_id").alias("subscription_id"), "wallet_id",
                    "user_id", "asset", "fund_id",
                    (~F.coalesce("all_disabled", F.lit(False))).alias("enabled"),
                    "missing_for_asset"))


def payloads(df: DataFrame, key: Column, action: str, fields: dict[str, Column]) -> DataFrame:
    """(key, action, payload): one request per row, its fields serialised as JSON."""
    body = F.struct(*[c.alias(name) for name, c in fields.items()])
    return df.select(key.alias("key"), F.lit(action).alias("action"),
                     F.to_json(body).alias("payload"))


def outbox(actions: DataFrame, results: DataFrame | None = None, batch_size: int = 1000) -> DataFrame:
    """Request payloads as rows: (key, action, payload JSON, batch, failed).

    ``actions`` has ``key``, ``action`` and ``payload`` (see ``payloads``).
    Batches are contiguous runs of ``batch_size`` keys; ``failed`` is true
    for keys whose calls in ``results`` (key, ok) all failed and NULL before any
    call was made.
    """
    rows = actions.select("key", "action", "payload")
    batched = assign_batches(rows, "key", batch_size, "contiguous")
    if results is None:
        return batched.withColumn("failed", F.lit(None).cast("boolean"))
    outcome = results.groupBy("key").agg((~F.bool_or("ok")).alias("failed"))
    return batched.join(outcome, "key", "left")


CALLS = "key long, attempt int, succeeded boolean, run_date date"


def past_calls(spark: SparkSession, log: str) -> DataFrame:
    """Every call of the runs recorded under ``log``, with its result."""
    calls = read_or_none(spark, f"{log}/results", CALLS)
    return calls if calls is not None else spark.createDataFrame([], CALLS)


def run_calls(candidates: DataFrame, run_date: dt.date, log: str, call: Callable[[DataFrame], DataFrame]) -> None:
    """Call every candidate from before ``run_date`` that no earlier run called with success.

    ``candidates`` has ``key`` and ``created_at``.  The requests (``key`` and ``attempt``, from 1) are
    written under ``log`` before ``call`` gets them and returns them with ``succeeded``.
    The results are kept there too, so the next run calls only new and failed keys.
    Repeating a recorded run does nothing; one that broke off starts over.
    """
    spark = candidates.sparkSession
    past = past_calls(spark, log)
    if not past.where(F.col("run_date") == F.lit(run_date)).isEmpty():
        return
    known = past.groupBy("key").agg(F.max("attempt").alias("attempts"), F.bool_or("succeeded").alias("reached"))
    due = candidates.where(F.col("created_at") < F.lit(run_date).cast("timestamp_ntz")).select("key").join(known, "key", "left").where(
        ~F.coalesce("reached", F.lit(False)))
    requests = f"{log}/requests/run_date={run_date}"
    due.select("key", (F.coalesce("attempts", F.lit(0)) + 1).alias("attempt")).write.mode("overwrite").parquet(requests)
    call(spark.read.schema("key long, attempt int").parquet(requests)).select("key", "attempt", "succeeded").write.mode(
        "overwrite").parquet(f"{log}/results/run_date={run_date}")


def still_failing(calls: DataFrame) -> DataFrame:
    """(key, attempts) of the keys that no call reached."""
    return calls.groupBy("key").agg(F.max("attempt").alias("attempts"), F.bool_or("succeeded").alias("reached")).where(
        "NOT reached").drop("reached")


def failed_credits(ledger: DataFrame) -> DataFrame:
    """Crypto deposits that failed at least once and never succeeded.

    Each current ledger row of a deposit is one call.  ``request`` is the JSON to send
    again; it is NULL while a call is still pending or once the deposit was cancelled.
    """
    calls = ledger.where(is_current() & (F.col("transaction_type") == "CASH_IN_CRYPTO") & (F.col("operation_type") == "CREDIT"))
    # Replicated copies of a row are one call, in its latest state.
    calls = calls.groupBy("transaction_id", "user_id", "activity_id").agg(F.max_by(
        F.struct("account_id", "currency", "amount", "state", "createdat"), F.struct("loaded_at", "state")).alias("call"))
    state = F.col("call.state")
    credits = calls.groupBy("transaction_id", "user_id").agg(
        F.count("*").alias("attempts"), F.count_if(state == "FAILED").alias("failures"),
        F.bool_or(state == "DONE").alias("done"), F.bool_or(state.isin("PENDING", "CANCELLED")).alias("held"),
        F.max_by("call", F.struct("call.createdat", "activity_id")).alias("last"))
    body = F.struct(F.col("transaction_id").alias("externalId"), F.col("last.account_id").alias("accountId"),
                    F.col("last.currency").alias("currency"), F.col("last.amount").cast("string").alias("amount"))
    return credits.where((F.col("failures") > 0) & ~F.col("done")).select(
        "transaction_id", "user_id", F.col("last.currency").alias("currency"), F.col("last.amount").alias("amount"),
        "attempts", "failures", F.col("last.createdat").alias("last_attempt"),
        F.when(~F.col("held"), F.to_json(body)).alias("request"))


def credit_call_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crypto deposits to credit again, with the calls made so far."""
    return failed_credits(Tables(spark, source_dir).activities)


def delivery_times(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Pair each person's n-th card request with their n-th delivery; delay in days.

    ``requests`` has (person, request_id, requested_at); ``deliveries``
    (person, delivered_at, activated).  Both sides are numbered per person
    in time order (ties broken by a stable key) and equi-joined on
    (person, n).  Numbering uses a global sort rather than a window per
    person, so a person with a huge number of cards is spread over tasks.
    """
    r = ordinal_within(requests, "person", ["requested_at", "request_id"])
    d = ordinal_within(deliveries, "person", ["delivered_at", "activated"])
    return (r.join(d, ["person", "n"], "inner")
            .select("person", "request_id", "requested_at", "delivered_at", "activated",
                    F.datediff(F.to_date("delivered_at"), F.to_date(local_time("requested_at")))
                    .alias("delay_days")))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
MISSING_WALLETS_SQL = f"""
SELECT a.id AS account_id, a.owner_id AS user_id, c.asset, CAST(0 AS DECIMAL(36,8)) AS balance
FROM user_accounts a,
     (SELECT unnest([{", ".join(repr(c) for c in DEFAULT_WALLET_CURRENCIES)}]) AS asset) c
WHERE NOT EXISTS (SELECT 1 FROM wallets w WHERE w.account_id = a.id AND w.assettypeid = c.asset)
"""

ACCOUNT_BATCHES_SQL = """
WITH p AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS i, count(*) OVER () AS n
           FROM user_accounts)
SELECT id, CAST(i % CAST(ceil(n / 50000.0) AS BIGINT) AS BIGINT) AS batch FROM p
"""
