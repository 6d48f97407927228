"""Decoding, writers and streams on small made-up inputs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import activity, dec, table, ts
from walletlake.operators.quality import check_nulls
from walletlake.plans import cards
from walletlake.plans.fx import fx_filled_rates
from walletlake.plans.operations import missing_wallets
from walletlake.plans.quotes import export_quote_snapshot
from walletlake.sinks.writers import (read_or_none, sink_append, sink_append_new_keys, sink_checked_publish,
                                      sink_replace_period)
from walletlake.sources.layouts import SETTLEMENT
from walletlake.streaming.card_feed import (ingest_batch, ingested_rows, quarantined_files,
                                            start_card_feed_ingest)
from walletlake.streaming.ledger_upsert import (compact_ledger, ledger_table, merge_batch,
                                               start_ledger_upsert)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def settlement_line(values: dict[str, str]) -> bytes:
    """Place field values at their layout offsets in a blank 1,500-character line."""
    line = [" "] * SETTLEMENT.line_length
    spans = {name: (start, stop) for name, start, stop, _ in SETTLEMENT.fields}
    for name, text in values.items():
        start, stop = spans[name]
        assert len(text) <= stop - start
        line[start:start + len(text)] = list(text)
    return "".join(line).encode("latin-1")


def feed_rows(file_name: str, details: list[bytes], trailer_count: int, first_id: int):
    header = ("0SETL" + " " * 100).encode("latin-1")
    trailer = ("9" + str(trailer_count).zfill(9)).encode("latin-1")
    lines = [header, *details, trailer]
    return [(first_id + i, "settlement", file_name, i, raw) for i, raw in enumerate(lines)]


LINE_SCHEMA = "line_id long, feed string, file_name string, line_no int, raw binary"


def test_fixed_width_round_trip(spark):
    # Made-up merchant with an apostrophe and an N with tilde, amounts with 4 decimals.
    detail = settlement_line({
        "card_last4": "1234", "merchant_name": "PEÑA O'HARA", "operation_time": "20220301101112",
        "presentation_date": "20220302", "currency_code": "032", "amount": "00000001234500",
        "compensation_sign": "-", "issuer_fee": "0000000000000", "request_id": "req-1"})
    rows = feed_rows("SETL_20220302_000.txt", [detail], 1, 1) + feed_rows(
        "SETL_20220303_000.txt", [detail, detail], 2, 100)
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    got = cards.settlement_records(lines).orderBy("file_name", "line_no").collect()
    assert [(r.file_name, r.line_no) for r in got] == [
        ("SETL_20220302_000.txt", 1), ("SETL_20220303_000.txt", 1), ("SETL_20220303_000.txt", 2)]
    r = got[0]
    assert r.merchant_name.rstrip() == "PEÑA OHARA"
    assert r.amount == dec("123.4500") and r.issuer_fee is None
    assert r.operation_time == ts("2022-03-01 10:11:12") and str(r.presentation_date) == "2022-03-02"
    assert r.account_number is None and r.request_id.rstrip() == "req-1"


def test_feed_load_skips_loaded_files(spark):
    detail = settlement_line({"amount": "00000000010000", "presentation_date": "20220302"})
    lines = spark.createDataFrame(feed_rows("SETL_20220302_000.txt", [detail], 1, 1), LINE_SCHEMA)
    folder = scratch()
    for _ in range(2):
        out = cards.load_feed(spark, lines, SETTLEMENT, cards.SETTLEMENT_COLUMNS,
                              f"{folder}/t", f"{folder}/audit")
    assert out.count() == 1
    assert spark.read.parquet(f"{folder}/audit").count() == 1


def test_feed_loads_of_new_files_accumulate(spark):
    detail = settlement_line({"amount": "00000000010000", "presentation_date": "20220302"})
    day_one = spark.createDataFrame(feed_rows("SETL_20220302_000.txt", [detail], 1, 1), LINE_SCHEMA)
    both = day_one.unionByName(spark.createDataFrame(
        feed_rows("SETL_20220303_000.txt", [detail, detail], 2, 100), LINE_SCHEMA))
    folder = scratch()
    cards.load_feed(spark, day_one, SETTLEMENT, cards.SETTLEMENT_COLUMNS, f"{folder}/t",
                    f"{folder}/audit")
    out = cards.load_feed(spark, both, SETTLEMENT, cards.SETTLEMENT_COLUMNS, f"{folder}/t",
                          f"{folder}/audit")
    assert sorted((r.file_name, r.line_no) for r in out.collect()) == [
        ("SETL_20220302_000.txt", 1), ("SETL_20220303_000.txt", 1), ("SETL_20220303_000.txt", 2)]
    audit = spark.read.parquet(f"{folder}/audit")
    assert sorted(r.file_name for r in audit.collect()) == [
        "SETL_20220302_000.txt", "SETL_20220303_000.txt"]
    assert audit.select("load_id").distinct().count() == 2


def test_feed_load_ignores_a_load_that_failed_before_its_audit(spark):
    detail = settlement_line({"amount": "00000000010000", "presentation_date": "20220302"})
    lines = spark.createDataFrame(feed_rows("SETL_20220302_000.txt", [detail], 1, 1), LINE_SCHEMA)
    folder = scratch()
    # A load that wrote its records and stopped before recording them.
    (cards.settlement_records(lines).write.mode("overwrite")
     .parquet(f"{folder}/t/load_id=load-interrupted"))
    out = cards.load_feed(spark, lines, SETTLEMENT, cards.SETTLEMENT_COLUMNS,
                          f"{folder}/t", f"{folder}/audit")
    assert out.count() == 1
    assert spark.read.parquet(f"{folder}/t").count() == 2


def test_replace_period_empties_month_and_keeps_others(spark):
    folder = scratch()
    rows = spark.createDataFrame([(1, "2022-01-01"), (2, "2022-02-01")], "v int, month string")
    rows.write.partitionBy("month").parquet(f"{folder}/t")
    sink_replace_period(rows.where(F.lit(False)), f"{folder}/t", "month", "2022-02-01")
    back = spark.read.parquet(f"{folder}/t")
    assert [(r.v, str(r.month)) for r in back.collect()] == [(1, "2022-01-01")]


def test_append_new_keys_is_idempotent(spark):
    folder = scratch()
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert sink_append_new_keys(df, f"{folder}/t", ["k"]).count() == 2
    assert sink_append_new_keys(df, f"{folder}/t", ["k"]).count() == 0
    assert spark.read.parquet(f"{folder}/t").count() == 2


def test_checked_publish_keeps_target_on_failure(spark):
    folder = scratch()
    good = spark.createDataFrame([(1, 1.0)], "k int, v double")
    bad = spark.createDataFrame([(2, None)], "k int, v double")
    checks = [lambda b, _t: check_nulls(b, ["v"])]
    appended, _ = sink_checked_publish(good, f"{folder}/t", f"{folder}/s1", checks)
    assert appended.count() == 1
    appended, results = sink_checked_publish(bad, f"{folder}/t", f"{folder}/s2", checks)
    assert appended.count() == 0 and results.first().passed is False
    assert spark.read.parquet(f"{folder}/t").count() == 1


def test_ledger_upsert_survives_restart_and_replay(spark):
    folder = scratch()
    landing, table_path, ck = f"{folder}/landing", f"{folder}/ledger", f"{folder}/ck"
    first = [activity(1, 5, "CARD_PAYMENT", "DEBIT", "MONEY", 1, "2022-01-01 00:00:00",
                      state="PENDING", loaded="2022-01-01 00:00:01"),
             activity(2, 5, "CARD_PAYMENT", "DEBIT", "MONEY", 2, "2022-01-01 00:00:00",
                      loaded="2022-01-01 00:00:01")]
    # A later version of 1, a late stale copy of 2 and a repeated row.
    second = [activity(1, 5, "CARD_PAYMENT", "DEBIT", "MONEY", 1, "2022-01-01 00:00:00",
                       state="DONE", loaded="2022-01-01 01:00:00"),
              activity(2, 5, "CARD_PAYMENT", "DEBIT", "MONEY", 9, "2022-01-01 00:00:00",
                       loaded="2021-12-31 00:00:00"),
              first[1]]
    table(spark, "activities", first).write.mode("append").parquet(landing)
    q = start_ledger_upsert(spark, landing, table_path, ck)
    q.awaitTermination()
    table(spark, "activities", second).write.mode("append").parquet(landing)
    q = start_ledger_upsert(spark, landing, table_path, ck)
    q.awaitTermination()
    got = {r.activity_id: (r.state, r.amount) for r in ledger_table(spark, table_path).collect()}
    assert got == {1: ("DONE", dec(1)), 2: ("DONE", dec(2))}
    # Replaying a batch leaves the table as it was.
    merge_batch(table(spark, "activities", second), 1, table_path)
    again = {r.activity_id: (r.state, r.amount) for r in ledger_table(spark, table_path).collect()}
    assert again == got


def test_ledger_compaction_keeps_the_current_rows(spark):
    folder = scratch()
    path = f"{folder}/ledger"
    v1 = activity(1, 5, "CARD_PAYMENT", "DEBIT", "MONEY", 1, "2022-01-01 00:00:00",
                  state="PENDING", loaded="2022-01-01 00:00:01")
    v2 = activity(1, 5, "CARD_PAYMENT", "DEBIT", "MONEY", 1, "2022-01-01 00:00:00",
                  state="DONE", loaded="2022-01-01 02:00:00")
    other = activity(2, 5, "CARD_PAYMENT", "DEBIT", "MONEY", 3, "2022-01-01 00:00:00",
                     loaded="2022-01-01 00:00:01")
    merge_batch(table(spark, "activities", [v2, other]), 0, path)
    assert compact_ledger(spark, path) == 0
    # After the snapshot: a stale copy of 1 arrives late, and a new row 3.
    late = activity(3, 6, "CARD_PAYMENT", "DEBIT", "MONEY", 4, "2022-01-02 00:00:00",
                    loaded="2022-01-02 00:00:01")
    merge_batch(table(spark, "activities", [v1, late]), 1, path)
    expected = {1: "DONE", 2: "DONE", 3: "DONE"}
    assert {r.activity_id: r.state for r in ledger_table(spark, path).collect()} == expected
    assert compact_ledger(spark, path) == 1
    assert {r.activity_id: r.state for r in ledger_table(spark, path).collect()} == expected
    assert ledger_table(spark, path).count() == 3
    # Nothing new since the last snapshot: compaction records nothing more.
    assert compact_ledger(spark, path) == 1
    assert spark.read.parquet(f"{path}/compactions").count() == 2


def test_card_feed_stream_quarantines_bad_trailer(spark):
    folder = scratch()
    detail = settlement_line({"amount": "00000000010000", "presentation_date": "20220302"})
    good = feed_rows("SETL_20220302_000.txt", [detail], 1, 1)
    bad = feed_rows("SETL_20220303_000.txt", [detail, detail], 5, 100)
    spark.createDataFrame(good, LINE_SCHEMA).write.mode("append").parquet(f"{folder}/landing")
    q = start_card_feed_ingest(spark, f"{folder}/landing", f"{folder}/out", f"{folder}/ck")
    q.awaitTermination()
    spark.createDataFrame(bad, LINE_SCHEMA).write.mode("append").parquet(f"{folder}/landing")
    q = start_card_feed_ingest(spark, f"{folder}/landing", f"{folder}/out", f"{folder}/ck")
    q.awaitTermination()
    rows = ingested_rows(spark, f"{folder}/out").collect()
    assert [(r.feed, r.file_name, r.line_no) for r in rows] == [
        ("settlement", "SETL_20220302_000.txt", 1)]
    assert [r.file_name for r in quarantined_files(spark, f"{folder}/out").collect()] == [
        "SETL_20220303_000.txt"]
    assert read_or_none(spark, os.path.join(folder, "missing")) is None


def test_card_feed_stream_loads_a_file_landed_twice_once(spark):
    folder = scratch()
    detail = settlement_line({"amount": "00000000010000", "presentation_date": "20220302"})
    rows = feed_rows("SETL_20220302_000.txt", [detail, detail], 2, 1)
    for _ in range(2):
        spark.createDataFrame(rows, LINE_SCHEMA).write.mode("append").parquet(f"{folder}/landing")
        q = start_card_feed_ingest(spark, f"{folder}/landing", f"{folder}/out", f"{folder}/ck")
        q.awaitTermination()
    got = sorted((r.file_name, r.line_no) for r in ingested_rows(spark, f"{folder}/out").collect())
    assert got == [("SETL_20220302_000.txt", 1), ("SETL_20220302_000.txt", 2)]


def test_card_feed_batch_replay_changes_nothing(spark):
    folder = scratch()
    detail = settlement_line({"amount": "00000000010000", "presentation_date": "20220302"})
    batch = spark.createDataFrame(feed_rows("SETL_20220302_000.txt", [detail], 1, 1), LINE_SCHEMA)
    ingest_batch(batch, 0, f"{folder}/out")
    first = sorted(ingested_rows(spark, f"{folder}/out").collect())
    ingest_batch(batch, 0, f"{folder}/out")
    assert sorted(ingested_rows(spark, f"{folder}/out").collect()) == first
    assert len(first) == 1


def test_card_feed_stream_publishes_a_corrected_file(spark):
    folder = scratch()
    detail = settlement_line({"amount": "00000000010000", "presentation_date": "20220302"})
    name = "SETL_20220302_000.txt"
    wrong = spark.createDataFrame(feed_rows(name, [detail], 2, 1), LINE_SCHEMA)
    ingest_batch(wrong, 0, f"{folder}/out")
    assert [r.file_name for r in quarantined_files(spark, f"{folder}/out").collect()] == [name]
    right = spark.createDataFrame(feed_rows(name, [detail, detail], 2, 100), LINE_SCHEMA)
    for _ in range(2):  # the second time as a replay
        ingest_batch(right, 1, f"{folder}/out")
        assert sorted(r.line_no for r in ingested_rows(spark, f"{folder}/out").collect()) == [1, 2]
        assert quarantined_files(spark, f"{folder}/out").count() == 0


def test_card_feed_stream_joins_a_file_split_over_batches(spark):
    folder = scratch()
    detail = settlement_line({"amount": "00000000010000", "presentation_date": "20220302"})
    lines = spark.createDataFrame(feed_rows("SETL_20220302_000.txt", [detail] * 3, 3, 1), LINE_SCHEMA)
    for batch_id, part in enumerate(["line_no < 2", "line_no = 2", "line_no > 2", "line_no > 2"]):
        ingest_batch(lines.where(part), batch_id, f"{folder}/out")
        if batch_id == 1:
            ingest_batch(lines.where(part), batch_id, f"{folder}/out")
    assert sorted(r.line_no for r in ingested_rows(spark, f"{folder}/out").collect()) == [1, 2, 3]
    assert quarantined_files(spark, f"{folder}/out").count() == 0


def test_append_refuses_columns_that_the_table_lacks(spark):
    folder = scratch()
    sink_append(spark.createDataFrame([(1, "a")], "id int, name string"), f"{folder}/t")
    sink_append(spark.createDataFrame([(2,)], "id int"), f"{folder}/t")
    with pytest.raises(ValueError, match="city"):
        sink_append(spark.createDataFrame([(3, "b")], "id int, city string"), f"{folder}/t")
    assert sorted(spark.read.schema("id int, name string").parquet(f"{folder}/t").collect()) == [(1, "a"), (2, None)]


def test_quote_snapshot_rerun_drops_assets_that_are_gone(spark):
    target = f"{scratch()}/quotes"
    rows = [{"id": i, "base_currency": c, "quote_currency": "USD", "buy_price": dec(i)} for i, c in ((1, "BTC"), (2, "ETH"))]
    assert export_quote_snapshot(table(spark, "price_quotes", rows), "2022-03-01T10:15:30", target).count() == 2
    left = export_quote_snapshot(table(spark, "price_quotes", rows[1:]), "2022-03-01T10:15:59", target)
    assert [r.asset for r in left.collect()] == ["ETH"]


def test_missing_wallets_are_appended_once(spark, sf001):
    target = f"{scratch()}/wallets"
    assert missing_wallets(spark, sf001, target=target).count() > 0
    assert missing_wallets(spark, sf001, target=target).count() == 0


def test_filled_rates_are_published_once(spark, sf001):
    target = f"{scratch()}/rates"
    first = fx_filled_rates(spark, sf001, target).count()
    assert first > 0 and fx_filled_rates(spark, sf001, target).count() == first
