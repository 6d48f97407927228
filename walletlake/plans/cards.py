"""Card processor feeds: decoding, checked idempotent loads, file audit,
links from settlements to card owners and settlement matching."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from walletlake import config as cfg
from walletlake.functions.money import signed
from walletlake.functions.timefn import ts_literal
from walletlake.session import new_run_folder
from walletlake.sinks.writers import read_csv_export, read_or_none, sink_csv
from walletlake.sources.fixed_width import decode_feed, decode_fields, detail_lines
from walletlake.sources.layouts import (AUTHORIZATION, AUTHORIZATION_COLUMNS, SETTLEMENT,
                                        SETTLEMENT_COLUMNS, Layout)
from walletlake.sources.tables import Tables

AUDIT_COLUMNS = ["file_name", "feed", "file_date", "detail_rows", "trailer_count", "header_ok",
                 "count_ok"]


def settlement_records(lines: DataFrame, columns=SETTLEMENT_COLUMNS) -> DataFrame:
    """Typed settlement (clearing) records from landed feed lines."""
    return decode_feed(lines, SETTLEMENT, columns).selectExpr(*[f"`{c}`" for c in columns])


def authorization_records(lines: DataFrame, columns=AUTHORIZATION_COLUMNS) -> DataFrame:
    """Typed authorization records from landed feed lines."""
    return decode_feed(lines, AUTHORIZATION, columns).selectExpr(*[f"`{c}`" for c in columns])


def business_date() -> Column:
    """The date after the first underscore of ``file_name``, NULL if there is none."""
    digits = F.regexp_extract("file_name", r"^[^_]*_([0-9]{8})", 1)
    return F.try_to_timestamp(F.nullif(digits, F.lit("")), F.lit("yyyyMMdd")).cast("date")


def file_audit(lines: DataFrame) -> DataFrame:
    """One row per landed file: feed, business date, detail count and trailer check.

    A single aggregation per file reads only the first ten characters of the
    header and trailer lines; repeated line numbers count once.
    """
    prefix = F.decode(F.substring(F.col("raw"), 1, 10), "ISO-8859-1")
    per_file = lines.groupBy("file_name").agg(
        F.min("feed").alias("feed"),
        F.max("line_no").alias("last_line"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.max(F.when(F.col("line_no") == 0, F.lit(1)).otherwise(F.lit(0))).alias("has_header"),
        F.min_by(F.when(F.col("line_no") == 0, prefix), F.when(F.col("line_no") == 0, F.col("line_id")))
        .alias("header"),
        F.max_by(prefix, F.struct("line_no", "line_id")).alias("trailer"),
    )
    trailer_digits = F.substring("trailer", 2, 9)
    trailer_count = F.when(trailer_digits.rlike("^[0-9]{9}$"), trailer_digits.cast("long"))
    detail = (F.col("distinct_lines") - F.col("has_header")
              - F.when(F.col("last_line") != 0, F.lit(1)).otherwise(F.lit(0)))
    return per_file.select(
        "file_name", "feed",
        business_date().alias("file_date"),
        detail.cast("long").alias("detail_rows"),
        trailer_count.alias("trailer_count"),
        (F.coalesce(F.col("header").startswith("0"), F.lit(False))
         & (F.col("has_header") == 1)
         & F.coalesce(F.col("trailer").startswith("9"), F.lit(False))).alias("header_ok"),
        F.coalesce(trailer_count == detail, F.lit(False)).alias("count_ok"),
    )


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def load_feed(spark: SparkSession, lines: DataFrame, layout: Layout, columns: list[str],
              target: str, audit_target: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Decode new files of one feed and append them to ``target``.

    Files already recorded in ``audit_target`` are skipped.  Each load
    writes its records into one new ``load_id`` partition of ``target`` and
    then appends one audit row per file (feed, counts, trailer check, load
    time and load id).  The audit append is the commit: readers keep only
    loads recorded there, so a load that failed before its audit rows is
    never read, and its files are loaded again by the next run.  One
    partition per load keeps the folder count independent of how many
    processor files a backfill carries.  Returns the whole committed target.
    """
    feed_lines = lines.where(F.col("feed") == F.lit(layout.name))
    loaded = _read_or_none(spark, audit_target)
    if loaded is not None:
        feed_lines = feed_lines.join(loaded.select("file_name").distinct(), "file_name", "left_anti")
    load_id = f"load-{uuid.uuid4().hex}"
    records = decode_feed(feed_lines, layout, columns).selectExpr(*[f"`{c}`" for c in columns])
    records.write.mode("overwrite").parquet(f"{target}/load_id={load_id}")
    stamp = ts_literal(loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    (file_audit(feed_lines).withColumn("loaded_at", stamp).withColumn("load_id", F.lit(load_id))
     .write.mode("append").parquet(audit_target))
    return committed_records(spark, target, audit_target, records.schema)


def committed_records(spark: SparkSession, target: str, audit_target: str,
                      schema: StructType) -> DataFrame:
    """Rows of ``target`` whose load is recorded in ``audit_target``.

    The list of committed loads has one row per load run, so it stays small
    however much data the loads carry.
    """
    full = StructType([*schema.fields, StructField("load_id", StringType())])
    committed = spark.read.parquet(audit_target).select("load_id").distinct()
    return (spark.read.schema(full).parquet(target)
            .join(committed, "load_id", "left_semi")
            .selectExpr(*[f"`{f.name}`" for f in schema.fields]))


DAY_LOADS = "feed string, day date, file_name string, rows long, latest timestamp_ntz, loaded_at timestamp_ntz"


def load_days(spark: SparkSession, lines: DataFrame, layout: Layout, columns: list[str], latest: str, folder: str) -> DataFrame:
    """Load one file per business day from landed text ``lines`` and report on every day.

    Records are staged under ``folder`` and checked before those of good days are appended to
    ``records`` there, with one row per day in ``loads``.  From the first file's day to
    the last one's, a day's ``status`` is the first of these that holds: ``missing`` without a file,
    ``ambiguous`` with several, ``duplicates`` if two of its lines are equal, ``not_newer`` if
    its last time in the column ``latest`` is no later than that of the days loaded before, else
    ``loaded``.  A bad day never stops later ones.  Days loaded by an earlier call are left
    alone, and files without a date in their name are left out.
    """
    loads = read_or_none(spark, f"{folder}/loads", DAY_LOADS)
    loads = loads if loads is not None else spark.createDataFrame([], DAY_LOADS)
    lines = lines.withColumn("day", business_date()).where("day IS NOT NULL").join(loads.select("day"), "day", "left_anti")
    staging = f"{folder}/staging/{uuid.uuid4().hex}"
    fields = [c for c in columns if c not in ("file_name", "line_no")]
    lines.groupBy("day", "file_name").agg(F.count("*").alias("lines")).write.parquet(f"{staging}/files")
    decode_fields(detail_lines(lines.withColumn("digest", F.sha2("raw", 256))), layout, ("file_name", "line_no", "digest"), fields).write.parquet(
        f"{staging}/records")
    files, records = spark.read.parquet(f"{staging}/files"), spark.read.parquet(f"{staging}/records")

    per_line = records.groupBy("file_name", "digest").agg(F.count("*").alias("n"), F.max(latest).alias("latest"))
    per_file = per_line.groupBy("file_name").agg(
        F.sum("n").alias("rows"), (F.max("n") > 1).alias("repeats"), F.max("latest").cast("timestamp_ntz").alias("latest"))
    # From here on there is one row per day.
    days = files.join(per_file, "file_name", "left").groupBy("day").agg(
        F.count("*").alias("files"), F.max("file_name").alias("file_name"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.bool_or("repeats"), F.lit(False)).alias("repeats"), F.max("latest").alias("latest"))
    calendar = files.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    days = calendar.join(loads.select("day"), "day", "left_anti").join(days, "day", "left").fillna(0, ["files"])
    good = (F.col("files") == 1) & ~F.col("repeats")
    # A day that isn't newer doesn't raise the maximum, so all good days may count towards it.
    before = F.greatest(F.max(F.when(good, F.col("latest"))).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)),
                        loads.agg(F.max("latest")).scalar())
    status = (F.when(F.col("files") == 0, "missing").when(F.col("files") > 1, "ambiguous").when(F.col("repeats"), "duplicates")
              .when(F.col("latest") <= before, "not_newer").otherwise("loaded"))
    report = days.withColumn("status", status).select(
        F.lit(layout.name).alias("feed"), "day", "files", "status", F.when(status == "loaded", F.col("rows")).otherwise(0).alias("rows_loaded"),
        "file_name", "latest")
    report.write.parquet(f"{staging}/report")
    report = spark.read.parquet(f"{staging}/report")

    loaded = report.where("status = 'loaded'")
    records.join(loaded.select("file_name"), "file_name", "left_semi").select(columns).write.mode("append").parquet(f"{folder}/records")
    stamp = ts_literal(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    loaded.select("feed", "day", "file_name", F.col("rows_loaded").alias("rows"), "latest", stamp.alias("loaded_at")).write.mode(
        "append").parquet(f"{folder}/loads")
    return report.drop("file_name", "latest")


def settlement_feed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landed settlement files into a fresh settlement table and read it back."""
    folder = new_run_folder(spark, "settlement_feed_load")
    lines = Tables(spark, source_dir).card_feed_lines
    return load_feed(spark, lines, SETTLEMENT, SETTLEMENT_COLUMNS, f"{folder}/settlements",
                     f"{folder}/load_audit")


def authorization_feed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landed authorization files into a fresh table and read it back."""
    folder = new_run_folder(spark, "authorization_feed_load")
    lines = Tables(spark, source_dir).card_feed_lines
    return load_feed(spark, lines, AUTHORIZATION, AUTHORIZATION_COLUMNS,
                     f"{folder}/authorizations", f"{folder}/load_audit")


def card_feed_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return file_audit(Tables(spark, source_dir).card_feed_lines).select(*AUDIT_COLUMNS)


def request_key(column: str = "request_id"):
    """Request id as a join key: spaces trimmed, blank is NULL (never matches)."""
    key = F.trim(F.col(column))
    return F.when(key == F.lit(""), F.lit(None)).otherwise(key)


def settlement_owners(settlements: DataFrame, requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Settlement -> authorization request -> card account -> user account -> owner."""
    s = settlements.select("file_name", "line_no",
                           F.rtrim(F.col("request_id")).alias("request_id"))
    r = requests.select(F.col("external_request_id").alias("request_id"), "card_account_id",
                        "user_account_id")
    a = accounts.select(F.col("id").alias("user_account_id"), F.col("owner_id").alias("user_id"))
    return (s.join(r, "request_id", "inner").join(a, "user_account_id", "inner")
            .select("file_name", "line_no", "request_id", "card_account_id", "user_account_id",
                    "user_id"))


def settlement_owner_link(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return settlement_owners(settlement_records(t.card_feed_lines), t.card_requests,
                             t.user_accounts)


def match_authorizations(authorizations: DataFrame, settlements: DataFrame) -> DataFrame:
    """Each authorization with its settlement count, net settled amount and status.

    Settlements are reduced to one row per request id before the join, so
    the join input is bounded by the number of distinct requests.
    """
    settled = (settlements.withColumn("key", request_key())
               .where(F.col("key").isNotNull())
               .groupBy("key").agg(
                   F.count(F.lit(1)).alias("settlements"),
                   F.sum(signed("amount", "compensation_sign")).cast("decimal(38,4)")
                   .alias("net_amount")))
    auth = authorizations.select("file_name", "line_no", "request_id", "status",
                                 request_key().alias("key"))
    joined = auth.join(settled, "key", "left")
    settlements_n = F.coalesce(F.col("settlements"), F.lit(0)).cast("long")
    status = (F.when(F.coalesce(F.trim(F.col("status")), F.lit("")) != "APROBADA",
                     F.lit("declined"))
              .when(settlements_n > 0, F.lit("settled"))
              .otherwise(F.lit("unsettled")))
    return joined.select("file_name", "line_no", "request_id", settlements_n.alias("settlements"),
                         "net_amount", status.alias("status"))


def authorization_settlement_match(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = Tables(spark, source_dir).card_feed_lines
    return match_authorizations(authorization_records(lines), settlement_records(lines))


def net_daily(settlements: DataFrame, peso_code=cfg.CARD_PESO_CODE,
              dollar_code=cfg.CARD_DOLLAR_CODE) -> DataFrame:
    """Signed settlement totals in pesos and dollars per business day.

    The business day is the presentation date minus one day; a '-' sign is a
    refund.  Refunds reduce the totals but count as settlements.
    """
    amount = signed("amount", "compensation_sign")
    zero = F.lit(0).cast("decimal(38,4)")

    def total(code):
        return F.sum(F.when((F.col("currency_code") == code) & F.col("amount").isNotNull(), amount)
                     .otherwise(zero)).cast("decimal(38,4)")

    return (settlements.withColumn("business_day", F.date_sub("presentation_date", 1))
            .where(F.col("business_day").isNotNull())
            .groupBy("business_day").agg(
                total(peso_code).alias("ars"), total(dollar_code).alias("usd"),
                F.count(F.lit(1)).alias("settlements")))


def card_settlement_net_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return net_daily(settlement_records(Tables(spark, source_dir).card_feed_lines))


EXPORT_COLUMNS = ["file_name", "line_no", "merchant_name", "amount", "currency_code", "request_id"]


def export_feeds_csv(lines: DataFrame, target: str) -> DataFrame:
    """Write the decoded records of ``lines`` as CSV under ``feed=.../file_date=...`` and read them back.

    A day's folder is replaced as a whole, so ``lines`` must hold all files of the
    days in it.  Files without a date in their name share one folder per feed.
    """
    feeds = {SETTLEMENT.name: settlement_records(lines, EXPORT_COLUMNS),
             AUTHORIZATION.name: authorization_records(lines, EXPORT_COLUMNS)}
    settled, authorized = [
        records.select(F.lit(feed).alias("feed"), business_date().alias("file_date"), *EXPORT_COLUMNS)
        .withColumn("amount", F.col("amount").cast("decimal(38,4)")) for feed, records in feeds.items()]
    rows = settled.unionByName(authorized)
    # One task writes a day, so it gets one file instead of one from every task.
    sink_csv(rows.repartition("feed", "file_date"), target, ["feed", "file_date"])
    # The folders' columns come last in the files' schema.
    columns = [*EXPORT_COLUMNS, "feed", "file_date"]
    return read_csv_export(lines.sparkSession, target, rows.select(columns).schema).select(rows.columns)


def card_feed_csv_export(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Export all card feed files as CSV under dated paths; returns the exported rows as read back."""
    return export_feeds_csv(Tables(spark, source_dir).card_feed_lines,
                            target or new_run_folder(spark, "card-feed-csv"))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
# DuckDB shows a BLOB's non-ASCII and quote bytes as \xNN escapes; mapping
# each back to its character gives the Latin-1 text with offsets intact.
def _latin1_text_sql(column: str = "raw") -> str:
    expr = f"CAST({column} AS VARCHAR)"
    for b in [*range(0x01, 0x20), 0x22, 0x27, 0x7F, *range(0x80, 0x100), 0x5C]:
        expr = f"replace({expr}, '\\x{b:02X}', chr({b}))"
    return expr


def _field(start: int, stop: int) -> str:
    piece = f"substr(t, {start + 1}, {stop - start})"
    return f"CASE WHEN trim({piece}) = '' THEN NULL ELSE {piece} END"


def _amount(start: int, stop: int, scale: int) -> str:
    digits = f"ltrim(trim(substr(t, {start + 1}, {stop - start})), '0')"
    return (f"CAST(TRY_CAST(nullif({digits}, '') AS DECIMAL(38,0)) * "
            f"CAST(1 AS DECIMAL(38,{scale})) / {10 ** scale} AS DECIMAL(38,{scale}))")


def _detail_lines_sql(feed: str) -> str:
    return f"""
    SELECT file_name, line_no, t FROM (
        SELECT l.file_name, l.line_no, l.line_id, {_latin1_text_sql()} AS t,
               max(l.line_no) OVER (PARTITION BY l.file_name) AS last_line,
               row_number() OVER (PARTITION BY l.file_name, l.line_no ORDER BY l.line_id) AS k
        FROM card_feed_lines l WHERE l.feed = '{feed}')
    WHERE line_no <> 0 AND line_no <> last_line AND k = 1"""


SETTLEMENT_RECORDS_SQL = f"""
SELECT file_name, line_no,
       {_field(13, 17)} AS card_last4,
       {_field(32, 42)} AS account_number,
       replace({_field(50, 65)}, '''', '') AS merchant_code,
       replace({_field(65, 87)}, '''', '') AS merchant_name,
       strptime({_field(180, 194)}, '%Y%m%d%H%M%S') AS operation_time,
       CAST(strptime({_field(194, 202)}, '%Y%m%d') AS DATE) AS presentation_date,
       {_field(226, 231)} AS mcc,
       {_field(231, 234)} AS currency_code,
       {_amount(234, 248, 4)} AS amount,
       {_amount(421, 434, 4)} AS issuer_fee,
       {_field(434, 435)} AS issuer_fee_sign,
       {_amount(453, 466, 4)} AS compensation_amount,
       {_field(466, 467)} AS compensation_sign,
       {_field(1069, 1119)} AS request_id
FROM ({_detail_lines_sql('settlement')}) d
"""

AUTHORIZATION_RECORDS_SQL = f"""
SELECT file_name, line_no,
       {_field(1, 11)} AS account_number,
       {_field(27, 31)} AS card_last4,
       strptime({_field(37, 51)}, '%d%m%Y%H%M%S') AS processed_at,
       {_amount(51, 75, 2)} AS amount,
       {_field(75, 78)} AS currency_code,
       {_field(115, 130)} AS merchant_code,
       replace({_field(130, 170)}, '''', '') AS merchant_name,
       {_field(170, 179)} AS status,
       {_field(183, 263)} AS reject_reason,
       {_field(274, 278)} AS mcc,
       try_strptime({_field(612, 626)}, '%d%m%Y%H%M%S') AS status_time,
       {_field(1200, 1250)} AS request_id
FROM ({_detail_lines_sql('authorization')}) d
"""

CARD_FEED_FILE_AUDIT_SQL = f"""
WITH l AS (
    SELECT file_name, feed, line_no, line_id, substr({_latin1_text_sql()}, 1, 10) AS head
    FROM card_feed_lines),
f AS (
    SELECT file_name, min(feed) AS feed, max(line_no) AS last_line,
           count(DISTINCT line_no) AS n,
           max(CASE WHEN line_no = 0 THEN 1 ELSE 0 END) AS has_header,
           arg_min(head, line_id) FILTER (WHERE line_no = 0) AS header
    FROM l GROUP BY file_name),
tr AS (
    SELECT file_name, head AS trailer FROM (
        SELECT l.*, row_number() OVER (PARTITION BY file_name ORDER BY line_no DESC, line_id DESC) k
        FROM l) WHERE k = 1)
SELECT f.file_name, f.feed,
       CAST(try_strptime(regexp_extract(f.file_name, '^[^_]*_([0-9]{{8}})', 1), '%Y%m%d') AS DATE)
           AS file_date,
       CAST(n - has_header - CASE WHEN last_line <> 0 THEN 1 ELSE 0 END AS BIGINT) AS detail_rows,
       CASE WHEN regexp_matches(substr(trailer, 2, 9), '^[0-9]{{9}}$')
            THEN CAST(substr(trailer, 2, 9) AS BIGINT) END AS trailer_count,
       coalesce(has_header = 1 AND header LIKE '0%' AND trailer LIKE '9%', false) AS header_ok,
       coalesce(CASE WHEN regexp_matches(substr(trailer, 2, 9), '^[0-9]{{9}}$')
                THEN CAST(substr(trailer, 2, 9) AS BIGINT) END
                = n - has_header - CASE WHEN last_line <> 0 THEN 1 ELSE 0 END, false) AS count_ok
FROM f JOIN tr USING (file_name)
"""

SETTLEMENT_OWNER_LINK_SQL = f"""
SELECT s.file_name, s.line_no, rtrim(s.request_id) AS request_id, r.card_account_id,
       r.user_account_id, a.owner_id AS user_id
FROM ({SETTLEMENT_RECORDS_SQL}) s
JOIN card_requests r ON r.external_request_id = rtrim(s.request_id)
JOIN user_accounts a ON a.id = r.user_account_id
"""

AUTHORIZATION_SETTLEMENT_MATCH_SQL = f"""
WITH s AS (
    SELECT nullif(trim(request_id), '') AS k, count(*) AS settlements,
           CAST(sum(CASE WHEN compensation_sign = '-' THEN -amount ELSE amount END)
                AS DECIMAL(38,4)) AS net_amount
    FROM ({SETTLEMENT_RECORDS_SQL}) x WHERE nullif(trim(request_id), '') IS NOT NULL GROUP BY 1),
a AS (SELECT *, nullif(trim(request_id), '') AS k FROM ({AUTHORIZATION_RECORDS_SQL}) y)
SELECT a.file_name, a.line_no, a.request_id, coalesce(s.settlements, 0) AS settlements,
       s.net_amount,
       CASE WHEN coalesce(trim(a.status), '') <> 'APROBADA' THEN 'declined'
            WHEN coalesce(s.settlements, 0) > 0 THEN 'settled' ELSE 'unsettled' END AS status
FROM a LEFT JOIN s ON s.k = a.k
"""

CARD_SETTLEMENT_NET_DAILY_SQL = f"""
SELECT presentation_date - INTERVAL 1 DAY AS business_day,
       CAST(sum(CASE WHEN currency_code = '032' AND amount IS NOT NULL THEN
                CASE WHEN compensation_sign = '-' THEN -amount ELSE amount END ELSE 0 END)
            AS DECIMAL(38,4)) AS ars,
       CAST(sum(CASE WHEN currency_code = '840' AND amount IS NOT NULL THEN
                CASE WHEN compensation_sign = '-' THEN -amount ELSE amount END ELSE 0 END)
            AS DECIMAL(38,4)) AS usd,
       count(*) AS settlements
FROM ({SETTLEMENT_RECORDS_SQL}) s WHERE presentation_date IS NOT NULL
GROUP BY 1
"""

CARD_FEED_CSV_EXPORT_SQL = f"""
WITH r AS (
    SELECT 'settlement' AS feed, file_name, line_no, merchant_name, CAST(amount AS DECIMAL(38,4)) AS amount,
           currency_code, request_id FROM ({SETTLEMENT_RECORDS_SQL})
    UNION ALL
    SELECT 'authorization', file_name, line_no, merchant_name, CAST(amount AS DECIMAL(38,4)),
           currency_code, request_id FROM ({AUTHORIZATION_RECORDS_SQL}))
SELECT feed, CAST(try_strptime(nullif(regexp_extract(file_name, '^[^_]*_([0-9]{{8}})', 1), ''), '%Y%m%d') AS DATE) AS file_date,
       file_name, line_no, merchant_name, amount, currency_code, request_id
FROM r
"""
