"""Exactly-once ingest of landed card-feed files.

Each micro-batch holds whole landed files (one landing file carries whole
processor files).  Files whose trailer count disagrees with their detail
lines go to a quarantine table; the others are decoded into the
settlement or authorization table.  Every table is partitioned by the
micro-batch id and each batch overwrites only its own partition, so
replaying a batch after a restart (same id, same files) rewrites the same
rows instead of adding them.  A file that an earlier batch published is
skipped, so a file landed twice is loaded once.  The lines of a file that
fails its trailer count are kept: when more of its lines arrive, or the file
is delivered again, the new lines are checked alone and then together with
the kept ones, and the file leaves the quarantine once the count agrees.  One partition per batch
keeps the number of output folders independent of how many processor files
a batch carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from walletlake.plans.cards import AUDIT_COLUMNS, file_audit
from walletlake.schemas import TABLES
from walletlake.sinks.writers import read_or_none
from walletlake.sources.fixed_width import decode_feed
from walletlake.sources.layouts import (AUTHORIZATION, AUTHORIZATION_COLUMNS, SETTLEMENT,
                                        SETTLEMENT_COLUMNS)

SHARED_COLUMNS = ["feed", "file_name", "line_no", "card_last4", "account_number",
                  "merchant_name", "amount", "currency_code", "request_id"]


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows that earlier batches wrote to the table at ``path``."""
    table = read_or_none(spark, path)
    return None if table is None else table.where(F.col("batch_id") < F.lit(batch_id))


def _with_kept_lines(batch: DataFrame, kept: DataFrame | None) -> DataFrame:
    """Add the kept lines of files that are incomplete in this batch; of equal line numbers the newest stays."""
    if kept is None:
        return batch
    incomplete = file_audit(batch).where(~F.col("count_ok")).select("file_name")
    newest = kept.join(incomplete, "file_name", "left_semi").groupBy("file_name", "line_no").agg(
        F.max_by(F.struct(*batch.columns), F.struct("batch_id", "line_id")).alias("line")).select("line.*")
    older = newest.join(batch.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    return batch.unionByName(older)


def ingest_batch(batch: DataFrame, batch_id: int, output_root: str) -> None:
    """Publish one micro-batch of landed lines (idempotent per batch id)."""
    spark = batch.sparkSession
    batch = batch.select(*TABLES["card_feed_lines"].fieldNames())
    logged = _earlier(spark, f"{output_root}/file_log", batch_id)
    if logged is not None:
        batch = batch.join(logged.where("count_ok"), "file_name", "left_anti")
    batch = _with_kept_lines(batch, _earlier(spark, f"{output_root}/unfinished_lines", batch_id)).persist()
    try:
        audit = file_audit(batch).persist()
        good = audit.where(F.col("count_ok")).select("file_name")
        lines = batch.join(good, "file_name", "left_semi")
        _overwrite_batch(decode_feed(lines, SETTLEMENT, SETTLEMENT_COLUMNS)
                         .select(*SETTLEMENT_COLUMNS), f"{output_root}/settlements", batch_id)
        _overwrite_batch(decode_feed(lines, AUTHORIZATION, AUTHORIZATION_COLUMNS)
                         .select(*AUTHORIZATION_COLUMNS), f"{output_root}/authorizations", batch_id)
        _overwrite_batch(audit.where(~F.col("count_ok")).select(*AUDIT_COLUMNS),
                         f"{output_root}/quarantine", batch_id)
        _overwrite_batch(batch.join(good, "file_name", "left_anti"), f"{output_root}/unfinished_lines", batch_id)
        _overwrite_batch(audit.select(*AUDIT_COLUMNS), f"{output_root}/file_log", batch_id)
        audit.unpersist()
    finally:
        batch.unpersist()


def start_card_feed_ingest(spark: SparkSession, landing_dir: str, output_root: str,
                           checkpoint: str, files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream over ``landing_dir``."""
    reader = spark.readStream.schema(TABLES["card_feed_lines"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(landing_dir).writeStream
              .foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, output_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_rows(spark: SparkSession, output_root: str) -> DataFrame:
    """Published rows of both feeds with the columns they share."""
    parts = []
    for feed, name in (("settlement", "settlements"), ("authorization", "authorizations")):
        df = read_or_none(spark, f"{output_root}/{name}")
        if df is not None:
            parts.append(df.select(F.lit(feed).alias("feed"), "file_name", "line_no",
                                   "card_last4", "account_number", "merchant_name",
                                   F.col("amount").cast("decimal(38,4)").alias("amount"),
                                   "currency_code", "request_id"))
    if not parts:
        schema = ("feed string, file_name string, line_no int, card_last4 string, "
                  "account_number string, merchant_name string, amount decimal(38,4), "
                  "currency_code string, request_id string")
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*SHARED_COLUMNS)


def quarantined_files(spark: SparkSession, output_root: str) -> DataFrame | None:
    """Files that still fail their trailer count, as the latest batch saw them."""
    listed = read_or_none(spark, f"{output_root}/quarantine")
    if listed is None:
        return None
    published = read_or_none(spark, f"{output_root}/file_log").where("count_ok")
    latest = listed.groupBy("file_name").agg(F.max_by(F.struct(*listed.columns), "batch_id").alias("file")).select("file.*")
    return latest.join(published.select("file_name"), "file_name", "left_anti")
