"""Keep a ledger table current from the replication stream (merge on read).

Layout under ``table``:

- ``deltas/batch_id=N``: one folder per micro-batch holding its latest
  version per activity id.  A replayed batch (same id, same input)
  overwrites its own folder, so a restart adds nothing.
- ``snapshots/upto=N``: a compacted copy, the current version of every
  activity id as of batch ``N``.
- ``compactions``: one log row per finished compaction.  Appending it is
  the commit, so an interrupted compaction is never read.

A micro-batch writes only its own rows, so its cost follows the batch size
and never rewrites the table.  Reading takes the newest committed snapshot
and the deltas after it.  Only snapshot rows whose ids appear in those
deltas are merged again; the rest pass through unshuffled.  The merge keeps
the version with the latest ``loaded_at`` (ties broken by the row's other
values), so the order in which versions arrive does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from walletlake.schemas import TABLES
from walletlake.sinks.writers import read_or_none

LEDGER_COLUMNS = ["activity_id", "transaction_id", "user_id", "state", "currency", "amount",
                  "updated_by_id", "createdat", "loaded_at"]
LEDGER_SCHEMA = StructType([TABLES["activities"][c] for c in LEDGER_COLUMNS])
DELTA_SCHEMA = StructType([*LEDGER_SCHEMA.fields, StructField("batch_id", IntegerType())])


def latest_per_activity(df: DataFrame, columns=LEDGER_COLUMNS) -> DataFrame:
    """One row per activity id: the greatest (loaded_at, other values)."""
    rest = [c for c in columns if c not in ("activity_id", "loaded_at")]
    best = df.groupBy("activity_id").agg(F.max(F.struct("loaded_at", *rest)).alias("_v"))
    return best.select("activity_id", *[F.col(f"_v.{c}").alias(c) for c in ["loaded_at", *rest]]
                       ).select(*columns)


def merge_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Record one micro-batch: its latest version per activity id (idempotent)."""
    (latest_per_activity(batch.select(*LEDGER_COLUMNS))
     .write.mode("overwrite").parquet(f"{table}/deltas/batch_id={batch_id}"))


def start_ledger_upsert(spark: SparkSession, landing_dir: str, table: str, checkpoint: str,
                        files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(TABLES["activities"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(landing_dir).writeStream
              .foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _last_snapshot(spark: SparkSession, table: str) -> int | None:
    log = read_or_none(spark, f"{table}/compactions")
    return None if log is None else log.agg(F.max("upto")).first()[0]


def _current(spark: SparkSession, table: str, upto: int | None) -> DataFrame:
    """Current rows from the newest snapshot and the deltas after it (up to ``upto``)."""
    snap = _last_snapshot(spark, table)
    deltas = read_or_none(spark, f"{table}/deltas", DELTA_SCHEMA)
    if deltas is not None:
        if snap is not None:
            deltas = deltas.where(F.col("batch_id") > F.lit(snap))
        if upto is not None:
            deltas = deltas.where(F.col("batch_id") <= F.lit(upto))
    snapshot = (None if snap is None else
                spark.read.schema(LEDGER_SCHEMA).parquet(f"{table}/snapshots/upto={snap}"))
    if deltas is None:
        return snapshot if snapshot is not None else spark.createDataFrame([], LEDGER_SCHEMA)
    recent = deltas.select(*LEDGER_COLUMNS)
    return latest_per_activity(recent if snapshot is None else snapshot.select(*LEDGER_COLUMNS).unionByName(recent))


def ledger_table(spark: SparkSession, table: str) -> DataFrame:
    """The current ledger: one row per activity id."""
    return _current(spark, table, None).select(*LEDGER_COLUMNS)


def compact_ledger(spark: SparkSession, table: str) -> int | None:
    """Fold every recorded batch into a new snapshot; returns its batch id.

    Batches recorded while compaction runs have higher ids and stay as
    deltas.  Older snapshots and deltas are left in place and ignored by
    readers.
    """
    deltas = read_or_none(spark, f"{table}/deltas", DELTA_SCHEMA)
    if deltas is None:
        return None
    upto = deltas.agg(F.max("batch_id")).first()[0]
    if upto is None or upto == _last_snapshot(spark, table):
        return upto
    (_current(spark, table, upto).write.mode("overwrite")
     .parquet(f"{table}/snapshots/upto={upto}"))
    (spark.createDataFrame([(upto,)], "upto int").withColumn("compacted_at", F.localtimestamp())
     .write.mode("append").parquet(f"{table}/compactions"))
    return upto
