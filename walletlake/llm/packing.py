"""Pack token ids of documents into training sequences of several context sizes.

Each document goes to the smallest context size (tier) that holds it.  A
window starts with the longest waiting piece of its tier, its gap is filled
with the longest shorter pieces that fit, and a last piece is cut to close it.
So every window is full.  Less than the smallest window is left of each task;
these tails are packed together in a second, small pass, and only the last
window of that pass needs padding.

Finished windows are numbered within their tier over all tasks and dealt to
optimizer steps of equal token count, each with windows of one size.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from operator import itemgetter
from struct import pack

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletlake.llm.batches import steps, texts
from walletlake.llm.tokens import chunk_encoder
from walletlake.session import new_run_folder

TIERS = (512, 1024, 2048, 4096)
STEP_TOKENS = 32 * 4096
POOL_TOKENS = 64 * 4096  # waiting pieces of one task
TASKS_PER_TAIL_GROUP = 4096

PIECES = ("doc_id long, start long, length long, doc_tokens long, ids binary, "
          "tier int, task long, number long, offset long")
COLUMNS = ["doc_id", "start", "length", "doc_tokens", "ids", "tier", "task", "number", "offset"]
length_of = itemgetter(2)


class Packer:
    """Packs pieces ``(doc_id, start, length, doc_tokens, ids)`` of one task."""

    def __init__(self, task: int, tiers: tuple[int, ...]):
        self.task, self.tiers = task, tiers
        self.numbers = dict.fromkeys((0, *tiers), 0)
        self.pool: list[tuple] = []  # by length
        self.waiting = 0
        self.rows: list[tuple] = []

    def close(self, tier: int, window: list[tuple]) -> None:
        offset = 0
        for piece in window:
            self.rows.append((*piece, tier, self.task, self.numbers[tier], offset))
            offset += piece[2]
        self.numbers[tier] += 1

    def cut(self, piece: tuple, length: int) -> tuple:
        """The first ``length`` ids of a piece; the rest waits again."""
        doc_id, start, whole, doc_tokens, ids = piece
        if whole > length:
            self.add((doc_id, start + length, whole - length, doc_tokens, ids[4 * length:]))
        return doc_id, start, min(length, whole), doc_tokens, ids[:4 * length]

    def add(self, piece: tuple) -> None:
        insort(self.pool, piece, key=length_of)
        self.waiting += piece[2]

    def take(self, index: int) -> tuple:
        piece = self.pool.pop(index)
        self.waiting -= piece[2]
        return piece

    def pack(self, keep: int) -> None:
        """Close full windows until fewer than ``keep`` ids wait."""
        while self.waiting >= keep:
            wanted = min(self.pool[-1][2], self.tiers[-1])
            tier = next(t for t in self.tiers if t >= wanted)
            if tier > self.waiting:
                tier = max(t for t in self.tiers if t <= self.waiting)
            window, room = [self.cut(self.take(-1), tier)], tier
            room -= window[0][2]
            while room:
                at = bisect_right(self.pool, room, key=length_of)
                window.append(self.cut(self.take(max(at - 1, 0)), room))
                room -= window[-1][2]
            self.close(tier, window)

    def batch(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [[]] * len(COLUMNS)
        types = [pa.int64()] * 4 + [pa.binary(), pa.int32()] + [pa.int64()] * 3
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], COLUMNS)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of a document: where it lies, and its ``ids``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A NULL or
    empty text is the end id alone.  Repeated rows are packed once each.  An
    empty table gives no rows.  ``ids`` are little-endian unsigned 32-bit values.

    ``sequence_id`` names the window and ``offset`` the piece's place in it.
    ``tier`` is the window's size, ``step`` the optimizer step (within its
    tier) that reads it.  The pieces are kept as a table in the shared work
    folder, so documents are encoded once.
    """
    end = pack("<I", end_id)

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = chunk_encoder(tokenizer).encode
        packer = Packer(TaskContext.get().partitionId(), tiers)
        for batch in steps(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch, "text")):
                ids = encode(text) + end
                packer.add((doc_id, 0, len(ids) // 4, len(ids) // 4, ids))
                if packer.waiting >= POOL_TOKENS:
                    packer.pack(POOL_TOKENS // 2)
            yield packer.batch()
        packer.pack(tiers[0])
        packer.close(0, packer.pool)
        yield packer.batch()

    def pack_tails(key: tuple, rows: pa.Table) -> pa.Table:
        packer = Packer((1 << 30) + key[0].as_py(), tiers)
        for row in rows.sort_by([("task", "ascending"), ("offset", "ascending")]).to_pylist():
            packer.add(tuple(row[name] for name in COLUMNS[:5]))
        packer.pack(tiers[-1])
        if packer.pool:
            packer.close(tiers[-1], packer.pool)
        return pa.Table.from_batches([packer.batch()])

    spark = docs.sparkSession
    folder = new_run_folder(spark, "packing")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack_task, PIECES).write.parquet(folder)
    pieces = spark.read.schema(PIECES).parquet(folder)
    # A tail holds fewer ids than the smallest window, so a group of them is small.
    tails = (pieces.where("tier = 0").groupBy(F.floor(F.col("task") / TASKS_PER_TAIL_GROUP).alias("tails"))
             .applyInArrow(pack_tails, PIECES))
    packed = pieces.where("tier > 0").unionByName(tails)

    # One row per task and tier: how many windows of that tier earlier tasks have.
    windows = packed.groupBy("tier", "task").agg((F.max("number") + 1).alias("windows"))
    earlier = Window.partitionBy("tier").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = windows.select("tier", "task", F.coalesce(F.sum("windows").over(earlier), F.lit(0)).alias("before"))
    return packed.join(F.broadcast(before), ["tier", "task"]).select(
        "doc_id", "start", "length", "doc_tokens", "ids",
        ((F.col("task") * len(tiers) + F.array_position(F.array(*map(F.lit, tiers)), F.col("tier")) - 1)
         * F.lit(1 << 30) + F.col("number")).alias("sequence_id"),
        "offset", "tier",
        F.floor((F.col("before") + F.col("number")) * F.col("tier") / step_tokens).alias("step"))
