"""Token ids in compressed binary form, written and read in parallel.

Documents are sorted by id and encoded to token ids.  Each task gathers the
ids of some documents in a segment and codes them with a range asymmetric
numeral system (rANS): a static frequency table, counted over the segment, is
shared by its blocks.  A block holds many interleaved coder lanes, so it is
coded and decoded with vector operations.  The directory in front of the blocks is
the checkpoint list: it gives each block's first id, place and CRC-32, so any
block can be decoded alone and a damaged one is found.

Layout of a segment, all numbers little-endian:

    magic "TOKR" | u32 blocks | u32 bytes of the table | u64 ids
    per block: u64 first id | u64 place among the block bytes | u32 CRC-32 of its bytes
    zlib: u32 symbols | their u32 token ids, ascending | their u32 frequencies
    per block: u32 ids | u32 lanes | the lanes' u64 states | u32 words to refill them

Segments are rows of a Parquet table, which any file system that Spark can
reach holds and whose writes Spark commits whole or not at all.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletlake.llm.batches import steps, texts
from walletlake.llm.tokens import chunk_encoder

MAGIC = b"TOKR"
HEADER = struct.Struct("<4sIIQ")
CHECKPOINT = struct.Struct("<QQI")
SCALE_BITS = 20  # frequencies of a table sum to 2 ** SCALE_BITS
LOW = np.uint64(1 << 31)  # states stay in [2 ** 31, 2 ** 63)
WORD = np.uint64(32)
LANES = 4096
BLOCK_IDS = 1 << 20
SEGMENT_IDS = 1 << 22
ENCODER_CHUNKS = 1_000_000  # encoding is nearly all of the work, so more is remembered than elsewhere

SEGMENTS = "part long, segment long, n_tokens long, doc_ids binary, doc_tokens binary, payload binary"
DOCUMENTS = "part long, segment long, doc_id long, place long, ids binary"


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to a sum of 2 ** SCALE_BITS with at least 1 for each symbol."""
    spare = (1 << SCALE_BITS) - len(counts)
    if spare < 0:
        raise ValueError(f"more than {1 << SCALE_BITS} different tokens in one segment")
    scaled = 1 + counts.astype(np.uint64) * np.uint64(spare) // np.uint64(counts.sum())
    scaled[np.argmax(counts)] += np.uint64(1 << SCALE_BITS) - scaled.sum()
    return scaled


def encode_block(symbols: np.ndarray, freq: np.ndarray, first: np.ndarray) -> bytes:
    """Code symbol numbers; lane i takes symbols i, i + lanes, ..., from last to first."""
    lanes = min(LANES, len(symbols))
    rows = -(-len(symbols) // lanes)
    grid = np.zeros(rows * lanes, symbols.dtype)
    grid[:len(symbols)] = symbols
    grid = grid.reshape(rows, lanes)
    state = np.full(lanes, LOW)
    shift, words = np.uint64(SCALE_BITS), []
    for row in grid[::-1]:
        f = freq[row]
        full = (state >> np.uint64(63 - SCALE_BITS)) >= f
        words.append(state[full].astype("<u4"))
        state = np.where(full, state >> WORD, state)
        quotient = state // f
        state = (quotient << shift) + (state - quotient * f) + first[row]
    return b"".join([struct.pack("<II", len(symbols), lanes), state.astype("<u8").tobytes(),
                     *[chunk.tobytes() for chunk in reversed(words)]])


def decode_block(data: memoryview, symbol_at: np.ndarray, freq: np.ndarray, first: np.ndarray) -> np.ndarray:
    n, lanes = struct.unpack_from("<II", data)
    state = np.frombuffer(data, "<u8", lanes, 8).astype(np.uint64)
    words = np.frombuffer(data, "<u4", offset=8 + 8 * lanes)
    out = np.empty((-(-n // lanes), lanes), np.uint32)
    shift, mask, at = np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1), 0
    for row in out:
        slot = state & mask
        row[:] = symbols = symbol_at[slot]
        state = freq[symbols] * (state >> shift) + slot - first[symbols]
        low = np.flatnonzero(state < LOW)
        state[low] = (state[low] << WORD) | words[at:at + len(low)]
        at += len(low)
    return out.ravel()[:n]


def encode_segment(ids: np.ndarray) -> bytes:
    """Token ids (unsigned 32-bit) as the bytes of one segment."""
    counts = np.bincount(ids)  # ids are smaller than the vocabulary
    tokens = np.flatnonzero(counts)
    symbol_of = np.zeros(len(counts), np.uint32)
    symbol_of[tokens] = np.arange(len(tokens))
    symbols, counts = symbol_of[ids], counts[tokens]
    if len(ids):
        freq = frequencies(counts)
        first = np.cumsum(freq) - freq
    else:
        freq = np.empty(0, np.uint64)
    table = zlib.compress(struct.pack("<I", len(tokens)) + tokens.astype("<u4").tobytes() + freq.astype("<u4").tobytes())
    directory, blocks, place = [], [], 0
    for start in range(0, len(ids), BLOCK_IDS):
        block = encode_block(symbols[start:start + BLOCK_IDS], freq, first)
        directory.append(CHECKPOINT.pack(start, place, zlib.crc32(block)))
        blocks.append(block)
        place += len(block)
    return b"".join([HEADER.pack(MAGIC, len(blocks), len(table), len(ids)), *directory, table, *blocks])


def decode_segment(data: bytes, only_block: int | None = None) -> np.ndarray:
    """The token ids of a segment, or of one of its blocks."""
    magic, n_blocks, table_bytes, n = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token segment")
    directory = [CHECKPOINT.unpack_from(data, HEADER.size + i * CHECKPOINT.size) for i in range(n_blocks)]
    at = HEADER.size + n_blocks * CHECKPOINT.size
    table = np.frombuffer(zlib.decompress(data[at:at + table_bytes]), "<u4")
    tokens, freq = table[1:1 + table[0]], table[1 + table[0]:].astype(np.uint64)
    first = np.cumsum(freq) - freq
    symbol_at = np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64))
    blocks = memoryview(data)[at + table_bytes:]
    places = [place for _, place, _ in directory] + [len(blocks)]
    out = [np.empty(0, np.uint32)]
    for i in range(n_blocks) if only_block is None else [only_block]:
        block = blocks[places[i]:places[i + 1]]
        if zlib.crc32(block) != directory[i][2]:
            raise ValueError(f"block {i} is damaged: its checksum does not match")
        out.append(tokens[decode_block(block, symbol_at, freq, first)])
    return np.concatenate(out)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``text`` and write the ids, in ascending ``doc_id`` order, under ``path``.

    Other columns are ignored.  A NULL or empty text is the end id alone.
    Documents without an id come first; repeated rows are written once each.
    """
    end = struct.pack("<I", end_id)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = chunk_encoder(tokenizer, ENCODER_CHUNKS).encode, TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        waiting: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(waiting), "<u4")
            lengths = np.array([len(x) // 4 for x in waiting], "<i8")
            # NULL ids are kept as the smallest long.
            keys = np.array([-(1 << 63) if x is None else x for x in doc_ids], "<i8")
            row = {"part": part, "segment": number, "n_tokens": len(ids), "doc_ids": keys.tobytes(),
                   "doc_tokens": lengths.tobytes(), "payload": encode_segment(ids)}
            return pa.RecordBatch.from_pylist([row])

        for batch in steps(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch, "text")):
                doc_ids.append(doc_id)
                waiting.append(encode(text) + end)
                size += len(waiting[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield close()
                    doc_ids, waiting, size, number = [], [], 0, number + 1
        if waiting:
            yield close()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(segments, SEGMENTS).write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``
    (little-endian unsigned 32-bit values)."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = decode_segment(row["payload"]).tobytes()
                doc_ids = np.frombuffer(row["doc_ids"], "<i8")
                ends = np.cumsum(np.frombuffer(row["doc_tokens"], "<i8"))
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(pa.scalar(row["part"], pa.int64()), len(ends)),
                    pa.repeat(pa.scalar(row["segment"], pa.int64()), len(ends)),
                    pa.array(doc_ids, pa.int64(), mask=doc_ids == -(1 << 63)), pa.array(starts, pa.int64()),
                    pa.array([data[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                ], ["part", "segment", "doc_id", "place", "ids"])

    stored = spark.read.schema(SEGMENTS).parquet(path)
    # Two sums: over the written parts (one small row each), then within a part.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    before = stored.select("part", "segment", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("inside")).join(
        parts, "part").select("part", "segment", (F.col("before") + F.col("inside")).alias("before"))
    # One row of three numbers per segment of about four million ids.
    return stored.select("part", "segment", "doc_ids", "doc_tokens", "payload").mapInArrow(documents, DOCUMENTS).join(
        F.broadcast(before), ["part", "segment"]).select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "ids")
