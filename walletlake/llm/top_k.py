"""Exact search for the vectors with the highest inner product, on a bit-sliced index.

Vectors are quantised to integers.  The index stores blocks of rows by bit: one
bitmap over the rows for each bit of each component.  A query's score is a
weighted sum of components, so the scores of a whole block are computed by
adding bitmaps, three at a time, from the lowest bit up.  They come out
bit-sliced as well, and the best rows are selected from the most significant
slice downward.  Rows that tie at the boundary are resolved by their id.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletlake.llm.batches import per_task
from walletlake.session import new_run_folder

SCALE = 256
BLOCK_ROWS = 4096
QUERY_ROWS = 256

BLOCK = "block long, low long, bits int, ids binary, slices binary"
HIT = "query_id long, vec_id long, score long"


def slice_rows(values: np.ndarray, low: int, bits: int) -> np.ndarray:
    """Bitmaps ``[bit, component, word]`` over the rows of ``values - low``; 64 rows to a word."""
    rows, width = values.shape
    above = np.zeros((-(-rows // 64) * 64, width), np.uint64)
    above[:rows] = (values - low).astype(np.uint64)
    above = np.ascontiguousarray(above.T)
    return np.stack([np.packbits(((above >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8), axis=1,
                                 bitorder="little").view("<u8") for bit in range(bits)])


def add_bitmaps(columns: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Sum numbers given as bitmaps per power of two; the sum's slices from the lowest."""
    total, power = [], 0
    while power <= max(columns):
        waiting = np.concatenate(columns[power]) if columns[power] else None
        while waiting is not None and len(waiting) > 1:
            third = max(1, len(waiting) // 3)
            a, b = waiting[:third], waiting[third:2 * third]
            half, carry = a ^ b, a & b
            if len(waiting) > 2:
                c = waiting[2 * third:3 * third]
                carry |= half & c
                half ^= c
            columns[power + 1].append(carry)
            waiting = np.concatenate([half, waiting[3 * third:]])
        total.append(None if waiting is None else waiting[0])
        power += 1
    return total


def positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def best_rows(slices: list[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest numbers among ``rows`` (a bitmap); of equal ones the first places."""
    sure, tied = np.zeros_like(rows), rows
    for bits in reversed(slices):
        if bits is None:
            continue
        ones = tied & bits
        n = int(np.bitwise_count(sure | ones).sum())
        if n > k:
            tied = ones
        else:
            sure, tied = sure | ones, tied & ~bits
            if n == k:
                return positions(sure)
    chosen = positions(sure)
    return np.concatenate([chosen, positions(tied)[:k - len(chosen)]])


def search_block(query: np.ndarray, own: np.ndarray, slices: np.ndarray, low: int, n_rows: int, k: int):
    """Places and scores of the best ``k`` rows of one block, without the rows ``own``."""
    bits, _, words = slices.shape
    negative = query < 0
    weight = np.abs(query)
    # A negative weight counts how far a component lies below the largest value instead.
    turned = slices ^ np.where(negative, ~np.uint64(0), np.uint64(0))[None, :, None]
    columns: dict[int, list[np.ndarray]] = defaultdict(list)
    for power in range(int(weight.max(initial=0)).bit_length()):
        used = np.flatnonzero(weight >> power & 1)
        if len(used):
            for bit in range(bits):
                columns[power + bit].append(turned[bit, used])
    total = add_bitmaps(columns) if columns else []
    rows = np.packbits(np.arange(words * 64) < n_rows, bitorder="little").view("<u8").copy()
    for place in own.tolist():
        rows[place // 64] &= ~(np.uint64(1) << np.uint64(place % 64))
    best = best_rows(total, rows, k)
    scores = [sum(int(s[i // 64] >> np.uint64(i % 64) & np.uint64(1)) << p for p, s in enumerate(total) if s is not None)
              for i in best.tolist()]
    shift = low * int(query.sum()) - ((1 << bits) - 1) * int(weight[negative].sum())
    return best, [score + shift for score in scores]


def quantised(vectors: DataFrame, scale: int, *others: str) -> DataFrame:
    """``vec_id``, ``vector`` as integers and ``others``, of the rows that have an id and only finite components."""
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x)
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"), *others)


def top_k_search(vectors: DataFrame, queries: DataFrame, k: int, scale: int = SCALE) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both need ``vec_id`` and ``embedding``; other columns are ignored.  Components are
    compared as ``floor(scale * x)``.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores go to the smaller ``vec_id``, and a query never finds
    its own id.  Rows without an id, without a vector, or with NULL or non-finite
    components take no part.  Shorter vectors count as filled up with zeros.
    Rows that repeat a ``vec_id`` are found once each; a repeated query is asked once.
    """
    spark = vectors.sparkSession
    rows = quantised(vectors, scale)
    n, width, low, high = rows.agg(
        F.count("*"), F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, high = min(low or 0, 0), max(high or 0, 0)
    width, bits = width or 0, max(1, (high - low).bit_length())

    def matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        vectors = batch.column("vector")
        lengths = np.asarray(vectors.value_lengths())
        out = np.zeros((batch.num_rows, max(width, lengths.max(initial=0), 1)), np.int64)
        out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
        return batch.column("vec_id").to_numpy(), out

    n_blocks = max(1, -(-n // BLOCK_ROWS))

    def index(batches):
        """One block of all rows of the task, numbered like the task."""
        from pyspark import TaskContext
        parts = [matrix(batch) for batch in batches if batch.num_rows]
        if parts:
            ids = np.concatenate([ids for ids, _ in parts])
            values = np.concatenate([values for _, values in parts])
            order = np.argsort(ids, kind="stable")
            yield pa.RecordBatch.from_pylist([{
                "block": TaskContext.get().partitionId(), "low": low, "bits": bits, "ids": ids[order].astype("<i8").tobytes(),
                "slices": slice_rows(values[order], low, bits).tobytes()}],
                pa.schema([("block", pa.int64()), ("low", pa.int64()), ("bits", pa.int32()),
                           ("ids", pa.binary()), ("slices", pa.binary())]))

    folder = new_run_folder(spark, "bit-sliced-index")
    rows.repartition(n_blocks).mapInArrow(index, BLOCK).write.parquet(folder)
    blocks = spark.read.schema(BLOCK).parquet(folder)

    # Queries travel in small groups, one copy for each index block.
    asked = quantised(queries, scale).dropDuplicates(["vec_id"])
    n_groups = 1 + asked.count() // QUERY_ROWS
    groups = asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(n_groups)).alias("group")).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    pairs = groups.select("queries", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block"))

    def search():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            out = []
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], "<i8")
                slices = np.frombuffer(row["slices"], "<u8").reshape(row["bits"], -1, -(-len(ids) // 64))
                for asked in row["queries"]:
                    query = np.zeros(slices.shape[1], np.int64)
                    vector = asked["vector"][:len(query)]
                    query[:len(vector)] = vector
                    own = np.arange(*np.searchsorted(ids, [asked["vec_id"], asked["vec_id"] + 1]))
                    best, scores = search_block(query, own, slices, row["low"], len(ids), k)
                    out += [(asked["vec_id"], vec_id, score) for vec_id, score in zip(ids[best].tolist(), scores)]
            columns = zip(*out) if out else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])
        return step

    # A search costs far more than its few bytes suggest, so the number of tasks follows the blocks.
    hits = pairs.repartition(4 * n_blocks + 1, "block").join(blocks, "block").select("queries", "low", "bits", "ids", "slices").mapInArrow(per_task(search), HIT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
