"""Compress vectors to short codes, one byte for each part of a vector.

Vectors hold integers and are cut into equal parts.  Each part position has a
codebook of entries, refined in rounds: every part goes to its nearest entry, and
every entry moves to the mean of its parts.

Components of one dimension take few distinct values.  So each batch of vectors
keeps a dictionary of them for every dimension, with a table of the squared
difference of each value to all entries.  The distances of a part to all entries
are then gathered from the tables of its dimensions and added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.llm.top_k import quantised
from walletlake.session import new_run_folder

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
LARGEST = 1 << 27  # squared distances of longer vectors stay exact in 64 bits, too
STEP_ROWS = 4096


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` integers, filled up with zeros."""
    lengths = np.asarray(vectors.value_lengths())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.clip(out, -LARGEST, LARGEST)


def nearest_entries(values: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every vector and part, the nearest entry (of equal ones the first) and its squared distance.

    ``codebooks`` has the shape (parts, entries, dimensions of a part).
    """
    parts, entries, size = codebooks.shape
    codes = np.empty((len(values), parts), np.int64)
    errors = np.empty((len(values), parts), np.int64)
    for part in range(parts):
        distance = np.zeros((len(values), entries), np.int64)
        for dimension in range(size):
            dictionary, places = np.unique(values[:, part * size + dimension], return_inverse=True)
            table = (dictionary[:, None] - codebooks[part, :, dimension]) ** 2
            distance += table[places]
        codes[:, part] = distance.argmin(axis=1)
        errors[:, part] = distance[np.arange(len(values)), codes[:, part]]
    return codes, errors


def refined(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them."""
    parts, entries, size = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, size), np.int64)
        counts = np.zeros((parts, entries), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, STEP_ROWS):
                values = matrix(batch.column("vector").slice(start, STEP_ROWS), parts * size)
                codes, _ = nearest_entries(values, codebooks)
                for part in range(parts):
                    np.add.at(sums[part], codes[:, part], values[:, part * size:(part + 1) * size])
                    counts[part] += np.bincount(codes[:, part], minlength=entries)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts.ravel()[used]), pa.array(sums.reshape(-1, size)[used].tolist(), pa.list_(pa.int64()))],
            ["entry", "n", "sums"])

    # One row for each entry comes back, whatever the number of vectors.
    totals = rows.select("vector").mapInArrow(add_up, "entry long, n long, sums array<long>").groupBy("entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(size)]).alias("sums"))
    new = codebooks.reshape(-1, size).copy()
    for row in totals.collect():
        new[row.entry] = [int(total) // row.n for total in row.sums]
    return new.reshape(codebooks.shape)


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                   scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that decode them.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Components become ``floor(scale * x)``, within 2^27 on either side of zero.  The first
    codebooks are the parts of the ``entries`` (256 at most) smallest ``vec_id``; a smaller table
    gives fewer entries.  Of equal distances the first entry wins, and an entry without
    parts stays.

    Returns ``vec_id``, ``label``, ``codes`` (one byte for each part) and ``error``, the squared
    distance to what the codes stand for.  Rows without an id, without a vector, or with
    NULL or non-finite components are left out.  Shorter vectors count as filled up with
    zeros, also to a multiple of ``parts``.  Repeated rows are encoded once each.  An empty
    table gives no rows and codebooks without entries.
    """
    rows = quantised(vectors, scale, "label")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    size = max(1, -(-width // parts))
    seeds = [row.vector for row in rows.orderBy("vec_id", "vector").limit(entries).select("vector").collect()]
    first = matrix(pa.array(seeds, pa.list_(pa.int64())), parts * size)
    codebooks = np.ascontiguousarray(first.reshape(len(seeds), parts, size).transpose(1, 0, 2))
    for _ in range(rounds if seeds else 0):
        codebooks = refined(rows, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, STEP_ROWS):
                step = batch.slice(start, STEP_ROWS)
                codes, errors = nearest_entries(matrix(step.column("vector"), parts * size), codebooks)
                yield pa.RecordBatch.from_arrays(
                    [step.column("vec_id"), step.column("label"), pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary()),
                     pa.array(errors.sum(axis=1))], ["vec_id", "label", "codes", "error"])

    label = rows.schema["label"].dataType.simpleString()
    return rows.mapInArrow(encode, f"vec_id long, label {label}, codes binary, error long"), codebooks


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Adds ``label_error``, the sum of ``error`` over all rows of the same label; rows without one count together."""
    spark = codes.sparkSession
    folder = new_run_folder(spark, "vector-codes")
    codes.write.parquet(f"{folder}/codes")
    codes = spark.read.schema(codes.schema).parquet(f"{folder}/codes")
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    # Stored first, so that Spark knows its size and moves the rows of a frequent label only if it must.
    totals.write.parquet(f"{folder}/label-errors")
    totals = spark.read.schema(totals.schema).parquet(f"{folder}/label-errors")
    return codes.join(totals, codes["label"].eqNullSafe(totals["of"])).drop("of")


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order of part, entry and place, as comma-joined decimals."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
