"""Small helpers for Arrow-batched steps inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Rows become Python objects so many at a time, and no more text than this unless one row holds it.
STEP_ROWS = 1000
STEP_BYTES = 8 << 20
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Let this session send texts to Python a thousand at a time, unless it has a number of its own.

    Spark's default of ten thousand suits rows of numbers.  With texts, each executor
    would keep buffers of many megabytes for every task.
    """
    if spark.conf.get(BATCH_ROWS) == "10000":
        spark.conf.set(BATCH_ROWS, str(STEP_ROWS))


def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, none of them with much text unless a single row has it."""
    for batch in batches:
        sizes = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
                sizes += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = min(start + STEP_ROWS, max(start + 1, int(np.searchsorted(ends, before + STEP_BYTES, "right"))))
            yield batch.slice(start, end - start)
            start = end
    pa.default_memory_pool().release_unused()  # the worker may serve other jobs after this task


def per_task(prepare: Callable[[], Callable]) -> Callable[[Iterator], Iterator]:
    """A function for ``mapInArrow``: ``prepare()`` runs once per task and returns
    the step that turns each small record batch into one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = prepare()
        for batch in steps(batches):
            yield step(batch)
    return run


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """A text column as strings, NULL as the empty string."""
    return [value or "" for value in batch.column(column).to_pylist()]


def raw_texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """A text column as UTF-8 bytes, NULL as no bytes."""
    return [value or b"" for value in batch.column(column).cast(pa.binary()).to_pylist()]
