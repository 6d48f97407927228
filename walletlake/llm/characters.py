"""Character trigrams of texts, counted over a whole corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.llm.batches import steps, texts

CLASSES = 64  # class 0 stands for everything between words
CODES = CLASSES ** 3


@lru_cache(maxsize=1)
def class_table() -> np.ndarray:
    """The class of each character: a to z and the accented Latin letters have their own, all
    others share a few, so these classes can't tell other scripts apart."""
    table = np.zeros(1 << 16, np.uint8)
    own = 1
    for point in range(1 << 16):
        letter = chr(point)
        if letter.isalpha() and letter == letter.lower():
            if point < 0x100 and letter not in "\xaa\xb5\xba":
                table[point], own = own, own + 1
            else:
                table[point] = own + (point >> 8) % (CLASSES - own) if own < CLASSES else CLASSES - 1
    return table


def classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    return class_table()[np.minimum(points, 0xFFFF)]


def trigrams(text: str) -> np.ndarray:
    """Codes of all letters and word ends, each with the two characters before it in its word."""
    found = np.concatenate([[0, 0], classes(text), [0]]).astype(np.int64)
    found = found[np.r_[True, True, (found[2:] != 0) | (found[1:-1] != 0)]]
    first, second, third = found[:-2], found[1:-1], found[2:]
    return np.where(second == 0, 0, first) * CLASSES ** 2 + second * CLASSES + third


def count_trigrams(rows: DataFrame, labels: list[str], read=None) -> np.ndarray:
    """Counts ``[label, code]`` over all rows of ``text`` and ``label``.

    Each task adds up its own texts first, so the result to gather has one number
    per label and code, whatever the size of the corpus.  ``read`` turns a stored
    text into the text to count.
    """
    place = {label: i for i, label in enumerate(labels)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(labels), CODES), np.int64)
        for batch in steps(batches):
            for text, label in zip(texts(batch, "text"), batch.column("label").to_pylist()):
                if label in place:
                    np.add.at(total[place[label]], trigrams(read(text) if read else text), 1)
        codes = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(total.ravel()[codes])], ["code", "n"])

    total = np.zeros(len(labels) * CODES, np.int64)
    sums = rows.select("text", "label").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    total[sums["code"].to_numpy()] = sums["n"].to_numpy()
    return total.reshape(len(labels), CODES)


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each character after the two before it, smoothed by shorter contexts."""
    counts = counts.reshape(-1, CLASSES, CLASSES, CLASSES).astype(float)
    lower = counts.sum(axis=(1, 2)) + 0.5
    lower = (lower / lower.sum(axis=-1, keepdims=True))[:, None, :]
    for n in (counts.sum(axis=1), counts):
        lower = (n + 4 * lower) / (n.sum(axis=-1, keepdims=True) + 4)
        lower = lower[:, None] if lower.ndim == 3 else lower
    return np.log(lower).reshape(-1, CODES).astype(np.float32)
