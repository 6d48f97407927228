"""How likely texts are in each of many languages, by the letters that follow each other.

A trigram is three real characters in a row, of any script, hashed into a large
code space.  Most trigrams are common in few languages, so a model stores only
those that its language has.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.llm.batches import steps, texts

CODE_BITS = 20
MARK, LETTER = 1, 2
HELD = 1 << 22  # trigrams that a task gathers before it adds them up
PIECE = 1 << 16  # trigrams looked up at once


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """LETTER, MARK (such as the vowel signs of Hindi and Thai) or 0 for each character."""
    return np.array([{"L": LETTER, "M": MARK}.get(unicodedata.category(chr(point))[0], 0) for point in range(0x110000)], np.uint8)


def letter_trigrams(text: str) -> tuple[np.ndarray, int]:
    """Codes of all letters and word ends, each with the two characters before it in its word, and the number of letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = character_kinds()[points]
    found = np.concatenate([[0, 0], np.where(kinds, points, 0), [0]]).astype(np.uint64)
    found = found[np.r_[True, True, (found[2:] != 0) | (found[1:-1] != 0)]]
    first, second, third = found[:-2], found[1:-1], found[2:]
    whole = np.where(second == 0, 0, first) << np.uint64(42) | second << np.uint64(21) | third
    mixed = (whole ^ whole >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - CODE_BITS)).astype(np.int64), int(np.count_nonzero(kinds == LETTER))


class LanguageModels:
    """Log-probabilities of trigrams: for each language one for all that it lacks, and what those it has add to that."""

    def __init__(self, n_languages: int, keys: np.ndarray, counts: np.ndarray):
        """``keys`` holds the code times ``n_languages`` plus the language of each of ``counts``."""
        order = np.argsort(keys)
        codes, self.language = np.divmod(keys[order], max(1, n_languages))
        counts = counts[order].astype(float)
        self.n_languages = n_languages
        total = np.bincount(self.language, counts, n_languages)
        kinds = np.bincount(self.language, minlength=n_languages)
        # New trigrams are as likely as it was to meet one for the first time so far.
        self.lacking = np.log((kinds + 1) / (total + kinds + 1) / (1 << CODE_BITS))
        likely = np.log(counts / (total + kinds + 1)[self.language])
        self.typical = np.bincount(self.language, likely * counts, n_languages) / np.maximum(total, 1)
        self.gain = (likely - self.lacking[self.language]).astype(np.float32)
        self.language = self.language.astype(np.int16)
        self.starts = np.searchsorted(codes, np.arange((1 << CODE_BITS) + 1)).astype(np.int32)

    def evidence(self, codes: np.ndarray) -> np.ndarray:
        """Log-probability of a text's trigrams in each language."""
        found = len(codes) * self.lacking
        for at in range(0, len(codes), PIECE):
            piece = codes[at:at + PIECE]
            start = self.starts[piece]
            size = self.starts[piece + 1] - start
            ends = np.cumsum(size)
            rows = np.repeat(start - ends + size, size) + np.arange(ends[-1])
            found += np.bincount(self.language[rows], self.gain[rows], self.n_languages)
        return found


def learn_languages(rows: DataFrame, languages: list[str], read=None) -> LanguageModels:
    """Models from all rows of ``text`` and ``label``; ``read`` turns a stored text into the text to count."""
    place = {label: i for i, label in enumerate(languages)}

    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate([np.zeros(0, np.int64), *held]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n.astype(np.int64))], ["key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in steps(batches):
            for text, label in zip(texts(batch, "text"), batch.column("label").to_pylist()):
                if label in place:
                    held.append(letter_trigrams(read(text) if read else text)[0] * len(place) + place[label])
                    size += len(held[-1])
                    if size >= HELD:
                        yield summed(held)
                        held, size = [], 0
        yield summed(held)

    sums = rows.select("text", "label").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    return LanguageModels(len(languages), sums["key"].to_numpy(), sums["n"].to_numpy())
