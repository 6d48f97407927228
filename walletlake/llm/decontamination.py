"""Find benchmark questions and answers inside documents.

Texts are normalised to lower-case words.  Every run of ``window`` consecutive
words of an item is a pattern (an item with fewer words is one pattern), and
all patterns go into one Aho-Corasick automaton.  A document is scanned once,
whatever the number of patterns, and the hits are mapped back to positions in
the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletlake.llm.batches import per_task, raw_texts
from walletlake.session import new_run_folder

WINDOW = 10
# Benchmark text in one automaton, which takes some hundred times as much memory.  A larger
# benchmark is scanned for block by block.
BLOCK_BYTES = 2 << 20
LETTERS = 64

# Keeps digits, lower-case letters and every byte of non-ASCII letters; the rest parts words.
WORD_BYTES = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))
WORD = re.compile(rb"[^ ]+")

HITS = T.ArrayType(T.StructType([
    T.StructField("first_word", T.LongType()), T.StructField("end_word", T.LongType()),
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
HIT_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]))


def spaced(raw: bytes) -> bytes:
    """UTF-8 text with words as they are compared; every byte keeps its place."""
    return raw.lower().translate(WORD_BYTES)


class Patterns:
    """An automaton that takes each word for one of few letters.

    A pattern then needs one node for each word, and no node has many branches.  Other
    words may look the same, so what is found is compared with the item's own words.
    """

    def __init__(self, items: tuple[tuple[str, bytes], ...], window: int):
        self.window = window
        self.letters: dict[bytes, str] = {}
        self.items = [spaced(raw).split() for _, raw in items]
        self.found = ahocorasick.Automaton()
        for number, ((item_id, _), words) in enumerate(zip(items, self.items)):
            text = "".join([self.letters.setdefault(word, chr(1 + len(self.letters) % LETTERS)) for word in words])
            for start in range(max(1, len(words) - window + 1)) if words else ():
                key, pattern = text[start:start + window], words[start:start + window]
                alike = dict(self.found.get(key, ()))
                place = next((p for p in alike if self.words_at(p, len(key)) == pattern), (number, start))
                if item_id not in alike.get(place, ()):
                    self.found.add_word(key, tuple((alike | {place: (*alike.get(place, ()), item_id)}).items()))
        self.found.make_automaton()

    def words_at(self, place: tuple[int, int], length: int) -> list[bytes]:
        item, start = place
        return self.items[item][start:start + length]

    def hits(self, words: list[bytes]) -> Iterator[tuple[int, int, tuple[str, ...]]]:
        """First and end word of every occurrence of a pattern, and the ids of the items that hold it."""
        if not words or not len(self.found):
            return
        get = self.letters.get
        text = "".join([get(word, "\0") for word in words])
        for last, alike in self.found.iter(text):
            for (item, start), ids in alike:
                length = min(self.window, len(self.items[item]))
                first = last + 1 - length
                if words[first:last + 1] == self.items[item][start:start + length]:
                    yield first, last + 1, ids


@lru_cache(maxsize=1)
def automaton(items: tuple[tuple[str, bytes], ...], window: int) -> Patterns:
    """One automaton per Python worker, kept from task to task."""
    return Patterns(items, window)


def merge(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def scan(raw: bytes, patterns: Patterns) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, word ranges inside any pattern, and the items found."""
    words = spaced(raw).split()
    ranges, items = [], set()
    for first, end, ids in patterns.hits(words):
        ranges.append((first, end))
        items.update(ids)
    return len(words), merge(ranges), items


def positions(raw: bytes, ranges: list[tuple[int, int]]) -> list[dict]:
    """Word ranges with their first and end character in the original text."""
    spots = [m.span() for m in WORD.finditer(spaced(raw))]
    out, at, characters = [], 0, 0
    for first, end in ranges:
        row = {"first_word": first, "end_word": end}
        for name, byte in (("start", spots[first][0]), ("end", spots[end - 1][1])):
            characters += len(raw[at:byte].decode())
            at, row[name] = byte, characters
        out.append(row)
    return out


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``items`` in place of columns of these names.

    ``hits`` are the word ranges that lie inside any occurrence of a benchmark
    window, with their character positions; ``items`` the ids, as text, of the
    items with such windows.  NULL and empty texts have no words and no hits, in
    documents and in the benchmark; items without an id are left out.
    ``benchmark`` needs ``item_id`` and ``text``.  Every document stays one row.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(
        "item_id IS NOT NULL AND text IS NOT NULL").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_BYTES
    out = docs.drop("n_words", "hits", "items").withColumns({
        "n_words": F.lit(0).cast("long"), "hits": F.array().cast(HITS), "items": F.array().cast("array<string>")})
    for block in range(blocks):
        # A block holds about BLOCK_BYTES of text: this is what the driver and each worker keep.
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        known = docs.sparkSession.sparkContext.broadcast(tuple(sorted((r.item_id, r.text.encode()) for r in rows)))

        def prepare(known=known):
            patterns = automaton(known.value, window)

            def step(batch: pa.RecordBatch) -> pa.RecordBatch:
                counts, hits, items = [], [], []
                for raw, old_hits, old_items in zip(raw_texts(batch, "text"), batch.column("hits").to_pylist(),
                                                    batch.column("items").to_pylist()):
                    n, ranges, found = scan(raw, patterns)
                    if ranges:
                        old = [(hit["first_word"], hit["end_word"]) for hit in old_hits]
                        old_hits, old_items = positions(raw, merge(old + ranges)), sorted(found.union(old_items))
                    counts.append(n)
                    hits.append(old_hits)
                    items.append(old_items)
                new = {"n_words": pa.array(counts, pa.int64()), "hits": pa.array(hits, HIT_TYPE),
                       "items": pa.array(items, pa.list_(pa.string()))}
                names = batch.schema.names
                return pa.RecordBatch.from_arrays([new.get(name, batch.column(i)) for i, name in enumerate(names)], names)
            return step

        out = out.mapInArrow(per_task(prepare), out.schema)
        if block < blocks - 1:  # stored, so that no task holds two automata at once
            folder = new_run_folder(docs.sparkSession, "benchmark-text")
            out.write.parquet(folder)
            out = docs.sparkSession.read.schema(out.schema).parquet(folder)
    return out
