"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A 64-bit fingerprint is the bitwise majority of the XXH64 hashes of a text's
word shingles.  Fingerprints that differ in few bits are linked.

Two fingerprints within four bits agree on at least two of six bit blocks, so
candidates are those that share a pair of blocks.  For each fingerprint a table
holds its Hamming distances to fixed reference fingerprints (pivots).  By the
triangle inequality a pair whose distances to any pivot differ by more than
the limit is too far apart, and only the survivors are compared in full.  A
large candidate group is first gathered around its own members as pivots, so
that a mass of near copies is linked without comparing all its pairs.
Each task passes on no more links than connect its components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.llm.batches import per_task, raw_texts
from walletlake.llm.components import smallest_reachable
from walletlake.session import new_run_folder

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
PIVOTS = np.random.default_rng(0).integers(0, 1 << 64, 12, np.uint64)
SMALL_GROUP = 32
CELLS = 1 << 22  # fingerprint pairs compared at once


def fingerprint(raw: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as an unsigned number; 0 if it has no words."""
    words = raw.lower().split()
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.array([digest(text[a:b], seed) for a, b in zip(
        starts[:n].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def block_pairs(bits: int) -> list[int]:
    """Masks of all pairs of blocks out of ``bits`` + 2 blocks: ``bits`` changes leave one pair whole."""
    edges = np.linspace(0, 64, bits + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


class Forest:
    """Union-find that remembers only the links which joined two trees."""

    def __init__(self):
        self.parent: dict[int, int] = {}
        self.links: list[tuple[int, int]] = []

    def root(self, node: int) -> int:
        parent = self.parent
        while (up := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[up]
        return node

    def join(self, a: int, b: int) -> None:
        x, y = self.root(a), self.root(b)
        if x != y:
            self.parent[max(x, y)] = min(x, y)
            self.links.append((a, b))


def link_small(prints: np.ndarray, group: np.ndarray, docs: np.ndarray, bits: int, forest: Forest) -> None:
    """Link rows of equal ``group`` (sorted, few rows each), comparing each row with the ones behind it."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    for shift in range(1, SMALL_GROUP):
        left = np.flatnonzero(group[shift:] == group[:-shift])
        if not len(left):
            break
        for coordinate in table.T:
            left = left[np.abs(coordinate[left] - coordinate[left + shift]) <= bits]
        left = left[np.bitwise_count(prints[left] ^ prints[left + shift]) <= bits]
        for a, b in zip(docs[left].tolist(), docs[left + shift].tolist()):
            forest.join(a, b)


def link_large(prints: np.ndarray, docs: np.ndarray, bits: int, forest: Forest) -> None:
    """Link one large group: gather it around pivots taken from it, then link the gatherings."""
    left, centres, gathered = np.arange(len(prints)), [], []
    while len(left):
        near = np.bitwise_count(prints[left] ^ prints[left[0]]) <= bits
        centres.append(left[0])
        gathered.append(left[near])
        for other in docs[left[near][1:]].tolist():
            forest.join(int(docs[left[0]]), other)
        left = left[~near]
    middle = np.array(centres)
    owner = np.repeat(np.arange(len(gathered)), [len(g) for g in gathered])
    rows = np.concatenate(gathered)
    first = np.cumsum([0] + [len(g) for g in gathered])
    for i, members in enumerate(gathered):
        # Members lie within ``bits`` of their pivot, so pivots of linked members lie within three times that.
        close = np.bitwise_count(prints[middle] ^ prints[middle[i]]) <= 3 * bits
        close[:i + 1] = False
        others = np.flatnonzero(close[owner[first[i + 1]:]]) + first[i + 1]
        if not len(others):
            continue
        pivot = prints[middle[i]]
        away = np.bitwise_count(prints[rows[others]] ^ pivot)
        others = others[away <= 2 * bits]
        linked: set[int] = set()
        for at in range(0, len(members), step := max(1, CELLS // max(1, len(others)))):
            part = prints[members[at:at + step], None] ^ prints[rows[others]]
            linked.update(np.unique(owner[others[(np.bitwise_count(part) <= bits).any(axis=0)]]).tolist())
        for j in linked:
            forest.join(int(docs[middle[i]]), int(docs[middle[j]]))


def link_sorted(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Links among rows ``(mask, key, fingerprint, doc)`` that come sorted by mask and key."""
    forest, kept = Forest(), None

    def links(columns: list[np.ndarray]) -> None:
        mask, key, prints, docs = columns
        starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])])
        sizes = np.diff(np.r_[starts, len(key)])
        group = np.repeat(np.arange(len(starts)), sizes)
        small = (sizes > 1) & (sizes <= SMALL_GROUP)
        rows = np.flatnonzero(small[group])
        if len(rows):
            link_small(prints[rows], group[rows], docs[rows], bits, forest)
        for i in np.flatnonzero(sizes > SMALL_GROUP).tolist():
            rows = slice(starts[i], starts[i] + sizes[i])
            link_large(prints[rows], docs[rows], bits, forest)

    for batch in batches:
        new = [column.to_numpy() for column in batch.columns]
        new[2] = new[2].view(np.uint64)
        kept = [np.concatenate(pair) for pair in zip(kept, new)] if kept else new
        if not len(kept[0]):
            continue
        # The last group may go on in the next batch.
        last = np.flatnonzero((kept[0] != kept[0][-1]) | (kept[1] != kept[1][-1]))
        cut = last[-1] + 1 if len(last) else 0
        if cut:
            links([column[:cut] for column in kept])
            kept = [column[cut:] for column in kept]
    if kept and len(kept[0]):
        links(kept)
    a, b = zip(*forest.links) if forest.links else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of at
    most ``max_bits`` differing bits, the document itself included.  A text
    without words, NULL too, has fingerprint zero and is linked like any other.
    Rows without a ``doc_id`` keep a NULL component unless an identical or near
    text has one.  Other columns are ignored; an empty table gives no rows.
    """
    def prepare():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            prints = np.array([fingerprint(raw, shingle_words) for raw in raw_texts(batch, "text")], np.uint64)
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])
        return step

    spark = docs.sparkSession
    folder = new_run_folder(spark, "fingerprints")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        per_task(prepare), "doc_id long, print long").write.parquet(folder)
    prints = spark.read.schema("doc_id long, print long").parquet(folder)
    # Copies of a text share a fingerprint and are compared once, under their smallest id.
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("doc"))
    masks = F.explode(F.array([F.lit(signed(mask)) for mask in block_pairs(max_bits)]))
    candidates = distinct.where("doc IS NOT NULL").select(masks.alias("mask"), "print", "doc").select(
        "mask", F.col("mask").bitwiseAND(F.col("print")).alias("key"), "print", "doc")
    links = candidates.repartition("mask", "key").sortWithinPartitions("mask", "key").mapInArrow(
        lambda batches: link_sorted(batches, max_bits), "a long, b long")
    components = smallest_reachable(links)
    groups = distinct.join(components, F.col("doc") == F.col("node"), "left").select(
        "print", F.coalesce("component", "doc").alias("component_id"))
    return prints.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
