"""Remove passages that an earlier document already holds, by longest previous factors.

In suffix order, the nearest entries with a smaller document on either side of a
suffix share more of its beginning with it than any other earlier document does.
So a string has an earlier copy if, and only if, one of these two begins with it.

One suffix array over all texts would not fit anywhere, so it is built in parts that
never separate two copies of a string.  The smallest hash among the short grams of
a string depends on the string alone.  Neighbouring strings mostly share it, and so
each text falls into segments with one such key.  Keys that occur in one document
only are dropped, and the segments of the others meet in the part of their key.

Documents travel in groups.  Of equal segments of a group only the one of the first
document goes on, so a passage that very many documents share reaches its part
once from each group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_BYTES = 50
GRAM_BYTES = 16
GROUP_BYTES = 16 << 20  # texts of one group of documents
PARTS_PER_GROUP = 4
BLOCK_BYTES = 1 << 18  # hashed at once
MIX = np.uint64(0x9E3779B97F4A7C15)
LAST = (1 << 63) - 1

KEYS = "part int, team int, keys binary"
SEGMENTS = "part int, team int, places binary, texts binary, known binary"
REPEATS = "team int, known binary"
RESULT = "doc_id long, kept binary, removed array<struct<start: long, end: long>>"
PLACE = np.dtype([("row", "<i4"), ("start", "<i4"), ("length", "<i4"), ("doc", "<i8")])
SPAN = np.dtype([("row", "<i4"), ("start", "<i4"), ("end", "<i4")])


def window_keys(text: np.ndarray, length: int) -> np.ndarray:
    """For every string of ``length`` bytes in ``text``, the smallest hash of its grams."""
    keys = (text.astype(np.uint64) + np.uint64(1)) * MIX
    size = 1
    while size < GRAM_BYTES:
        keys = keys[:-size] * MIX + keys[size:]
        keys ^= keys >> np.uint64(29)
        size *= 2
    grams, size = length - GRAM_BYTES + 1, 1
    while 2 * size <= grams:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    return np.minimum(keys[:len(keys) - (grams - size)], keys[grams - size:])


def segments(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays ``(row, start, end, key)`` of all segments; each holds strings of ``length`` bytes with one key."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (size == 0 or size + len(texts[last]) <= BLOCK_BYTES):
            size += len(texts[last])
            last += 1
        if size >= length:
            ends = np.cumsum([len(text) for text in texts[first:last]])
            keys = window_keys(np.frombuffer(b"".join(texts[first:last]), np.uint8), length)
            row = np.repeat(np.arange(last - first), np.diff(ends, prepend=0))[:len(keys)]
            inside = np.arange(len(keys)) + length <= ends[row]
            change = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])])
            after = np.r_[change[1:], len(keys)]
            change, after = change[inside[change]], after[inside[change]]
            origin = (ends - np.diff(ends, prepend=0))[row[change]]
            yield row[change] + first, change - origin, after - origin + length - 1, keys[change]
        first = last


def group_texts(group: pa.Table) -> tuple[np.ndarray, list[bytes], pa.Table]:
    """A group's documents in a fixed order: by id, those without one last."""
    group = group.sort_by([("doc", "ascending"), ("text", "ascending")])
    return group["doc"].to_numpy(), group["text"].to_pylist(), group


def by_part(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part with the places of its keys."""
    part = ((keys * MIX) >> np.uint64(33)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    starts = np.flatnonzero(np.diff(part[order], prepend=np.uint64(parts)))
    for places in np.split(order, starts[1:]) if len(order) else []:
        yield int(part[places[0]]), places


def shared_keys(part: pa.Table) -> pa.Table:
    """For each group of documents, its keys that more than one document holds."""
    keys = [np.frombuffer(raw, "<u8") for raw in part["keys"].to_pylist()]
    team = np.repeat(part["team"].to_numpy(), [len(k) for k in keys])
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    keys, team = keys[order], team[order]
    same = keys[1:] == keys[:-1]
    shared = np.r_[same, False] | np.r_[False, same]
    keys, team = keys[shared], team[shared]
    order = np.argsort(team, kind="stable")
    teams, starts = np.unique(team[order], return_index=True)
    found = [np.unique(k).tobytes() for k in np.split(keys[order], starts[1:])] if len(teams) else []
    return pa.table([pa.array(teams, pa.int32()), pa.array(found, pa.binary())], ["team", "shared"])


def has_earlier(order: np.ndarray, same_as_before: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a suffix's previous or next smaller document in suffix order shares its whole string.

    ``order`` lists suffixes, and ``same_as_before`` tells for each whether it begins with the
    string of the one before it.
    """
    rank = np.unique(docs, return_inverse=True)[1][order]
    run = np.cumsum(~same_as_before)
    step = len(docs) + 1
    # Runs are moved apart, so that a running minimum starts afresh in each.
    previous = np.minimum.accumulate(rank - run * step) + run * step
    following = np.minimum.accumulate((rank + run * step)[::-1])[::-1] - run * step
    found = np.empty(len(order), bool)
    found[order] = (previous < rank) | (following < rank)
    return found


def repeated_strings(texts: list[bytes], docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and start of every string of ``length`` bytes that a text of a smaller document holds, too."""
    sizes = np.array([len(text) for text in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = start + (np.cumsum(sizes) - sizes)[owner]
    words, size = data.astype(np.uint64), 1
    while size < 8:  # big-endian, so that numbers sort like bytes
        words = (words[:-size] << np.uint64(8 * size)) | words[size:]
        size *= 2
    columns = [words[at + offset] for offset in [*range(0, length - 8, 8), length - 8]]
    order = np.lexsort(columns[::-1])
    same = np.ones(len(order), bool)
    same[:1] = False
    for column in columns:
        column = column[order]
        same[1:] &= column[1:] == column[:-1]
    found = has_earlier(order, same, docs[owner])
    return owner[found], start[found]


def repeats_in_part(part: pa.Table, length: int) -> pa.Table:
    """Spans of the part's segments that an earlier document holds, for each group of documents."""
    known = {team: [raw] for team, raw in zip(part["team"].to_pylist(), part["known"].to_pylist()) if raw}
    raw_places = part["places"].to_pylist()
    places = np.frombuffer(b"".join(raw_places), PLACE)
    if len(places):
        team = np.repeat(part["team"].to_numpy(), [len(raw) // PLACE.itemsize for raw in raw_places])
        blob = b"".join(part["texts"].to_pylist())
        ends = np.cumsum(places["length"].astype(np.int64))
        texts = [blob[a:b] for a, b in zip((ends - places["length"]).tolist(), ends.tolist())]
        keys = window_keys(np.frombuffer(blob, np.uint8), length)[ends - places["length"]]
        # Equal segments have their matches in common, and the first document's one stands for all.
        first: dict[bytes, int] = {}
        for text, doc in zip(texts, places["doc"].tolist()):
            if doc < first.get(text, doc + 1):
                first[text] = doc
        doc = np.array([first[text] for text in texts])
        later = places["doc"] > doc
        # Segments can only match others of their key.
        rest = np.flatnonzero(~later)
        rest = rest[np.argsort(keys[rest], kind="stable")]
        edge = np.flatnonzero(np.diff(keys[rest], prepend=keys[rest[:1]] + np.uint64(1)))
        docs_differ = np.maximum.reduceat(places["doc"][rest], edge) > np.minimum.reduceat(places["doc"][rest], edge)
        rest = rest[np.repeat(docs_differ, np.diff(edge, append=len(rest)))]
        spans = np.zeros(int(later.sum()), SPAN)
        spans["row"], spans["start"] = places["row"][later], places["start"][later]
        spans["end"] = spans["start"] + places["length"][later]
        teams = team[later]
        if len(rest):
            owner, start = repeated_strings([texts[i] for i in rest.tolist()], places["doc"][rest], length)
            new = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (np.diff(start) != 1)]) if len(owner) else owner
            end = np.r_[new[1:], len(owner)] - 1 if len(owner) else owner
            more = np.zeros(len(new), SPAN)
            of = rest[owner[new]]
            more["row"], more["start"] = places["row"][of], places["start"][of] + start[new]
            more["end"] = places["start"][of] + start[end] + length
            spans, teams = np.concatenate([spans, more]), np.concatenate([teams, team[of]])
        order = np.argsort(teams, kind="stable")
        numbers, starts = np.unique(teams[order], return_index=True)
        for number, found in zip(numbers.tolist(), np.split(spans[order], starts[1:])):
            known.setdefault(number, []).append(found.tobytes())
    return pa.table([pa.array(list(known), pa.int32()), pa.array([b"".join(raw) for raw in known.values()], pa.binary())],
                    ["team", "known"])


def cut_spans(text: bytes, spans: np.ndarray) -> tuple[bytes, list[dict]]:
    """What is left of a text without ``spans`` (sorted by start), and the removed runs."""
    removed: list[list[int]] = []
    for start, end in spans:
        if removed and start <= removed[-1][1]:
            removed[-1][1] = max(removed[-1][1], end)
        else:
            removed.append([start, end])
    kept, at = [], 0
    for start, end in removed:
        kept.append(text[at:start])
        at = end
    return b"".join(kept) + text[at:], [{"start": a, "end": b} for a, b in removed]


def remove_repeats(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """Each document's text without the bytes that an earlier document already holds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A byte is removed if
    it lies in a string of ``length`` bytes (16 at least, with 8 more for its hashes: 24) that
    also starts in a document with a smaller ``doc_id``.  Matches are sought in the texts as
    they came, and never across documents.

    Returns ``doc_id``, ``kept`` (UTF-8 bytes; a cut may part a character) and ``removed``, the
    byte spans that are gone.  A NULL text is empty.  Rows that share a ``doc_id`` don't
    remove each other's text.  Rows without one count as later than all others.  Texts
    shorter than ``length`` stay whole, and an empty table gives no rows.
    """
    if length < GRAM_BYTES + 8:
        raise ValueError(f"length must be at least {GRAM_BYTES + 8}")
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    teams = 1 + n_bytes // GROUP_BYTES
    parts = teams * PARTS_PER_GROUP
    # All three steps that read texts use this one exchange.
    texts = texts.withColumn("team", F.pmod(F.xxhash64("doc"), F.lit(teams)).cast("int")).groupBy("team")

    def find_keys(group: pa.Table) -> pa.Table:
        _, raw, _ = group_texts(group)
        found = [(row, key) for row, _, _, key in segments(raw, length)]
        rows = []
        if found:
            row, key = map(np.concatenate, zip(*found))
            order = np.lexsort((row, key))
            row, key = row[order], key[order]
            new = np.r_[True, (key[1:] != key[:-1]) | (row[1:] != row[:-1])]
            key = key[new]  # once for each document
            key = key[np.r_[True, True, key[2:] != key[:-2]][:len(key)]]  # two of them tell as much as more
            team = group["team"][0].as_py()
            rows = [(part, team, key[places].tobytes()) for part, places in by_part(key, parts)]
        columns = zip(*rows) if rows else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary()))], ["part", "team", "keys"])

    def find_segments(group: pa.Table, shared: pa.Table) -> pa.Table:
        rows = []
        if group.num_rows and shared.num_rows:
            docs, raw, _ = group_texts(group)
            team = group["team"][0].as_py()
            wanted = np.sort(np.concatenate([np.frombuffer(keys, "<u8") for keys in shared["shared"].to_pylist()]))
            first: dict[bytes, int] = {}
            places, keys, found, known = [], [], [], []
            for row, start, end, key in segments(raw, length):
                hit = wanted[np.minimum(np.searchsorted(wanted, key), len(wanted) - 1)] == key
                for r, a, b, k in zip(row[hit].tolist(), start[hit].tolist(), end[hit].tolist(), key[hit].tolist()):
                    text, doc = raw[r][a:b], int(docs[r])
                    if first.setdefault(text, doc) < doc:
                        known.append((r, a, b))
                    else:
                        places.append((r, a, b - a, doc))
                        keys.append(k)
                        found.append(text)
            places = np.array(places, PLACE)
            for part, chosen in by_part(np.array(keys, np.uint64), parts):
                rows.append((part, team, places[chosen].tobytes(), b"".join([found[i] for i in chosen.tolist()]), b""))
            rows.append((team % parts, team, b"", b"", np.array(known, SPAN).tobytes()))
        columns = zip(*rows) if rows else ([],) * 5
        types = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["part", "team", "places", "texts", "known"])

    def cut(group: pa.Table, repeats: pa.Table) -> pa.Table:
        _, raw, group = group_texts(group)
        spans = np.frombuffer(b"".join(repeats["known"].to_pylist()), SPAN)
        spans = spans[np.lexsort((spans["start"], spans["row"]))]
        bounds = np.searchsorted(spans["row"], np.arange(len(raw) + 1)).tolist()
        pairs = list(zip(spans["start"].tolist(), spans["end"].tolist()))
        results = [cut_spans(text, pairs[a:b]) for text, a, b in zip(raw, bounds, bounds[1:])]
        kept, removed = zip(*results) if results else ([], [])
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.table([group["doc_id"].cast(pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(span))],
                        ["doc_id", "kept", "removed"])

    shared = texts.applyInArrow(find_keys, KEYS).groupBy("part").applyInArrow(shared_keys, "team int, shared binary")
    found = texts.cogroup(shared.groupBy("team")).applyInArrow(find_segments, SEGMENTS)
    repeats = found.groupBy("part").applyInArrow(lambda part: repeats_in_part(part, length), REPEATS)
    return texts.cogroup(repeats.groupBy("team")).applyInArrow(cut, RESULT)
