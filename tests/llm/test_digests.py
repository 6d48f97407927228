"""Repeated text, dataset manifests and vector codes against plain versions of the same rules."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from walletlake.llm import repeated_text
from walletlake.llm.manifest import build_manifest, proof_digest, root_from, row_digest
from walletlake.llm.repeated_text import remove_repeats
from walletlake.llm.vector_codes import encode_vectors, with_label_errors


def without_repeats(rows, length):
    """Every document's text without the bytes of strings that an earlier document holds, by looking up all strings."""
    first = {}
    for doc, text in rows:
        for i in range(len(text) - length + 1):
            first[text[i:i + length]] = min(doc, first.get(text[i:i + length], doc))
    out = []
    for doc, text in rows:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] < doc:
                gone[i:i + length] = [True] * length
        out.append((doc, bytes(c for c, g in zip(text, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("group_bytes", [2_000, 16 << 20])
def test_repeats_match_a_lookup_of_all_strings(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(repeated_text, "GROUP_BYTES", group_bytes)
    rng = random.Random(3)
    passages = ["".join(rng.choices("abcé \n", k=rng.randint(30, 200))) for _ in range(12)]
    rows = [(i, "".join(rng.choice(passages) if rng.random() < .5 else "".join(rng.choices("xyzw ", k=rng.randint(0, 60)))
                        for _ in range(rng.randint(0, 8)))) for i in range(80)]
    rows += [(90, "ab" * 300), (91, "x" + "ab" * 200), (92, "b" * 49), (93, "b" * 49), (94, "c" * 50), (95, "c" * 51), (95, "c" * 70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = remove_repeats(docs).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == without_repeats([(d, t.encode()) for d, t in rows], 50)
    texts = {d: t.encode() for d, t in rows if d < 95}
    for row in found:
        if row.doc_id in texts:
            at, kept = 0, b""
            for start, end in row.removed:
                assert start > at or at == 0
                kept, at = kept + texts[row.doc_id][at:start], end
            assert kept + texts[row.doc_id][at:] == bytes(row.kept)


def test_repeats_in_odd_texts(spark, odd_docs):
    found = remove_repeats(odd_docs.withColumn("team", F.lit("x"))).collect()
    assert len(found) == odd_docs.count()
    kept = {r.doc_id: bytes(r.kept) for r in found}
    assert kept[2] == kept[3] == b"" and kept[1] and len(kept[4]) == 150_000
    assert remove_repeats(odd_docs.limit(0)).count() == 0
    long_copy = spark.createDataFrame([(None, "z" * 60), (5, "z" * 60)], "doc_id long, text string")
    assert {r.doc_id: len(r.kept) for r in remove_repeats(long_copy).collect()} == {5: 60, None: 0}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root over ``nodes`` and for each of them the digests (left, right) on every level."""
    proofs, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(above):
            start = at // 8 * 8
            proofs[leaf].append(("".join(nodes[start:at]), "".join(nodes[at + 1:start + 8])))
            above[leaf] = at // 8
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_manifest_matches_trees_built_in_one_place(spark, levels):
    sizes = {None: 3, "a": 1, "b": 70, "c": 8, "d": 9, "é": 577, "f": 65, "g": 129, "h": 2, "i": 64}
    rows = [(i * 7 % 1000, lang) for lang, n in sizes.items() for i in range(n)]
    leaf = lambda i, lang: sha(f"{len(str(i))}:{i}" + (f"{len(lang.encode())}:{lang}" if lang else "-"))
    trees = {}
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        ids = sorted((i for i, other in rows if other == lang))
        trees[lang] = ids, *tree([leaf(i, lang) for i in ids])
    root, tops = tree([subroot for _, subroot, _ in trees.values()])
    expected = {(i, lang): (leaf(i, lang), subroot, root, steps + top) for (lang, (ids, subroot, proofs)), top in zip(trees.items(), tops)
                for i, steps in zip(ids, proofs)}
    docs = spark.createDataFrame(rows, "doc_id long, lang string").withColumn("leaf", F.lit("clash"))
    found = build_manifest(docs, row_digest(F.col("doc_id"), F.col("lang")), "lang", "doc_id", ["doc_id", "lang"], levels)
    found = found.withColumn("digest", proof_digest(F.col("proof"))).withColumn("folded", root_from(F.col("leaf"), F.col("proof"))).collect()
    assert {(r.doc_id, r.lang): (r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found} == expected
    assert len(found) == len(rows) and {r.folded for r in found} == {root}
    assert all(r.digest == sha("".join(a + b for a, b in r.proof)) for r in found)


def test_manifest_of_odd_tables(spark, odd_docs):
    digest = row_digest(F.col("doc_id"), F.col("text"))
    found = build_manifest(odd_docs, digest, "lang", "doc_id", ["doc_id"]).collect()
    assert len(found) == odd_docs.count()
    assert build_manifest(odd_docs.limit(0), digest, "lang", "doc_id", ["doc_id"]).count() == 0
    single = build_manifest(odd_docs.where("doc_id = 2"), digest, "lang", "doc_id", ["doc_id"]).first()
    assert single.leaf == single.subroot == single.root == sha("1:2-") and single.proof == []


def plain_codes(vectors, parts, entries, rounds):
    """Codebooks and codes by comparing every part with every entry, in plain integers."""
    ids = sorted(vectors)
    size = len(vectors[ids[0]]) // parts
    cut = {i: [vectors[i][p * size:(p + 1) * size] for p in range(parts)] for i in ids}
    books = [[cut[i][p] for i in ids[:entries]] for p in range(parts)]
    def nearest(part, book):
        distance = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return distance.index(min(distance)), min(distance)
    for _ in range(rounds):
        for p, book in enumerate(books):
            of = [[] for _ in book]
            for i in ids:
                of[nearest(cut[i][p], book)[0]].append(cut[i][p])
            books[p] = [[sum(x) // len(members) for x in zip(*members)] if members else entry for members, entry in zip(of, book)]
    found = {i: [nearest(part, book) for part, book in zip(cut[i], books)] for i in ids}
    return books, {i: (bytes(code for code, _ in pairs), sum(error for _, error in pairs)) for i, pairs in found.items()}


def test_vector_codes_match_plain_comparison(spark):
    rng = np.random.default_rng(5)
    values = np.round(rng.normal(size=(150, 12)), 1).astype(float).tolist()
    rows = [(i, v, i % 3 or None) for i, v in enumerate(values)]
    odd = [(900, None, 1), (901, [math.nan] * 12, 1), (902, [None] * 12, 2), (903, [math.inf] * 12, None), (None, [1.0] * 12, 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("n", F.lit(1)).repartition(4)
    codes, books = encode_vectors(vectors, parts=4, entries=20, rounds=2)
    expected_books, expected = plain_codes({i: [math.floor(256 * x) for x in v] for i, v, _ in rows}, 4, 20, 2)
    assert books.tolist() == expected_books
    found = with_label_errors(codes).collect()
    assert {r.vec_id: (bytes(r.codes), r.error) for r in found} == expected
    for row in found:
        assert row.label_error == sum(expected[i][1] for i, _, label in rows if label == row.label)


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    codes, books = encode_vectors(spark.createDataFrame([], schema))
    assert codes.count() == 0 and books.size == 0
    few = spark.createDataFrame([(1, [0.5, 1e30], 1), (1, [0.5, 1e30], 1), (2, [], 1), (3, [0.25], None)], schema)
    codes, _ = encode_vectors(few)
    assert {(r.vec_id, r.error) for r in codes.collect()} == {(1, 0), (2, 0), (3, 0)} and codes.count() == 4
