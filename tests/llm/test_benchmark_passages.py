"""Benchmark passages against a comparison of all windows."""

import random
import re

import pytest

from walletlake.llm import decontamination
from walletlake.llm.decontamination import find_benchmark_text


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("letters,block_bytes", [(64, 2 << 20), (1, 2 << 20), (64, 1500)])
def test_passages_match_a_comparison_of_all_windows(spark, monkeypatch, letters, block_bytes):
    """Also when all words look alike to the automaton, and when the benchmark is scanned for in blocks."""
    monkeypatch.setattr(decontamination, "LETTERS", letters)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    decontamination.automaton.cache_clear()
    rng = random.Random(letters)
    some = lambda n: " ".join(rng.choices(["a", "B", "c1", "Été", "the", "of"], k=n))
    items = [(i, some(rng.choice([1, 3, 9, 10, 11, 25]))) for i in range(60)] + [(60, None), (61, "--"), (62, "the of"), (63, "The, of!")]
    passages = [text for _, text in items if text]
    docs = [(i, " ,".join(rng.choice([rng.choice(passages), some(8), "zz"]) for _ in range(rng.randint(0, 9)))) for i in range(80)]
    expected = {}
    for doc_id, text in docs:
        found, hit, names = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            windows = {tuple(item[i:i + 10]) for i in range(max(1, len(item) - 9))} if item else set()
            for size in {len(w) for w in windows}:
                for i in range(len(found) - size + 1):
                    if tuple(found[i:i + size]) in windows:
                        hit.update(range(i, i + size))
                        names.add(str(item_id))
        expected[doc_id] = len(found), hit, sorted(names)
    got = find_benchmark_text(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, {w for h in r.hits for w in range(h.first_word, h.end_word)}, sorted(r["items"])) for r in got} == expected
