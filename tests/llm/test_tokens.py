"""Token ids, packing, token files and token counts."""

import random
import struct
import tempfile
from functools import lru_cache
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from walletlake.llm.packing import pack_documents
from walletlake.llm.token_counts import UnigramCounter, count_tokens
from walletlake.llm.token_files import decode_segment, encode_segment, read_token_files, write_token_files
from walletlake.llm.tokens import ChunkEncoder


@lru_cache
def library(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def ids_of(path, text, end=()):
    ids = library(path).encode(text or "", add_special_tokens=False).ids + list(end)
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_encode_like_whole_texts(tokenizers_dir, name):
    path, rng = f"{tokenizers_dir}/{name}", random.Random(1)
    encoder = ChunkEncoder(path, max_chunks=50)
    for _ in range(2000):
        text = "".join(rng.choice(" \n\tab'sTİΣ1.é́ß \x1c<|!") for _ in range(rng.randrange(15)))
        assert encoder.encode(text) == ids_of(path, text), repr(text)


def test_packing_places_every_id_once(spark, odd_docs, tokenizers_dir):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    rows = pack_documents(odd_docs, path, end_id=2).collect()
    wanted = sorted(ids_of(path, row.text, [2]) for row in odd_docs.collect())
    documents, parts = [], sorted((r.doc_tokens, r.doc_id or 0, r.start, bytes(r.ids)) for r in rows if r.doc_id != 6)
    for _, pieces in groupby(parts, key=lambda part: part[:2]):
        documents.append(b"".join(piece[3] for piece in pieces))
    assert sorted(documents + [bytes(r.ids) for r in rows if r.doc_id == 6]) == wanted
    windows = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length, r.tier))
    short = 0
    for pieces in windows.values():
        end = 0
        for offset, length, _ in sorted(pieces):
            assert offset == end
            end += length
        short += end < pieces[0][2]
        assert end <= pieces[0][2]
    assert short <= 1
    assert pack_documents(odd_docs.limit(0), path, end_id=2).count() == 0


def test_token_files_round_trip(spark, odd_docs, tokenizers_dir):
    path, folder = f"{tokenizers_dir}/byte_bpe_50k.json", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_token_files(odd_docs, f"{folder}/some", path, end_id=0)
    rows = sorted(read_token_files(spark, f"{folder}/some").collect(), key=lambda row: row.start)
    assert [row.doc_id for row in rows] == [None, 1, 2, 3, 4, 5, 6, 6, 7, 8]
    texts = {row.doc_id: row.text for row in odd_docs.collect()}
    start = 0
    for row in rows:
        assert row.start == start and bytes(row.ids) == ids_of(path, texts[row.doc_id], [0])
        start += len(row.ids) // 4
    write_token_files(odd_docs.limit(0), f"{folder}/none", path, end_id=0)
    assert read_token_files(spark, f"{folder}/none").count() == 0


@pytest.mark.parametrize("ids", [[], [7], [3] * 10_000, list(range(9000)), [0, 70_000] * 5000])
def test_segments_round_trip(ids):
    ids = np.array(ids, "<u4")
    data = encode_segment(ids)
    assert (decode_segment(data) == ids).all()
    if len(ids) > 100:
        with pytest.raises(ValueError, match="checksum"):
            decode_segment(data[:-8] + bytes(8))


def test_blocks_decode_alone():
    ids = np.random.default_rng(1).integers(0, 300, (1 << 20) + 5000).astype("<u4")
    assert (decode_segment(encode_segment(ids), only_block=1) == ids[1 << 20:]).all()


def test_unigram_counts_match_exhaustive_search():
    scores = {"▁": -2.0, "a": -3.0, "b": -3.0, "ab": -3.5, "▁a": -2.5, "ba": -4.0, "abab": -9.0, "bb": -5.5}

    def best(text):
        if not text:
            return 0.0, 0
        return max((best(text[n:])[0] + scores[text[:n]], best(text[n:])[1] - 1) for n in range(1, 5) if text[:n] in scores)
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choice("ab") for _ in range(rng.randrange(1, 9))) for _ in range(5)) for _ in range(60)]
    words, tokens = UnigramCounter(scores).count(texts)
    assert words == [5] * 60
    assert tokens == [sum(-best("▁" + word)[1] for word in text.split()) for text in texts]


def test_token_counts_of_odd_texts(spark, odd_docs, tokenizers_dir):
    rows = {r.doc_id: r for r in count_tokens(odd_docs, f"{tokenizers_dir}/piece_bpe_32k.model").collect()}
    assert (rows[2].n_tokens, rows[3].n_words, rows[4].n_words) == (0, 0, 30_000)
    assert rows[7].n_tokens > rows[7].n_words == 5
