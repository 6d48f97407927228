import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: NULLs, empty and long texts, ties, repeated rows, and columns whose names
    operators use for themselves."""
    rows = [(1, "the quick brown fox jumps over the lazy dog"), (2, None), (3, ""), (None, "a text without an id"),
            (4, "word " * 30_000), (5, "a  b \n\n c\td"), (6, "the quick brown fox jumps over the lazy dog"),
            (6, "the quick brown fox jumps over the lazy dog"), (7, "été 日本語 \U0001f600 <|endoftext|> it's"), (8, "...")]
    return spark.createDataFrame([(i, t, "en", "s", "x", 5, 7) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, spans string, n int, hits int")
