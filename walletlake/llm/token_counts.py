"""Number of tokens of each text under a unigram subword model.

The model splits a word into the pieces with the highest total score.  The
forward scores of a word depend only on its prefix, so a task takes its
distinct words in alphabetical order, which walks their trie from branch to
branch: scores are computed once for every shared prefix, and only the current
branch is in memory.  The count at each word's end is kept for the next texts.
"""

from __future__ import annotations

from functools import lru_cache
from math import log
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.llm.batches import per_task, texts

WORD_START = "▁"
MAX_WORDS = 1_000_000  # remembered by one worker; then it starts afresh
BYTE_SCORE = -25.0  # for each byte of a character behind which no piece ends


class UnigramCounter(dict):
    """Maps each word seen so far to its number of tokens."""

    def __init__(self, scores: dict[str, float]):
        # Endings of pieces that are no pieces themselves have no score; a text that
        # is not even an ending of a piece ends the search for longer pieces.
        self.endings: dict[str, float | None] = {
            piece[start:]: None for piece in scores for start in range(1, len(piece))} | scores

    def learn(self, words: set[str]) -> None:
        """Count the tokens of new words along their trie."""
        find = self.endings.get
        branch, score, pieces = "", [0.0], [0]  # best score and number of pieces for each prefix of the branch
        for word in sorted(words):
            text = WORD_START + word
            shared = len(commonprefix((branch, text)))
            del score[shared + 1:], pieces[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                best, count = None, 0
                for start in range(end - 1, -1, -1):
                    own = find(text[start:end], 0)
                    if own == 0:
                        break
                    if own is not None:
                        total = score[start] + own
                        if best is None or total > best or total == best and pieces[start] < count:
                            best, count = total, pieces[start] + 1
                if best is None:  # no piece ends here
                    size = len(text[end - 1].encode("utf-8", "surrogatepass"))
                    best, count = score[end - 1] + size * BYTE_SCORE, pieces[end - 1] + size
                score.append(best)
                pieces.append(count)
            branch = text
            self[word] = pieces[-1]

    def count(self, texts: list[str]) -> tuple[list[int], list[int]]:
        """Words and tokens of each text."""
        words = [text.split() for text in texts]
        if len(self) > MAX_WORDS:
            self.clear()
        self.learn({word for word in set().union(*words) if word not in self})
        return [len(own) for own in words], [sum(map(self.__getitem__, own)) for own in words]


@lru_cache(maxsize=2)
def unigram_counter(path: str) -> UnigramCounter:
    """A counter over the pieces of a SentencePiece file, kept from task to task.

    The file lists its pieces in the order of their merges and has no probabilities.
    That order is taken for their frequency rank, and by Zipf's law a piece's
    probability for inversely proportional to it, so counts differ from the file's own.
    """
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    norm = log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return UnigramCounter({piece: -log(rank) - norm for rank, piece in enumerate(pieces, 1)})


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every document.

    NULL and empty texts have none of either.  Repeated rows stay; other columns are
    ignored.  ``model`` is the path of a SentencePiece file on every machine.
    """
    def prepare():
        count = unigram_counter(model).count

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            words, tokens = count(texts(batch, "text"))
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                              ["doc_id", "n_words", "n_tokens"])
        return step
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        per_task(prepare), "doc_id long, n_words long, n_tokens long")
