"""Toxicity of texts, also where their words are disguised.

Disguised writing (``1d1ot``, ``i.d.i.o.t``, ``idiooot``, ``i d i o t``) is read as a
noisy channel: every character of a suspicious word has one or more readings,
and a Viterbi search finds the most likely one under a character model that is
counted over the whole corpus.  The restored words are scored by a lexicon of
words and word beginnings, learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.llm.batches import per_task, steps, texts
from walletlake.llm.characters import CLASSES, class_table, count_trigrams, log_probabilities

SAMPLE_ROWS = 20_000  # labelled documents that the lexicon is learned from, at most
MIN_TOXIC = 4  # toxic documents that an entry explains and no better entry does, at least
MIN_PRECISION = 0.7  # toxic share of the documents with an entry, at least
PRIOR_DOCS = 3.0  # clean documents that an entry is assumed to have beside the counted ones
PREFIXES = (4, 5, 6)
FLOOR = 0.01  # score of a text without any entry
MAX_WORDS = 1_000_000

# Letters that digits and signs stand for in disguised writing.
READINGS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou"}
SEPARATORS = " .-_'*~"
OUTER = " .,;:!?\"'()[]{}<>&%#*=/\\-_~`^«»“”‘’"
SIGN_RUN = re.compile(r"([^\w\s])\1\1+$")
REPEATED = re.compile(r"([^\W\d_])\1\1")
SPACED = re.compile(r"(?<!\S)[^\s](?: [^\s]){2,}(?!\S)")
READ_COST, DROP_COST, REPEAT_COST, BREAK_COST = 1.0, 0.5, 0.7, 2.0


class Restorer:
    """Reads disguised words with the help of a character model."""

    def __init__(self, likely: np.ndarray):
        self.likely = likely.tolist()

    @staticmethod
    def readings(text: str) -> Iterable[list[tuple[str, float]]]:
        """For each run of one character, what it may stand for and at which cost."""
        for letter, run in groupby(text):
            n = len(list(run))
            options = []
            if letter.isalpha():
                options = [(letter * n, 0.0)] if n < 3 else [(letter, REPEAT_COST), (letter * 2, REPEAT_COST)]
                if n == 2:
                    options.append((letter, 4 * REPEAT_COST))
            for read in READINGS.get(letter, ""):
                options.append((read * min(n, 2), READ_COST))
            if not letter.isalpha():
                options.append((" ", BREAK_COST))
            if letter in SEPARATORS:
                options.append(("", DROP_COST))
            yield options

    def restore(self, text: str) -> str:
        """The most likely reading of a lower-case text; word breaks come out as spaces."""
        table = class_table()
        paths = {(0, 0): (0.0, None)}  # last two character classes: cost and linked characters
        for options in self.readings(text):
            new: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (first, second), (cost, written) in paths.items():
                for read, price in options:
                    a, b, total, chain = first, second, cost + price, written
                    for letter in read:
                        c = int(table[min(ord(letter), 0xFFFF)])
                        total -= self.likely[((a if b else 0) * CLASSES + b) * CLASSES + c]
                        a, b, chain = b, c, (letter, chain)
                    if (a, b) not in new or total < new[a, b][0]:
                        new[a, b] = total, chain
            paths = new
        # The word must also end well.
        _, chain = min(((cost - self.likely[((a if b else 0) * CLASSES + b) * CLASSES], written)
                        for (a, b), (cost, written) in paths.items()), key=lambda path: path[0])
        letters = []
        while chain:
            letter, chain = chain
            letters.append(letter)
        return "".join(reversed(letters))

    def words(self, word: str) -> list[str]:
        """The plain words that one space-separated word stands for."""
        word = SIGN_RUN.sub("", word).strip(OUTER)
        if word.isalpha() and not REPEATED.search(word):
            return [word]
        if not any(map(str.isalpha, word)):
            return []
        return self.restore(word).split()


def entries(word: str) -> list[str]:
    """The lexicon entries of a word: itself, ended by a space, and its beginnings."""
    return [word + " ", *[word[:n] for n in PREFIXES if len(word) >= n]]


class Scorer(dict):
    """Maps each space-separated word to the chance that it makes no text toxic."""

    def __init__(self, restorer: Restorer, lexicon: dict[str, float]):
        self.restorer, self.lexicon = restorer, lexicon

    def __missing__(self, word: str) -> float:
        clean = 1.0
        for plain in self.restorer.words(word):
            clean *= 1 - max(map(self.lexicon.get, entries(plain), [0.0] * 9))
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = clean
        return clean

    def score(self, text: str) -> float:
        clean = 1 - FLOOR
        for word in text_words(text, self.restorer):
            clean *= self[word]
        return 1 - clean


def text_words(text: str, restorer: Restorer) -> set[str]:
    """Distinct lower-case words; letters that stand alone in a row are joined if that reads better."""
    text = text.lower()
    words = set(text.split())
    for spaced in set(SPACED.findall(text)):
        words.update(restorer.restore(spaced).split())
    return words


def text_entries(text: str, restorer: Restorer) -> set[str]:
    return {entry for word in text_words(text, restorer) for plain in restorer.words(word) for entry in entries(plain)}


def count_entries(rows: DataFrame, likely, wanted=None) -> dict[str, int]:
    """In how many texts each entry stands; without ``wanted`` only those that reach MIN_TOXIC."""
    def count(batches):
        restorer, found = Restorer(likely.value), Counter()
        for batch in steps(batches):
            for text in texts(batch, "text"):
                own = text_entries(text, restorer)
                found.update(own & wanted.value if wanted else own)
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                         ["entry", "n"])
    counts = rows.select("text").mapInArrow(count, "entry string, n long").groupBy("entry").agg(F.sum("n").alias("n"))
    return {row.entry: row.n for row in (counts if wanted else counts.where(F.col("n") >= MIN_TOXIC)).collect()}


def choose_entries(toxic_docs: list[list[str]], clean: dict[str, int]) -> dict[str, float]:
    """Entries that together explain the toxic documents, best first, with their toxic share.

    A word that only happens to stand in some toxic documents explains none that
    a chosen entry does not explain already, and stays out.
    """
    places = defaultdict(list)
    for i, found in enumerate(toxic_docs):
        for entry in found:
            places[entry].append(i)
    precise = {entry: len(docs) / (len(docs) + clean.get(entry, 0)) for entry, docs in places.items()}
    left = {entry: len(docs) for entry, docs in places.items() if precise[entry] >= MIN_PRECISION}
    explained, chosen = set(), {}
    while left:
        entry = max(left, key=lambda entry: (left[entry], precise[entry], len(entry), entry))
        if left.pop(entry) < MIN_TOXIC:
            break
        n = len(places[entry])
        chosen[entry] = n / (n + clean.get(entry, 0) + PRIOR_DOCS)
        for i in places[entry]:
            if i not in explained:
                explained.add(i)
                for other in toxic_docs[i]:
                    if other in left:
                        left[other] -= 1
    return chosen


def learn_lexicon(docs: DataFrame, labels: DataFrame, likely, sample_rows: int) -> dict[str, float]:
    """Learn from at most ``sample_rows`` labelled documents, chosen by a hash of their id."""
    sample = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # ``sample_rows`` pairs of numbers
    toxic = rows.where("toxic = 1")
    known = docs.sparkSession.sparkContext.broadcast(frozenset(count_entries(toxic, likely)))
    clean = count_entries(rows.where("toxic = 0"), likely, known)
    # Rare among clean documents, so a toxic one of the sample keeps few of its entries.
    rare = docs.sparkSession.sparkContext.broadcast(frozenset(
        entry for entry in known.value if clean.get(entry, 0) * MIN_PRECISION <= sample_rows * (1 - MIN_PRECISION)))

    def found():
        restorer = Restorer(likely.value)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            own = [sorted(text_entries(text, restorer) & rare.value) for text in texts(batch, "text")]
            return pa.RecordBatch.from_arrays([pa.array(own, pa.list_(pa.string()))], ["entries"])
        return step
    return choose_entries([row.entries for row in toxic.select("text").mapInArrow(per_task(found), "entries array<string>").collect()], clean)


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) for every document.

    ``labels`` holds ``doc_id`` and ``toxic`` (1 or 0) of the documents to learn from.  The
    character model reads all of ``docs``; only ``text`` enters a score.  NULL and
    empty texts have the lowest score, as has every text if no entry can be
    learned.  Repeated rows stay; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    context = docs.sparkSession.sparkContext
    likely = context.broadcast(log_probabilities(count_trigrams(docs.withColumn("label", F.lit("")), [""]))[0])
    learned = context.broadcast(learn_lexicon(docs, labels, likely, sample_rows))

    def prepare():
        scorer = Scorer(Restorer(likely.value), learned.value)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            scores = [scorer.score(text) for text in texts(batch, "text")]
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])
        return step
    return docs.mapInArrow(per_task(prepare), "doc_id long, score double")
