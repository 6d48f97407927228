"""Token ids of whole texts, computed with the ``tokenizers`` library.

Texts repeat most of their words, and byte-pair encoding never merges across
a single space before a word.  So each task asks the library only once for
each distinct space-separated chunk and joins the remembered ids.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from struct import pack
# ASCII letters and the letters of Western European languages: always one word, whatever stands beside.
LETTERS = "".join(c for c in map(chr, range(0x41, 0x100)) if c.isalpha() and len(c.lower()) == 1 and c not in "\xaa\xb5\xba")
PUNCTUATION = r"!-&(-/:-@\[-`{-~"  # ASCII without the apostrophe, which joins contractions
PLAIN = re.compile(rf"[{LETTERS}{PUNCTUATION}](?:[{LETTERS}{PUNCTUATION}]|\n(?=[{LETTERS}{PUNCTUATION}]))*")
PIECE = re.compile(rf" ?[{LETTERS}]+| ?[{PUNCTUATION}]+|\n")
MAX_PIECES = 100_000
MARKS = 1 << 22
WORD_AND_MARKS = re.compile(rf"([{LETTERS}]+)([{PUNCTUATION}]*)")


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class ChunkEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens.

    Strings that look like special tokens are encoded as ordinary text.  The
    dictionary maps each chunk to its ids behind a space, from the second time on
    that it is met: most chunks never come back.  When it holds ``max_chunks`` chunks,
    it starts afresh, and the chunks it held are looked up once more before they are
    forgotten the next time.
    """

    def __init__(self, path: str, max_chunks: int = 250_000):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.spaces_matter = self.whole("a  b") != self.whole("a b")
        self.max_chunks = max_chunks
        self.older: dict[str, bytes | None] = {}
        self.met = bytearray(MARKS)  # by a chunk's hash
        self.pieces: dict[str, bytes] = {}
        # What the byte-pair model sees for each plain Latin letter, and for a space before it.
        self.letters = {ord(c): self.seen(c) for c in LETTERS}
        self.space = self.seen(" a").removesuffix(self.seen("a"))
        self.model = self.tokenizer.model

    def seen(self, text: str) -> str:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def word(self, word: str) -> bytes:
        """The ids of one run of letters, maybe behind a space."""
        seen = word.translate(self.letters)
        found = self.model.tokenize(self.space + seen[1:] if word[0] == " " else seen)
        return pack(f"<{len(found)}I", *[token.id for token in found])

    def piece(self, piece: str) -> bytes:
        """The remembered ids of one run of letters or of punctuation, maybe behind a space."""
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.word(piece) if piece[-1].isalpha() else self.whole(piece)
            if len(self.pieces) >= MAX_PIECES:
                self.pieces.clear()
            self.pieces[piece] = ids
        return ids

    def __missing__(self, chunk: str) -> bytes | None:
        if chunk in self.older:
            ids = self.older[chunk]
        elif match := WORD_AND_MARKS.fullmatch(chunk):
            ids = self[match[1]] + self.piece(match[2]) if match[2] else self.word(" " + chunk)
        elif PLAIN.fullmatch(chunk):
            ids = b"".join(map(self.piece, PIECE.findall(" " + chunk)))
        elif self.spaces_matter and (not chunk or chunk[0].isspace()):
            ids = None  # a run of white space is cut by what stands around it
        else:
            ids = self.whole(" " + chunk)
        mark = hash(chunk) & (MARKS - 1)
        if not self.met[mark]:
            self.met[mark] = 1
            return ids
        if len(self) >= self.max_chunks:
            self.older = dict(self)
            self.clear()
            self.met = bytearray(MARKS)
        self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        chunks = text.split(" ")
        head = chunks.pop(0)
        first = b"".join(map(self.piece, PIECE.findall(head))) if PLAIN.fullmatch(head) else self.whole(head)
        try:
            return first + b"".join(map(self.__getitem__, chunks))
        except TypeError:
            return self.whole(text)


@lru_cache(maxsize=2)
def chunk_encoder(path: str, max_chunks: int = 250_000) -> ChunkEncoder:
    """One encoder per Python worker and file, kept from task to task."""
    return ChunkEncoder(path, max_chunks)
