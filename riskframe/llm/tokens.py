"""Fast, exact token ids for a word-based byte-pair vocabulary."""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

#: Words of these characters are lower-cased and split alike by Python and by the tokenizer; all others go to the tokenizer whole.
PLAIN_WORD = re.compile(r"[!-~¡«»¿-ÿ]+")

#: The vocabulary's split pattern, for plain words.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w]|_)+")


def read_vocabulary(path: str) -> str:
    """The tokenizer file's text, read once where the job starts and sent to the tasks with their code."""
    return Path(path).read_text(encoding="utf-8")


#: The character by which the vocabulary writes each byte: itself where it is printable in Latin-1, else the next free one from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


class WordEncoder(dict):
    """Token ids of white-space separated words, each as little-endian 32-bit bytes.

    The vocabulary drops white space and never joins across it, so a text's
    ids are its words' ids in order.  Words and their pieces are remembered,
    up to ``limit`` each.
    """

    def __init__(self, vocabulary: str, limit: int = 700_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.limit, self.pieces = self.tokenizer.model, limit, {}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if "<|" in text or not PLAIN_WORD.fullmatch(text):
            ids = self._whole(text)
        else:
            ids = b"".join(self.pieces.get(p) or self._piece(p) for p in PIECES.findall(text.lower()))
        self[word] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        written = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(written)])
        self.pieces[piece] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole text in UTF-8."""
        if len(self) > self.limit:
            self.clear()
        if len(self.pieces) > self.limit:
            self.pieces.clear()
        return b"".join(map(self.__getitem__, text.split()))

    def decode(self, ids: bytes) -> str:
        """The tokenizer's text for these ids, special tokens included."""
        return self.tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return WordEncoder(vocabulary)
