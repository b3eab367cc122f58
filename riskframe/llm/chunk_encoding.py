"""Byte-pair encoding and decoding that reuses chunks shared between documents.

Texts are cut where a rolling hash of the last eight bytes says so, so equal
passages in different documents fall into equal chunks.  A worker encodes and
decodes a chunk once and remembers it.  A cut may fall inside a word, even
inside a character: the bytes around a join are encoded again, over as many
chunks as it takes, until both ends lie at white space.  There the tokens
agree exactly with those of the whole text, as no token spans white space.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.common import id_and_text, slices
from riskframe.llm.tokens import WordEncoder, word_encoder

SCHEMA = "doc_id long, ids binary, decoded string"
WHITE = frozenset(b"\x20\x09\x0a\x0b\x0c\x0d")


def cut_points(text: bytes, mean_chunk: int) -> list[int]:
    """Where to cut: after each eight bytes whose hash falls below one in ``mean_chunk``."""
    if len(text) < 8:
        return []
    windows = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    mixed = windows * np.uint64(0x9E3779B97F4A7C15)
    return (np.flatnonzero(mixed < np.uint64(2**64 // mean_chunk)) + 8).tolist()


class ChunkEncoder:
    """Encodes texts chunk by chunk; ``limit`` chunks are remembered, the least recently used go first."""

    def __init__(self, words: WordEncoder, mean_chunk: int = 1024, limit: int = 16_384):
        self.words, self.mean_chunk, self.limit = words, mean_chunk, limit
        self.chunks: OrderedDict[bytes, tuple] = OrderedDict()

    def _chunk(self, chunk: bytes) -> tuple[bytes, bytes, str, bytes] | None:
        """Bytes up to the first white space, ids and text of the whole words after it, and bytes after the last white space."""
        known = self.chunks.get(chunk, self)
        if known is not self:
            self.chunks.move_to_end(chunk)
            return known
        parts = chunk.split()
        head = b"" if chunk[0] in WHITE else parts.pop(0)
        if len(head) == len(chunk):
            known = None  # no white space: all of it belongs to one word
        else:
            tail = b"" if chunk[-1] in WHITE else parts.pop()
            body = b"".join(map(self.words.__getitem__, parts))
            known = head, body, self.words.decode(body), tail
        self.chunks[chunk] = known
        if len(self.chunks) > self.limit:
            self.chunks.popitem(last=False)
        return known

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids as little-endian 32-bit bytes, and the text they decode to."""
        data = text.encode()
        cuts = [0, *cut_points(data, self.mean_chunk), len(data)]
        ids, decoded, open_word = [], [], b""

        def close() -> None:
            joined = self.words.encode(open_word)
            if joined:
                ids.append(joined)
                decoded.append(self.words.decode(joined))

        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            parts = self._chunk(data[start:end])
            if parts is None:
                open_word += data[start:end]
                continue
            head, body, body_text, tail = parts
            open_word += head
            close()
            if body:
                ids.append(body)
                decoded.append(body_text)
            open_word = tail
        close()
        return b"".join(ids), " ".join(decoded)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str, mean_chunk: int) -> ChunkEncoder:
    return ChunkEncoder(word_encoder(vocabulary), mean_chunk)


def encode_documents(docs: DataFrame, vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text", mean_chunk: int = 1024) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns one row for each input row: ``doc_id``, ``ids`` (little-endian
    32-bit token ids) and ``decoded``.  A null or empty text has no ids and
    decodes to the empty text; repeated rows give repeated results.
    ``vocabulary`` is the content of the tokenizer file.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary, mean_chunk)
        for batch in slices(batches):
            done = [encoder.encode(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in done], pa.binary()), pa.array([x[1] for x in done], pa.string())],
                ["doc_id", "ids", "decoded"],
            )

    return id_and_text(docs, id_col, text_col).mapInArrow(encode, SCHEMA)
