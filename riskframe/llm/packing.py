"""Packs tokenized documents into training sequences by minimum bin slack.

Each task packs the documents it reads; nothing is shuffled.  Whole windows
of long documents become sequences at once.  The rest of each document waits
in a pool of bounded size, from which windows are filled: the longest rest
goes in first, then a subset-sum search over a bitset of reachable sums picks
the multiset of remaining lengths that comes closest to the window.  What
little is still free takes the start of one more rest, so every window is
full.  A task's last tokens go to sequences whose lengths are powers of two,
which need no padding either.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from riskframe.llm.common import id_and_text, slices
from riskframe.llm.tokens import word_encoder

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
TYPES = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())])


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of ``counts`` (length: how many there are) whose sum comes closest to ``capacity`` from below."""
    reach, limit, steps = 1, (1 << capacity + 1) - 1, []
    for length in sorted(counts, reverse=True):
        left, many = counts[length], 1
        while left and length * min(many, left) <= capacity:
            many = min(many, left)
            steps.append((length, many, reach))
            reach |= reach << length * many & limit
            left, many = left - many, many * 2
        if reach >> capacity & 1:
            break
    total, chosen = reach.bit_length() - 1, defaultdict(int)
    for length, many, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += many
            total -= length * many
    return dict(chosen)


class Packer:
    """Packs pieces ``(doc_id, start, ids, doc_tokens)``, with 4 bytes for each id, into sequences of ``window`` tokens."""

    def __init__(self, window: int, first_sequence: int, pool: int):
        self.window, self.sequence, self.pool = window, first_sequence, pool
        self.rests: dict[int, list[tuple]] = defaultdict(list)
        self.waiting, self.rows = 0, []

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            length = len(ids) // 4
            self.rows.append((doc_id, start, length, doc_tokens, self.sequence, offset, ids))
            offset += length
        self.sequence += 1

    def _keep(self, piece: tuple) -> None:
        self.rests[len(piece[2]) // 4].append(piece)
        self.waiting += 1

    def _take(self, length: int) -> tuple:
        pieces = self.rests[length]
        piece = pieces.pop()
        if not pieces:
            del self.rests[length]
        self.waiting -= 1
        return piece

    def _cut(self, length: int, tokens: int) -> tuple:
        """The first ``tokens`` of a rest of ``length``; what is left of it waits again."""
        doc_id, start, ids, doc_tokens = self._take(length)
        if tokens < length:
            self._keep((doc_id, start + tokens, ids[4 * tokens :], doc_tokens))
        return doc_id, start, ids[: 4 * tokens], doc_tokens

    def add(self, doc_id: int, ids: bytes) -> None:
        total, step = len(ids) // 4, 4 * self.window
        whole = total // self.window
        for k in range(whole):
            self._emit([(doc_id, k * self.window, ids[k * step : (k + 1) * step], total)])
        if whole * self.window < total:
            self._keep((doc_id, whole * self.window, ids[whole * step :], total))
        if self.waiting > self.pool:
            self.fill(self.pool // 2)

    def fill(self, down_to: int = 0) -> None:
        """Fill windows until at most ``down_to`` rests wait."""
        while self.waiting > down_to:
            pieces = [self._take(max(self.rests))]
            free = self.window - len(pieces[0][2]) // 4
            for length, many in closest_fill({k: len(v) for k, v in self.rests.items()}, free).items():
                pieces += [self._take(length) for _ in range(many)]
                free -= length * many
            if free and self.rests:
                pieces.append(self._cut(min(k for k in self.rests if k > free), free))
                free = 0
            if free:
                self._last(pieces)
            else:
                self._emit(pieces)

    def _last(self, pieces: list[tuple]) -> None:
        """Put the last pieces, which fill no window, into sequences as long as the powers of two in their sum."""
        for piece in pieces:
            self._keep(piece)
        total = sum(len(piece[2]) // 4 for piece in pieces)
        while total:
            free, sequence = 1 << total.bit_length() - 1, []
            total -= free
            while free:
                length = max(self.rests)
                sequence.append(self._cut(length, min(length, free)))
                free -= min(length, free)
            self._emit(sequence)


def pack_documents(
    docs: DataFrame, vocabulary: str, *, end_id: int, window: int = 4096, pool: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize every whole text, end it with ``end_id`` and pack all documents into sequences of ``window`` tokens.

    Returns one row for each piece: ``doc_id``, ``start`` (the document's
    tokens before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    in the sequence and ``ids`` (little-endian 32-bit).  A null or empty text
    is one ``end_id``; repeated rows are packed as often as they occur.
    ``pool`` bounds the document rests a task holds; all of them are packed.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(vocabulary), end_id.to_bytes(4, "little")
        packer = Packer(window, TaskContext.get().partitionId() << 40, pool)

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * len(TYPES)
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, TYPES)], schema=TYPES)

        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                packer.add(doc_id, encoder.encode(text.encode()) + end)
            yield rows()
        packer.fill()
        yield rows()

    return id_and_text(docs, id_col, text_col).mapInArrow(pack, SCHEMA)
