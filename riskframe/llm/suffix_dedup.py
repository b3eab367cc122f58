"""Removes byte strings that occur more than once, by blockwise suffix sorting.

The suffixes that may start a repeated string are sorted one bucket at a time.
Sorting them in full would take the memory of a suffix array; instead only
every eighth suffix, counted from its anchor, is ranked deeply.  As equal
strings lie at equal distances from equal anchors, this sample covers all
differences that occur: two suffixes with the same first eight bytes are told
apart by the ranks of the sampled suffixes next to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.common import id_and_text, slices
from riskframe.llm.recurrence import Symbols, Zone, keyed, merged, recurring_spans, without

PERIOD = 8  # bytes between sampled suffixes


def _ranks(*columns: np.ndarray) -> np.ndarray:
    """The rank of each row of columns among the different rows."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    for column in columns:
        new[1:] |= np.diff(column[order]) != 0
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def repeated_strings(zones: list[Zone], length: int) -> list[tuple[int, int, int]]:
    """``(text_key, start, end)`` for runs of starts whose strings of ``length`` bytes occur twice or more in the zones."""
    if not zones:
        return []
    # Zones one after the other, with the anchor of each on a multiple of the period.
    places, at = [], 0
    for zone in zones:
        at += (-at - zone.anchor) % PERIOD
        places.append(at)
        at += len(zone.content)
    block = bytearray(at + length + 2 * PERIOD)
    for zone, place in zip(zones, places):
        block[place : place + len(zone.content)] = zone.content
    first = np.ndarray((len(block) - 7,), ">u8", block, strides=(1,)).astype(np.uint64)

    # Ranks of the sampled suffixes up to the longest multiple of the period that fits behind any offset.
    depth = (length // PERIOD - 1) * PERIOD if length % PERIOD < PERIOD - 1 else length // PERIOD * PERIOD
    sample = _ranks(first[::PERIOD])
    reached = PERIOD
    while reached < depth:
        step = min(reached, depth - reached) // PERIOD
        sample = _ranks(sample, np.append(sample[step:], np.full(step, -1)))
        reached += step * PERIOD

    counts = np.array([len(z.content) - length + 1 for z in zones])
    owner = np.repeat(np.arange(len(zones)), counts)
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.array(places)[owner] + inside
    # Head, sampled suffix and tail together span the string without a gap; equal strings have the sample equally far ahead.
    ahead = -starts % PERIOD
    rank = _ranks(ahead, first[starts], sample[(starts + ahead) // PERIOD], first[starts + length - 2 * PERIOD], first[starts + length - PERIOD])
    again = np.bincount(rank)[rank] > 1

    change = np.flatnonzero(np.diff(owner * 2 + again, prepend=-1))
    stop = np.append(change[1:], len(owner))
    return [
        (zones[owner[a]].text_key, zones[owner[a]].start + int(inside[a]), zones[owner[a]].start + int(inside[b - 1]) + length)
        for a, b in zip(change.tolist(), stop.tolist())
        if again[a]
    ]


def remove_repeated_strings(docs: DataFrame, *, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else in the texts.

    Returns one row for each input row: ``doc_id``, ``n_bytes`` of the text in
    UTF-8, ``removed`` (start and end of each maximal removed run) and
    ``kept``, the bytes left.  All strings are judged on the input, so every
    occurrence goes.  Null and empty texts have no bytes.  A repeated row
    repeats its strings.  ``length`` must be 64 or more.
    """
    if length < 64:
        raise ValueError("length must be 64 bytes or more")
    texts = keyed(id_and_text(docs, id_col, text_col))
    spans = recurring_spans(texts, Symbols(str.encode, 1, length, 32), lambda zones: repeated_strings(zones, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data = [t.encode() for t in batch.column(1).to_pylist()]
            runs = [merged(s) for s in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(d) for d in data], pa.int64()),
                    pa.array([[{"start": a, "end": b} for a, b in r] for r in runs], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array([b"".join(without(d, r)) for d, r in zip(data, runs)], pa.binary()),
                ],
                ["doc_id", "n_bytes", "removed", "kept"],
            )

    joined = texts.join(spans, "text_key", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
