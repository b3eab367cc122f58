"""Removes passages of words that recur, located by hashes and Aho-Corasick automata.

Stretches that recur as a whole are found by their hashes.  Different stretches
around the same words are dealt into shards by content, one of each kind.  Each
shard first confirms which phrases recur, compiles them into an automaton and
streams its stretches through it, which locates every occurrence in them.
Where very many different stretches share their words, phrases are counted by
hash instead.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from riskframe.llm.common import id_and_text, slices
from riskframe.llm.near_dedup import GOLDEN
from riskframe.llm.recurrence import Symbols, Zone, keyed, merged, recurring_spans, without


def word_codes(text: str) -> bytes:
    """A 64-bit hash of each word, one after the other."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.encode().split()), "<u8").tobytes()


def phrase_hashes(codes: np.ndarray, words: int) -> np.ndarray:
    """A polynomial hash, modulo 2 to the power of 64, of each run of so many words."""
    powers = np.cumprod(np.full(len(codes), GOLDEN))
    inverses = np.cumprod(np.full(len(codes), pow(int(GOLDEN), -1, 2**64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers)])
    return (sums[words:] - sums[:-words]) * inverses[: len(codes) - words + 1]


def recurring_phrases(zones: list[Zone], words: int) -> list[tuple[int, int, int]]:
    """``(text_key, start, end)`` for every place of a phrase of so many words that occurs twice or more in the zones."""
    if not zones:
        return []
    codes = np.frombuffer(b"".join(z.content for z in zones), "<u8")
    lengths = [len(z.content) // 8 for z in zones]
    ends = np.cumsum(lengths)
    # Only phrases whose hash occurs twice can recur; those are compared in full.
    inside = np.concatenate([np.arange(end - length, end - words + 1) for length, end in zip(lengths, ends)])
    _, which, times = np.unique(phrase_hashes(codes, words)[inside], return_inverse=True, return_counts=True)
    begins = inside[times[which] > 1]
    if not len(begins):
        return []
    # Each word of these phrases becomes one character, and all others the same one, as there are only a million characters.
    change = np.bincount(begins, minlength=len(codes) + 1) - np.bincount(begins + words, minlength=len(codes) + 1)
    recurs = np.cumsum(change[:-1]) > 0
    numbers = np.ones(len(codes), "<u4")
    numbers[recurs] = np.unique(codes[recurs], return_inverse=True)[1] + 2
    numbers[numbers >= 0xD800] += 0x800  # surrogates aren't characters
    stream = numbers.tobytes().decode("utf-32-le")
    texts = [stream[end - length : end] for length, end in zip(lengths, ends)]
    seen = Counter(stream[k : k + words] for k in begins.tolist())
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase, times in seen.items():
        if times > 1:
            automaton.add_word(phrase)
    if not len(automaton):
        return []
    automaton.make_automaton()
    return [(z.text_key, z.start + last + 1 - words, z.start + last + 1) for z, text in zip(zones, texts) for last, _ in automaton.iter(text)]


def remove_recurring_passages(docs: DataFrame, *, words: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word covered by ``words`` consecutive words that also start anywhere else in the texts.

    Returns one row for each input row: ``doc_id``, ``n_words``, ``removed``
    (first word and end of each maximal removed run) and ``kept``, the words
    left, joined by single spaces.  All passages are judged on the input, so
    every occurrence goes.  Null and empty texts have no words.  A repeated row
    repeats its passages.  ``words`` must be 9 or more.
    """
    if words < 9:
        raise ValueError("a passage must have 9 words or more")
    texts = keyed(id_and_text(docs, id_col, text_col))
    spans = recurring_spans(texts, Symbols(word_codes, 8, words, 8), lambda zones: recurring_phrases(zones, words))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            split = [t.encode().split() for t in batch.column(1).to_pylist()]
            runs = [merged(s) for s in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(w) for w in split], pa.int64()),
                    pa.array([[{"start": a, "end": b} for a, b in r] for r in runs], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array([b" ".join(w for part in without(s, r) for w in part).decode() for s, r in zip(split, runs)], pa.string()),
                ],
                ["doc_id", "n_words", "removed", "kept"],
            )

    joined = texts.join(spans, "text_key", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_words long, removed array<struct<start:long,end:long>>, kept string")
