"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its words and their beginnings, hashed into buckets.
Besides a weight for each bucket the model learns a short vector, whose
products weigh pairs of terms that occur together, such as an insult beside
the mention of a group; a sum of single weights misses those.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from riskframe.llm.common import id_and_text, slices

BUCKETS = 1 << 20
BEGINNINGS = (4, 5, 6)  # lengths of word beginnings that are terms too, for inflected forms
PUNCTUATION = str.maketrans({c: " " for c in map(chr, range(33, 127)) if not c.isalnum()})


def terms_of(word: str) -> tuple[int, ...]:
    """Hash buckets of a word and of its beginnings."""
    return tuple(zlib.crc32(t.encode()) % BUCKETS for t in (word, *(f"{word[:n]}~" for n in BEGINNINGS if len(word) >= n)))


def words_of(text: str) -> set[str]:
    return set(text.lower().translate(PUNCTUATION).split())


@dataclass
class FactorizationMachine:
    """``bias``, and for each of the selected hash buckets a weight and a vector."""

    bias: float
    buckets: dict[int, int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    vectors: np.ndarray = field(default_factory=lambda: np.zeros((0, 1)))

    def score(self, present: list[int]) -> float:
        """Probability of the positive class, given the selected terms that occur."""
        v = self.vectors[present]
        total = self.bias + self.weights[present].sum() + 0.5 * (v.sum(0) ** 2 - (v**2).sum(0)).sum()
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_factorization_machine(
    rows: list[np.ndarray], labels: np.ndarray, *, factors: int = 4, epochs: int = 30, rate: float = 0.05, penalty: float = 1e-3, seed: int = 7
) -> FactorizationMachine:
    """Fit on sorted bucket numbers for each text and labels 0 or 1.

    Only buckets whose presence goes with the label are learned (chi-squared
    of 15 or more, in three texts or more).  Without rows of both classes the model is the
    smoothed share of positives.
    """
    n, positive = len(labels), float(labels.sum())
    model = FactorizationMachine(float(np.log((positive + 1) / (n - positive + 9))))
    if not 0 < positive < n:
        return model
    owner, flat = np.repeat(np.arange(n), [len(r) for r in rows]), np.concatenate(rows)
    seen = np.bincount(flat, minlength=BUCKETS).astype(float)
    with_label = np.bincount(flat, labels[owner], minlength=BUCKETS)
    expected = seen * positive / n
    with np.errstate(divide="ignore", invalid="ignore"):
        chi = (with_label - expected) ** 2 / (expected * (1 - positive / n) * (1 - seen / n))
    chosen = np.flatnonzero((seen >= 3) & (chi >= 15))
    if not len(chosen):
        return model
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))
    held = place[flat] >= 0
    owner, flat = owner[held], place[flat[held]]
    bounds = np.searchsorted(owner, np.arange(n + 1))

    rng = np.random.default_rng(seed)
    table = np.hstack([np.zeros((len(chosen), 1)), rng.normal(0, 0.05, (len(chosen), factors))])  # weight, then vector
    bias, step = model.bias, 0
    mean, square = np.zeros_like(table), np.zeros_like(table)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(n), max(1, n // 512)):
            sizes = bounds[batch + 1] - bounds[batch]
            row = np.repeat(np.arange(len(batch)), sizes)
            term = flat[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(bounds[batch], sizes)]
            values = table[term]
            sums = np.stack([np.bincount(row, values[:, k], len(batch)) for k in range(factors + 1)], 1)
            squares = np.bincount(row, (values[:, 1:] ** 2).sum(1), len(batch))
            logit = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares)
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[batch]) / len(batch)
            slope = error[row, None] * np.hstack([np.ones((len(term), 1)), sums[row, 1:] - values[:, 1:]])
            gradient = np.stack([np.bincount(term, slope[:, k], len(chosen)) for k in range(factors + 1)], 1) + penalty * table / len(batch)
            step += 1
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            table -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            bias -= rate * error.sum()
    return FactorizationMachine(float(bias), {int(b): k for k, b in enumerate(chosen)}, table[:, 0].copy(), table[:, 1:].copy())


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, max_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> FactorizationMachine:
    """Learn from at most ``max_rows`` labelled documents, chosen by hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``; rows in which either is null or
    ``toxic`` is neither 0 nor 1 are left out, and of repeated ids the highest label counts.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    chosen = id_and_text(docs, id_col, text_col).join(F.broadcast(sample), "doc_id").select("toxic", "text")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [sorted({b for w in words_of(t) for b in terms_of(w)}) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["toxic", "terms"])

    table = chosen.mapInArrow(terms, "toxic int, terms array<int>").toArrow()
    rows = [np.asarray(r.values, dtype=np.int64) for r in table["terms"]]
    return fit_factorization_machine(rows, table["toxic"].to_numpy().astype(float))


class _SelectedTerms(dict):
    """The model's terms in each word, remembered."""

    def __init__(self, buckets: dict[int, int]):
        self.buckets = buckets

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > 300_000:
            self.clear()
        self[word] = known = tuple(self.buckets[b] for b in terms_of(word) if b in self.buckets)
        return known


def score_toxicity(docs: DataFrame, model: FactorizationMachine, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: one row ``doc_id, score`` for each input row; null and empty texts get the score of a text without terms."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        selected = _SelectedTerms(model.buckets)
        for batch in slices(batches):
            found = [model.score(sorted(set().union(*map(selected.__getitem__, words_of(t))))) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["doc_id", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(score, "doc_id long, score double")
