"""The language of a text, decided first by family and then between the languages of that family.

Both levels are votes among linear support vector machines, one for each pair
of families and one for each pair of languages within a family, so that close
languages are told apart by machines that saw nothing else.  The features are
runs of one to three letters, hashed into buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from riskframe.llm.common import as_table, id_and_text, slices

#: Languages by family, as ISO 639-1 codes; any other code is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "iranian": "fa ku ps tg",
    "indic": "as bn gu hi mr ne or pa sa si ur",
    "dravidian": "kn ml ta te",
    "turkic": "az ba kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
    "malayic": "id jv ms su tl",
    "chinese": "yue zh",
}

BUCKETS = 1 << 13
STEP = 1 << 20  # characters hashed at a time
UNKNOWN = "und"


def family_of(lang: str) -> str:
    code = lang.lower().split("-")[0].split("_")[0]
    return next((family for family, codes in FAMILIES.items() if code in codes.split()), f"only {lang}")


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_runs(text: str) -> np.ndarray | None:
    """The shares of a text's hashed letter runs, as square roots, so that the squares add up to one; None without a letter."""
    counts, found = np.zeros(BUCKETS), False
    for start in range(0, len(text), STEP):
        codes = np.frombuffer(f" {text[start : start + STEP].lower()} ".encode("utf-32-le", "replace"), "<u4")
        known = _letters()[codes]
        found |= bool(known.any())
        # Whatever lies between words is one blank, and runs of letters may begin or end with it.
        codes = np.where(known, codes, 32)
        codes = codes[np.append(True, known[1:] | known[:-1])].astype(np.uint64)
        run = codes * np.uint64(0x9E3779B97F4A7C15)
        for size in range(1, 4):
            if size > 1:
                run = (run[:-1] ^ codes[size - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
            counts += np.bincount((run >> np.uint64(51)).astype(np.int64), minlength=BUCKETS)
    return np.sqrt(counts / counts.sum()).astype(np.float32) if found else None


@dataclass(frozen=True)
class Machines:
    """Linear machines between ``names``: a positive value votes for the first of a pair."""

    names: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The name with the most votes for each row, and how sure its closest vote was, from 0 to 1."""
        if len(self.names) < 2:
            return np.zeros(len(features), int), np.ones(len(features))
        margins = features @ self.weights + self.bias
        votes, closest = np.zeros((len(features), len(self.names))), np.full((len(features), len(self.names)), np.inf)
        for k, pair in enumerate(combinations(range(len(self.names)), 2)):
            for name, margin in zip(pair, (margins[:, k], -margins[:, k])):
                votes[:, name] += margin > 0
                closest[:, name] = np.minimum(closest[:, name], margin)
        # Equal votes go to the name whose closest vote was the surest.
        winner = (votes + 0.5 * np.tanh(closest / 10)).argmax(1)
        return winner, 1 / (1 + np.exp(-3 * np.clip(closest[np.arange(len(winner)), winner], -10, 10)))


@dataclass(frozen=True)
class LanguageModel:
    families: Machines
    languages: dict[str, Machines]

    def predict(self, features: np.ndarray) -> tuple[list[str], np.ndarray]:
        found, sure = self.families.decide(features)
        names = np.empty(len(features), object)
        for k, family in enumerate(self.families.names):
            rows = np.flatnonzero(found == k)
            if len(rows):
                machines = self.languages[family]
                winner, closest = machines.decide(features[rows])
                names[rows] = np.array(machines.names, object)[winner]
                sure[rows] = np.minimum(sure[rows], closest)
        return names.tolist(), sure


def fit_machine(features: np.ndarray, side: np.ndarray, *, penalty: float = 1e-4, rounds: int = 300) -> np.ndarray:
    """Weights and, last, the bias of a linear support vector machine with squared hinge loss; ``side`` is 1 or -1, and both sides weigh the same."""
    rows = np.hstack([features, np.ones((len(features), 1), np.float32)])
    share = np.where(side > 0, 0.5 / max((side > 0).sum(), 1), 0.5 / max((side < 0).sum(), 1)).astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    speed = 1.0
    for _ in range(rounds):  # accelerated descent; no row is longer than the square root of two, which bounds the slope's growth by four
        slope = -2 * ((share * side * np.maximum(0, 1 - side * (rows @ ahead))) @ rows) + penalty * ahead
        following = ahead - slope / (4 + penalty)
        speed, before = (1 + np.sqrt(1 + 4 * speed**2)) / 2, speed
        ahead = following + np.float32((before - 1) / speed) * (following - weights)
        weights = following
    return weights


def _fit_pair(rows: pa.Table) -> pa.Table:
    """One machine from the rows ``first, second, side, features`` of a pair."""
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(len(rows), -1)
    weights = fit_machine(features, rows["side"].to_numpy().astype(np.float32))
    return pa.table({"first": rows["first"][:1], "second": rows["second"][:1], "weights": [weights.tobytes()]})


def fit_languages(docs: DataFrame, *, max_per_language: int = 600, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from at most ``max_per_language`` documents of each language, chosen by hash of their id and text.

    Rows without a language, or whose text has no letter, are left out.  Each
    machine is fitted in a task of its own.  Without any row the model knows no language.
    """
    known = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"), F.xxhash64(id_col, text_col).alias("key"))
    # A share of each language that holds a few times the rows wanted goes on, so that their number doesn't grow with the corpus.
    # The shares are one row for each language, fewer than the model's machines.
    share = known.groupBy("lang").agg((F.lit(5.0 * max_per_language) / F.count("*")).alias("share"))
    likely = known.join(F.broadcast(share), "lang").where((F.pmod("key", F.lit(1 << 32)) < F.col("share") * (1 << 32)) & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.pmod("key", F.lit(1 << 32)), "key")
    chosen = likely.withColumn("place", F.row_number().over(order)).where(F.col("place") <= max_per_language)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [(lang, runs.tobytes()) for lang, text in zip(*(c.to_pylist() for c in batch.columns)) if (runs := letter_runs(text)) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.binary()))], ["lang", "features"])

    sample = as_table(chosen.select("lang", "text").mapInArrow(features, "lang string, features binary"), "languages")
    known = sorted(r.lang for r in sample.select("lang").distinct().collect())
    families: dict[str, list[str]] = {}
    for lang in known:
        families.setdefault(family_of(lang), []).append(lang)

    # Each language stands on one side of every pair that it or its family belongs to.
    sides = [(lang, *pair, 1 if family == pair[0] else -1) for pair in combinations(sorted(families), 2) for family in pair for lang in families[family]]
    sides += [(lang, *pair, 1 if lang == pair[0] else -1) for langs in families.values() for pair in combinations(langs, 2) for lang in pair]
    fitted = {}
    if sides:
        pairs = sample.sparkSession.createDataFrame(sides, "lang string, first string, second string, side int")
        machines = sample.join(F.broadcast(pairs), "lang").select("first", "second", "side", "features").groupBy("first", "second")
        fitted = {(m.first, m.second): np.frombuffer(m.weights, np.float32) for m in machines.applyInArrow(_fit_pair, "first string, second string, weights binary").collect()}

    def between(names: list[str]) -> Machines:
        weights = np.array([fitted[pair] for pair in combinations(names, 2)]).reshape(-1, BUCKETS + 1)
        return Machines(tuple(names), weights[:, :-1].T.copy(), weights[:, -1].copy())

    return LanguageModel(between(sorted(families)), {family: between(langs) for family, langs in families.items()})


def predict_languages(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang, score`` for each input row: the language of its whole text, and how sure the closest vote for it was.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the model knows no language.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs = [letter_runs(text) if model.families.names else None for text in batch.column(1).to_pylist()]
            told = [k for k, r in enumerate(runs) if r is not None]
            langs, sure = [UNKNOWN] * len(runs), np.zeros(len(runs))
            if told:
                names, sure[told] = model.predict(np.stack([runs[k] for k in told]))
                for k, name in zip(told, names):
                    langs[k] = name
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs), pa.array(sure)], ["doc_id", "lang", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(predict, "doc_id long, lang string, score double")
