"""Finds credentials by known patterns and by their inferred format.

Patterns find keyword assignments, access keys and long hexadecimal strings.
The credentials found that way are labelled examples: from a bounded sample
of each kind a prefix tree is built, and states whose continuations are
statistically compatible are merged into a probabilistic automaton.  Every
other long token of every text is then scored by the automata, so a
credential without its keyword or in an unusual place is found as well.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from riskframe.llm.common import as_table, id_and_text, slices

#: Kinds of pattern spans, in the order in which spans that start together are listed.
ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "format")

#: Tokens that the automata score: long runs with a digit and a letter, without sentence punctuation.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{12,}")

SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
SPANS = "doc_id long, spans array<struct<kind:string,start:long,end:long,score:double>>"


def pattern_spans(text: str) -> list[tuple[str, int, int, int]]:
    """Spans ``(kind, start, end, start of the credential itself)`` of the patterns, leftmost and non-overlapping for each kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span(), m.start(1)) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), m.start()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), m.start()) for m in HEX.finditer(text)]
    return found


def letter(char: str) -> str:
    """The symbol class that stands for a character in the automata."""
    if char.isdigit():
        return "9"
    if char.isalpha():
        return ("f" if char in "abcdef" else "z") if char.islower() else ("F" if char in "ABCDEF" else "Z")
    return char


#: How many characters share a symbol; all others stand for themselves.
CLASS_SIZE = {"9": 10, "f": 6, "z": 20, "F": 6, "Z": 20}
END = ""


class FormatAutomaton:
    """A probabilistic automaton inferred from example strings by merging compatible prefix-tree states.

    Two states are compatible when the shares of each next symbol, and of
    ending, differ by no more than Hoeffding's bound at level ``alpha``, here
    and in all states that a merge would join.
    """

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.alpha = alpha
        self.next: list[dict[str, int]] = [{}]
        self.count: list[Counter] = [Counter()]
        for example in sorted(examples):
            state = 0
            for symbol in map(letter, example):
                self.count[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.count.append(Counter())
                state = self.next[state][symbol]
            self.count[state][END] += 1
        self._merge_states()

    def _alike(self, a: int, b: int) -> bool:
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            n, m = self.count[a].total(), self.count[b].total()
            if not n or not m:
                continue
            bound = math.sqrt(0.5 * math.log(2 / self.alpha)) * (n**-0.5 + m**-0.5)
            if any(abs(self.count[a][s] / n - self.count[b][s] / m) > bound for s in self.count[a].keys() | self.count[b].keys()):
                return False
            stack += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys() if self.next[a][s] != self.next[b][s]]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add a state that is still the root of a plain tree, and all below it, to ``into``."""
        stack = [(into, tree)]
        while stack:
            into, tree = stack.pop()
            self.count[into].update(self.count[tree])
            for symbol, child in self.next[tree].items():
                if symbol in self.next[into]:
                    stack.append((self.next[into][symbol], child))
                else:
                    self.next[into][symbol] = child

    def _merge_states(self) -> None:
        settled = [0]
        while True:
            border = [(state, symbol, child) for state in settled for symbol, child in sorted(self.next[state].items()) if child not in settled]
            if not border:
                break
            state, symbol, child = border[0]
            same = next((s for s in settled if self._alike(s, child)), None)
            if same is None:
                settled.append(child)
            else:
                self.next[state][symbol] = same
                self._fold(same, child)
        number = {state: k for k, state in enumerate(settled)}
        self.next = [{symbol: number[child] for symbol, child in self.next[state].items()} for state in settled]
        self.count = [self.count[state] for state in settled]

    def score(self, text: str) -> float:
        """Mean log2 likelihood of a character under the format; minus infinity if the format excludes the text."""
        state, total = 0, 0.0
        for symbol in map(letter, text):
            if symbol not in self.next[state]:
                return -math.inf
            total += math.log2(self.count[state][symbol] / self.count[state].total() / CLASS_SIZE.get(symbol, 1))
            state = self.next[state][symbol]
        ends = self.count[state][END]
        return (total + math.log2(ends / self.count[state].total())) / (len(text) + 1) if ends else -math.inf


class CredentialFormats:
    """One automaton and acceptance level for each kind of labelled credential.

    The level lies ``margin`` bits below the score that 99 % of the examples reach.
    """

    def __init__(self, examples: dict[str, list[str]], margin: float = 0.1):
        self.formats = []
        for kind in sorted(examples):
            automaton = FormatAutomaton(examples[kind])
            scores = sorted(automaton.score(x) for x in examples[kind])
            self.formats.append((automaton, scores[len(scores) // 100] - margin))

    def score(self, token: str) -> float:
        """The likelihood ratio to the nearest acceptance level as log2 for each character; 0 or more means a credential."""
        return max((automaton.score(token) - level for automaton, level in self.formats), default=-math.inf)


def labelled_credentials(docs: DataFrame, per_kind: int) -> dict[str, list[str]]:
    """At most ``per_kind`` different credentials of each kind among all pattern spans, chosen by hash."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = {(kind, text[inner:end]) for text in batch.column(1).to_pylist() for kind, _, end, inner in pattern_spans(text) if end - inner <= 256}
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.string()), pa.array([v for _, v in found], pa.string())], ["kind", "value"])

    found = as_table(docs.mapInArrow(collect, "kind string, value string").distinct(), "credentials")
    examples = defaultdict(list)
    for kind in KINDS[:-1]:
        for row in found.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(per_kind).collect():
            examples[kind].append(row["value"])
    return dict(examples)


def credential_spans(text: str, formats: CredentialFormats) -> list[dict]:
    """Pattern spans, and spans of other tokens that have the format of a credential, by start and kind."""
    known = pattern_spans(text)
    spans = [{"kind": kind, "start": start, "end": end, "score": None} for kind, start, end, _ in known]
    places = sorted((start, end) for _, start, end, _ in known)
    starts, ends = [start for start, _ in places], [0, *accumulate((end for _, end in places), max)]
    for m in CANDIDATE.finditer(text):
        if ends[bisect_left(starts, m.end())] <= m.start():  # no span that starts before its end reaches it
            score = formats.score(m[0])
            if score >= 0:
                spans.append({"kind": "format", "start": m.start(), "end": m.end(), "score": score})
    return sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"])))


def redact(text: str, spans: list[dict], mark: str) -> str:
    """The text with each stretch covered by spans replaced by ``mark``."""
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done : span["start"]], mark]
        done = max(done, span["end"])
    return "".join(parts) + text[done:]


def find_secrets(docs: DataFrame, *, examples: dict[str, list[str]] | None = None, per_kind: int = 1000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the credentials in every whole text.

    Returns one row for each input row: ``doc_id`` and ``spans``, sorted by
    start and kind, in code points with exclusive ends.  Kinds are ``assign``,
    ``access`` and ``hex`` for the patterns and ``format`` for tokens that only
    the inferred formats find; those overlap no pattern span.  ``score`` is
    null for pattern spans.  Null and empty texts have no spans.

    ``examples`` gives labelled credentials by kind; by default they are at
    most ``per_kind`` of each kind from the documents themselves.  Without any
    example only the patterns apply.
    """
    source = id_and_text(docs, id_col, text_col)
    formats = CredentialFormats(labelled_credentials(source, per_kind) if examples is None else examples)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([credential_spans(t, formats) for t in batch.column(1).to_pylist()], SPAN_TYPE)], ["doc_id", "spans"])

    return source.mapInArrow(scan, SPANS)


def redact_secrets(docs: DataFrame, *, mark: str = "[secret]", per_kind: int = 1000, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with every credential in ``text_col`` replaced by ``mark``; null texts stay null."""
    formats = CredentialFormats(labelled_credentials(docs.select(F.lit(0), F.coalesce(text_col, F.lit("")).alias("text")), per_kind))
    place = docs.columns.index(text_col)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t if t is None else redact(t, credential_spans(t, formats), mark) for t in batch.column(place).to_pylist()]
            columns = [*batch.columns[:place], pa.array(texts, pa.string()), *batch.columns[place + 1 :]]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(replace, docs.schema)
