"""Finds licence notices through a positional index of their rarest words.

Sentences of licences, from their openings, conditions and disclaimers, are
templates, indexed by word and position.  Of the licence words that a text
holds, only those rarest over all documents are looked up: as many as a place
of the template cannot do without.  Their postings are intersected by relative
position, and the template is compared where enough of them agree.  It counts
as found where enough of its weight matches and each of its mandatory phrases
stands in that place.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Set

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from riskframe.llm.common import id_and_text, slices

#: Phrases that label a text wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Sentences of common licences and their notices: label, sentence, mandatory phrases.
TEMPLATES = (
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license", ("affero general public license",)),
    ("apache-2.0", "licensed under the apache license version 2 0", ("apache license",)),
    ("apache-2.0", "software distributed under the license is distributed on an as is basis without warranties or conditions of any kind", ("as is basis",)),
    ("apache-2.0", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license", ("each contributor hereby grants",)),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ("source and binary forms",)),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer", ("redistributions of source code",)),
    ("bsd", "nor the names of its contributors may be used to endorse or promote products derived from this software", ("endorse or promote products",)),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation", ("person or organization",)),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", ("creative commons attribution",)),
    ("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international", ("attribution noncommercial",)),
    ("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international", ("attribution sharealike",)),
    ("cc0-1.0", "the person who associated a work with this deed has dedicated the work to the public domain", ("public domain",)),
    ("cc0-1.0", "creative commons cc0 1 0 universal", ("cc0 1 0",)),
    ("epl", "made available under the terms of the eclipse public license", ("eclipse public license",)),
    ("gpl", "this work is licensed under the gnu general public license version 3", ("gnu general public license",)),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", ("general public license",)),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ("with or without fee",)),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license", ("lesser general public license",)),
    ("mit", "released under the mit license", ("mit license",)),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ("permission is hereby granted",)),
    ("mit", "this permission notice shall be included in all copies or substantial portions of the software", ("substantial portions of the software",)),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    ("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software", ("authors be held liable",)),
)

#: Every ASCII character but digits and letters separates words.
SEPARATORS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

PLACES = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("score", pa.float64())]))
SCHEMA = "doc_id long, n_words long, phrases array<struct<label:string,start:long,score:double>>, notices array<struct<label:string,start:long,score:double>>"


def words_of(text: str) -> list[bytes]:
    """Words in UTF-8: runs of digits, letters (A-Z in lower case) and characters beyond ASCII."""
    return text.encode().lower().translate(SEPARATORS).split()


def phrase_places(words: list[bytes]) -> list[dict]:
    """Every place, by word, where a phrase of ``PHRASES`` stands."""
    line, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in PHRASES.items():
        wanted = f" {phrase} ".encode()
        at, counted, word = line.find(wanted), 0, 0
        while at >= 0:
            word += line.count(b" ", counted, at)
            counted = at
            found.append({"label": label, "start": word, "score": 1.0})
            at = line.find(wanted, at + 1)
    return sorted(found, key=lambda p: (p["start"], p["label"]))


def word_frequencies(source: DataFrame) -> tuple[int, dict[bytes, int]]:
    """The number of texts, and how many hold each word of the templates."""
    vocabulary = frozenset(w for _, notice, _ in TEMPLATES for w in notice.encode().split())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, seen = 0, Counter()
        for batch in slices(batches):
            texts += batch.num_rows
            for text in batch.column(1).to_pylist():
                seen.update(vocabulary.intersection(words_of(text)))
        rows = [(b"", texts), *seen.items()]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], pa.binary()), pa.array([n for _, n in rows], pa.int64())], ["word", "texts"])

    counts = {bytes(r["word"]): r["n"] for r in source.mapInArrow(count, "word binary, texts long").groupBy("word").agg(F.sum("texts").alias("n")).collect()}
    return counts.pop(b"", 0), counts


class Template:
    """One sentence with the weight of each of its words, rarest words first in ``by_weight``."""

    def __init__(self, label: str, sentence: str, phrases: tuple[str, ...], weight_of: Callable[[bytes], float]):
        self.label, self.words, self.phrases = label, sentence.encode().split(), [p.encode().split() for p in phrases]
        self.weights = [weight_of(w) for w in self.words]
        self.total = sum(self.weights)
        self.postings = defaultdict(list)
        for place, word in enumerate(self.words):
            self.postings[word].append(place)
        self.by_weight = sorted(((weight_of(w), len(places), w) for w, places in self.postings.items()), key=lambda x: (-x[0], x[2]))

    def lookup(self, held: Set[bytes], least: float) -> tuple[list[bytes], float]:
        """The rarest words to look up in a text that holds the words ``held``, and how much of their weight a place must match.

        A place with the share ``least`` can miss only so much weight.  Words
        that the text lacks use up a part of it; the words returned weigh more
        than the rest, so no such place is without all of them.
        """
        spare = self.total * (1 - least) - sum(weight * times for weight, times, word in self.by_weight if word not in held) + 1e-9
        chosen, covered = [], 0.0
        if spare >= 0:
            for weight, times, word in self.by_weight:
                if covered > spare:
                    break
                if word in held:
                    chosen.append(word)
                    covered += weight * times
        return chosen, covered - spare

    def share_at(self, words: list[bytes], start: int) -> float:
        """The share of the weight that matches with the template's first word at ``start``; 0 if a mandatory phrase isn't there."""
        here = words[max(start, 0) : start + len(self.words)]
        if not all(any(here[k : k + len(p)] == p for k in range(len(here))) for p in self.phrases):
            return 0.0
        return sum(x for x, w, v in zip(self.weights, self.words, [b""] * max(-start, 0) + here) if w == v) / self.total


class NoticeIndex:
    """The templates, weighted by how rare their words are among ``texts`` documents."""

    def __init__(self, texts: int, frequencies: dict[bytes, int], least: float = 0.8):
        def weight_of(word: bytes) -> float:
            return math.log((texts + 1) / (frequencies.get(word, 0) + 1)) + 0.01

        self.least = least
        self.templates = [Template(*template, weight_of) for template in TEMPLATES]
        self.vocabulary = frozenset(w for t in self.templates for w in t.words)

    def places(self, words: list[bytes]) -> list[dict]:
        """Where templates stand: the label, the first word and the matched share of the template's weight."""
        held = self.vocabulary.intersection(words)
        lookups = [(t, *t.lookup(held, self.least)) for t in self.templates]
        at = {word: [] for _, chosen, _ in lookups for word in chosen}
        if not at:
            return []
        for place, word in enumerate(words):
            if word in at:
                at[word].append(place)
        found = []
        for template, chosen, needed in lookups:
            agreed = defaultdict(float)
            for word in chosen:
                for place in template.postings[word]:
                    for k in at[word]:
                        agreed[k - place] += template.weights[place]
            for start, weight in agreed.items():
                if weight >= needed - 1e-6 and (share := template.share_at(words, start)) >= self.least:
                    found.append({"label": template.label, "start": max(start, 0), "score": min(share, 1.0)})
        return sorted(found, key=lambda p: (p["start"], p["label"]))


def scan_licenses(docs: DataFrame, *, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence phrases and notices in every whole text.

    Returns one row for each input row: ``doc_id``, ``n_words``, ``phrases``
    (every place of a known phrase) and ``notices`` (templates of which at
    least the share ``least`` of the weight matches in place).  Places have a
    ``label``, the word they ``start`` at and a ``score`` up to 1.  A null or
    empty text has no words and no places.  Word weights come from the
    document frequencies over all rows.
    """
    source = id_and_text(docs, id_col, text_col)
    index = NoticeIndex(*word_frequencies(source), least=least)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [words_of(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(w) for w in texts], pa.int64()),
                    pa.array([phrase_places(w) for w in texts], PLACES),
                    pa.array([index.places(w) for w in texts], PLACES),
                ],
                ["doc_id", "n_words", "phrases", "notices"],
            )

    return source.mapInArrow(scan, SCHEMA)
