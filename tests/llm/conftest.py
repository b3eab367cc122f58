"""Small corpora with odd rows, and the brute-force helpers that several tests use."""

from __future__ import annotations

import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parents[2]))

SCHEMA = "note string, doc_id long, text string, kept boolean, spans string"


def prose(words: int, seed: int) -> str:
    """Made-up prose of two-syllable words."""
    pick = random.Random(seed)
    syllables = "ba de fi go lu mer nas pol ri sta tor ven".split()
    return " ".join(pick.choice(syllables) + pick.choice(syllables) + pick.choice(["", "", "", ".", ","]) for _ in range(words))


def rows() -> list[tuple]:
    """Texts with copies, shared passages, repeats, nulls and odd characters; the other columns clash with result names."""
    shared, base = prose(60, 1), prose(300, 2)
    texts = [
        base, base, base.replace(" ", "\n", 1), base.replace("ba", "xo", 2), f"{prose(80, 3)} {shared} {prose(40, 4)}", f"{shared}\n{prose(90, 5)}",
        None, "", " \t\n", "a", "De " * 400, "x" * 3000, "é́ ΑΣ ΑΣ. ÀÉ ²½ <|endoftext|> İx   中文" * 30, prose(9000, 6), prose(55, 7), "it's I'LL 42 _a_ '' .'s",
    ]
    found = [("n", k, text, None, None) for k, text in enumerate(texts)]
    return [*found, found[4], (None, None, prose(70, 8), True, "x"), (None, None, None, None, None)]


@pytest.fixture(scope="session")
def corpus(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)
