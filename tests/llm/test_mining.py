"""Collocations, hard negatives and languages against brute force and held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm.collocations import collocations, pair_counts
from riskframe.llm.common import as_table
from riskframe.llm.hard_negatives import NONE, best, bit_planes, hard_negatives, scores, subset_sums
from riskframe.llm.languages import fit_languages, predict_languages
from tests.llm.conftest import rows


def phrases(docs: list[tuple], *, longest: int, least: int, absorbed: int, top: int) -> set[tuple]:
    """Collocations of ``lang, text`` rows by counting every phrase in Python."""
    counts, words = Counter(), Counter()
    for lang, text in docs:
        folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            counts.update((lang or "und", *found[k : k + size]) for size in range(1, longest + 1) for k in range(len(found) - size + 1))
    frequent = {p: a for p, a in counts.items() if a >= least}
    kept = defaultdict(list)
    for phrase, a in frequent.items():
        lang, *text = phrase
        longer = [b for p, b in frequent.items() if p[0] == lang and len(p) > len(phrase) and f" {' '.join(text)} " in f" {' '.join(p[1:])} "]
        if len(text) < 2 or any(100 * b >= absorbed * a for b in longer):
            continue
        cuts = [(frequent[lang, *text[:k]], frequent[lang, *text[k:]]) for k in range(1, len(text))]
        score, _, left, right = min((1000 * a * words[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        kept[lang].append((-score, -a, " ".join(text).encode(), left, right))
    return {(lang, k + 1, p.decode(), -a, l, r, words[lang], -s) for lang, found in kept.items() for k, (s, a, p, l, r) in enumerate(sorted(found)[:top])}


@pytest.mark.parametrize("absorbed, block_words, sent", [(100, 2_000_000, 300_000), (60, 50, 300_000), (60, 50, 0)])
def test_collocations_equal_a_count_of_all_phrases(spark, no_rows, monkeypatch, absorbed, block_words, sent):
    monkeypatch.setattr("riskframe.llm.collocations.SENT", sent)
    pick = random.Random(3)
    texts = [(pick.choice(["aa", None, "b"]), " ".join(pick.choice("The the ship Ship\tof is İx é red. red, war\n war".split(" ")) for _ in range(pick.randrange(90)))) for _ in range(120)]
    texts += [("aa", t) for _, _, t, *_ in rows()] + [("b", "go go go go go " * 40)] * 3 + [("b", "far\x0boff\x85now?!far off")] * 9
    docs = spark.createDataFrame([(*t, 1) for t in texts], "lang string, text string, n int").repartition(3)
    limits = {"longest": 4, "least": 8, "absorbed": absorbed, "top": 40}
    got = collocations(docs, **limits, block_words=block_words)
    assert {tuple(r) for r in got.collect()} == phrases(texts, **limits)
    assert collocations(no_rows.withColumn("lang", F.lit("x"))).count() == 0


def test_frequent_phrases_reach_their_blocks_as_rows(spark, monkeypatch):
    def gathered(*_):
        raise AssertionError("lists of several blocks would meet in one task")

    monkeypatch.setattr("riskframe.llm.collocations.SENT", 0)
    monkeypatch.setattr("riskframe.llm.collocations.F.collect_list", gathered)
    docs = spark.createDataFrame([("x", "far off now. off")] * 30, "lang string, text string")
    found = collocations(docs, least=30, block_words=20).collect()
    assert [(r.phrase, r.a) for r in found] == [("far off now", 30)]


@pytest.mark.parametrize("sent", [300_000, 0])
def test_rare_neighbours_of_frequent_words_get_no_rows(spark, monkeypatch, sent):
    relations = []

    def kept(df, job):
        table = as_table(df, job)
        if "head" in table.schema.simpleString() and job == "occurrences":
            relations.append(table)
        return table

    monkeypatch.setattr("riskframe.llm.collocations.as_table", kept)
    monkeypatch.setattr("riskframe.llm.collocations.SENT", sent)
    texts = [f"w{a} w{b}. far off" for a in range(40) for b in range(40)]  # every w occurs 80 times, two of them once together
    found = collocations(spark.createDataFrame([("x", t) for t in texts], "lang string, text string"), least=80, block_words=500).collect()
    assert [(r.phrase, r.a) for r in found] == [("far off", 1600)]
    pairs = relations[0].collect()
    assert pairs and all(len(block.groups) == 1 for block in pairs)


@pytest.mark.parametrize("held", [2_000_000, 7])
def test_a_pair_has_one_row_for_each_core_however_many_blocks_hold_it(spark, monkeypatch, held):
    monkeypatch.setattr("riskframe.llm.collocations.ADDED", held)
    groups = "array(named_struct('head', 1L, 'tail', 2L, 'n', 3), named_struct('head', 2L, 'tail', id % 2, 'n', 1)) as groups"
    counts = pair_counts(spark.range(0, 96, 1, 48).selectExpr(groups))
    assert {(r["head"], r["tail"]): r["n"] for r in counts.groupBy("head", "tail").agg(F.sum("n").alias("n")).collect()} == {(1, 2): 288, (2, 0): 48, (2, 1): 48}
    assert counts.count() <= 3 * spark.sparkContext.defaultParallelism


def test_scores_are_exact_for_all_sizes_of_numbers():
    pick = np.random.default_rng(1)
    for size in (1, 100, 1 << 20):
        anchors, rows = pick.integers(-size, size, (7, 24)), pick.integers(-size, size, (9, 24))
        assert (scores(subset_sums(anchors), bit_planes(rows)) == rows @ anchors.T).all()


def test_ties_at_the_last_place_go_to_the_smaller_id():
    found = np.array([[5, 5, 9, 5, 5, NONE], [NONE] * 6])
    ids = np.broadcast_to(np.array([6, 2, 7, 1, 3, 0]), found.shape)
    top, chosen = best(found, ids, 3)
    assert chosen[0].tolist() == [7, 1, 2] and top[0].tolist() == [9, 5, 5] and (top[1] == NONE).all()


def mined(vectors: list[tuple], every: int) -> list[tuple]:
    """Hard negatives by sorting all rows for each anchor."""
    usable = [r for r in vectors if None not in r and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in sorted(usable, key=lambda r: -r[2])}
    found = []
    for anchor in (i for i in whole if i % every == 0):
        score = {i: sum(a * b for a, b in zip(v, whole[anchor][1])) for i, (_, v) in whole.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != anchor and whole[i][0] == whole[anchor][0]][:5]:
            near = [i for i in order if whole[i][0] != whole[anchor][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found += [(anchor, p, k + 1, i, score[p], score[i]) for k, i in enumerate(near[:10])]
    return sorted(found)


def test_hard_negatives_equal_a_full_sort(spark):
    pick = random.Random(5)
    vectors = [(i, [pick.choice([-0.5, -0.1, 0.0, 0.25, 0.75, 1.0]) for _ in range(10)], pick.randrange(3)) for i in range(150)]
    vectors += [(200, [0.5] * 10, 7), (201, [0.5, None] * 5, 1), (202, [float("nan")] * 10, 1), (203, [float("inf")] * 10, 1), (204, None, 1), (205, [0.5] * 10, None), (None, [0.5] * 10, 1)]
    vectors += [(210, [0.5, 0.5], 1), (20, [1.0] * 10, 9), vectors[3]]  # a short vector, an id used twice and a repeated row
    table = spark.createDataFrame([(*v, "x") for v in vectors], "vec_id long, embedding array<float>, label int, id string").repartition(3)
    for sizes in ({}, {"block_size": 16, "shard_size": 4}):
        assert sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 10 == 0, **sizes).collect())) == mined(vectors, 10)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == hard_negatives(table, F.lit(False)).count() == 0


#: Syllables of made-up languages; the two in each pair share most of them.
SYLLABLES = {"en": "tha ing wer ick on ta", "de": "tha ung wer ich on ta", "es": "cio que los lla ra mo", "fr": "cio que les ell ra mo", "xx": "ки до ва ну ре"}


def test_languages_of_held_out_texts(spark, corpus, no_rows):
    pick = random.Random(6)

    def text(lang: str) -> str:
        return " ".join("".join(pick.choices(SYLLABLES[lang].split(), k=2)) for _ in range(40))

    docs = [(k, text(lang), lang, "x") for k, lang in enumerate(pick.choices(list(SYLLABLES), k=500))]
    table = spark.createDataFrame([*docs, (900, None, "en", "x"), (901, text("en"), None, "x")], "doc_id long, text string, lang string, score string")
    model = fit_languages(table.where("doc_id < 350 or doc_id >= 900"), max_per_language=50)
    assert {family: m.names for family, m in model.languages.items()} == {"germanic": ("de", "en"), "romance": ("es", "fr"), "only xx": ("xx",)}
    found = {r.doc_id: r for r in predict_languages(table, model).collect()}
    assert sum(found[k].lang == lang for k, _, lang, _ in docs[350:]) >= 145 and all(0 <= r.score <= 1 for r in found.values())
    assert (found[900].lang, found[900].score) == ("und", 0)

    odd = predict_languages(corpus, model).collect()
    assert Counter(r.doc_id for r in odd) == Counter(i for _, i, *_ in rows())
    wordless = {i for _, i, t, *_ in rows() if i is not None and not any(c.isalpha() for c in t or "")}
    assert {r.doc_id for r in odd if r.lang == "und" and r.doc_id is not None} == wordless
    assert all(r.lang == "und" for r in predict_languages(corpus, fit_languages(no_rows.withColumn("lang", F.lit("x")))).collect())
    one = fit_languages(table.where("lang = 'en'"))
    assert {r.lang for r in predict_languages(table, one).collect()} == {"en", "und"}
