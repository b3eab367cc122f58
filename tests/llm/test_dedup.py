"""Deduplication against brute force on small corpora with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import near_dedup
from riskframe.llm.common import as_table, only_kept, rows_with_ids
from riskframe.llm.exact_dedup import CuckooIndex, exact_duplicates
from riskframe.llm.near_dedup import near_duplicates, shingles, signatures, similarity
from riskframe.llm.phrase_dedup import remove_recurring_passages
from riskframe.llm.suffix_dedup import remove_repeated_strings
from tests.llm.conftest import prose, rows


def test_cuckoo_index_follows_inserts_and_deletes():
    index, live, pick = CuckooIndex(buckets=2), set(), random.Random(1)
    for _ in range(20_000):
        digest = hashlib.sha256(str(pick.randrange(5000)).encode()).digest()
        assert (index.find(digest) is not None) == (digest in live)
        if digest not in live:
            index.insert(digest, None)
            live.add(digest)
        elif pick.random() < 0.4:
            assert index.delete(digest)
            live.remove(digest)
    assert index.live == len(live)
    assert not index.delete(b"\0" * 32)


def test_exact_duplicates(corpus, no_rows):
    groups = defaultdict(list)
    for _, doc_id, text, *_ in rows():
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()].append(doc_id)
    want = Counter()
    for digest, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), i == keep, digest) for i in ids)
    assert Counter(map(tuple, exact_duplicates(corpus).collect())) == want
    assert exact_duplicates(no_rows).count() == 0


def test_signatures_estimate_weighted_similarity():
    a = f"{prose(400, 11)} {'la le li lo lu ' * 40}"
    b = " ".join(w if k % 60 else "new" for k, w in enumerate(a.split()))
    left, right = signatures([shingles(a, 5), shingles(b, 5)], 4000)
    assert abs((left == right).mean() - similarity(a, b)) < 0.03


def test_near_duplicates_link_all_similar_texts(corpus, no_rows):
    known = [(i, t or "") for _, i, t, *_ in rows() if i is not None]
    group = {i: i for i, _ in known}
    for i, a in known:
        for j, b in known:
            if similarity(a, b) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = near_duplicates(corpus).collect()
    assert len(got) == len(rows())
    assert {r.doc_id: r.group_id for r in got if r.doc_id is not None} == group
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.group_id) for r in got)
    assert near_duplicates(no_rows).count() == 0


def test_a_large_family_of_edited_copies_is_one_group(spark):
    pick, base = random.Random(5), prose(200, 21).split()
    family = [(0, " ".join(base))]
    for k in range(1, 120):
        copy = list(base)
        copy[pick.randrange(200)] = f"edit{k}"
        family.append((k, " ".join(copy)))
    others = [(k, prose(200, k)) for k in range(1000, 1040)]
    got = {r.doc_id: r.group_id for r in near_duplicates(spark.createDataFrame(family + others, "doc_id long, text string")).collect()}
    assert got == {k: 0 if k < 1000 else k for k, _ in family + others}


def test_copies_around_the_least_similarity_are_all_compared(spark):
    pick, base = random.Random(9), prose(300, 22).split()
    family = []
    for k in range(160):
        copy = list(base)
        for at in pick.sample(range(300), pick.randrange(3, 7)):
            copy[at] = f"edit{k}x{at}"
        family.append((k, " ".join(copy)))
    group = list(range(160))
    for i, a in family:
        for j, b in family[:i]:
            if group[i] != group[j] and similarity(a, b) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 5 < len(set(group)) < 155
    got = {r.doc_id: r.group_id for r in near_duplicates(spark.createDataFrame(family, "doc_id long, text string")).collect()}
    assert got == dict(enumerate(group))


def test_texts_around_a_common_passage_are_not_compared_pair_by_pair(spark, monkeypatch):
    compared, verified = [], near_dedup._verified
    monkeypatch.setattr(near_dedup, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    docs = [(100 * k + j, f"{prose(260, 50 + k)} {prose(190, 1000 + 100 * k + j)}") for k in range(6) for j in range(20)]
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in got} == {i: i for i, _ in docs}
    assert sum(compared) < 300


@pytest.mark.parametrize("largest", [1, 8192])
def test_rows_of_kept_ids_stay_once(spark, largest):
    docs = [(k, f"text {k}") for k in range(3000)] + [(7, "text 7"), (7, "other"), (8, "text 8"), (None, "a"), (None, "a"), (None, "b")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    judged = frame.select("doc_id", F.coalesce(F.col("doc_id") % 3 != 2, F.lit(True)).alias("kept"))
    want = {d for d in docs if d[0] is None or d[0] % 3 != 2}
    assert Counter(map(tuple, only_kept(frame, judged, largest).collect())) == Counter(want)


def _left(items: list, length: int) -> list[tuple[int, list]]:
    """For each sequence how much a window that occurs twice covers, and the rest."""
    seen = Counter(tuple(x[k : k + length]) for x in items for k in range(len(x) - length + 1))
    out = []
    for x in items:
        gone = {k + j for k in range(len(x) - length + 1) if seen[tuple(x[k : k + length])] > 1 for j in range(length)}
        out.append((len(gone), [v for k, v in enumerate(x) if k not in gone]))
    return out


@pytest.mark.parametrize("length", [64, 71, 200])
def test_repeated_strings(corpus, length):
    want = Counter((doc_id, n, bytes(kept)) for (_, doc_id, *_), (n, kept) in zip(rows(), _left([(t or "").encode() for _, _, t, *_ in rows()], length)))
    got = remove_repeated_strings(corpus, length=length).collect()
    assert Counter((r.doc_id, sum(x.end - x.start for x in r.removed), bytes(r.kept)) for r in got) == want


@pytest.mark.parametrize("words", [9, 35])
def test_recurring_passages(corpus, words):
    want = Counter((doc_id, n, b" ".join(kept).decode()) for (_, doc_id, *_), (n, kept) in zip(rows(), _left([(t or "").encode().split() for _, _, t, *_ in rows()], words)))
    got = remove_recurring_passages(corpus, words=words).collect()
    assert Counter((r.doc_id, sum(x.end - x.start for x in r.removed), r.kept) for r in got) == want


def test_crowded_anchors_give_the_same_result(spark):
    from riskframe.llm.phrase_dedup import recurring_phrases, word_codes
    from riskframe.llm.recurrence import Symbols, keyed, merged, recurring_spans

    line = prose(40, 31)
    docs = keyed(spark.createDataFrame([(k, f"{prose(30, k)} {line} {prose(30, -k - 1)}") for k in range(60)], "doc_id long, text string"))
    found = [
        {r.text_key: merged(r.spans) for r in recurring_spans(docs, Symbols(word_codes, 8, 35, 8), lambda z: recurring_phrases(z, 35), heavy=heavy).collect()}
        for heavy in (10, 10_000)
    ]
    assert found[0] == found[1] and len(found[0]) == 60


@pytest.mark.parametrize("largest", [1, 8192])
def test_rows_with_ids_are_those_of_a_join(spark, largest):
    table = spark.createDataFrame([(k, f"text {k}") for k in [*range(-50, 9000), 7, None]], "id long, text string")
    ids = spark.range(0, 60_000, 7).select(F.col("id"))
    got = Counter(r.id for r in rows_with_ids(table, ids, "id", largest).collect())
    assert got == Counter([*range(0, 9000, 7), 7])
    assert rows_with_ids(table, ids.limit(0), "id").count() == 0


def test_bitmaps_stop_rows_before_the_shuffle(spark, capsys):
    """Ids too many to broadcast are joined by shuffling, which only the rows left by the bitmap may reach."""
    docs = as_table(spark.range(500).select(F.col("id").alias("doc_id"), F.lit("text").alias("text")), "test")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for found in (rows_with_ids(docs, docs.select("doc_id").limit(50), "doc_id"), only_kept(docs, docs.select("doc_id", F.lit(True).alias("kept")))):
            found.explain()
            plan = capsys.readouterr().out
            assert 0 < plan.rindex("SortMergeJoin") < plan.rindex("BroadcastHashJoin")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_no_rows_leave_nothing(no_rows):
    assert remove_repeated_strings(no_rows).count() == remove_recurring_passages(no_rows).count() == 0


def test_recurring_phrases_among_more_words_than_there_are_characters():
    from riskframe.llm.phrase_dedup import recurring_phrases
    from riskframe.llm.recurrence import Zone

    shared = np.arange(40, dtype="<u8") + 5
    unlike = np.arange(1_200_000, dtype="<u8") + 1000
    zones = [Zone(1, 0, 0, np.concatenate([unlike[:700_000], shared]).tobytes()), Zone(2, 10, 0, np.concatenate([shared, unlike[700_000:]]).tobytes())]
    assert sorted(recurring_phrases(zones, 35)) == [(k, at + n, at + n + 35) for k, at in ((1, 700_000), (2, 10)) for n in range(6)]
