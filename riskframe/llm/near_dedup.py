"""Near-duplicate documents by weighted MinHash over word shingles.

A text is the multiset of its five-word shingles.  BagMinHash signatures
agree in each component with the probability of the weighted Jaccard
similarity of two multisets: every shingle has Poisson processes over ranges
of its count that double in size, and the first point in each component
counts.  Bands of the signature name candidates, and every link is verified on
the whole multisets.

Texts with equal multisets are one node from the start.  In each bucket of a
band all nodes are first compared with the most central one, which meets most
others over all buckets, so a group of near copies costs as many comparisons
as it has members.  Pairs whose signatures differ too much are passed over
before their texts are fetched.  Nodes that are connected by then need no further
comparison.  Nodes that still share a bucket with another component are mostly
different texts around a common passage.  They get a longer signature, whose
narrow bands seldom bring such texts together, and are compared where they
share one.  Where very many texts share a narrow band, such as heavily edited
copies of one page, they are compared with all others of their kind, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from riskframe.llm.common import as_table, id_and_text, rows_with_ids, slices
from riskframe.llm.components import connected_components
from riskframe.operators.ranking import running_before

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
NODE_TYPES = pa.schema([("doc_id", pa.int64()), ("print", pa.binary()), ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])

#: Components in each narrow band, and texts that are compared pair by pair where they share one.
NARROW_ROWS, FEW = 10, 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different shingles of a text and how often each occurs; a text of fewer words is one shingle."""
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, text.encode().split()), np.uint64)
    if not len(hashed):
        return hashed, np.zeros(0, np.int64)
    width = min(words, len(hashed))
    joined = np.zeros(len(hashed) - width + 1, np.uint64)
    for k in range(width):
        joined = mix(joined + hashed[k : len(hashed) - width + 1 + k])
    return np.unique(joined, return_counts=True)


def signatures(counted: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """BagMinHash signatures of multisets: ``size`` arrival times each, infinite for an empty multiset.

    A count is cut into ranges 0-1, 1-2, 2-4, 4-8 and so on.  Each range of
    each shingle has a Poisson process of its own, with its length as the
    rate; of the last range only points under the count are taken.
    """
    lengths = np.array([len(s) for s, _ in counted])
    owner = np.repeat(np.arange(len(counted)), lengths)
    shingle = np.concatenate([s for s, _ in counted]) if counted else np.zeros(0, np.uint64)
    count = np.concatenate([c for _, c in counted]).astype(float) if counted else np.zeros(0)
    weight = np.bincount(owner, count, len(counted))
    signature = np.full((len(counted), size), np.inf)
    open_rows, horizon = weight > 0, size * (np.log(size) + 4) / np.maximum(weight, 1)
    while open_rows.any():
        part = open_rows[owner]
        low = 0.0
        while part.any():
            rows, below = owner[part], count[part]
            length = max(low, 1.0)
            key = mix(shingle[part] ^ np.uint64(low))
            time = np.zeros(len(rows))
            while len(rows):
                key = key + GOLDEN
                random = mix(key)
                time = time - np.log1p(-((random >> np.uint64(11)) / 2.0**53)) / length
                going = time <= horizon[rows]
                rows, below, key, time, random = rows[going], below[going], key[going], time[going], random[going]
                more = mix(random ^ GOLDEN)
                taken = low + length * ((more >> np.uint64(32)) / 2.0**32) < below
                np.minimum.at(signature, (rows[taken], ((more & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)[taken]), time[taken])
            low = low + length
            part = part & (count > low)
        open_rows &= np.isinf(signature).any(1)
        horizon = horizon * 2
    return signature


def band_hashes(signature: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` components."""
    bits = signature.view(np.uint64).reshape(len(signature), -1, rows)
    hashed = np.arange(bits.shape[1], dtype=np.uint64) * GOLDEN + np.zeros((len(signature), 1), np.uint64)
    for k in range(rows):
        hashed = mix(hashed + bits[:, :, k])
    return hashed.view(np.int64)


@lru_cache(maxsize=64)
def _multiset(text: str, words: int) -> tuple[np.ndarray, np.ndarray]:
    return shingles(text, words)


def similarity(a: str, b: str, words: int = 5) -> float:
    """Weighted Jaccard similarity of the shingle multisets of two texts; 1 if both are empty."""
    (left, n), (right, m) = _multiset(a, words), _multiset(b, words)
    _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    shared = np.minimum(n[i], m[j]).sum()
    return float(shared / (n.sum() + m.sum() - shared)) if len(left) or len(right) else 1.0


def _verified(pairs: DataFrame, texts: DataFrame, least: float, words: int) -> DataFrame:
    """Those of the pairs ``high, low`` whose texts are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            alike = [similarity(a, b, words) >= least for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select([0, 1]).filter(pa.array(alike, pa.bool_()))

    both = pairs.join(texts.toDF("high", "a"), "high").join(texts.toDF("low", "b"), "low")
    return both.select("high", "low", "a", "b").mapInArrow(verify, "high long, low long")


def _occurrences(text: str, words: int) -> np.ndarray:
    """A hash for each occurrence of each shingle, so that equal multisets give equal sets."""
    found, counts = shingles(text, words)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(np.repeat(found, counts) + number.astype(np.uint64) * GOLDEN)


def sketches(signature: np.ndarray) -> np.ndarray:
    """One byte for each component: equal components have equal bytes, others in one case of 256."""
    return mix(signature.view(np.uint64)).astype(np.uint8)


def least_agreement(size: int, least: float, missed: float = 1e-6) -> int:
    """In how many of ``size`` components texts of similarity ``least`` agree, but for a part ``missed`` of them."""
    below, k = 0.0, 0
    while (below := below + comb(size, k) * least**k * (1 - least) ** (size - k)) <= missed:
        k += 1
    return k


def _promising(pairs: DataFrame, sketched: DataFrame, enough: int) -> DataFrame:
    """Those of the pairs ``high, low`` whose ``node, sketch`` rows agree in ``enough`` components."""

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for k in (2, 3))
                yield batch.select([0, 1]).filter(pa.array((a == b).sum(1) >= enough))

    both = pairs.join(sketched.toDF("high", "a"), "high").join(sketched.toDF("low", "b"), "low")
    return both.select("high", "low", "a", "b").mapInArrow(agree, "high long, low long").distinct()


def narrow_bands(least: float, missed: float = 2e-6) -> int:
    """How many narrow bands it takes until texts of similarity ``least`` share one, but for a part ``missed`` of them."""
    return int(np.ceil(np.log(missed) / np.log1p(-(least**NARROW_ROWS)))) if least < 1 else 1


def _sharing_narrow_bands(nodes: DataFrame, least: float, words: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pairs ``high, low`` of ``node, component, text`` rows that may be similar enough, of different components.

    A band that ``FEW`` rows or less share brings each two of them together.
    The ``node, component`` rows of larger ones are returned apart, with the
    ``band, node`` rows that say where they meet.
    """
    bands = narrow_bands(least)

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            hashed = band_hashes(signatures([shingles(t, words) for t in batch.column(2).to_pylist()], bands * NARROW_ROWS), NARROW_ROWS)
            rows = pa.array(np.repeat(np.arange(batch.num_rows), bands))
            yield pa.RecordBatch.from_arrays([*(batch.column(k).take(rows) for k in (0, 1)), pa.array(hashed.ravel())], ["node", "component", "band"])

    held = as_table(nodes.select("node", "component", "text").mapInArrow(narrow, "node long, component long, band long"), "near_dedup")
    mixed = held.groupBy("band").agg(F.count("*").alias("n"), F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("band", "n")
    met = as_table(held.join(mixed, "band"), "near_dedup")
    few = met.where(F.col("n") <= FEW).select("band", "node", "component")
    pairs = few.join(few.toDF("band", "other", "other_component"), "band").where("node > other and component <> other_component")
    many = met.where(F.col("n") > FEW)
    return pairs.select(F.col("node").alias("high"), F.col("other").alias("low")).distinct(), many.select("node", "component").distinct(), many.select("band", "node")


def _shared_counts(left: list[np.ndarray], right: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many elements each set on the left shares with each on the right."""
    sets = left + right
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = count[column] > 1
    owner, column = owner[several], (np.cumsum(count > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(left), len(right)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[part], column[part] - start] = 1
        shared += held[: len(left)] @ held[len(left) :].T
    return shared


def _links_among(crowded: DataFrame, shared: DataFrame, texts: DataFrame, least: float, words: int, block: int = 1 << 21) -> DataFrame:
    """Links ``high, low`` between the components of all similar ``node, component`` rows whose components meet in a bucket.

    Components that meet, directly or through others, are a family.  The rows
    are cut into blocks of about ``block`` characters, in the order of families
    and components, and each task compares two blocks.  Blocks without a family
    in common, or within one component, aren't compared.  A row counts 2,000
    characters more than its text has, which bounds the rows of a block.
    """
    met = shared.join(crowded, "node").select("band", "component").distinct()
    first = met.groupBy("band").agg(F.min("component").alias("low"))
    families = as_table(connected_components(met.join(first, "band").where("component > low").select(F.col("component").alias("high"), "low")).toDF("component", "family"), "near_dedup")
    families = families.unionByName(families.select(F.col("family").alias("component"), "family").distinct())
    sized = crowded.join(families, "component").join(texts, F.col("doc_id") == F.col("node")).select("family", "component", "node", F.length("text").alias("length"))
    placed = running_before(sized, by=[], order=["family", "component", "node"], values={"size": F.col("length") + 2000})
    blocks = as_table(placed.select("family", "component", "node", F.floor(F.col("size_before") / block).alias("block")), "near_dedup")
    ends = [f(c).alias(f"{n}_{c}") for c in ("family", "component") for n, f in (("first", F.min), ("last", F.max))]
    spans = as_table(blocks.groupBy("block").agg(*ends), "near_dedup")
    a, b = spans.alias("a"), spans.alias("b")
    one = "a.first_component = a.last_component and b.first_component = b.last_component and a.first_component = b.first_component"
    tasks = a.join(b, F.expr(f"a.block <= b.block and b.first_family <= a.last_family and not ({one})")).select(F.col("a.block").alias("i"), F.col("b.block").alias("j"))
    held = blocks.join(texts, F.col("doc_id") == F.col("node")).select("block", "component", "text")

    def compare(rows: pa.Table) -> pa.Table:
        i, j, block, component = (rows.column(k).to_numpy() for k in range(4))
        found = [_occurrences(t, words) for t in rows.column(4).to_pylist()]
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        common = _shared_counts([found[k] for k in left], [found[k] for k in right])
        size = np.array([len(f) for f in found])
        alike = common / np.maximum(size[left][:, None] + size[right] - common, 1) >= least
        x, y = np.nonzero(alike & (component[left][:, None] != component[right]))
        ends = np.unique(np.sort(np.stack([component[left[x]], component[right[y]]], 1), axis=1), axis=0)
        return pa.table({"high": ends[:, 1], "low": ends[:, 0]})

    sent = tasks.select("i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("block")).join(held, "block").select("i", "j", "block", "component", "text")
    return sent.groupBy("i", "j").applyInArrow(compare, "high long, low long").distinct()


def near_duplicates(
    docs: DataFrame, *, least: float = 0.8, words: int = 5, bands: int = 20, band_rows: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents that are linked by near-duplicate texts.

    Returns one row for each input row: ``doc_id``, ``group_id`` (the smallest
    id of its group, its own if it has no near duplicate) and ``kept``, true
    for the rows with that id.  Texts whose multisets of ``words``-word
    shingles have a weighted Jaccard similarity of ``least`` or more are
    linked, directly or through others.  At 0.8 the bands miss a direct link with
    a probability of 3 in 100,000, less above.  Null and empty texts are copies
    of each other.  Rows that share an id count as one document; rows without
    an id join no group and are kept.
    """
    source = id_and_text(docs, id_col, text_col)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counted = [shingles(t, words) for t in batch.column(1).to_pylist()]
            prints = [xxhash.xxh3_128_digest(s.tobytes() + c.tobytes()) for s, c in counted]
            signature = signatures(counted, bands * band_rows)
            hashed = band_hashes(signature, band_rows)
            flat = pa.ListArray.from_arrays(np.arange(0, hashed.size + 1, bands, dtype=np.int32), hashed.ravel())
            sketch = pa.array([row.tobytes() for row in sketches(signature)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.binary()), flat, sketch], schema=NODE_TYPES)

    signed = as_table(source.mapInArrow(sign, "doc_id long, print binary, bands array<long>, sketch binary"), "near_dedup")
    known = signed.where("doc_id is not null")
    nodes = as_table(known.groupBy("print").agg(F.min("doc_id").alias("node")), "near_dedup")
    copies = known.join(nodes, "print").select("doc_id", "node", "bands")
    members = as_table(copies.where("doc_id = node").select("node", F.explode("bands").alias("band")), "near_dedup")
    buckets = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = as_table(members.join(buckets, "band"), "near_dedup")
    central = shared.groupBy("node").agg(F.sum("n").alias("met"))
    pivots = shared.join(central, "node").groupBy("band").agg(F.max_by("node", F.struct("met", -F.col("node"))).alias("pivot"))
    met = shared.join(pivots, "band").where("node <> pivot")
    involved = as_table(central.select(F.col("node").alias("doc_id")), "near_dedup")
    sketched = as_table(known.select(F.col("doc_id").alias("node"), "print", "sketch").join(nodes, ["print", "node"]).select("node", "sketch").distinct(), "near_dedup")
    pairs = met.select(F.greatest("node", "pivot").alias("high"), F.least("node", "pivot").alias("low")).distinct()
    pairs = as_table(_promising(pairs, sketched, least_agreement(bands * band_rows, least)), "near_dedup")
    texts = as_table(rows_with_ids(source, involved, "doc_id"), "near_dedup")
    links = as_table(_verified(pairs, texts, least, words), "near_dedup")

    placed = shared.join(connected_components(links), "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("band")
    rest = placed.join(mixed, "band").groupBy("node").agg(F.min("component").alias("component"))
    left = as_table(texts.join(rest, F.col("doc_id") == F.col("node")).select("node", "component", "text"), "near_dedup")
    across, crowded, places = _sharing_narrow_bands(left, least, words)
    more = _verified(across.join(pairs, ["high", "low"], "left_anti"), texts, least, words).unionByName(_links_among(crowded, places, texts, least, words))

    copied = known.join(nodes, "print").where("doc_id > node").select(F.col("doc_id").alias("high"), F.col("node").alias("low"))
    groups = connected_components(links.unionByName(more).unionByName(copied))
    return signed.select("doc_id").join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("group_id"), F.col("component").isNull().alias("kept")
    )
