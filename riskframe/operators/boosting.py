"""Gradient-boosted trees for large training sets, grown level by level from histograms.

Every feature is cut into at most 32 bins, and the bins of several features are
packed into one 16-bit code, so a pass over the rows adds up few columns.  Rows
lie in chunks with their scores so far.  Each level of a tree takes one pass: the
chunks' sums of gradients by node, feature and bin are added up, and the best
splits are chosen from these sums, whose size doesn't depend on the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, Row, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from riskframe.sources import storage

#: Most bins of a feature.
BINS = 32

#: Most values of a code.
CODES = 4096

CHUNK_ROWS = 65_536

#: After so many trees the scores are computed anew from the stored rows, so that a lost task has few steps to repeat.
FRESH = 25


@dataclass(frozen=True)
class Bins:
    """The upper edges of each feature's bins but the last, and the features packed into each code."""

    edges: tuple[np.ndarray, ...]
    codes: tuple[tuple[int, ...], ...]

    def shape(self, code: int) -> tuple[int, ...]:
        return tuple(len(self.edges[j]) + 1 for j in self.codes[code])

    def encode(self, features: np.ndarray) -> np.ndarray:
        """One row of codes for each code, from one row of features for each training row."""
        binned = [np.searchsorted(e, features[:, j]) for j, e in enumerate(self.edges)]
        return np.stack([np.ravel_multi_index([binned[j] for j in code], self.shape(c)) for c, code in enumerate(self.codes)]).astype(np.uint16)


@dataclass(frozen=True)
class Tree:
    """Splits by node, the root being 0 and the children of ``k`` 2k+1 and 2k+2, and the value of each leaf.

    Rows whose feature lies above the bin of a split go right; at a node without a split all go left.
    """

    splits: dict[int, tuple[int, int]]
    leaves: np.ndarray | None = None

    def reached(self, codes: np.ndarray, bins: Bins, depth: int) -> np.ndarray:
        """The place of each row among the nodes of level ``depth``, at most 4."""
        right = np.zeros(codes.shape[1], np.uint16)  # a bit for each split
        for c, code in enumerate(bins.codes):
            own = [(node, code.index(j), b) for node, (j, b) in self.splits.items() if j in code]
            if own:
                values = np.indices(bins.shape(c)).reshape(len(code), -1)
                right |= sum((values[axis] > b).astype(np.uint16) << np.uint16(node) for node, axis, b in own)[codes[c]]
        turns = np.arange(1 << (1 << depth) - 1)
        node = np.zeros_like(turns)
        for _ in range(depth):
            node = 2 * node + 1 + (turns >> node & 1)
        return (node - (1 << depth) + 1)[right]


@dataclass(frozen=True)
class BoostedTrees:
    """Fitted trees; ``scored`` applies them."""

    bins: Bins
    trees: tuple[Tree, ...]
    depth: int

    def margins(self, codes: np.ndarray) -> np.ndarray:
        total = np.zeros(codes.shape[1], np.float32)
        for tree in self.trees:
            total += tree.leaves[tree.reached(codes, self.bins, self.depth)]
        return total

    def scored(self, rows: DataFrame) -> DataFrame:
        """The rows with the probability of class 1 as ``score`` in place of ``features``."""
        rows = rows.select(*(c for c in rows.columns if c != "features"), "features")
        return rows.mapInArrow(partial(_scored, self), StructType([*rows.schema.fields[:-1], StructField("score", DoubleType())]))


def _matrix(features: pa.Array, width: int) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _scored(model: BoostedTrees, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        margins = model.margins(model.bins.encode(_matrix(batch.column(batch.num_columns - 1), len(model.bins.edges))))
        score = pa.array(1 / (1 + np.exp(-margins.astype(float))))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], score], [*batch.schema.names[:-1], "score"])


def fit_bins(train: DataFrame, width: int) -> Bins:
    """Bins of about equally many rows; the smallest value of a feature has its own."""
    shares = [k / (BINS - 1) for k in range(1, BINS - 1)]
    feature = [F.col("features")[j] for j in range(width)]
    found = train.agg(*(F.struct(F.min(x), F.max(x), F.percentile_approx(x, shares, 1000)) for x in feature)).first()
    edges = tuple(np.array(sorted({low, *inner} - {high}), float) for low, high, inner in found)
    codes, size = [[]], 1
    for j, e in enumerate(edges):
        size *= len(e) + 1
        if size > CODES:
            codes.append([])
            size = len(e) + 1
        codes[-1].append(j)
    return Bins(edges, tuple(map(tuple, codes)))


def _chunks(bins: Bins, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs ``features, label`` rows into chunks of codes and labels."""
    chunk, parts, labels, held = TaskContext.get().partitionId() << 32, [], [], 0

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"chunk": [chunk], "codes": [np.concatenate(parts, 1).tobytes()], "labels": [np.concatenate(labels).tobytes()]})

    for batch in batches:
        parts.append(bins.encode(_matrix(batch.column(0), len(bins.edges))))
        labels.append(batch.column(1).to_numpy() == 1)
        held += batch.num_rows
        if held >= CHUNK_ROWS:
            yield row()
            chunk, parts, labels, held = chunk + 1, [], [], 0
    if held:
        yield row()


def _begun(model: BoostedTrees, row: Row) -> tuple:
    """A stored chunk with its rows' scores by the trees so far."""
    labels = np.frombuffer(row.labels, bool)
    codes = np.frombuffer(row.codes, np.uint16).reshape(-1, len(labels))
    return row.chunk, codes, labels, model.margins(codes)


def _advanced(model: BoostedTrees, chunk: tuple) -> tuple:
    """A chunk with the scores of one more tree, the only one of ``model``."""
    number, codes, labels, margins = chunk
    return number, codes, labels, margins + model.margins(codes)


def _sums(bins: Bins, tree: Tree, depth: int, weight: float, sampled: float, seed: tuple[int, int], chunk: tuple) -> np.ndarray:
    """First and second derivatives of the loss in a chunk, added up by node of level ``depth``, feature and bin."""
    number, codes, labels, margins = chunk
    taken = np.random.default_rng((*seed, number)).random(len(labels), np.float32) < sampled  # the same rows for all levels of a tree
    score = 1 / (1 + np.exp(-margins))
    weights = np.where(labels, np.float32(weight), np.float32(1)) * taken
    slopes = ((score - labels) * weights, score * (1 - score) * weights)
    node, nodes = tree.reached(codes, bins, depth), 1 << depth
    sums = np.zeros((2, nodes, len(bins.edges), BINS))
    for c, code in enumerate(bins.codes):
        shape = bins.shape(c)
        size = int(np.prod(shape))
        place = node * size + codes[c]
        for k, slope in enumerate(slopes):
            whole = np.bincount(place, slope, nodes * size).reshape(nodes, *shape)
            for axis, j in enumerate(code):
                sums[k, :, j, : shape[axis]] = whole.sum(tuple(a + 1 for a in range(len(code)) if a != axis))
    return sums


def _split(sums: np.ndarray, features: np.ndarray, penalty: float, least: float) -> tuple[list[tuple[int, int] | None], np.ndarray]:
    """The best split of each node among ``features``, if one lowers the loss, and the two sums of each child."""
    left = sums.cumsum(-1)
    total = left[:, :, :, -1:]
    right = total - left
    gain = sum(g * g / (h + penalty) for g, h in (left, right)) - total[0] ** 2 / (total[1] + penalty)
    allowed = (left[1] >= least) & (right[1] >= least) & np.isin(np.arange(sums.shape[2]), features)[:, None]
    gain = np.where(allowed, gain, 0).reshape(sums.shape[1], -1)
    best, children = [], []
    for node, place in enumerate(gain.argmax(1)):
        j, b = divmod(int(place), BINS)
        found = gain[node, place] > 1e-6
        best.append((j, b) if found else None)
        children += [left[:, node, j, b], right[:, node, j, b]] if found else [total[:, node, 0, 0], np.zeros(2)]
    return best, np.array(children)


def fit(train: DataFrame, *, weight: float, trees: int, depth: int, step: float, sampled: float, seed: int, penalty: float = 1.0, least: float = 1.0) -> BoostedTrees:
    """Trees that lower the log-loss of ``features, label`` rows, each from a share ``sampled`` of the rows and features.

    Rows of class 1 count ``weight`` times.  ``penalty`` is that on squared
    leaf values; a child needs ``least`` of the loss's second derivative.
    """
    train = train.select("features", "label")
    width = len(train.first()["features"])
    bins = fit_bins(train, width)
    table = storage.stored(train.mapInArrow(partial(_chunks, bins), "chunk long, codes binary, labels binary"), "training_chunks")
    rows = table.agg(F.sum(F.length("labels"))).first()[0]
    chunks = table.repartition(min(2 * table.sparkSession.sparkContext.defaultParallelism, rows // CHUNK_ROWS + 1)).rdd
    pick, grown, state = np.random.default_rng(seed), [], None
    for number in range(trees):
        before: RDD | None = state
        if number % FRESH == 0:
            state = chunks.map(partial(_begun, BoostedTrees(bins, tuple(grown), depth)))
        else:
            state = before.map(partial(_advanced, BoostedTrees(bins, (grown[-1],), depth)))
        state.persist(StorageLevel.MEMORY_AND_DISK)
        features, tree = pick.choice(width, max(1, int(sampled * width)), replace=False), Tree({})
        for level in range(depth):
            sums = state.map(partial(_sums, bins, tree, level, weight, sampled, (seed, number))).reduce(np.add)
            best, children = _split(sums, features, penalty, least)
            tree = Tree(tree.splits | {(1 << level) - 1 + k: split for k, split in enumerate(best) if split})
            if before is not None:
                before.unpersist()
                before = None
        grown.append(Tree(tree.splits, (-step * children[:, 0] / (children[:, 1] + penalty)).astype(np.float32)))
    state.unpersist()
    return BoostedTrees(bins, tuple(grown), depth)
