"""Hard negatives for contrastive training: rows of other labels that score nearly as high as an anchor's own.

Scores are exact integer inner products, found by table lookup (the method
of Four Russians).  Candidates are stored as bit planes: plane ``p`` holds bit
``p`` of every component, eight components to a byte.  For each eight
components of an anchor a table lists the sums of all 256 subsets, so that one
lookup replaces eight products, and the planes' sums are shifted and added.

Anchors are a stated part of the rows and meet all rows in blocks: a shard of
anchors and a slice of candidates share a key, so each pair of blocks is one
row of an equi-join, whatever the labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from riskframe.llm.common import as_table, slices

#: Marks a place that no candidate has taken; no score is as low.
NONE = np.iinfo(np.int64).min

#: Components must stay below this size once they are whole numbers, so that scores keep to 64 bits.
LARGEST = 1 << 24

BLOCK = "block long, ids binary, labels binary, bits int, planes binary"
SHARD = "shard long, anchor_ids binary, anchor_labels binary, anchors binary, limits binary"
FOUND = "anchor_id long, choice int, id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

ANCHOR = "_is_anchor"
TILE = 512  # candidates scored at a time, so that their sums stay in the processor's cache
BLOCKS_A_PART = 4  # blocks that meet one copy of a shard


def whole_vectors(vectors: DataFrame, *, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, vector`` with each component times ``scale`` rounded down; rows that lack a value or hold a non-finite one are left out."""
    vector = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(F.col(vector_col), lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    return rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"), ANCHOR)


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """Rows of whole numbers, the shorter ones filled up with zeros."""
    sizes = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), -(-sizes.max(initial=1) // 8) * 8), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    if matrix.min(initial=0) < -LARGEST or matrix.max(initial=0) >= LARGEST:
        raise ValueError(f"vector components times the scale must stay below {LARGEST}")
    return matrix


def bit_planes(matrix: np.ndarray) -> np.ndarray:
    """Two's-complement planes, the sign's first: ``planes[p, g, row]`` holds one bit of each of the eight components of group ``g``."""
    bits = max(int(matrix.max(initial=0)).bit_length(), int(~matrix.min(initial=0)).bit_length()) + 1
    planes = [np.packbits((matrix >> p) & 1 == 1, axis=1, bitorder="little").T for p in reversed(range(bits))]
    return np.ascontiguousarray(np.stack(planes))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``sums[g, byte, anchor]``: the sum of the anchor's components in group ``g`` whose bits are set in ``byte``."""
    groups = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((groups.shape[0], 256, len(anchors)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit, None]
    # A plane adds one sum for each group, so narrower numbers do where no total can pass them.
    largest = int(np.abs(anchors).sum(1).max(initial=0))
    return sums.astype(np.int16 if largest < 1 << 15 else np.int64)


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact inner products, one row for each candidate and one column for each anchor."""
    total = np.zeros((planes.shape[2], sums.shape[2]), np.int64)
    for p, plane in enumerate(planes):
        part = sums[0][plane[0]]
        for group in range(1, len(plane)):
            part += sums[group][plane[group]]
        total += total
        if p:
            total += part
        else:
            total -= part  # the sign's plane counts negative
    return total


def best(found: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` candidates in each row of scores, by score and then by id: their scores and ids, NONE where there are fewer."""
    if found.shape[1] > size:
        # Every score as high as the last place stays in, so that ties are settled by id.
        last = np.maximum(np.partition(found, -size, axis=1)[:, -size], NONE + 1)
        wide = max(size, int((found >= last[:, None]).sum(1).max(initial=0)))
        near = np.argpartition(found, -wide, axis=1)[:, -wide:] if wide < found.shape[1] else slice(None)
        found, ids = (np.take_along_axis(x, near, 1) if wide < found.shape[1] else x for x in (found, ids))
    order = np.lexsort((ids, ~found), axis=1)[:, :size]
    return np.take_along_axis(found, order, 1), np.take_along_axis(ids, order, 1)


def _pack_candidates(size: int) -> Callable:
    """Packs rows ``id, label, vector`` into blocks of at most ``size``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches, size):
            planes = bit_planes(_matrix(batch.column(2)))
            ids, labels = (batch.column(k).to_numpy().astype("<i8").tobytes() for k in (0, 1))
            row = {"block": number, "ids": ids, "labels": labels, "bits": len(planes), "planes": planes.tobytes()}
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("labels", pa.binary()), ("bits", pa.int32()), ("planes", pa.binary())]))
            number += 1

    return pack


def _pack_anchors(table: pa.Table) -> pa.Table:
    """Packs the rows ``shard, id, label, vector, limits`` of one shard into one."""
    ids, labels = (table.column(k).to_numpy().astype("<i8").tobytes() for k in (1, 2))
    anchors, limits = _matrix(table.column(3).combine_chunks()), table.column(4).combine_chunks().flatten().to_numpy()
    return pa.table({"shard": table.column(0)[:1], "anchor_ids": [ids], "anchor_labels": [labels], "anchors": [anchors.tobytes()], "limits": [limits.astype("<i8").tobytes()]})


def _search(size: int, same_label: bool) -> Callable:
    """For each anchor and pair of score limits, the first ``size`` candidates among those that a task meets."""

    def emit(ids: np.ndarray, state: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for choice, (found, candidates) in enumerate(state):
            row, place = np.nonzero(found > NONE)
            columns = [ids[row], np.full(len(row), choice, np.int32), candidates[row, place], found[row, place]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "choice", "id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, state = None, []
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            if row["shard"] != shard:
                if shard is not None:
                    yield from emit(anchor_ids, state)
                shard = row["shard"]
                anchor_ids, anchor_labels = (np.frombuffer(row[k], "<i8") for k in ("anchor_ids", "anchor_labels"))
                anchors = np.frombuffer(row["anchors"], "<i8").reshape(len(anchor_ids), -1)
                limits = np.frombuffer(row["limits"], "<i8").reshape(len(anchor_ids), -1, 2)
                sums = subset_sums(anchors)
                state = [(np.full((len(anchor_ids), size), NONE), np.zeros((len(anchor_ids), size), np.int64))] * limits.shape[1]
            ids, labels = (np.frombuffer(row[k], "<i8") for k in ("ids", "labels"))
            planes = np.frombuffer(row["planes"], np.uint8).reshape(row["bits"], -1, len(ids))
            groups = min(planes.shape[1], len(sums))  # components that only one side has count as zero
            found = np.concatenate([scores(sums[:groups], planes[:, :groups, k : k + TILE]) for k in range(0, len(ids), TILE)]).T
            alike = anchor_labels[:, None] == labels
            found = np.where((alike & (anchor_ids[:, None] != ids)) if same_label else ~alike, found, NONE)
            everyone = np.broadcast_to(ids, found.shape)
            for choice, (held, held_ids) in enumerate(state):
                low, high = limits[:, choice, :1], limits[:, choice, 1:]
                new = best(np.where((found >= low) & (found <= high), found, NONE), everyone, size)
                state[choice] = best(np.hstack([held, new[0]]), np.hstack([held_ids, new[1]]), size)
        if shard is not None:
            yield from emit(anchor_ids, state)

    return search


def _meet(anchors: DataFrame, blocks: DataFrame, n_anchors: int, n_blocks: int, *, size: int, same_label: bool, shard_size: int) -> DataFrame:
    """``anchor_id, choice, id, score, place``: for each anchor and pair of limits its first ``size`` candidates of all blocks."""
    shards, parts = -(-n_anchors // shard_size), -(-n_blocks // BLOCKS_A_PART)
    packed = anchors.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), "id", "label", "vector", "limits").groupBy("shard").applyInArrow(_pack_anchors, SHARD)
    packed = packed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    spread = blocks.withColumns({"part": F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int"), "shard": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))})
    found = spread.join(packed, ["shard", "part"]).sortWithinPartitions("shard").mapInArrow(_search(size, same_label), FOUND)
    order = Window.partitionBy("anchor_id", "choice").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)


def hard_negatives(
    vectors: DataFrame, anchor: Column, *, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", block_size: int = 4096, shard_size: int = 1024,
) -> DataFrame:
    """For each anchor and each of its best positives, the highest-scoring rows of other labels within a share of the positive's score.

    ``anchor`` is a condition on the rows of ``vectors``.  Components count as
    ``floor(scale * x)``.  An anchor's positives are its first ``positives``
    other rows of its label, by inner product and then by smaller id.  Of the
    rows with another label that score ``lowest`` to ``highest`` percent of the
    positive, the first ``negatives`` are returned.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Rows without an id, label or vector, or with a null or
    non-finite component, take no part.  Of rows with the same id the one with the least
    label, then the least vector, counts.  A vector shorter than others goes on with zeros.
    """
    rows = whole_vectors(vectors.withColumn(ANCHOR, anchor), scale=scale, id_col=id_col, vector_col=vector_col, label_col=label_col)
    rows = as_table(rows.groupBy("id").agg(F.min(F.struct("label", "vector", ANCHOR)).alias("row")).select("id", "row.*"), "vectors")
    blocks = as_table(rows.select("id", "label", "vector").mapInArrow(_pack_candidates(block_size), BLOCK), "vector_blocks")
    anchors = rows.where(ANCHOR).drop(ANCHOR)
    n_anchors, n_blocks = anchors.count(), blocks.count()
    if not n_anchors:
        return rows.sparkSession.createDataFrame([], RESULT)

    def meet(limited: DataFrame, size: int, same_label: bool) -> DataFrame:
        return _meet(limited, blocks, n_anchors, n_blocks, size=size, same_label=same_label, shard_size=shard_size)

    everything = F.array(F.lit(NONE + 1), F.lit(np.iinfo(np.int64).max).cast("long"))
    found = as_table(meet(anchors.withColumn("limits", everything), positives, True), "positives")

    # The whole scores within each positive's limits; where an anchor has fewer positives, none is.
    score = F.col("score").cast("decimal(20,0)")
    within = F.struct("place", F.array(F.ceil(score * lowest / 100).cast("long"), F.floor(score * highest / 100).cast("long")).alias("limits"))
    each = F.flatten(F.transform(F.array_sort(F.collect_list(within)), lambda p: p["limits"]))
    nothing = F.array(*[F.lit(k).cast("long") for k in (1, 0) * positives])
    limits = found.groupBy("anchor_id").agg(F.slice(F.concat(each, nothing), 1, 2 * positives).alias("limits"))
    limited = anchors.join(limits, F.col("id") == F.col("anchor_id"))
    mined = meet(limited, negatives, False).select("anchor_id", (F.col("choice") + 1).alias("at"), F.col("place").alias("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    chosen = found.select("anchor_id", F.col("place").alias("at"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return mined.join(chosen, ["anchor_id", "at"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

