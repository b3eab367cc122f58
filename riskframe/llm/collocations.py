"""Phrases whose words stand together more often than chance puts them there.

Set-oriented relational mining: a relation holds where each phrase of some
length occurs.  The next relation is its merge-join with itself on the piece
of text and adjacent positions; its phrases are counted, and only occurrences
of frequent ones are joined again.

A relation is stored in blocks, each with the phrases that begin at each
position in a run of whole documents, in order.  Between pieces lies a position
without a phrase, so that neighbours always stand in one piece.  Blocks number
their phrases, and only a block's different phrases, with their counts, are
shuffled: a phrase adds at most one row for each block, however common it is.
From two words on, a phrase is known by the two that it joins.

Most neighbours of frequent phrases are rare together.  So before a relation is
built, its occurrences are counted by a hash of their phrase, in a table of small
numbers.  A phrase whose hash is rare is rare itself and gets no rows; the others
are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from riskframe.llm.common import as_table, slices

#: Lower-cases A to Z, and makes every end of a piece a newline and every space between words a blank.
FOLDED = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\x0b\x0c\r\t", bytes(range(97, 123)) + b"\n" * 9 + b" ")

#: Stands between pieces; UTF-8 never holds this byte.
END = b"\xff"

WORDS = "block long, phrases binary, size int, groups array<struct<lang: string, phrase: string, n: int>>"
LONGER = "block long, phrases binary, size int, groups array<struct<head: long, tail: long, n: int>>"

NUMBERED = "block long, phrases binary, size int, ids array<int>, keys array<long>"

#: What a block without frequent phrases gives.
NO_BLOCKS = pa.schema([("block", pa.int64()), ("phrases", pa.binary()), ("size", pa.int32()), ("ids", pa.list_(pa.int32())), ("keys", pa.list_(pa.int64()))]).empty_table()

#: Up to so many frequent phrases are sent to every task, which finds those of its blocks by itself; more are joined by shuffling.
SENT = 300_000

#: Blocks that a task reads at a time; by default it would be all those of a file.
BLOCKS_READ = 4

#: Hashes are counted in parts of so many, one part to a row.
PART = 1 << 20

#: A task counts at most so many parts; with more words than they serve, more rare phrases get rows and the result is the same.
MOST_PARTS = 64

#: A task adds up the counts of its blocks each time they have so many rows.
ADDED = 2_000_000


def _row(block: int, phrases: np.ndarray, n: np.ndarray, **known: pa.Array) -> pa.RecordBatch:
    """One block of a relation: the number of the phrase at each position, compressed, and what is known of each phrase."""
    parts = {**known, "n": pa.array(n.astype(np.int32))}
    groups = pa.ListArray.from_arrays(pa.array([0, len(n)], pa.int32()), pa.StructArray.from_arrays(list(parts.values()), names=list(parts)))
    packed = pa.compress(phrases.astype("<i4").tobytes(), codec="zstd", asbytes=True)
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([packed]), pa.array([4 * len(phrases)], pa.int32()), groups], ["block", "phrases", "size", "groups"])


class _Numbers(dict):
    """Numbers the words of one language in a block as they appear."""

    def __init__(self, lang: str, langs: list[str], words: list[str]):
        super().__init__({END: -1})
        self.lang, self.langs, self.words = lang, langs, words

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.langs.append(self.lang)
        self.words.append(word.decode())
        return number


def _word_relation(block_words: int):
    """Turns ``lang, text`` rows into blocks of word occurrences, each closed once it holds ``block_words``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        parts, langs, seen, numbers, held = [], [], [], {}, 0

        def row() -> pa.RecordBatch:
            phrases = np.concatenate(parts)
            return _row(block, phrases, np.bincount(phrases + 1, minlength=len(seen) + 1)[1:], lang=pa.array(langs, pa.string()), phrase=pa.array(seen, pa.string()))

        for batch in slices(batches):
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = text.encode().translate(FOLDED).replace(b"\n", b" \xff ").split()
                words.append(END)
                if lang not in numbers:
                    numbers[lang] = _Numbers(lang, langs, seen)
                parts.append(np.fromiter(map(numbers[lang].__getitem__, words), np.int32, len(words)))
                held += len(words)
                if held >= block_words:
                    yield row()
                    block += 1
                    parts, langs, seen, numbers, held = [], [], [], {}, 0
        if parts:
            yield row()

    return build


def _identity(first: pa.Array, second: pa.Array) -> pa.Array:
    """One value for each pair, of a language and a word or of two keys."""
    if pa.types.is_integer(first.type):
        pairs = np.stack([first.to_numpy(), second.to_numpy()], 1).astype("<i8")
        return pa.Array.from_buffers(pa.binary(16), len(pairs), [None, pa.py_buffer(pairs.tobytes())])
    return pc.binary_join_element_wise(first, second, " ")  # words hold no blank


def _sent(frequent: Broadcast):
    """Finds the frequent phrases of a block, by number and key, in ``frequent``."""

    def known(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        identities, keys = frequent.value
        found = pc.index_in(_identity(*block.column(3).flatten().flatten()[:2]), value_set=identities).fill_null(-1).to_numpy()
        ids = np.flatnonzero(found >= 0)
        return ids, keys[found[ids]]

    return known


def _stored(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The frequent phrases of a block, by number and key, as they are stored with it."""
    return block.column(3).flatten().to_numpy(), block.column(4).flatten().to_numpy()


def _with_numbered(block: pa.Table, kept: pa.Table) -> pa.Table:
    """One block and the ``owner, id, key`` rows of its frequent phrases."""
    if not (block.num_rows and kept.num_rows):
        return NO_BLOCKS
    lists = (pa.ListArray.from_arrays(pa.array([0, kept.num_rows], pa.int32()), kept.column(k).combine_chunks()) for k in (1, 2))
    return pa.Table.from_arrays([*block.columns, *lists], schema=NO_BLOCKS.schema)


def _neighbours(block: pa.RecordBatch, ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Merge-joins the occurrences of a block's phrases ``ids`` with themselves on adjacent positions.

    Returns the number of positions, those where a pair begins, and the places of its two phrases in ``ids``.
    """
    phrases = np.frombuffer(pa.decompress(block.column(1)[0].as_py(), block.column(2)[0].as_py(), codec="zstd"), "<i4")
    place = np.full(max(phrases.max(initial=0), ids.max(initial=0)) + 2, -1)  # the last place is that of positions without a phrase
    place[ids] = np.arange(len(ids))
    held = place[phrases]
    first = np.flatnonzero((held[:-1] >= 0) & (held[1:] >= 0))
    return len(phrases), first, held[first], held[first + 1]


def _hashes(heads: np.ndarray, tails: np.ndarray, parts: int) -> np.ndarray:
    """A number below ``parts * PART`` for each pair of keys; ``parts`` is a power of two."""
    mixed = heads.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + tails.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(32)) & np.uint64(parts * PART - 1)).astype(np.int64)


def _hash_counts(known, parts: int, least: int):
    """Counts a task's pairs of neighbouring frequent phrases by hash, each up to ``least``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(parts * PART, np.min_scalar_type(least))
        for block in slices(batches, 1):
            ids, keys = known(block)
            _, _, heads, tails = _neighbours(block, ids)
            hashes, n = np.unique(_hashes(keys[heads], keys[tails], parts), return_counts=True)
            counts[hashes] = np.minimum(counts[hashes] + n, least)
        for part, some in enumerate(counts.reshape(parts, PART)):
            if some.any():
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([pa.compress(some.tobytes(), codec="zstd", asbytes=True)])], ["part", "counts"])

    return count


def _often(least: int):
    """Adds up the counts of one part and marks, a bit for each hash, those of ``least`` or more."""

    def add(counts: pa.Table) -> pa.Table:
        kind, total = np.min_scalar_type(least), np.zeros(PART, np.int64)
        for packed in counts.column(1):
            total += np.frombuffer(pa.decompress(packed.as_py(), PART * kind.itemsize, codec="zstd"), kind)
        return pa.table({"part": counts.column(0)[:1], "bits": [np.packbits(total >= least).tobytes()]})

    return add


def _longer(known, likely: Broadcast, parts: int):
    """Builds the relation of the pairs of neighbouring frequent phrases whose hash is marked in ``likely``."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slices(batches, 1):
            ids, keys = known(block)
            positions, first, heads, tails = _neighbours(block, ids)
            hashes = _hashes(keys[heads], keys[tails], parts)
            often = (likely.value[hashes >> 3] << (hashes & 7).astype(np.uint8)) & 128 > 0
            pairs, numbers, n = np.unique(heads[often] * len(ids) + tails[often], return_inverse=True, return_counts=True)
            longer = np.full(positions, -1, np.int32)
            longer[first[often]] = numbers
            if len(pairs):
                yield _row(block.column(0)[0].as_py(), longer, n, head=pa.array(keys[pairs // len(ids)]), tail=pa.array(keys[pairs % len(ids)]))

    return join


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of a task's blocks, added up: one row for each phrase, unless there are too many to hold."""
    held, rows = [], 0

    def added() -> pa.Table:
        sums = pa.concat_tables(held, promote_options="permissive").group_by(["head", "tail"], use_threads=False).aggregate([("n", "sum")])
        return sums.select(["head", "tail", "n_sum"]).rename_columns(["head", "tail", "n"])

    for block in slices(batches, 1):
        held.append(pa.Table.from_struct_array(block.column(0).flatten()))
        rows += held[-1].num_rows
        if rows >= ADDED:
            held = [added()]
            rows = held[0].num_rows
            if 2 * rows >= ADDED:
                yield from held[0].to_batches(max_chunksize=100_000)
                held, rows = [], 0
    if held:
        yield from added().to_batches(max_chunksize=100_000)


def pair_counts(relation: DataFrame) -> DataFrame:
    """How often each pair occurs, as ``head, tail, n`` rows that are still to be added up.

    One task for each core adds up the blocks, so the rows of a pair don't
    grow in number with the corpus.
    """
    return relation.select("groups").coalesce(relation.sparkSession.sparkContext.defaultParallelism).mapInArrow(_added, "head long, tail long, n long")


@contextmanager
def _set(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _extended(relation: DataFrame, frequent: DataFrame, by: list[str], least: int, parts: int) -> DataFrame:
    """The relation of phrases one word longer, from a semi-join of the occurrences with the frequent phrases.

    It holds all phrases that occur ``least`` times and few others.  Blocks are
    large rows: each goes to Python by itself, not all of a partition at once.
    Frequent phrases that are joined by shuffling reach their block as rows, so
    no task holds those of several blocks.
    """
    spark, frequent = relation.sparkSession, frequent.select(*by, "key")
    if frequent.count() <= SENT:
        table = frequent.toArrow().combine_chunks()
        first, second, keys = (pa.concat_arrays(table.column(k).chunks or [pa.array([], table.schema.field(k).type)]) for k in range(3))
        known = _sent(spark.sparkContext.broadcast((_identity(first, second), keys.to_numpy())))
    else:
        numbered = relation.select("block", F.posexplode("groups").alias("id", "group")).select("block", "id", *(F.col("group")[c].alias(c) for c in by))
        kept = numbered.join(frequent, by).select(F.col("block").alias("owner"), "id", "key")
        blocks = relation.select("block", "phrases", "size").groupBy("block").cogroup(kept.groupBy("owner"))
        relation, known = as_table(blocks.applyInArrow(_with_numbered, NUMBERED), "occurrences"), _stored
    with _set(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 1):
        counts = relation.mapInArrow(_hash_counts(known, parts, least), "part long, counts binary")
        marks = np.zeros((parts, PART // 8), np.uint8)
        for part, bits in counts.groupBy("part").applyInArrow(_often(least), "part long, bits binary").collect():
            marks[part] = np.frombuffer(bits, np.uint8)
        return as_table(relation.mapInArrow(_longer(known, spark.sparkContext.broadcast(marks.ravel()), parts), LONGER), "occurrences")


def _parts(phrase: str, first, size) -> F.Column:
    """``size`` words of a phrase from word ``first`` (from 1) on."""
    return F.array_join(F.slice(F.split(phrase, " "), first, size), " ")


def _exact(column: str) -> F.Column:
    return F.col(column).cast("decimal(19,0)")


def collocations(
    docs: DataFrame, *, longest: int = 5, least: int = 100, absorbed: int = 100, top: int = 2000, block_words: int = 400_000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of each language by how far their words attract each other.

    Words are split at blanks and tabs, pieces at ``.,;:!?`` and line ends;
    A to Z are lower-cased.  Candidates have 2 to ``longest`` words and occur
    ``least`` times or more.  A candidate cut in two parts that occur ``l`` and
    ``r`` times scores ``1000 * a * n / (l * r)``, rounded down, where ``a``
    counts the phrase and ``n`` all words of the language; the lowest-scoring
    cut counts, of equal ones the first.  A candidate inside a longer one that
    has at least ``absorbed`` percent of its occurrences is left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``; equal scores rank by
    ``a``, then by phrase.  A null language counts as ``und``; null and empty
    texts hold no words; repeated rows count each time; no rows give no rows.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    relation = as_table(texts.mapInArrow(_word_relation(block_words), WORDS), "occurrences")
    words = relation.select(F.inline("groups")).groupBy("lang").agg(F.sum("n").alias("n"))

    def frequent(counts: DataFrame, *by: str) -> DataFrame:
        return counts.groupBy(*by).agg(F.sum("n").alias("a")).where(F.col("a") >= least)

    key = F.monotonically_increasing_id().alias("key")
    with _set(docs.sparkSession, "spark.sql.parquet.columnarReaderBatchSize", BLOCKS_READ):
        words = as_table(words, "phrases")
        held = words.agg(F.sum("n")).first()[0] or 0
        parts = min(MOST_PARTS, 1 << (held // (16 * PART)).bit_length())
        counted, by = as_table(frequent(relation.select(F.inline("groups")), "lang", "phrase").select(key, "lang", "phrase", "a"), "phrases"), ["lang", "phrase"]
        every = counted.withColumn("size", F.lit(1))
        for size in range(2, longest + 1):
            relation = _extended(relation, counted, by, least, parts)
            by = ["head", "tail"]
            heads = counted.select(F.col("key").alias("head"), "lang", F.col("phrase").alias("begins"))
            tails = counted.select(F.col("key").alias("tail"), F.substring_index("phrase", " ", -1).alias("ends"))
            phrase = F.concat_ws(" ", "begins", "ends").alias("phrase")
            with _set(docs.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", 1):
                counted = as_table(frequent(pair_counts(relation), *by).join(heads, "head").join(tails, "tail").select(key, *by, "lang", phrase, "a"), "phrases")
            every = every.unionByName(counted.drop(*by).withColumn("size", F.lit(size)))
    every = every.drop("key")
    candidates = every.where("size > 1")

    inside = candidates.withColumn("part", F.explode(F.expr("sequence(2, size)"))).where("part < size")
    inside = inside.withColumn("first", F.explode(F.expr("sequence(1, size - part + 1)")))
    inside = inside.groupBy("lang", _parts("phrase", F.col("first"), F.col("part")).alias("phrase")).agg(F.max("a").alias("longer"))
    left = candidates.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True)))

    cuts = left.drop("longer").withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
    cuts = cuts.withColumns({"head": _parts("phrase", F.lit(1), F.col("cut")), "tail": _parts("phrase", F.col("cut") + 1, F.col("size"))})
    cuts = cuts.join(every.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")), ["lang", "head"])
    cuts = cuts.join(every.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r")), ["lang", "tail"]).join(words, "lang")
    cuts = cuts.withColumns({"above": F.lit(1000) * _exact("a") * _exact("n"), "below": _exact("l") * _exact("r")})
    scored = cuts.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    best = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "least.l", "least.r", "n", "least.score")
