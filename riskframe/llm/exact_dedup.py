"""Exact deduplication with a cuckoo-filter index over text digests.

The digests of all documents are dealt into many small ranges.  For each
range a cuckoo filter answers whether a digest may have been seen; a hit is
verified against the keys stored with the filter, so the answer is exact.
Every input task first runs its own rows through such an index and passes on
one entry for each different digest, so a text with very many copies never
meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from riskframe.llm.common import SPACE, as_table, id_and_text

SLOTS = 4  # fingerprints in each of the filter's buckets
MAX_MOVES = 200  # displaced fingerprints before the filter counts as full


class CuckooIndex:
    """Live digests with an entry each: a cuckoo filter in front, the whole keys behind it.

    A digest is ``bytes`` of 16 or more.  Its fingerprint may lie in two
    buckets; the second follows from the first and the fingerprint alone, so
    fingerprints can be moved without their keys.  When no free slot is found,
    the filter is rebuilt at twice its size from the stored keys.
    """

    def __init__(self, buckets: int = 64):
        self.keys: dict[int, list[list]] = {}  # fingerprint and bucket pair: [digest, value] of each live key
        self.live = 0
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.table: list[list[int]] = [[] for _ in range(buckets)]

    @staticmethod
    def _fingerprint(digest: bytes) -> int:
        return int.from_bytes(digest[:2], "little") or 1

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = self._fingerprint(digest)
        first = int.from_bytes(digest[2:8], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, place: int, mark: int) -> int:
        return place ^ (mark * 0x5BD1E995 & self.mask)

    @staticmethod
    def _content(digest: bytes) -> int:
        return int.from_bytes(digest[:8], "little")

    def find(self, digest: bytes) -> list | None:
        """The live entry ``[digest, value]``, or None."""
        mark, first, second = self._places(digest)
        if mark in self.table[first] or mark in self.table[second]:
            for entry in self.keys.get(self._content(digest), ()):
                if entry[0] == digest:
                    return entry
        return None

    def insert(self, digest: bytes, value: object) -> list:
        """Add a digest that isn't live; returns its entry."""
        entry = [digest, value]
        self.keys.setdefault(self._content(digest), []).append(entry)
        self.live += 1
        if not self._place(digest):
            self._grow()
        return entry

    def _place(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        for place in (first, second):
            if len(self.table[place]) < SLOTS:
                self.table[place].append(mark)
                return True
        place = second
        for move in range(MAX_MOVES):
            slots = self.table[place]
            slots[move % SLOTS], mark = mark, slots[move % SLOTS]
            place = self._other(place, mark)
            if len(self.table[place]) < SLOTS:
                self.table[place].append(mark)
                return True
        return False

    def _grow(self) -> None:
        size = 2 * len(self.table)
        while True:
            self._clear(size)
            if all(self._place(entry[0]) for entries in self.keys.values() for entry in entries):
                return
            if size > 64 * self.live:  # equal fingerprints in more keys than two buckets hold: more slots, as more buckets can't part them
                self.table = [[] for _ in range(size)]
                for entries in self.keys.values():
                    for digest, _ in entries:
                        self.table[self._places(digest)[1]].append(self._fingerprint(digest))
                return
            size *= 2

    def delete(self, digest: bytes) -> bool:
        """Remove a live digest; False if there is none."""
        entry = self.find(digest)
        if entry is None:
            return False
        content = self._content(digest)
        self.keys[content].remove(entry)
        if not self.keys[content]:
            del self.keys[content]
        mark, first, second = self._places(digest)
        self.table[first if mark in self.table[first] else second].remove(mark)
        self.live -= 1
        return True


GROUPS = "shard int, digest binary, keep_id long, group_size long"
GROUP_TYPES = pa.schema([("shard", pa.int32()), ("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def _merge(batches: Iterable[pa.RecordBatch], limit: int | None) -> Iterator[pa.RecordBatch]:
    """Merge entries of equal digests: the smallest id and the sum of sizes.

    Rows of a shard stand together.  With ``limit``, entries are passed on
    before the shard ends whenever so many are live.
    """
    index, current = CuckooIndex(), None

    def entries() -> pa.RecordBatch:
        rows = [entry for held in index.keys.values() for entry in held]
        columns = [current] * len(rows), [d for d, _ in rows], [v[0] for _, v in rows], [v[1] for _, v in rows]
        return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, GROUP_TYPES)], schema=GROUP_TYPES)

    for batch in batches:
        for shard, digest, doc_id, size in zip(*(c.to_pylist() for c in batch.columns)):
            if index.live and (shard != current or limit and index.live >= limit):
                yield entries()
                index = CuckooIndex()
            current = shard
            entry = index.find(digest)
            if entry is None:
                index.insert(digest, [doc_id, size])
            else:
                known = entry[1]
                known[0] = doc_id if known[0] is None else known[0] if doc_id is None else min(known[0], doc_id)
                known[1] += size
    if index.live:
        yield entries()


def exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shards: int = 65_536, task_entries: int = 500_000) -> DataFrame:
    """Group documents whose texts are equal once each run of white space is one space.

    Returns one row for each input row: ``doc_id``, ``keep_id`` (the smallest
    id of the group, nulls last), ``group_size``, ``kept`` and ``text_sha256``.
    A null text counts as empty, so null and empty texts form one group.
    A repeated row counts each time; all rows that carry the kept id are
    marked as kept.  Each shard of digests is one small index; ``task_entries``
    bounds what an input task remembers before it passes entries on.
    """
    source = id_and_text(docs, id_col, text_col)
    digests = as_table(source.select("doc_id", F.unhex(F.sha2(F.regexp_replace("text", f"{SPACE}+", " "), 256)).alias("digest")), "exact_dedup")
    entries = digests.select(F.lit(0).alias("shard"), "digest", "doc_id", F.lit(1).cast("long").alias("size"))
    local = entries.mapInArrow(lambda batches: _merge(batches, task_entries), GROUPS)
    dealt = local.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")).repartition("shard").sortWithinPartitions("shard")
    groups = dealt.mapInArrow(lambda batches: _merge(batches, None), GROUPS).drop("shard")
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
