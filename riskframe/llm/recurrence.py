"""Finds every window of a fixed length that occurs more than once in a corpus.

A window is so many consecutive symbols (bytes or words) of one text.  Within
each window the run of ``gram`` symbols with the smallest hash is its anchor,
so equal windows have equal anchors at the same distance.  Neighbouring
windows mostly share an anchor; such a stretch is a zone.  Only zones are sent
between tasks, as hashes: a zone whose anchor is nowhere else holds no
recurring window, and a zone that occurs as a whole elsewhere holds nothing
but recurring ones.  The contents of what is left, mostly the ends of repeated
passages, meet by anchor, where the caller's function compares them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from riskframe.llm.common import as_table, slices
from riskframe.llm.near_dedup import GOLDEN, mix

ZONES = pa.schema([("text_key", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("anchor", pa.int32()), ("key", pa.int64()), ("zone", pa.int64())])
CONTENTS = pa.schema([("text_key", pa.int64()), ("start", pa.int32()), ("anchor", pa.int32()), ("key", pa.int64()), ("content", pa.binary())])
SPANS = pa.schema([("text_key", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
DDL = {pa.int64(): "long", pa.int32(): "int", pa.binary(): "binary"}


class Zone(NamedTuple):
    """Content of neighbouring windows with one anchor, ``anchor`` symbols after the start."""

    text_key: int
    start: int
    anchor: int
    content: bytes


class Symbols(NamedTuple):
    """How texts are cut into symbols: ``encode`` gives their bytes, ``width`` for each; the rest is in symbols."""

    encode: Callable[[str], bytes]
    width: int
    window: int
    gram: int


def ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {DDL[field.type]}" for field in schema)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def gram_hashes(data: bytes, symbols: Symbols) -> np.ndarray:
    """A hash of each run of ``gram`` symbols, a power of two that spans eight bytes or more."""
    step, count = symbols.width, len(data) // symbols.width
    covered = 8 // step
    hashed = mix(np.ndarray((count - covered + 1,), "<u8", data, strides=(step,)).copy() + GOLDEN)
    while covered < symbols.gram:
        hashed = mix(hashed[:-covered] * np.uint64(3) + hashed[covered:])
        covered *= 2
    return hashed


def zones_of(data: bytes, symbols: Symbols) -> tuple[np.ndarray, ...]:
    """For each zone of a text of a window or more: first window, number of windows, anchor's distance from the start, hash of the anchor, hash of all."""
    width, window = symbols.width, symbols.window
    grams = gram_hashes(data, symbols)
    reach = window - symbols.gram + 1
    lowest, covered = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * covered <= reach:
        lowest = np.minimum(lowest[:-covered], lowest[covered:])
        covered *= 2
    if covered < reach:
        lowest = np.minimum(lowest[: covered - reach], lowest[reach - covered :])
    anchors = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    ends = np.append(starts[1:], len(anchors))
    held, view = anchors[starts], memoryview(data)
    whole = [xxhash.xxh3_64_intdigest(view[a * width : b * width]) for a, b in zip(starts.tolist(), (ends + window - 1).tolist())]
    return starts, ends - starts, held - starts, grams[held].view(np.int64), np.array(whole, np.uint64).view(np.int64)


def keyed(source: DataFrame) -> DataFrame:
    """``doc_id, text`` with ``text_key``, which rows share only if both are equal."""
    return source.select(F.xxhash64("doc_id", "text").alias("text_key"), "doc_id", "text")


def recurring_spans(texts: DataFrame, symbols: Symbols, find: Callable[[list[Zone]], list[tuple[int, int, int]]], *, bucket_bytes: int = 4 << 20, heavy: int = 20_000) -> DataFrame:
    """For each text of ``keyed`` rows with recurring windows, the ``spans`` (start, end in symbols) that they cover.

    ``find`` gets zones, all of those with a certain anchor at a time, and
    returns ``(text_key, start, end)`` for their windows that occur twice or
    more.  It gets about ``bucket_bytes`` of content at once.  Where more than
    ``heavy`` different zones share an anchor, their windows are counted one by
    one over all tasks instead.
    """
    window, width = symbols.window, symbols.width

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            coded = ((key, symbols.encode(text)) for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            found = [(key, zones_of(data, symbols)) for key, data in coded if len(data) >= window * width]
            if found:
                keys = np.repeat(np.array([key for key, _ in found], np.int64), [len(zones[0]) for _, zones in found])
                columns = keys, *(np.concatenate(parts) for parts in zip(*(zones for _, zones in found)))
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(f.type.to_pandas_dtype()), f.type) for c, f in zip(columns, ZONES)], schema=ZONES)

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            rows = []
            for key, text, zones in zip(*(c.to_pylist() for c in batch.columns)):
                data = symbols.encode(text)
                rows += [(key, z["start"], z["anchor"], z["key"], data[z["start"] * width : (z["start"] + z["windows"] + window - 1) * width]) for z in zones]
            yield _table(rows, CONTENTS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last, size = [], None, 0
        for batch in slices(batches, 4096):
            for text_key, start, anchor, key, content in zip(*(c.to_pylist() for c in batch.columns)):
                if key != last and size > bucket_bytes:
                    yield _table(find(held), SPANS)
                    held, size = [], 0
                held.append(Zone(text_key, start, anchor, content))
                last, size = key, size + len(content)
        yield _table(find(held), SPANS)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text_key, start, _, _, content in zip(*(c.to_pylist() for c in batch.columns)):
                rows += [(text_key, start + k, xxhash.xxh3_128_digest(content[k * width : (k + window) * width])) for k in range(len(content) // width - window + 1)]
            yield _table(rows, pa.schema([("text_key", pa.int64()), ("start", pa.int32()), ("print", pa.binary())]))

    zones = as_table(texts.select("text_key", "text").mapInArrow(cut, ddl(ZONES)), "recurrence")
    keys = zones.groupBy("key").agg(F.count("*").alias("n"), (F.min("zone") != F.max("zone")).alias("differ")).where("n > 1").drop("n")
    shared = as_table(zones.join(as_table(keys, "recurrence"), "key"), "recurrence")  # stored first, as only joins of plain tables split a hot key
    kinds = as_table(
        shared.groupBy("key", "zone").agg(F.count("*").alias("n"), F.max("differ").alias("differ"), F.min(F.struct("text_key", "start", "windows", "anchor")).alias("one")),
        "recurrence",
    )
    whole = shared.join(kinds.where("n > 1").select("key", "zone"), ["key", "zone"]).select("text_key", "start", (F.col("start") + F.col("windows") + window - 1).alias("end"))

    open_zones = kinds.where("differ").select("one.*", "key")
    wanted = open_zones.groupBy("text_key").agg(F.collect_list(F.struct("start", "windows", "anchor", "key")).alias("zones"))
    held = as_table(texts.join(wanted, "text_key").select("text_key", "text", "zones").mapInArrow(contents, ddl(CONTENTS)), "recurrence")
    crowded = held.groupBy("key").count().where(F.col("count") > heavy).select("key")
    few = held.join(crowded, "key", "left_anti").select(*CONTENTS.names).repartition("key").sortWithinPartitions("key")
    found = few.mapInArrow(compare, ddl(SPANS))
    prints = held.join(crowded, "key", "left_semi").select(*CONTENTS.names).mapInArrow(single, "text_key long, start int, print binary")
    again = prints.groupBy("print").count().where("count > 1").select("print")
    counted = prints.join(again, "print").select("text_key", "start", (F.col("start") + window).alias("end"))
    return whole.unionByName(found).unionByName(counted).groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and adjacent spans joined, in order."""
    runs: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return [(a, b) for a, b in runs]


def without(items: bytes | list, runs: list[tuple[int, int]]) -> list:
    """The parts of a sequence between runs."""
    cuts = [0, *(x for run in runs for x in run), len(items)]
    return [items[a:b] for a, b in zip(cuts[::2], cuts[1::2])]
