"""What the corpus operators share: reading documents, small row slices for Python tasks, and tables that cut lineage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from riskframe.sources.storage import run_folder

#: White space that separates words, as a character class for Java and Python patterns.
SPACE = r"[\x20\x09-\x0D]"


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the whole text of each row as ``doc_id, text``; a null text counts as empty, other columns are left out."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that a task holds few texts as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def as_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Later steps then start from the stored rows: nothing is computed twice,
    and a lost executor costs no more than its running tasks.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _has_bit(bits: str, place: Column) -> Column:
    """Whether the bit of ``place`` is set in a bitmap of 4 KiB."""
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(bits, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (bit % 8).cast("int")) == 1


def rows_with_ids(rows: DataFrame, ids: DataFrame, key: str, largest: int = 8192) -> DataFrame:
    """The ``rows`` whose ``key`` is among the different values of the stored table ``ids``, with few others shuffled.

    A bitmap of hashed ids, with 16 bits for each, goes to all tasks and stops
    most other rows before the join.  It has at most ``largest`` parts of 4 KiB;
    with more ids than that serves, it stops fewer rows and the result is the same.
    The last join is an inner one: Spark would move a semi-join below the bitmap
    and shuffle all rows for it.
    """
    parts = min(largest, ids.count() // 2048 + 1)
    place = F.pmod(F.xxhash64(key), F.lit(parts * 32768)) + 1
    bitmaps = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    likely = rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(place) == F.col("part")).where(_has_bit("bits", place))
    return likely.select(*rows.columns).join(ids.select(key).distinct(), key).select(*rows.columns)


def only_kept(docs: DataFrame, judged: DataFrame, largest: int = 8192) -> DataFrame:
    """One row for each id that ``judged`` keeps; rows without an id are told apart by their text.

    ``judged`` has ``doc_id, kept`` for every row of ``docs``.  Ids are hashed
    to places, 16 for each id up to ``largest`` times 32,768.  Where all ids of a
    place are kept and occur once, their rows stay as they are; where none is
    kept, they go.  Only the rows of other places are shuffled with their texts,
    so they too meet the kept ids in an inner join.
    """
    ids = as_table(judged.groupBy("doc_id").agg(F.count("*").alias("n"), F.bool_or("kept").alias("kept")), "only_kept")
    parts = min(largest, ids.count() // 2048 + 1)
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(parts * 32768)) + 1
    clear = F.col("kept") & (F.col("n") == 1) & F.col("doc_id").isNotNull()
    places = ids.groupBy(place.alias("_place")).agg(F.bool_and(clear).alias("_clear"), F.bool_or("kept").alias("_kept"))
    bit = F.bitmap_bit_position("_place")
    bitmaps = places.where("_kept").groupBy(F.bitmap_bucket_number("_place").alias("_part")).agg(
        F.bitmap_construct_agg(F.when(F.col("_clear"), bit)).alias("_stay"), F.bitmap_construct_agg(F.when(~F.col("_clear"), bit)).alias("_open"))
    marked = docs.join(F.broadcast(bitmaps), F.bitmap_bucket_number(place) == F.col("_part"))
    kept = ids.where("kept").select(F.col("doc_id").alias("_kept_id"))
    unclear = marked.where(_has_bit("_open", place)).join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id"))).select(*docs.columns)
    return marked.where(_has_bit("_stay", place)).select(*docs.columns).unionByName(unclear.dropDuplicates(["doc_id", "text"]))
