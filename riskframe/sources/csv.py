"""Landed CSV transactions.

Landed files are UTF-8 CSV with a header.  Columns are taken by header name,
never by position, and nothing is inferred: every field stays text.  An empty
CSV field reads as null in Spark and is returned as the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe import contract
from riskframe.sources.storage import stored

POSITION = ("source_file", "line_no")


def landed_text(df: DataFrame) -> DataFrame:
    """The 14 transaction fields as text (null as ''), then source_file and line_no.

    Fields missing from the input are empty text; other columns are dropped.
    """
    fields = [
        F.coalesce(F.col(n).cast("string"), F.lit("")).alias(n) if n in df.columns else F.lit("").alias(n)
        for n in contract.TRANSACTION_FIELDS
    ]
    position = [F.col(n) if n in df.columns else F.lit(None).cast("int" if n == "line_no" else "string").alias(n)
                for n in POSITION]
    return df.select(*fields, *position)


def _records(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """``source_file, line_no, record``: every record that isn't blank, headers included, with the number of its line.

    A line's number is its place in its split of the file, plus the lines of
    the file's earlier splits.  Splits may differ from one scan to the next,
    so the lines are stored with their places and the files read only once.
    """
    if multi_line:
        whole = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("source_file"), F.lit(0).alias("block"), "value")
        # A record ends at a line break outside quotes; each is numbered by itself, not by its first line.
        records = F.regexp_extract_all("value", F.lit(r'(?:[^"\r\n]|"[^"]*(?:"|$))+'), F.lit(0))
        lines = whole.select("source_file", "block", F.posexplode(records).alias("place", "value"))
    else:
        lines = spark.read.text(path).select(
            F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"), "value")
    lines = stored(lines, "csv_lines")
    splits = lines.groupBy("source_file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("source_file", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("offset"))
    numbered = lines.join(offsets, ["source_file", "block"])
    text = F.when(F.col("place") + F.col("offset") == 1, F.regexp_replace("value", "^\uFEFF", "")).otherwise(F.col("value"))
    return numbered.select("source_file", (F.col("place") + F.col("offset")).cast("int").alias("line_no"), text.alias("record")).filter(F.trim("record") != "")


def read_transaction_csv(spark: SparkSession, path: str, *, multi_line: bool = False) -> DataFrame:
    """Read landed CSV files by header name as text, tagging each row with its file and line.

    The first line of each file that isn't blank is its header, whatever it holds, so files may
    order their columns differently or have other columns as well.  Fields that
    a header doesn't name are empty text in all rows of its file.
    With ``multi_line`` quoted fields may contain line breaks, but then a
    file is read by one task, however large, and ``line_no`` counts records.
    """
    records = _records(spark, path, multi_line)
    headers = records.groupBy("source_file").agg(F.min_by(F.struct("line_no", "record"), "line_no").alias("header"))
    width = (headers.agg(F.max(F.length("header.record") - F.length(F.replace("header.record", F.lit(","), F.lit("")))).alias("commas")).first()["commas"] or 0) + 1
    names = [f"_c{k}" for k in range(width)]
    options = {"escape": '"', "maxColumns": str(max(width, 20480))}

    def cells(text: str) -> F.Column:
        parsed = F.from_csv(text, ", ".join(f"{n} string" for n in names), options)
        return F.transform(F.array(parsed), lambda row: F.array(*[row[n] for n in names]))[0]

    headers = headers.select("source_file", F.col("header.line_no").alias("header_line"), cells("header.record").alias("header"))
    rows = records.join(headers, "source_file").filter(F.col("line_no") > F.col("header_line")).withColumn("cells", cells("record"))
    fields = [F.get("cells", (F.array_position("header", n) - 1).cast("int")).alias(n) for n in contract.TRANSACTION_FIELDS]
    return landed_text(rows.select("source_file", "line_no", *fields))


def write_transaction_csv(rendered: DataFrame, path: str) -> None:
    """Write rendered text rows as CSV with a header, quoting only where needed.

    A null field is written as an empty field.
    """
    (rendered.write.option("header", True).option("quoteAll", False).option("escape", '"')
     .option("emptyValue", "").option("nullValue", "").csv(path))
