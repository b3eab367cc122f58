"""Jobs that apply the corpus operators to the stored ``documents`` table.

Each takes a session and the folder that holds the tables, reads every row
and whole text, and returns a DataFrame with a digest of what its operator
found.  Tokenizer files lie in the folder ``tokenizers``, by default the one
that the environment variable ``TOKENIZER_DIR`` names where the job starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskframe.llm.chunk_encoding import encode_documents
from riskframe.llm.collocations import collocations
from riskframe.llm.exact_dedup import exact_duplicates
from riskframe.llm.languages import fit_languages, predict_languages
from riskframe.llm.licenses import scan_licenses
from riskframe.llm.near_dedup import near_duplicates
from riskframe.llm.packing import pack_documents
from riskframe.llm.phrase_dedup import remove_recurring_passages
from riskframe.llm.quality import judge_quality
from riskframe.llm.secrets import find_secrets
from riskframe.llm.suffix_dedup import remove_repeated_strings
from riskframe.llm.tokens import read_vocabulary
from riskframe.llm.toxicity import fit_toxicity, score_toxicity
from riskframe.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def vocabulary(tokenizers: str | None = None) -> str:
    """Content of the word-based vocabulary in the tokenizer folder."""
    return read_vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on, with the counts behind the verdict."""
    judged = judge_quality(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("document.doc_id", *(f"measured.{c}" for c in counts), "base_failed", "kept", "quality")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate texts each document belongs to, and the one document of it that stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts each document belongs to, and the one document of it that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def token_roundtrip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), vocabulary(tokenizers))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _removed(spans: str):
    """Symbols in removed runs."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, run: total + run.end - run.start).alias("n_removed")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur again anywhere."""
    left = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", _removed("removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def recurring_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur again anywhere."""
    left = remove_recurring_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", _removed("removed"), F.sha2("kept", 256).alias("kept_sha256"))


def packing(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), vocabulary(tokenizers), end_id=END_OF_DOCUMENT)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the credentials in each document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(kind) for kind in ("assign", "access", "hex")),
        F.sha2(listed(F.filter("spans", lambda s: s.kind != "format")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from the labels of four fifths of the ids; the other fifth is held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(documents, read_table(spark, data_dir, "labels").where(~held_out))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))

    def labels(*places):
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(p)["label"] for p in places)))), ",")

    starts = F.col("phrases")["start"]
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("phrases", "notices").alias("labels"),
        F.coalesce(F.array_max(F.concat(F.col("phrases")["score"], F.col("notices")["score"])), F.lit(0.0)).alias("score"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the languages of two thirds of the ids; the other third is held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    predicted = predict_languages(documents, fit_languages(documents.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return collocations(read_table(spark, data_dir, "documents"))
