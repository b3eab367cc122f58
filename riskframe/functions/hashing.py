"""Keyed pseudonyms (HMAC-SHA256) and content fingerprints.

Spark has SHA-256 but no HMAC.  HMAC is two nested hashes over the key
padded to 64 bytes (RFC 2104):
``H((K xor opad) || H((K xor ipad) || message))``.  The two padded keys are
derived from the secret on the driver and handed to the executors in a
one-row DataFrame built from an RDD, so the secret never appears in a query
plan, a log line or an error message.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import contract

_BLOCK = 64
_KEY = "_hmac_key"


def check_secret(secret: str | None) -> None:
    """Reject an empty or placeholder secret."""
    if not secret or secret == contract.PLACEHOLDER_SECRET:
        raise ValueError("a real pseudonymization secret is required")


def _pads(secret: str) -> tuple[bytes, bytes]:
    key = secret.encode("utf-8")
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\x00")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def hmac_key_frame(spark: SparkSession, secret: str) -> DataFrame:
    """One row holding the inner and outer padded keys (not visible in plans)."""
    check_secret(secret)
    inner, outer = _pads(secret)
    rdd = spark.sparkContext.parallelize([(1, bytearray(inner), bytearray(outer))], 1)
    return spark.createDataFrame(rdd, f"{_KEY} int, _ipad binary, _opad binary")


def hmac_sha256_hex(message: Column, ipad: Column, opad: Column) -> Column:
    """Lower-case hex HMAC-SHA256 of UTF-8 ``message`` under the padded keys."""
    inner = F.unhex(F.sha2(F.concat(ipad, F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(opad, inner), 256)


def token(message: Column, ipad: Column, opad: Column) -> Column:
    """'psn_' and the first 24 hex digits of the HMAC."""
    return F.concat(F.lit("psn_"), hmac_sha256_hex(message, ipad, opad).substr(1, 24))


def with_tokens(df: DataFrame, keys: DataFrame, source: str, target: str, *, drop_source: bool = True) -> DataFrame:
    """Add ``target`` = token of ``source`` using a key frame from ``hmac_key_frame``.

    The key frame is one row, joined on a constant key and broadcast.
    """
    joined = df.withColumn(_KEY, F.lit(1)).join(F.broadcast(keys), _KEY, "inner")
    out = joined.withColumn(target, F.when(F.col(source).isNotNull(), token(F.col(source), F.col("_ipad"), F.col("_opad"))))
    out = out.drop(_KEY, "_ipad", "_opad")
    return out.drop(source) if drop_source and source != target else out


def fingerprint_value(rows: int, limb_sums: list) -> str:
    """SHA-256 hex of 'ROWS:S' from the row count and eight 32-bit limb sums.

    S is the sum of the row digests as unsigned 256-bit integers modulo 2^256;
    limb i carries bits 32*(7-i) upward.  This combines one aggregated row,
    so it runs on the Spark driver.
    """
    total = 0
    for s in limb_sums:
        total = (total << 32) + int(s)
    total %= 1 << 256
    return hashlib.sha256(f"{rows}:{total}".encode("utf-8")).hexdigest()
