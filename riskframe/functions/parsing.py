"""Strict text-to-type parsing as Spark column expressions.

Each parser returns the typed value, or null when the text is unacceptable
(the label parser separates "missing" from "bad").  Every cast is guarded by a
pattern first, because Spark's own casts accept forms the contract rejects
(``1.5d``, ``0x1p3``, ``y``, bare years as timestamps), and every cast uses a
``try_`` form so bad text never fails a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe import contract

# Unicode white space as Python's str.strip() removes it: \t \n \v \f \r,
# the separators \x1c-\x1f, space, NEL, no-break space, and the Unicode
# space, line and paragraph separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Signed decimal with optional exponent, or a nan/inf word.
_DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_NAN_PATTERN = r"(?i)^[+-]?nan$"
_POS_INF_PATTERN = r"(?i)^[+]?inf(inity)?$"
_NEG_INF_PATTERN = r"(?i)^-inf(inity)?$"
_INTEGER_PATTERN = r"^[+-]?\d+$"

# Common ISO 8601 shapes that Spark's own timestamp cast reads exactly:
# extended form with seconds, with or without a zone.
_ZONED_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)$"
_UNZONED_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"

# ISO 8601 calendar date-time, extended or basic form, 'T' or space separator,
# optional seconds and fraction, optional zone (Z or +hh[:mm]).
_TIME_PATTERN = (
    r"^(\d{4})-?(\d{2})-?(\d{2})[Tt ](\d{2}):?(\d{2})"
    r"(?::?(\d{2})(?:[.,](\d{1,9}))?)?"
    r"([Zz]|[+-]\d{2}(?::?\d{2})?)?$"
)


def strip_text(col: Column) -> Column:
    """Text with surrounding Unicode white space removed; null becomes ''."""
    return F.btrim(F.coalesce(col.cast("string"), F.lit("")), F.lit(WHITESPACE))


def parse_decimal(text: Column) -> Column:
    """Signed decimal, exponent or nan/inf word, as a double; null when unacceptable."""
    return (
        F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
        .when(text.rlike(_NAN_PATTERN), F.lit(float("nan")))
        .when(text.rlike(_POS_INF_PATTERN), F.lit(float("inf")))
        .when(text.rlike(_NEG_INF_PATTERN), F.lit(float("-inf")))
    )


def parse_integer(text: Column) -> Column:
    """Signed digits only, as an int; null when unacceptable or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_flag(text: Column) -> Column:
    """Boolean tokens 1/true/t/yes and 0/false/f/no in any case; null otherwise."""
    lowered = F.lower(text)
    return (
        F.when(lowered.isin(*contract.TRUE_TOKENS), F.lit(True))
        .when(lowered.isin(*contract.FALSE_TOKENS), F.lit(False))
    )


def label_is_null(text: Column) -> Column:
    """Whether label text stands for a missing label: empty or 'null'."""
    return (text == "") | (text == "null")


def parse_label(text: Column) -> Column:
    """A label is an integer; empty text or 'null' is a null label."""
    return F.when(~label_is_null(text), parse_integer(text))


def time_parts(text: Column) -> Column:
    """The pieces of an ISO 8601 date-time as an array, or null if the form is wrong.

    Pieces: year, month, day, hour, minute, second, fraction, zone; absent
    optional pieces are empty.  Computing the pieces once, in their own
    projection, keeps the regular expression from being evaluated per use.
    """
    return F.when(
        text.rlike(_TIME_PATTERN),
        F.split(F.regexp_replace(text, _TIME_PATTERN, "$1|$2|$3|$4|$5|$6|$7|$8"), r"\|"),
    )


def parse_time_parts(parts: Column) -> Column:
    """UTC timestamp from ``time_parts``; no zone means UTC; impossible dates give null.

    The pieces are rewritten to one canonical layout and parsed with a fixed
    pattern, so 30 February fails rather than rolls over.
    """
    seconds = F.when(parts[5] == "", F.lit("00")).otherwise(parts[5])
    fraction = F.rpad(parts[6], 6, "0").substr(1, 6)
    zone_text = parts[7]
    zone = (
        F.when((zone_text == "") | (F.upper(zone_text) == "Z"), F.lit("+00:00"))
        .when(F.length(zone_text) == 3, F.concat(zone_text, F.lit(":00")))
        .when(F.length(zone_text) == 5, F.concat(zone_text.substr(1, 3), F.lit(":"), zone_text.substr(4, 2)))
        .otherwise(zone_text)
    )
    canonical = F.concat(
        parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2], F.lit(" "),
        parts[3], F.lit(":"), parts[4], F.lit(":"), seconds, F.lit("."), fraction, zone,
    )
    return F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))


def parse_timestamp(text: Column) -> Column:
    """ISO 8601 date-time text to a UTC timestamp (null when unacceptable).

    The common shapes go straight to Spark's timestamp cast (a text without a
    zone gets 'Z', so the session zone never matters); rarer shapes (basic
    form, no seconds, comma fraction) are rewritten piece by piece first.
    """
    upper = F.upper(text)
    return (
        F.when(upper.rlike(_ZONED_PATTERN), upper.try_cast("timestamp"))
        .when(upper.rlike(_UNZONED_PATTERN), F.concat(upper, F.lit("Z")).try_cast("timestamp"))
        .otherwise(parse_time_parts(time_parts(upper)))
    )


def is_finite(col: Column) -> Column:
    """True for a number that is neither NaN nor infinite."""
    return ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC, whatever the session zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def object_keys(text: Column) -> Column:
    """Keys of a text that is one JSON object and nothing else; null for any other text.

    The parser stops after the first value, so the text is also read inside an
    object and inside an array: anything behind the first value shows there.
    """
    alone = (F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))) == F.array(F.lit("v"))) & (
        F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
    return F.when(alone, F.json_object_keys(text))
