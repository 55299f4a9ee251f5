"""Epoch-seconds text to instants and dates.

Postings carry instants as text holding seconds since 1970-01-01 00:00 UTC. The
text is dirty: padded with blanks, carrying a fraction, in milliseconds, or not
a number at all. The rule used everywhere: trim blanks, drop a fraction after
'.', read an optional '-' and digits as seconds; anything else, or an instant
outside the years 1-9999, is unusable (null). Everything is a native Spark
expression, so it runs inside whole-stage code generation and never throws
under ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# First and last second of the years 1-9999, in seconds since the epoch (UTC).
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

SECONDS_PER_DAY = 86400

_NUMBER = r"^(-?[0-9]+)(\.[0-9]+)?$"
_INTEGER = r"^-?[0-9]+$"
_FRACTION = r"^-?[0-9]+\.[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole_seconds(text: Column) -> Column:
    """Whole seconds of a trimmed number, or null; no range check."""
    whole = F.regexp_extract(F.trim(text), _NUMBER, 1)
    return F.when(whole != "", whole).try_cast("bigint")


def _in_range(seconds: Column) -> Column:
    return seconds.between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS))


def epoch_seconds(text) -> Column:
    """Usable epoch seconds (bigint) of an epoch text, else null."""
    secs = _whole_seconds(_col(text))
    return F.when(_in_range(secs), secs)


def epoch_date(text) -> Column:
    """UTC calendar date of an epoch text, else null."""
    secs = epoch_seconds(text)
    return F.date_from_unix_date(F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int"))


def epoch_timestamp(text) -> Column:
    """The instant of an epoch text as a timestamp, else null."""
    return F.timestamp_seconds(epoch_seconds(text))


def yyyymmdd(date_col) -> Column:
    """A date as the integer yyyymmdd."""
    d = _col(date_col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def epoch_category(text) -> Column:
    """How an epoch text parses: null, plain, padded, fraction, out_of_range or unparsable."""
    raw = _col(text)
    trimmed = F.trim(raw)
    secs = _whole_seconds(raw)
    usable = _in_range(secs)
    numeric = trimmed.rlike(_NUMBER)
    return (
        F.when(raw.isNull(), "null")
        .when(raw.rlike(_INTEGER) & usable, "plain")
        .when(trimmed.rlike(_INTEGER) & usable, "padded")
        .when(trimmed.rlike(_FRACTION) & usable, "fraction")
        .when(numeric, "out_of_range")
        .otherwise("unparsable")
    )


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    t = _col(ts)
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_midnight(date_col) -> Column:
    """The instant 00:00 UTC of a date, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(date_col)).cast("long") * F.lit(SECONDS_PER_DAY))
