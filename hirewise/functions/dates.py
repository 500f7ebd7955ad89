"""Reading hire-time text.

Hire times are stored as free text. A value counts as a hire time only when it
has the ISO shape ``YYYY-MM-DD`` optionally followed by ``T`` or a space and
``HH:MM``, optional ``:SS`` with an optional fraction, and an optional ``Z`` or
``+HH:MM``/``-HH:MM`` zone, and names a real calendar instant. A value without a
zone is read as UTC. Everything here is a built-in Spark expression, so it runs
inside whole-stage code generation and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shape of a hire time.
HIRE_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$"
)

# Strict parse format: optional time, seconds and fraction; the zone is always present.
_PARSE_FORMAT = "yyyy-MM-dd[['T'][' ']HH:mm[:ss[.SSSSSSSSS]]]XXX"
_ZONE_AT_END = r"(?:Z|[+-]\d{2}:\d{2})$"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hire_time_matches(text: Column | str) -> Column:
    """True when the text has the accepted hire-time shape (calendar not checked)."""
    return _col(text).rlike(HIRE_TIME_PATTERN)


def hire_timestamp(text: Column | str) -> Column:
    """The instant a hire-time text names, or NULL when it is not a valid hire time.

    The shape is checked with one regular expression; the text, given an
    explicit ``Z`` when it has no zone, is then parsed with a strict formatter
    that rejects impossible dates such as February 30, month 13 or hour 24.
    Fractions beyond nanoseconds are cut to nine digits before parsing.
    """
    t = _col(text)
    zoned = F.when(t.rlike(_ZONE_AT_END), t).otherwise(F.concat(t, F.lit("Z")))
    trimmed = F.when(
        zoned.rlike(r"\.\d{10}"), F.regexp_replace(zoned, r"(\.\d{9})\d+", "$1")
    ).otherwise(zoned)
    return F.when(hire_time_matches(t), F.try_to_timestamp(trimmed, F.lit(_PARSE_FORMAT)))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_year(ts: Column | str) -> Column:
    """Calendar year of an instant in UTC, whatever the session time zone."""
    return F.year(utc_date(ts))


def text_quarter(text: Column | str) -> Column:
    """Quarter 1-4 from the month written in characters 6-7 of the text.

    The written month is used as is, so a zone offset that moves the instant
    into another year or quarter does not change the quarter.
    """
    month = F.substring(_col(text), 6, 2).try_cast("int")
    return (F.floor((month - F.lit(1)) / F.lit(3)) + F.lit(1)).cast("int")


def with_hire_time(df, column: str = "datetime"):
    """Add ``hire_ts``, ``hire_year`` and ``hire_quarter`` read from a hire-time column.

    All three are NULL when the text is not a valid hire time.
    """
    ts = hire_timestamp(column)
    return (
        df.withColumn("hire_ts", ts)
        .withColumn("hire_year", utc_year("hire_ts"))
        .withColumn(
            "hire_quarter", F.when(F.col("hire_ts").isNotNull(), text_quarter(column))
        )
    )


def hire_time_shape(text: Column | str) -> Column:
    """Classify hire-time text: null, empty, utc, offset, local, date or invalid."""
    t = _col(text)
    ts = hire_timestamp(t)
    zone = F.regexp_extract(t, HIRE_TIME_PATTERN, 5)
    has_time = F.regexp_extract(t, HIRE_TIME_PATTERN, 2) != ""
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(t == "", F.lit("empty"))
        .when(ts.isNull(), F.lit("invalid"))
        .when(zone == "Z", F.lit("utc"))
        .when(zone != "", F.lit("offset"))
        .when(has_time, F.lit("local"))
        .otherwise(F.lit("date"))
    )
