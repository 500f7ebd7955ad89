"""The original store's own reading of hire-time text, for parity with old results.

The original store kept hire times as text and took the year with its SQL
date functions. That reading is more lenient than the hire-time rule used
elsewhere in this package:

* ``YYYY-MM-DD``, optionally followed by any run of ``T`` and white space, even
  none, and ``HH:MM``, optional ``:SS`` and fraction, then an optional ``Z``/``z``
  or ``+HH:MM``/``-HH:MM``; ASCII white space may stand before the zone and at
  the end but not lead, and a bare date takes no zone;
* days 01-31 are accepted in every month and roll over (``2021-02-30`` is
  2 March), hours run to 24;
* a bare number is a Julian day number;
* ``now`` is the current time.

The quarter is read from characters 6-7 of the text as the leading integer
(0 when there is none), with integer division truncating toward zero, so
text that is not a date can yield a quarter outside 1-4.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date-and-time text, with groups for each part.
LEGACY_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[\t-\r T]*(?:(\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?[\t-\r ]*"
    r"([Zz]|[+-]\d{2}:\d{2})?[\t-\r ]*)?\z"
)
JULIAN_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)[\t-\r ]*\z"
# Julian day number of 1970-01-01T00:00:00 UTC.
UNIX_EPOCH_JULIAN_DAY = 2440587.5


def _part(t: Column, i: int) -> Column:
    return F.regexp_extract(t, LEGACY_PATTERN, i)


def legacy_hire_seconds(text: Column) -> Column:
    """Seconds since 1970-01-01 UTC as the original store read the text, or NULL."""
    y, mo, d = (_part(text, i).try_cast("int") for i in (1, 2, 3))
    hh = F.coalesce(F.nullif(_part(text, 4), F.lit("")).try_cast("int"), F.lit(0))
    mi = F.coalesce(F.nullif(_part(text, 5), F.lit("")).try_cast("int"), F.lit(0))
    ss = F.coalesce(F.nullif(_part(text, 6), F.lit("")).try_cast("double"), F.lit(0.0))
    frac = F.coalesce(F.nullif(_part(text, 7), F.lit(".")).try_cast("double"), F.lit(0.0))
    zone = _part(text, 8)
    off = F.when(zone.rlike(r"^[+-]"), (
        F.substring(zone, 2, 2).try_cast("int") * 60 + F.substring(zone, 5, 2).try_cast("int")
    ) * F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))).otherwise(F.lit(0))
    ok = (
        text.rlike(LEGACY_PATTERN)
        & mo.between(1, 12)
        & d.between(1, 31)
        & (hh <= 24)
        & (mi <= 59)
        & (ss < 60)
    )
    first = F.make_date(y, F.when(mo.between(1, 12), mo), F.lit(1))
    day = F.date_add(first, d - 1)
    days = F.unix_date(day).try_cast("double")
    secs = days * 86400 + hh * 3600 + mi * 60 + ss + frac - off * 60
    julian = F.regexp_extract(text, r"^[+-]?[\d.]+", 0).try_cast("double")
    jsecs = (julian - F.lit(UNIX_EPOCH_JULIAN_DAY)) * 86400
    now = F.unix_micros(F.current_timestamp()) / 1e6
    return (
        F.when(ok, secs)
        .when(F.trim(text) == "now", now)
        .when(text.rlike(JULIAN_PATTERN) & (julian >= 0) & (julian < 5373484.5), jsecs)
    )


def legacy_year(text: Column) -> Column:
    """UTC year of the text as the original store read it, or NULL."""
    secs = legacy_hire_seconds(text)
    day = F.floor(secs / 86400).try_cast("int")
    return F.year(F.date_from_unix_date(day))


def legacy_quarter(text: Column) -> Column:
    """Quarter from characters 6-7: leading integer, then (m - 1) / 3 + 1 truncated."""
    m = F.coalesce(
        F.regexp_extract(F.substring(text, 6, 2), r"^ *([+-]?\d+)", 1).try_cast("int"), F.lit(0)
    )
    q = (m - 1) / 3
    return (F.when(q >= 0, F.floor(q)).otherwise(F.ceil(q)) + 1).try_cast("int")
