"""Expressions over raw CSV lines held as bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# UTF-8 byte-order mark, carriage return.
BOM = bytearray(b"\xef\xbb\xbf")
CR = bytearray(b"\r")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(content: Column | str) -> Column:
    """Bytes without one trailing carriage return."""
    c = _col(content)
    n = F.length(c)
    return F.when((n > 0) & (F.substring(c, -1, 1) == F.lit(CR)), c.substr(F.lit(1), n - 1)).otherwise(c)


def strip_bom(content: Column | str, first_line: Column) -> Column:
    """Bytes without a leading byte-order mark when ``first_line`` is true."""
    c = _col(content)
    has_bom = first_line & (F.substring(c, 1, 3) == F.lit(BOM))
    return F.when(has_bom, c.substr(F.lit(4), F.length(c))).otherwise(c)


def as_text(content: Column | str) -> Column:
    """Bytes as a string; bytes that are not valid UTF-8 are kept as they are."""
    return _col(content).cast("string")


def split_fields(text: Column | str) -> Column:
    """Split at every comma, no quoting, keeping trailing empty fields."""
    return F.split(_col(text), ",", -1)


def field(fields: Column | str, i: int) -> Column:
    """1-based field of a split line, NULL when the line is shorter."""
    return F.get(_col(fields), i - 1)
