"""Strict integer reading for CSV fields.

An integer field is optional spaces, an optional sign and ASCII digits, and
must fit in 64 bits. Everything else (``x12``, ``1_0``, ``12.0``, ``0x1f``,
full-width digits, ``NaN``, the empty string) is not an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shape of an integer field.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def strict_bigint(field: Column | str) -> Column:
    """The field as a 64-bit integer, or NULL when it is not a strict integer."""
    f = F.col(field) if isinstance(field, str) else field
    return F.when(f.rlike(INTEGER_PATTERN), F.trim(f).try_cast("bigint"))


def is_strict_bigint(field: Column | str) -> Column:
    """True when the field is a strict 64-bit integer (NULL fields are not)."""
    return F.coalesce(strict_bigint(field).isNotNull(), F.lit(False))
