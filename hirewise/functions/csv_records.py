"""Standard CSV quoting over lines: record assembly and field parsing.

A quoted field may span lines, so whether a line starts a new record depends
on the lines before it. Each line acts on a two-state automaton (outside or
inside a quoted field). Its effect is found with two JVM regular expressions:
does the line end inside quotes when it starts outside, and when it starts
inside. A line is then a constant (resets the state), the identity or a
negation, and the state after any line is the last constant before it
flipped by the number of negations since, which running window sums give.

The quoting rules are those of Python's ``csv`` reader with its defaults:
a field that opens with a double quote is quoted, a doubled quote inside it
is one quote, characters after its closing quote are kept, and quotes inside
an unquoted field are literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]|"")*+'
_FIELD = r'(?:"(?:[^"]|"")*+"[^,]*|[^",][^,]*|)'
# Line ends inside a quoted field when it starts outside quotes.
ENDS_INSIDE_FROM_OUTSIDE = r"^(?:" + _FIELD + r",)*+" + _QUOTED + r"$"
# Line ends inside a quoted field when it starts inside one.
ENDS_INSIDE_FROM_INSIDE = (
    r'^(?:[^"]|"")*+(?:$|"[^,]*,(?:' + _FIELD + r",)*+" + _QUOTED + r"$)"
)


def line_effect(text: Column) -> tuple[Column, Column]:
    """(ends inside when starting outside, ends inside when starting inside).

    A line without a double quote leaves the state as it is, so the regular
    expressions only run on lines that hold one.
    """
    has_quote = text.contains('"')
    from_out = F.when(has_quote, text.rlike(ENDS_INSIDE_FROM_OUTSIDE)).otherwise(F.lit(False))
    from_in = F.when(has_quote, text.rlike(ENDS_INSIDE_FROM_INSIDE)).otherwise(F.lit(True))
    return from_out, from_in


# The fields of a record that a comma was put before, and the parts of a quoted one.
_ALL_FIELDS = r',("(?:[^"]|"")*+(?:"[^,]*)?|[^",][^,]*|)'
_QUOTED_PARTS = r'^"((?:[^"]|"")*+)(?:"([^,]*))?\z'


def parse_record(text: Column) -> Column:
    """Fields of one non-empty CSV record, without their quotes; fields may be of any length."""

    def unquoted(field: Column) -> Column:
        inside = F.replace(F.regexp_extract(field, _QUOTED_PARTS, 1), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), F.concat(inside, F.regexp_extract(field, _QUOTED_PARTS, 2))).otherwise(field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_ALL_FIELDS), F.lit(1)), unquoted)
