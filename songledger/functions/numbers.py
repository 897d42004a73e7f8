"""Column expressions that turn dirty text into numbers.

ANSI casts raise on bad input, so every parse goes through a pattern check
and ``try_cast``; what does not parse becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from songledger.functions.text import col_, strip_ws

DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def parse_decimal(c) -> Column:
    """Text with an optional sign, digits and a point, after stripping; else null."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), (t).try_cast("double"))


def parse_amount(c) -> Column:
    """Statement amount: thousands separators removed, stripped, parsed."""
    return parse_decimal(F.replace(col_(c), F.lit(","), F.lit("")))


def parse_count(c) -> Column:
    """A whole-number count with separators removed; else null."""
    t = strip_ws(F.replace(col_(c), F.lit(","), F.lit("")))
    return F.when(t.rlike(INTEGER_PATTERN), (t).try_cast("bigint"))


def sum_nulls_as_zero(cols) -> Column:
    """Left-to-right sum with nulls counted as 0, in the order given."""
    total = None
    for c in cols:
        term = F.coalesce(col_(c), F.lit(0.0))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)
