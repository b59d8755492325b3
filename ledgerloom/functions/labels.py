"""Report arithmetic and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Working precision for growth arithmetic: wide enough for any revenue total and
# narrow enough that the division keeps ten decimals before rounding.
_GROWTH_OPERAND = "decimal(24,2)"


def percent_change(current: Column, previous: Column) -> Column:
    """Exact ``(current - previous) / previous * 100`` as a decimal.

    Null when either side is null or the previous value is zero.
    """
    cur = current.cast(_GROWTH_OPERAND)
    prev = previous.cast(_GROWTH_OPERAND)
    return F.when(prev != 0, ((cur - prev) * 100) / prev)


def round_half_even(c: Column, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, ties to the even digit."""
    return F.bround(c, scale)


def percent_label(growth: Column) -> Column:
    """Growth rounded half away from zero to cents and printed as ``12.50 %``.

    All digits are printed, negatives keep their minus sign and no zero is written
    before the decimal point, so 0.5 prints as ``.50 %`` and -0.5 as ``-.50 %``.
    """
    text = F.round(growth, 2).cast("decimal(38,2)").cast("string")
    return F.concat(F.regexp_replace(text, r"^(-?)0\.", "$1."), F.lit(" %"))


def money_label(amount: Column) -> Column:
    """Dollar label with thousands separators and cents, e.g. ``$1,234.50``, ``$-10.00``."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def growth_class(growth: Column) -> Column:
    """``growth`` for a change of zero or more, ``decline`` below zero, null for null."""
    return F.when(growth >= 0, F.lit("growth")).when(growth < 0, F.lit("decline"))
