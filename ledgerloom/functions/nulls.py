"""Null tokens: text values that an extract writes where a value is missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact texts that mean "missing" in every extract column (matched as given,
# without trimming or case folding).
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "None")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c: Column | str) -> Column:
    """True when the text is exactly one of the null tokens; null for a real null."""
    return _col(c).isin(*NULL_TOKENS)


def null_if_token(c: Column | str) -> Column:
    """The text itself, or null when it is a real null or a null token."""
    col = _col(c)
    return F.when(~col.isin(*NULL_TOKENS), col)
