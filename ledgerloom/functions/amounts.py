"""Money amounts written as decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.nulls import null_if_token

MONEY_TYPE = "decimal(18,2)"

# Signed decimal text such as 19, 19.9, 19.90 or -49.00.
_AMOUNT = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def parse_amount(c: Column | str) -> Column:
    """Decimal text to ``decimal(18,2)``.

    Null tokens give null. Text that is not a plain signed decimal number, or that
    does not fit, also gives null; callers tell the two apart by testing the text.
    """
    text = null_if_token(c)
    return F.when(text.rlike(_AMOUNT), text.try_cast(MONEY_TYPE))
