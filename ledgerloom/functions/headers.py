"""Header normalisation: raw header text to a column name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(raw: str) -> str:
    """Python form of :func:`normalize_column_name` for schemas known on the driver."""
    return raw.replace(" ", "_").replace("(", "").replace(")", "").lower()


def normalize_column_name(c: Column | str) -> Column:
    """Each space becomes ``_``, parentheses are removed and letters are lower-cased.

    Nothing is trimmed, so ``'Customer ID '`` gives ``customer_id_`` and
    ``'Date (UTC)'`` gives ``date_utc``. Non-ASCII letters are lower-cased too.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.translate(F.regexp_replace(col, " ", "_"), "()", ""))
