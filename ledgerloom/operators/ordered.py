"""Order-aware deduplication and "latest value" collapsing.

Both are plain hash aggregates with map-side partial aggregation, so a key that
holds a large share of the rows is combined inside each input task before the
shuffle instead of landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_occurrence(df: DataFrame, cols: Sequence[str], order_col: str) -> DataFrame:
    """Keep one row per distinct ``cols`` tuple: the one with the smallest ``order_col``.

    Nulls compare equal, as in ``GROUP BY``. Returns ``cols`` plus ``order_col``.
    """
    return df.groupBy(*cols).agg(F.min(order_col).alias(order_col))


def latest_non_null(
    df: DataFrame, key: str, value_cols: Sequence[str], order_col: str
) -> DataFrame:
    """One row per non-null ``key``; each value column independently takes its
    latest non-null value by ``order_col`` (null when it has none)."""
    aggs = [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))).alias(c)
        for c in value_cols
    ]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
