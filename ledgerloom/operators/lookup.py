"""Skew-safe membership lookups of a large fact against a set of keys.

Fact tables here are skewed: one customer can hold a large share of all rows. A
plain shuffle join sends every row of that key to one reducer. ``flag_membership``
spreads each key over ``salt_buckets`` reducers instead: fact rows get a
deterministic salt from a hash of their own columns, and the (small, one row per
key) key side is replicated once per salt. The extra cost is ``salt_buckets``
copies of the key set, which is far smaller than the fact.

Spark's adaptive execution still applies on top: if the replicated key side turns
out small at runtime it is broadcast, and remaining skew is split by AQE.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 16


def salt_column(cols: Sequence[str], buckets: int) -> Column:
    """Deterministic bucket in ``[0, buckets)`` from a hash of ``cols``.

    Deterministic so that a recomputed task (after an executor loss) routes every
    row to the same bucket again.
    """
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def _spread(key: str, salt_by: Sequence[str], buckets: int) -> Column:
    """The salt of a row. Null keys match nothing, so they go to any task."""
    return F.when(F.col(key).isNull(), salt_column(salt_by, 1 << 30)).otherwise(salt_column(salt_by, buckets))


def flag_membership(
    fact: DataFrame,
    keys: DataFrame,
    fact_key: str,
    key_col: str,
    flag: str,
    salt_by: Sequence[str] | None = None,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    keep_members: bool = True,
) -> DataFrame:
    """Add boolean ``flag``: does ``fact[fact_key]`` occur in ``keys[key_col]``?

    Comparison is exact; a null fact key is never a member (flag false). Every fact
    row is kept exactly once. ``salt_by`` names the fact columns hashed for the
    salt (default: all fact columns).

    Without ``keep_members`` only the rows with a false flag are returned. While the keys
    are few enough to broadcast, Spark then drops the members before it aggregates the fact.
    """
    salt_cols = list(salt_by) if salt_by else fact.columns
    k = "__lookup_key"
    s = "__lookup_salt"
    key_side = (
        keys.select(F.col(key_col).alias(k))
        .where(F.col(k).isNotNull())
        .distinct()
        .withColumn(s, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        .withColumn(flag, F.lit(True))
    )
    salted = fact.withColumn(s, _spread(fact_key, salt_cols, salt_buckets))
    same_key = (salted[fact_key] == key_side[k]) & (salted[s] == key_side[s])
    if not keep_members:
        return salted.join(key_side, same_key, "left_anti").drop(s).withColumn(flag, F.lit(False))
    joined = salted.join(key_side, same_key, "left")
    return joined.select(
        *[salted[c] for c in fact.columns],
        F.coalesce(key_side[flag], F.lit(False)).alias(flag),
    )


def attach_by_key(
    big: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Sequence[str],
    how: str = "inner",
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join ``lookup`` (one row per ``key``) onto ``big`` by ``key``, salted.

    ``big`` may be heavily skewed on ``key``; each key's rows are spread over
    ``salt_buckets`` tasks by a hash of ``salt_by``, and the lookup row is
    replicated to every bucket. ``how`` is ``inner`` or ``left``.
    """
    s = "__attach_salt"
    replicated = lookup.withColumn(s, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    salted = big.withColumn(s, _spread(key, salt_by, salt_buckets))
    return salted.join(replicated, [key, s], how).drop(s)
