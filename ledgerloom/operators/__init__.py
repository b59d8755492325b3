"""Reusable relational building blocks composed from Spark's own operators."""

from ledgerloom.operators.ordered import first_occurrence, latest_non_null
from ledgerloom.operators.lookup import attach_by_key, flag_membership, salt_column

__all__ = [
    "first_occurrence",
    "latest_non_null",
    "attach_by_key",
    "flag_membership",
    "salt_column",
]
