"""Reuse of unresolved column expressions within one Spark context.

Building a large expression from Python costs one JVM round trip per function
call. Unresolved expressions do not depend on any DataFrame, so an expression
built once can serve every plan of the same SparkContext.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar, cast

from pyspark import SparkContext

T = TypeVar("T")

_CACHE: dict[tuple[str | None, Hashable], object] = {}


def cached_expressions(key: Hashable, build: Callable[[], T]) -> T:
    """``build()`` once per active SparkContext and ``key``."""
    context = SparkContext._active_spark_context
    ctx = context.applicationId if context else None
    k = (ctx, key)
    if k not in _CACHE:
        _CACHE[k] = build()
    return cast(T, _CACHE[k])
