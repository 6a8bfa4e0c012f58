"""Attaching small statistics tables to large tables.

Statistics tables have one row per column, group or bin. Where their row count has a fixed bound
(one row per profiled column) callers broadcast them directly. Otherwise :func:`checked_broadcast`
caches the table, counts it, and broadcasts it only under a row bound, so the large side is never
shuffled for a small table; a table past the bound is joined by shuffle, where adaptive execution
splits skewed partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Largest statistics table broadcast after counting; its rows are narrow (a few numbers each).
BROADCAST_ROW_LIMIT = 100_000


def checked_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small``, cached, with a broadcast hint when it has at most ``limit`` rows."""
    cached = small.persist()
    return F.broadcast(cached) if cached.count() <= limit else cached


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str] | tuple[str, ...], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` where a null key matches a null key; the key columns of ``left`` are kept."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond: Column = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])
