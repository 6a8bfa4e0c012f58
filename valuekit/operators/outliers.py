"""Interquartile fences and the filter that keeps rows inside them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuekit.operators.quantiles import approx_quantiles, exact_quantiles, value_long


def column_quantiles(
    df: DataFrame, cols: list[str] | tuple[str, ...], probs=(0.25, 0.75), relative_error: float = 0.0
) -> DataFrame:
    """``(col_name, prob, value)`` for each column and probability, over the non-null values.

    With ``relative_error == 0`` the value is the exact ``ceil(p·n)``-th smallest; otherwise a data
    value whose rank is within ``relative_error · n`` of ``p · n``. All columns share each pass.
    """
    long = value_long(df, cols, finite_only=False)
    if relative_error == 0:
        q = exact_quantiles(long, ["col_name"], "value", list(probs), method="discrete")
    else:
        q = approx_quantiles(long, ["col_name"], "value", list(probs), relative_error)
    return q.select("col_name", "prob", "value")


def iqr_fences(
    df: DataFrame, cols: list[str] | tuple[str, ...], k: float = 1.5, relative_error: float = 0.0
) -> DataFrame:
    """``(col_name, q1, q3, lo, hi)`` with ``lo = q1 - k·(q3 - q1)`` and ``hi = q3 + k·(q3 - q1)``."""
    return fences_of_quartiles(column_quantiles(df, cols, (0.25, 0.75), relative_error), k)


def fences_of_quartiles(quartiles: DataFrame, k: float = 1.5) -> DataFrame:
    """Fences as :func:`iqr_fences` gives them, from ``(col_name, prob, value)`` rows of both quartiles."""
    wide = quartiles.groupBy("col_name").agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("prob") == 0.75, F.col("value"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    return wide.select(
        "col_name",
        "q1",
        "q3",
        (F.col("q1") - F.lit(k) * iqr).alias("lo"),
        (F.col("q3") + F.lit(k) * iqr).alias("hi"),
    )


def fence_bounds(fences: DataFrame) -> dict[str, tuple[float, float]]:
    """The fences as literals: one row per fenced column, so the result is bounded by the column count."""
    return {r["col_name"]: (r["lo"], r["hi"]) for r in fences.select("col_name", "lo", "hi").collect()}


def iqr_filter(
    df: DataFrame,
    cols: list[str] | tuple[str, ...],
    k: float = 1.5,
    relative_error: float = 0.0,
    bounds: dict[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Rows whose every listed column lies inside its inclusive fences; a null fails.

    All fences come from the unfiltered input. They are applied as literal bounds, so the filter
    can be pushed into the scan of a stored table.
    """
    if bounds is None:
        bounds = fence_bounds(iqr_fences(df, cols, k, relative_error))
    preds = []
    for c in cols:
        if c not in bounds:
            # A column without any non-null value has no fences, so no row passes.
            preds.append(F.lit(False))
            continue
        lo, hi = bounds[c]
        preds.append(F.col(c).isNotNull() & (F.col(c) >= F.lit(lo)) & (F.col(c) <= F.lit(hi)))
    return df.filter(reduce(lambda a, b: a & b, preds, F.lit(True)))
