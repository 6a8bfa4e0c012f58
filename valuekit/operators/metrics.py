"""Regression metrics in one aggregate pass, per group when asked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuekit.operators.quantiles import approx_quantiles, exact_quantiles


def regression_metrics(df: DataFrame, label: str, prediction: str, group_cols: list[str] | None = None) -> DataFrame:
    """``group_cols + [n, rmse, r2, mae]`` with residual ``e = label - prediction``.

    ``rmse = sqrt(mean(e²))``, ``r2 = 1 - Σe² / Σ(y - ȳ)²`` (null when the label is constant, and
    possibly negative), ``mae = mean(|e|)``. Rows without a label or prediction count in ``n`` alone. Without
    groups an empty input gives ``n = 0`` and nulls.
    """
    group_cols = group_cols or []
    y = F.col(label).cast("double")
    e = y - F.col(prediction).cast("double")
    agg = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("__sse"),
        F.sum(F.abs(e)).alias("__sae"),
        F.var_pop(F.when(e.isNotNull(), y)).alias("__var"),
        F.count(e).cast("double").alias("__m"),
    )
    n = F.col("__m")
    sst = F.col("__var") * n
    return agg.select(
        *group_cols,
        F.col("n").cast("long").alias("n"),
        F.sqrt(F.try_divide(F.col("__sse"), n)).alias("rmse"),
        F.when(sst > 0, F.lit(1.0) - F.col("__sse") / sst).alias("r2"),
        F.try_divide(F.col("__sae"), n).alias("mae"),
    )


def median_abs_error(
    df: DataFrame, label: str, prediction: str, group_cols: list[str], relative_error: float = 0.0
) -> DataFrame:
    """Median of ``|label - prediction|`` per group: ``group_cols + [n, median_abs_error]``.

    Exact (interpolated between the two middle values for an even count) by default; with a
    ``relative_error`` a one-pass sketch value whose rank is within that share of the middle.
    """
    err = df.select(*group_cols, F.abs(F.col(label) - F.col(prediction)).alias("__ae"))
    if relative_error > 0:
        q = approx_quantiles(err, group_cols, "__ae", [0.5], relative_error / 10.0)
    else:
        q = exact_quantiles(err, group_cols, "__ae", [0.5], method="linear")
    return q.select(*group_cols, F.col("n").cast("long").alias("n"), F.col("value").alias("median_abs_error"))
