"""Group statistics: means per group, attaching them to rows, top groups and pivots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuekit.operators.joins import checked_broadcast, null_safe_join


def group_mean(
    df: DataFrame, keys: list[str], value: str, out: str = "mean", count_col: str | None = "n", drop_null_keys: bool = True
) -> DataFrame:
    """Mean of ``value`` per group (nulls skipped) and the group's row count.

    Rows with a null key are left out when ``drop_null_keys``. Aggregates map-side, so a hot group
    is reduced to one partial row per input partition before the shuffle.
    """
    src = df
    if drop_null_keys:
        cond = None
        for k in keys:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        src = df.filter(cond)
    aggs = [F.avg(value).alias(out)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return src.groupBy(*keys).agg(*aggs)


def with_group_mean(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Attach to every row the mean of ``value`` over all rows of its group, itself included.

    A null key is a group of its own. Instead of a window partitioned by the key, which would put a
    hot group's rows in one task, the means are aggregated map-side and joined back null-safely;
    the per-group table is broadcast after its size is checked, so the rows are not shuffled.
    """
    means = checked_broadcast(df.groupBy(*keys).agg(F.avg(value).alias(out)))
    return null_safe_join(df, means, keys, "left").select(*df.columns, out)


def with_out_of_fold_mean(
    df: DataFrame, keys: list[str], value: str, out: str, folds: int, fold_col: str = "fold", learn: Column | None = None, prior: float = 0.0
) -> DataFrame:
    """Attach to every row its group's mean of ``value`` over the rows that may be learned from, less those of its own fold.

    ``fold_col`` numbers folds from 0; a row without a fold gets the mean over all folds. Only rows where ``learn`` holds
    (those with a fold, unless told otherwise) are averaged, so no row's mean depends on itself or its fold. ``prior`` counts
    as so many rows with the overall mean, which draws small groups towards it; a group without other rows gets just that
    mean. Sums of each group and fold are added up map-side; there is one row of means for each group.
    """
    fold, learn = F.col(fold_col), F.col(fold_col).isNotNull() if learn is None else learn

    def sums(table: DataFrame, *by: str) -> DataFrame:
        own = [F.when(learn & (fold == i) & F.col(value).isNotNull(), F.col(value)) for i in range(folds)]
        return table.groupBy(*by).agg(
            F.array(*[F.coalesce(F.sum(x), F.lit(0.0)) for x in own]).alias("__s"), F.array(*[F.count(x) for x in own]).alias("__n")
        )

    def others(name: str, i: int) -> Column:
        return sum((F.col(name)[j] for j in range(folds) if j != i), F.lit(0))

    total = sums(df).select(*[F.try_divide(others("__s", i), others("__n", i)) for i in range(folds + 1)]).first()
    means = [
        F.coalesce(F.try_divide(others("__s", i) + prior * F.lit(total[i] or 0.0), others("__n", i) + prior), F.lit(total[i]).cast("double"))
        for i in range(folds + 1)
    ]
    small = checked_broadcast(sums(df, *keys).select(*keys, F.array(*means).alias("__means")))
    return null_safe_join(df, small, keys, "left").select(*df.columns, F.get("__means", F.coalesce(fold.cast("int"), F.lit(folds))).alias(out))


def top_groups(
    means: DataFrame, key: str, value: str, k: int = 10, rank_col: str = "rank", extra: list[str] | None = None
) -> DataFrame:
    """The ``k`` groups with the highest ``value``, ties by ``key`` ascending, numbered from 1.

    Runs as a top-k (each partition keeps its best ``k``) before numbering the ``k`` rows.
    """
    extra = extra or []
    top = means.filter(F.col(value).isNotNull()).orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias(rank_col), key, value, *extra)


def pivot_grid(
    df: DataFrame, index: str, column: str, value: str, column_values: list, names: list[str]
) -> DataFrame:
    """Long to wide: one row per ``index``, one column per listed value of ``column``.

    A missing cell is null; two rows for one cell fail the job.
    """
    counted = df.groupBy(index, column).agg(F.count(F.lit(1)).alias("__n"), F.first(value).alias("__v"))
    checked = counted.select(
        index,
        column,
        F.when(F.col("__n") > 1, F.raise_error(F.lit(f"duplicate cell in pivot of {value}"))).otherwise(
            F.col("__v")
        ).alias("__v"),
    )
    wide = checked.groupBy(index).pivot(column, column_values).agg(F.first("__v"))
    renamed = [F.col(f"`{str(v)}`").alias(n) for v, n in zip(column_values, names)]
    return wide.select(index, *renamed)
