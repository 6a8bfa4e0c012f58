"""Exact and approximate quantiles per group, without holding a group in one task.

Exact quantiles are found by selection. Each wanted rank gets a bracket of values known to
contain it; rows below the bracket are counted, the distinct values inside it are counted, and a
running count over those few values picks the exact order statistic.

One pass sketches every group (``percentile_approx``, a mergeable summary built map-side), and the
sketch's grid values bracket each rank. Where more than ``final_limit`` rows could lie strictly between
a bracket's ends, the rows inside are sketched again. Values equal to an end do not count, so a value
that makes up most of a column costs no further pass.

Every pass aggregates map-side, so a group holding a third of all rows costs no more than any other,
and the final running count never sees more than ``final_limit`` values per rank.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuekit.operators.joins import checked_broadcast, null_safe_join
from valuekit.workspace import shared_root

# Sketch accuracy of the bracketing passes; the sketch's rank error is n / accuracy.
DEFAULT_ACCURACY = 10_000
# The sketch is read at this many evenly spaced probabilities to bracket any rank.
SKETCH_GRID = 1000
# Most rows strictly between a bracket's ends, whose distinct values meet in one running count.
FINAL_LIMIT = 200_000
# Refinement passes allowed before the final count; each narrows a bracket about 300-fold.
MAX_ROUNDS = 8


def _rank_exprs(p: float, method: str) -> list[tuple[str, Column]]:
    n = F.col("n")
    if method == "discrete":
        return [("k", F.greatest(F.lit(1), F.ceil(F.lit(p) * n)).cast("long"))]
    if method == "linear":
        pos = F.lit(1.0) + (n - 1) * F.lit(p)
        return [("lo", F.floor(pos).cast("long")), ("hi", F.ceil(pos).cast("long"))]
    raise ValueError(f"unknown quantile method {method!r}")


def _bracket(sk: Column, k: Column, n: Column, vmin: Column, vmax: Column, accuracy: int) -> tuple[Column, Column]:
    """Values at sketch grid points whose ranks surely fall below and above rank ``k`` of ``n``.

    A grid value at probability i/G holds some rank within n/accuracy of i·n/G, so stepping the
    index by that margin (plus one) past ``k`` gives a value at or below the k-th, and one at or
    above it. Indices past either end use the exact minimum or maximum.
    """
    g = SKETCH_GRID
    margin = n.cast("double") / F.lit(float(accuracy)) + F.lit(1.0)
    i_lo = F.floor((k.cast("double") - 1.0 - margin) * F.lit(float(g)) / n).cast("int")
    i_hi = F.ceil((k.cast("double") + margin) * F.lit(float(g)) / n).cast("int")
    lo = F.when(i_lo <= 0, vmin).otherwise(F.element_at(sk, F.least(i_lo, F.lit(g)) + 1))
    hi = F.when(i_hi >= g, vmax).otherwise(F.element_at(sk, F.greatest(i_hi, F.lit(0)) + 1))
    return lo, hi


def order_statistics(
    values: DataFrame,
    group_cols: list[str],
    value_col: str,
    probs: list[float],
    method: str = "discrete",
    accuracy: int = DEFAULT_ACCURACY,
    final_limit: int = FINAL_LIMIT,
) -> DataFrame:
    """Exact order statistics behind each probability, per group.

    Returns ``group_cols + [prob_index, which, k, n, value]`` where ``which`` names the rank
    (``k`` for discrete quantiles, ``lo``/``hi`` for the two neighbours of an interpolated one).
    Null, NaN and infinite values must be removed by the caller.

    Brackets wider than ``final_limit`` rows are narrowed by further sketch passes over the rows
    inside them, so the final running count never holds more than ``final_limit`` values per rank,
    whatever the size of the group.
    """
    if not group_cols:
        raise ValueError("order_statistics needs at least one group column")
    v = F.col(value_col)
    grid = [i / SKETCH_GRID for i in range(SKETCH_GRID + 1)]
    stats = values.groupBy(*group_cols).agg(
        F.count(v).alias("n"), F.min(v).alias("vmin"), F.max(v).alias("vmax"), F.percentile_approx(v, grid, accuracy).alias("sk")
    )
    target_structs = []
    for j, p in enumerate(probs):
        for which, k in _rank_exprs(p, method):
            target_structs.append(F.struct(F.lit(j).alias("prob_index"), F.lit(which).alias("which"), k.alias("k")))
    targets = stats.filter(F.col("n") > 0).select(
        *group_cols, "n", "vmin", "vmax", "sk", F.explode(F.array(*target_structs)).alias("t")
    ).select(*group_cols, "n", "vmin", "vmax", "sk", "t.*")
    tid = F.concat_ws("\u0001", *[F.col(c).cast("string") for c in group_cols], F.col("prob_index"), F.col("which"))
    lo, hi = _bracket(F.col("sk"), F.col("k"), F.col("n"), F.col("vmin"), F.col("vmax"), accuracy)
    # Targets hold one row per group and rank; every pass reuses them, so keep them cached.
    targets = (
        targets.withColumn("lo", lo).withColumn("hi", hi).drop("sk")
        .withColumn("tid", F.xxhash64(tid, *[F.col(c).isNull() for c in group_cols]))
        .persist()
    )
    targets = _narrow(values, group_cols, value_col, targets, accuracy, final_limit)
    picks = _select(values, group_cols, value_col, targets).persist()
    missing = targets.join(picks.select("tid"), "tid", "left_anti")
    if not missing.isEmpty():
        # A bracket missed its rank (the sketch's bound is probabilistic in its merge order):
        # redo those targets over the whole range of their group, which is exact.
        widened = missing.withColumn("lo", F.col("vmin")).withColumn("hi", F.col("vmax"))
        picks = picks.unionByName(_select(values, group_cols, value_col, widened))
    return targets.join(picks, "tid").select(*group_cols, "prob_index", "which", "k", "n", "value").persist()


def _narrow(
    values: DataFrame, group_cols: list[str], value_col: str, targets: DataFrame, accuracy: int, final_limit: int
) -> DataFrame:
    """Re-sketch each bracket with more than ``final_limit`` rows strictly between its ends.

    A bracket spans at most two grid steps and four rank errors of its group; where that bound already
    suffices for the largest group, nothing is counted.
    """
    v = F.col(value_col)
    largest = targets.agg(F.max("n")).first()[0] or 0
    if largest * (2 / SKETCH_GRID + 4 / accuracy) + 4 <= final_limit:
        return targets
    grid = [i / SKETCH_GRID for i in range(SKETCH_GRID + 1)]
    for _ in range(MAX_ROUNDS):
        joined = null_safe_join(
            values.select(*group_cols, value_col), checked_broadcast(targets.select(*group_cols, "tid", "lo", "hi")), group_cols
        )
        sizes = joined.filter(v <= F.col("hi")).groupBy("tid").agg(
            F.sum(F.when(v < F.col("lo"), 1).otherwise(0)).alias("below"),
            F.sum(F.when(v >= F.col("lo"), 1).otherwise(0)).alias("inside"),
            F.sum(F.when((v > F.col("lo")) & (v < F.col("hi")), 1).otherwise(0)).alias("between"),
        )
        sized = targets.join(sizes, "tid", "left").fillna(0, ["below", "inside", "between"]).persist()
        wide = sized.filter(F.col("between") > final_limit)
        if wide.isEmpty():
            return targets
        inner = joined.join(wide.select("tid"), "tid").filter((v >= F.col("lo")) & (v <= F.col("hi")))
        sk = inner.groupBy("tid").agg(F.percentile_approx(v, grid, accuracy).alias("sk"))
        k2 = F.col("k") - F.col("below")
        lo, hi = _bracket(F.col("sk"), k2, F.col("inside"), F.col("lo"), F.col("hi"), accuracy)
        refined = wide.join(sk, "tid").select(*targets.columns[: targets.columns.index("lo")], lo.alias("lo"), hi.alias("hi"), "tid")
        kept = sized.filter(F.col("between") <= final_limit).select(*targets.columns)
        # Cut the lineage each round so later plans do not nest every earlier round.
        shared_root(values.sparkSession)
        targets = kept.unionByName(refined.select(*targets.columns)).checkpoint(eager=True)
    return targets


def _select(values: DataFrame, group_cols: list[str], value_col: str, targets: DataFrame) -> DataFrame:
    """Pick the k-th value of each target from the rows inside its bracket.

    The targets table has one row per group and rank and is broadcast after its size is checked.
    """
    small = checked_broadcast(targets.select(*group_cols, "tid", "lo", "hi"))
    v = F.col(value_col)
    joined = null_safe_join(values.select(*group_cols, value_col), small, group_cols)
    counted = (
        joined.filter(v <= F.col("hi"))
        .groupBy("tid", F.when(v < F.col("lo"), F.lit(None)).otherwise(v).alias("key"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    below = counted.filter(F.col("key").isNull()).select("tid", F.col("cnt").alias("below"))
    cand = (
        counted.filter(F.col("key").isNotNull())
        .join(below, "tid", "left")
        .join(targets.select("tid", "k"), "tid")
    )
    w = Window.partitionBy("tid").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = F.coalesce(F.col("below"), F.lit(0)) + F.sum("cnt").over(w)
    return (
        cand.withColumn("cum", cum)
        .filter((F.col("cum") - F.col("cnt") < F.col("k")) & (F.col("cum") >= F.col("k")))
        .select("tid", F.col("key").alias("value"))
    )


def exact_quantiles(
    values: DataFrame,
    group_cols: list[str],
    value_col: str,
    probs: list[float],
    method: str = "discrete",
    accuracy: int = DEFAULT_ACCURACY,
    final_limit: int = FINAL_LIMIT,
) -> DataFrame:
    """Exact quantiles per group as ``group_cols + [prob, value, n]``.

    ``discrete``: the ``ceil(p·n)``-th smallest value, a data value (as ``percentile_disc``).
    ``linear``: the value at position ``1 + (n-1)·p``, interpolated between neighbours.
    """
    stats = order_statistics(values, group_cols, value_col, probs, method, accuracy, final_limit)
    prob_of = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("prob_index") + 1)
    if method == "discrete":
        return stats.select(*group_cols, prob_of.alias("prob"), "value", "n")
    wide = stats.groupBy(*group_cols, "prob_index", "n").agg(
        F.max(F.when(F.col("which") == "lo", F.col("value"))).alias("a_lo"),
        F.max(F.when(F.col("which") == "hi", F.col("value"))).alias("a_hi"),
    )
    pos = F.lit(1.0) + (F.col("n") - 1) * prob_of
    frac = pos - F.floor(pos)
    value = F.when(frac == 0, F.col("a_lo")).otherwise(F.col("a_lo") + frac * (F.col("a_hi") - F.col("a_lo")))
    return wide.select(*group_cols, prob_of.alias("prob"), value.alias("value"), "n")


def approx_quantiles(
    values: DataFrame,
    group_cols: list[str],
    value_col: str,
    probs: list[float],
    relative_error: float = 0.001,
) -> DataFrame:
    """Approximate quantiles per group in one mergeable-sketch pass, as ``group_cols + [prob, value, n]``.

    Each value is a data value whose rank is within ``relative_error · n`` of ``p · n``.
    """
    accuracy = max(1, int(math.ceil(1.0 / relative_error))) if relative_error > 0 else 1_000_000
    v = F.col(value_col)
    agg = values.groupBy(*group_cols).agg(
        F.count(v).alias("n"), F.percentile_approx(v, [float(p) for p in probs], accuracy).alias("q")
    )
    prob_of = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("pos") + 1)
    return (
        agg.filter(F.col("n") > 0)
        .select(*group_cols, "n", F.posexplode("q").alias("pos", "value"))
        .select(*group_cols, prob_of.alias("prob"), "value", "n")
    )


def value_long(
    df: DataFrame, cols: list[str] | tuple[str, ...], name_col: str = "col_name", finite_only: bool = True
) -> DataFrame:
    """Unpivot numeric columns into ``(name_col, value)`` rows as doubles.

    Null values are skipped; with ``finite_only`` NaN and infinite values are skipped too.
    """
    from valuekit.functions.scalar import is_finite

    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), name_col, "value"
    )
    keep = is_finite("value") if finite_only else F.col("value").isNotNull()
    return long.filter(keep)
