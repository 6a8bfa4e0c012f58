"""The numbers behind distribution plots: histograms, kernel densities, 2-D count grids,
correlations and box plots, per group, computed on Spark and returned as small tables.

Inputs are long tables ``(group..., value)``. Per-group statistics (range, count, spread) come
from one map-side aggregate; they have one row per group and are joined back to the rows (a
broadcast when the groups are a fixed set of columns, otherwise a join that adaptive execution
broadcasts once measured). Counting per bin or grid point then aggregates map-side again, so only
per-partition partial counts cross the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuekit.functions.scalar import is_finite
from valuekit.operators.joins import checked_broadcast, null_safe_join
from valuekit.operators.quantiles import approx_quantiles, exact_quantiles

SQRT_2PI = math.sqrt(2.0 * math.pi)


def _attach(rows: DataFrame, stats: DataFrame, group_cols: list[str], broadcast: bool) -> DataFrame:
    """Join per-group statistics to rows: broadcast when the caller knows the bound, else checked."""
    return null_safe_join(rows, F.broadcast(stats) if broadcast else checked_broadcast(stats), group_cols)


def _bin_index(x: Column, lo: Column, hi: Column, bins: Column) -> Column:
    """``min(bins, 1 + floor(bins·(x - lo)/(hi - lo)))``: equal-width bins, the last one closed."""
    return F.least(bins, F.lit(1) + F.floor((bins * (x - lo)) / (hi - lo)).cast("int")).cast("int")


def _widened(lo: Column, hi: Column) -> tuple[Column, Column]:
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def value_ranges(values: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Per group: ``n``, minimum and maximum of the finite values."""
    v = F.col(value_col)
    return (
        values.filter(is_finite(v))
        .groupBy(*group_cols)
        .agg(F.count(v).alias("n"), F.min(v).alias("vmin"), F.max(v).alias("vmax"))
    )


def column_range(df: DataFrame, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """``(col_name, lo, hi)``: the minimum and maximum of each column's finite values, in one pass."""
    from valuekit.operators.quantiles import value_long

    return value_ranges(value_long(df, cols), ["col_name"], "value").select(
        "col_name", F.col("vmin").alias("lo"), F.col("vmax").alias("hi")
    )


def histogram(
    values: DataFrame,
    group_cols: list[str],
    value_col: str,
    bins: int | Column = 30,
    stats: DataFrame | None = None,
    broadcast_stats: bool = False,
    lo_col: str = "bin_lo",
    hi_col: str = "bin_hi",
) -> DataFrame:
    """Equal-width histogram per group: ``group_cols + [bin, bin_lo, bin_hi, n]``, empty bins kept.

    Bins span the group's minimum to maximum (widened by 0.5 each way when equal); null, NaN and
    infinite values are skipped. ``stats`` may carry a per-group ``bins`` column instead of a constant.
    """
    if stats is None:
        stats = value_ranges(values, group_cols, value_col)
    lo, hi = _widened(F.col("vmin"), F.col("vmax"))
    nb = bins if isinstance(bins, Column) else F.lit(int(bins))
    if "bins" not in stats.columns:
        stats = stats.withColumn("bins", nb)
    stats = stats.filter(F.col("n") > 0).select(*group_cols, lo.alias("__lo"), hi.alias("__hi"), F.col("bins").cast("int").alias("__bins"))
    x = F.col(value_col)
    rows = _attach(values.filter(is_finite(x)).select(*group_cols, value_col), stats, group_cols, broadcast_stats)
    counts = rows.groupBy(*group_cols, _bin_index(x, F.col("__lo"), F.col("__hi"), F.col("__bins")).alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = stats.select(*group_cols, "__lo", "__hi", "__bins", F.explode(F.sequence(F.lit(1), F.col("__bins"))).alias("bin"))
    width = F.col("__hi") - F.col("__lo")
    edges = grid.select(
        *group_cols,
        F.col("bin").cast("int").alias("bin"),
        (F.col("__lo") + ((F.col("bin") - 1) * width) / F.col("__bins")).alias(lo_col),
        (F.col("__lo") + (F.col("bin") * width) / F.col("__bins")).alias(hi_col),
    )
    out = null_safe_join(edges, counts, [*group_cols, "bin"], "left")
    return out.select(*group_cols, "bin", lo_col, hi_col, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def auto_bin_count(values: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Per group the bin count NumPy's ``'auto'`` rule picks, with the range statistics.

    ``width = min(range/(log2(n)+1), max(2·iqr·n^(-1/3), range/(2·sqrt(n))))``, the interquartile
    range interpolated linearly; ``bins = ceil(range/width)``, or 1 when the width is 0.
    """
    finite = values.filter(is_finite(F.col(value_col)))
    q = exact_quantiles(finite, group_cols, value_col, [0.25, 0.75], method="linear")
    iqr = q.groupBy(*group_cols).agg(
        (F.max(F.when(F.col("prob") == 0.75, F.col("value"))) - F.max(F.when(F.col("prob") == 0.25, F.col("value")))).alias("iqr")
    )
    stats = null_safe_join(value_ranges(finite, group_cols, value_col), iqr, group_cols)
    n = F.col("n").cast("double")
    rng = F.col("vmax") - F.col("vmin")
    sturges = rng / (F.log2(n) + 1.0)
    fd = 2.0 * F.col("iqr") * F.pow(n, -1.0 / 3.0)
    sqrt_rule = rng / (2.0 * F.sqrt(n))
    width = F.least(sturges, F.greatest(fd, sqrt_rule))
    bins = F.when(width > 0, F.ceil(rng / width)).otherwise(F.lit(1)).cast("int")
    return stats.withColumn("bins", bins)


def kde(
    values: DataFrame,
    group_cols: list[str],
    value_col: str,
    points: int = 200,
    broadcast_stats: bool = False,
) -> DataFrame:
    """Exact Gaussian kernel density per group on an even grid: ``group_cols + [i, x, density]``.

    Scott's bandwidth ``h = s·n^(-1/5)`` with the sample standard deviation. Equal values are
    counted first, so each distinct value meets every grid point once (the grid is a fixed
    ``points`` long), weighted by its count; the kernel sums aggregate map-side, so only ``points``
    partial sums per group and partition are shuffled. Groups with fewer than two values or no
    spread have no curve.
    """
    v = F.col(value_col)
    finite = values.filter(is_finite(v)).select(*group_cols, value_col)
    stats = _kde_stats(finite, group_cols, value_col)
    # Equal values share their kernel: count them first (map-side), then weight each kernel.
    weighted = finite.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("__w"))
    rows = _attach(weighted, stats, group_cols, broadcast_stats)
    grid = rows.select(
        *group_cols, value_col, "__w", "h", "vmin", "vmax", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    )
    x = F.col("vmin") + (F.col("i") * (F.col("vmax") - F.col("vmin"))) / F.lit(points - 1)
    kern = F.col("__w") * F.exp(-0.5 * F.pow((x - v) / F.col("h"), 2))
    sums = grid.groupBy(*group_cols, "i").agg(F.sum(kern).alias("ksum"))
    return _kde_finish(sums, stats, group_cols, points)


def _kde_stats(finite: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    v = F.col(value_col)
    s = finite.groupBy(*group_cols).agg(
        F.count(v).alias("n"), F.stddev_samp(v).alias("s"), F.min(v).alias("vmin"), F.max(v).alias("vmax")
    )
    s = s.filter((F.col("n") >= 2) & (F.col("s") > 0))
    return s.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))


def _kde_finish(sums: DataFrame, stats: DataFrame, group_cols: list[str], points: int) -> DataFrame:
    grid = stats.select(*group_cols, "n", "h", "vmin", "vmax", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    out = null_safe_join(grid, sums, [*group_cols, "i"], "left")
    x = F.col("vmin") + (F.col("i") * (F.col("vmax") - F.col("vmin"))) / F.lit(points - 1)
    density = F.coalesce(F.col("ksum"), F.lit(0.0)) / (F.col("n") * F.col("h") * F.lit(SQRT_2PI))
    return out.select(*group_cols, F.col("i").cast("int").alias("i"), x.alias("x"), density.alias("density"))


def kde_binned(
    values: DataFrame,
    group_cols: list[str],
    value_col: str,
    points: int = 200,
    bins_per_bandwidth: int = 50,
    cutoff: float = 10.0,
    broadcast_stats: bool = False,
) -> DataFrame:
    """Kernel density as :func:`kde`, with a cost that does not grow with points times rows.

    Values are linearly binned onto a fine lattice of spacing ``h / bins_per_bandwidth`` (each value
    splits its weight between the two nearest lattice nodes, which cancels the first-order error),
    then each occupied node adds its kernel to the grid points within ``cutoff · h``. The error
    relative to the largest density is of order ``(1/bins_per_bandwidth)² / 8``, about 5e-5 at 50.
    """
    v = F.col(value_col)
    finite = values.filter(is_finite(v)).select(*group_cols, value_col)
    stats = _kde_stats(finite, group_cols, value_col)
    rows = _attach(finite, stats, group_cols, broadcast_stats)
    delta = F.col("h") / F.lit(float(bins_per_bandwidth))
    t = (v - F.col("vmin")) / delta
    j0 = F.floor(t)
    w1 = t - j0
    parts = F.array(
        F.struct(j0.cast("long").alias("j"), (F.lit(1.0) - w1).alias("w")),
        F.struct((j0 + 1).cast("long").alias("j"), w1.alias("w")),
    )
    lattice = (
        rows.select(*group_cols, F.explode(parts).alias("p"))
        .groupBy(*group_cols, F.col("p.j").alias("j"))
        .agg(F.sum("p.w").alias("w"))
        .filter(F.col("w") > 0)
    )
    nodes = _attach(lattice, stats, group_cols, broadcast_stats)
    center = F.col("vmin") + F.col("j") * (F.col("h") / F.lit(float(bins_per_bandwidth)))
    scale = F.lit(points - 1) / (F.col("vmax") - F.col("vmin"))
    i_lo = F.greatest(F.lit(0), F.ceil((center - F.lit(cutoff) * F.col("h") - F.col("vmin")) * scale).cast("int"))
    i_hi = F.least(F.lit(points - 1), F.floor((center + F.lit(cutoff) * F.col("h") - F.col("vmin")) * scale).cast("int"))
    near = nodes.filter(i_lo <= i_hi).select(
        *group_cols, "w", "h", "vmin", "vmax", center.alias("c"), F.explode(F.sequence(i_lo, i_hi)).alias("i")
    )
    x = F.col("vmin") + (F.col("i") * (F.col("vmax") - F.col("vmin"))) / F.lit(points - 1)
    kern = F.col("w") * F.exp(-0.5 * F.pow((x - F.col("c")) / F.col("h"), 2))
    sums = near.groupBy(*group_cols, "i").agg(F.sum(kern).alias("ksum"))
    return _kde_finish(sums, stats, group_cols, points)


def grid_density(
    df: DataFrame,
    group_cols: list[str],
    x_col: str,
    y_col: str,
    bins: int = 30,
    broadcast_stats: bool = False,
) -> DataFrame:
    """2-D count grid per group: ``group_cols + [x_bin, y_bin, n, x_mean, y_mean]``, non-empty cells only.

    Rows where both values are finite count; each axis is binned over those rows like :func:`histogram`.
    """
    x, y = F.col(x_col), F.col(y_col)
    pairs = df.filter(is_finite(x) & is_finite(y)).select(*group_cols, x_col, y_col)
    stats = pairs.groupBy(*group_cols).agg(
        F.min(x).alias("xmin"), F.max(x).alias("xmax"), F.min(y).alias("ymin"), F.max(y).alias("ymax")
    )
    xlo, xhi = _widened(F.col("xmin"), F.col("xmax"))
    ylo, yhi = _widened(F.col("ymin"), F.col("ymax"))
    stats = stats.select(*group_cols, xlo.alias("xlo"), xhi.alias("xhi"), ylo.alias("ylo"), yhi.alias("yhi"))
    rows = _attach(pairs, stats, group_cols, broadcast_stats)
    nb = F.lit(int(bins))
    return rows.groupBy(
        *group_cols,
        _bin_index(x, F.col("xlo"), F.col("xhi"), nb).alias("x_bin"),
        _bin_index(y, F.col("ylo"), F.col("yhi"), nb).alias("y_bin"),
    ).agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("x_mean"), F.avg(y).alias("y_mean"))


def correlation_matrix(df: DataFrame, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns: ``(col_a, col_b, r)``.

    Each pair uses the rows where both values are finite. ``r`` is null with fewer than two such
    rows or no spread in either column; the diagonal is 1 where defined. Every row emits one entry
    per unordered pair inside its task, and four co-moment aggregates per pair combine map-side,
    so one pass with a small shuffle covers all pairs.
    """
    cols = list(cols)
    values = F.array(*[F.when(is_finite(c), F.col(c).cast("double")) for c in cols])
    # One literal list of column-index pairs; each row picks its two values by index.
    index_pairs = F.array(
        *[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in range(len(cols)) for j in range(i, len(cols))]
    )
    exploded = df.select(values.alias("v"), F.explode(index_pairs).alias("p")).select(
        F.col("p.i").alias("i"), F.col("p.j").alias("j"), F.col("v")[F.col("p.i")].alias("x"), F.col("v")[F.col("p.j")].alias("y")
    )
    sums = exploded.groupBy("i", "j").agg(
        F.regr_count("y", "x").alias("n"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
    )
    names = F.array(*[F.lit(c) for c in cols])
    moments = sums.select(
        F.element_at(names, F.col("i") + 1).alias("a"), F.element_at(names, F.col("j") + 1).alias("b"), "n", "sxy", "sxx", "syy"
    )
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
    # Both orders of each pair come from the same aggregate row, so the pass is not repeated.
    both = F.when(
        F.col("a") == F.col("b"), F.array(F.struct(F.col("a").alias("col_a"), F.col("b").alias("col_b")))
    ).otherwise(
        F.array(
            F.struct(F.col("a").alias("col_a"), F.col("b").alias("col_b")),
            F.struct(F.col("b").alias("col_a"), F.col("a").alias("col_b")),
        )
    )
    return moments.select(F.explode(both).alias("k"), F.when(defined, r).alias("r")).select("k.col_a", "k.col_b", "r")


def box_stats(
    long: DataFrame,
    group_cols: list[str],
    value_col: str,
    relative_error: float = 0.0,
) -> DataFrame:
    """Box-plot statistics per group: ``group_cols + [n, q1, median, q3, whisker_lo, whisker_hi]``.

    Quartiles are interpolated at position ``1 + (n-1)·p`` (exact), or sketch values within
    ``relative_error · n`` ranks. Whiskers reach the furthest values within 1.5 IQR of the box and
    never fall inside it.
    """
    v = F.col(value_col)
    finite = long.filter(is_finite(v)).select(*group_cols, value_col)
    probs = [0.25, 0.5, 0.75]
    if relative_error == 0:
        q = exact_quantiles(finite, group_cols, value_col, probs, method="linear")
    else:
        # A sketch rounds positions down; in small groups that would put the first quartile one rank too low.
        asked = [0.2505, 0.5, 0.75]
        q = approx_quantiles(finite, group_cols, value_col, asked, relative_error / 10.0)
        q = q.withColumn("prob", F.when(F.col("prob") == asked[0], 0.25).otherwise(F.col("prob")))
    wide = q.groupBy(*group_cols).agg(
        F.max("n").alias("n"),
        F.max(F.when(F.col("prob") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("prob") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("prob") == 0.75, F.col("value"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = wide.select(
        *group_cols, (F.col("q1") - 1.5 * iqr).alias("__flo"), (F.col("q3") + 1.5 * iqr).alias("__fhi")
    )
    reach = null_safe_join(finite, checked_broadcast(fences), group_cols).groupBy(*group_cols).agg(
        F.min(F.when(v >= F.col("__flo"), v)).alias("__wlo"), F.max(F.when(v <= F.col("__fhi"), v)).alias("__whi")
    )
    out = null_safe_join(wide, reach, group_cols)
    return out.select(
        *group_cols,
        F.col("n").cast("long").alias("n"),
        "q1",
        "median",
        "q3",
        F.least(F.col("q1"), F.col("__wlo")).alias("whisker_lo"),
        F.greatest(F.col("q3"), F.col("__whi")).alias("whisker_hi"),
    )


def box_outliers(long: DataFrame, stats: DataFrame, group_cols: list[str], value_col: str, keep: list[str]) -> DataFrame:
    """Rows beyond the whiskers of their own group: ``group_cols + keep + [value]``."""
    v = F.col(value_col)
    finite = long.filter(is_finite(v))
    joined = null_safe_join(finite, checked_broadcast(stats.select(*group_cols, "whisker_lo", "whisker_hi")), group_cols)
    return joined.filter((v < F.col("whisker_lo")) | (v > F.col("whisker_hi"))).select(
        *group_cols, *keep, v.alias("value")
    )
