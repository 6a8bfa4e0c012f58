"""Ranks over whole columns, without sorting a column in one task, and the correlations of ranks.

Equal values are counted first. The distinct values are dealt to slices by range; each slice adds up its counts in order
and begins where the slices before it ended. Only one row of totals for each slice and column is ever added up at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuekit.functions.scalar import is_finite
from valuekit.workspace import Workspace

#: A value held by more than one in so many of its column's rows is common; its ranks are sent to all tasks.
COMMON_SHARE = 1000
#: Rows whose ranks meet in one task.
TASK_ROWS = 100_000


def counts_before(counted: DataFrame, group: str, value: str, counts: list[str], work: Workspace) -> DataFrame:
    """Add ``before_<c>``, the sum of each count over all smaller values of the group, and ``all_<c>``, its sum over the group.

    ``counted`` has one row for each group and value.
    """
    slices = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = counted.repartitionByRange(slices, group, value).withColumn("slice", F.spark_partition_id())
    ranged = work.write_parquet(ranged, "ranged")  # so that a rerun finds the same slices
    past = lambda by, order: Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(group, "slice").agg(*[F.sum(c).alias(c) for c in counts])
    whole = Window.partitionBy(group)
    begins = sums.select(
        group, "slice", *[F.coalesce(F.sum(c).over(past([group], "slice")), F.lit(0)).alias(f"begin_{c}") for c in counts],
        *[F.sum(c).over(whole).alias(f"all_{c}") for c in counts],
    )
    inside = past([group, "slice"], value)
    own = ranged.withColumns({f"before_{c}": F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in counts})
    added = {f"before_{c}": F.col(f"before_{c}") + F.col(f"begin_{c}") for c in counts}
    return own.join(begins, [group, "slice"]).withColumns(added).drop("slice", *[f"begin_{c}" for c in counts])


def join_ranks(long: DataFrame, placed: DataFrame) -> DataFrame:
    """Add the ``ranks`` of each row's ``col`` and ``value``.

    Rows with a common value stay where they are, however many there are: a column has fewer than COMMON_SHARE such
    values. Only the others are shuffled by value. ``placed`` has ``col, value, ranks`` and whether each value is ``common``.
    """
    often = F.broadcast(placed.where("common").drop("common"))
    rest = long.join(often, ["col", "value"], "left_anti").join(placed.where("NOT common").drop("common"), ["col", "value"])
    return long.join(often, ["col", "value"]).unionByName(rest)


def rank_correlations(df: DataFrame, cols: list[str] | tuple[str, ...], work: Workspace) -> DataFrame:
    """``(col_a, col_b, n, r)`` for every ordered pair of columns, the diagonal included.

    A pair is compared over the rows where both values are finite. There each column is ranked from 1, equal values
    sharing the mean of their ranks, and ``r`` is the Pearson correlation of the ranks: null for fewer than two rows or
    a constant column.
    """
    k = range(len(cols))
    finite = [F.when(is_finite(F.col(c).cast("double")), F.col(c).cast("double") + 0.0) for c in cols]
    rows = work.write_parquet(df.select(F.monotonically_increasing_id().alias("row"), F.array(*finite).alias("v")), "values")
    held = [F.col("v")[j].isNotNull().cast("long").alias(f"n{j}") for j in k]
    long = rows.select("row", *held, F.posexplode("v").alias("col", "value")).where(F.col("value").isNotNull())
    names = [f"n{j}" for j in k]
    counted = long.groupBy("col", "value").agg(*[F.sum(c).alias(c) for c in names])
    placed = counts_before(counted, "col", "value", names, work)
    # The rank of a value among the rows that also have column j, less the mean rank there.
    ranks = [(F.col(f"before_n{j}") + (F.col(f"n{j}") - F.col(f"all_n{j}")) / 2.0) for j in k]
    own, whole = (F.get(F.array(*[f"{c}{name}" for name in names]), F.col("col")) for c in ("", "all_"))
    placed = placed.select("col", "value", F.array(*ranks).alias("ranks"), (own * COMMON_SHARE > whole).alias("common"))
    ranked = join_ranks(long.select("row", "col", "value"), work.write_parquet(placed, "ranks"))
    # Ranks take few bytes when compressed, but much memory: a stated number of partitions is not merged into fewer.
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // TASK_ROWS))
    wide = ranked.select("row", "col", "ranks").repartition(tasks, "row").groupBy("row").agg(*[F.max(F.when(F.col("col") == i, F.col("ranks"))).alias(f"r{i}") for i in k])
    pairs = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(f"r{i}")[j].alias("x"), F.col(f"r{j}")[i].alias("y")) for i in k for j in k if i <= j]
    both = wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*").where("x IS NOT NULL AND y IS NOT NULL")
    sums = both.groupBy("i", "j").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("x") ** 2).alias("xx"), F.sum(F.col("y") ** 2).alias("yy")
    )
    r = F.when((F.col("n") > 1) & (F.col("xx") > 0) & (F.col("yy") > 0), F.when(F.col("i") == F.col("j"), 1.0).otherwise(F.col("xy") / F.sqrt(F.col("xx")) / F.sqrt("yy")))
    found = sums.select("i", "j", "n", r.alias("r"))
    every = df.sparkSession.createDataFrame([(i, j, a, b) for i, a in enumerate(cols) for j, b in enumerate(cols)], "a int, b int, col_a string, col_b string")
    return every.join(F.broadcast(found), (F.least("a", "b") == F.col("i")) & (F.greatest("a", "b") == F.col("j")), "left").select(
        "col_a", "col_b", F.coalesce("n", F.lit(0)).alias("n"), "r"
    )
