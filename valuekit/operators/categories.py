"""Numbering categories by frequency and one-hot encoding them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuekit.workspace import shared_root

# Distinct categories of one column that one task may number with a plain window.
WINDOW_CATEGORY_LIMIT = 1_000_000


def index_categories(
    df: DataFrame, cols: list[str] | tuple[str, ...], window_limit: int = WINDOW_CATEGORY_LIMIT
) -> DataFrame:
    """``(col_name, category, n, category_index)``: categories numbered from 0 by falling count.

    Ties go to the smaller value by code point. Counting aggregates map-side, so only distinct
    categories reach the numbering. A column with at most ``window_limit`` categories is numbered
    by one window; a larger one by a range-partitioned sort, where each task numbers its own slice
    and adds the count of the slices before it.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "col_name", "category")
    counts = long.groupBy("col_name", "category").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("category").asc_nulls_first()]
    widest = counts.groupBy("col_name").count().agg(F.max("count")).first()[0] or 0
    if widest <= window_limit:
        w = Window.partitionBy("col_name").orderBy(*order)
        return counts.withColumn("category_index", (F.row_number().over(w) - 1).cast("int"))
    return _ranked_by_slices(counts, "col_name", order).withColumnRenamed("__rank", "category_index")


def _ranked_by_slices(df: DataFrame, part: str, order: list[Column]) -> DataFrame:
    """0-based rank within ``part`` by ``order`` without putting a whole ``part`` in one task."""
    shared_root(df.sparkSession)
    slices = max(1, df.sparkSession.sparkContext.defaultParallelism)
    # A range-partitioned sort gives contiguous slices of the order; the checkpoint fixes them.
    ordered = df.repartitionByRange(slices, F.col(part), *order).withColumn("__slice", F.spark_partition_id())
    ordered = ordered.checkpoint(eager=True)
    local_w = Window.partitionBy("__slice", part).orderBy(*order)
    local = ordered.withColumn("__local", F.row_number().over(local_w) - 1)
    sizes = ordered.groupBy(part, "__slice").agg(F.count(F.lit(1)).alias("__size"))
    offset_w = Window.partitionBy(part).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__size").over(offset_w), F.lit(0)))
    out = local.join(offsets.select(part, "__slice", "__offset"), [part, "__slice"])
    return out.withColumn("__rank", (F.col("__offset") + F.col("__local")).cast("int")).drop(
        "__slice", "__local", "__offset"
    )


def one_hot_encode(indexed: DataFrame) -> DataFrame:
    """One-hot vectors over a category numbering, dropping the last category.

    With ``k`` categories a vector has ``k - 1`` entries: 1.0 at the category's index, 0.0 elsewhere;
    the category numbered ``k - 1`` gets all zeros.
    """
    sizes = indexed.groupBy("col_name").agg(F.count(F.lit(1)).alias("__k"))
    joined = indexed.join(sizes, "col_name")
    vec = F.transform(
        F.array_repeat(F.lit(0.0), (F.col("__k") - 1).cast("int")),
        lambda x, i: F.when(i == F.col("category_index"), F.lit(1.0)).otherwise(x),
    )
    return joined.select("col_name", "category", "category_index", vec.alias("vec"))
