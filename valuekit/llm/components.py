"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuekit.workspace import Workspace


def connected_components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node in an edge (``a``, ``b``).

    Each round links every node's larger neighbours to its smallest one, then its smaller neighbours likewise.
    Only minima are gathered, never a node's list of neighbours. Rounds end when no edge changes.
    """
    both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    for i in range(64):
        either = both.union(both.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = either.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = either.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a <> b")
        both = work.write_parquet(small.distinct(), f"{name}-{i}")
        after = both.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("the components still changed after 64 rounds")
    stars = both.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(both.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
