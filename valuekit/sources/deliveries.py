"""A store of distinct rows that grows by deliveries, without comparing old rows again.

Every stored row carries a digest of its content. A new delivery is compared by digests alone, so only that
column of the store is read, however wide the rows are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuekit.tables import read_if_present


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of all columns of a row: equal for rows that are equal, where a null equals a null and -0.0 equals 0.0.

    Columns hold numbers, texts, dates or times; nested ones are refused.
    """
    parts = []
    for c, kind in df.dtypes:
        if kind.startswith(("array", "map", "struct", "variant")):
            raise ValueError(f"column {c} is nested")
        value = F.when(F.col(c) == 0, F.lit(0).cast(kind)).otherwise(F.col(c)) if kind in ("double", "float") else F.col(c)
        text = value.cast("string")
        # The length before each text keeps neighbouring columns apart.
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def add_delivery(rows: DataFrame, path: str, delivery: str) -> DataFrame:
    """Add those of ``rows`` that no earlier delivery held to the store at ``path``, one copy each; returns the store.

    The store has the columns of ``rows``, ``digest`` and ``delivery``. Adding the same delivery twice, also after a
    stopped run, changes nothing. One writer at a time is assumed.
    """
    spark = rows.sparkSession
    new = rows.withColumn("digest", row_digest(rows)).dropDuplicates(["digest"])
    stored = read_if_present(spark, path)
    if stored is not None:
        # The inner side is small, so that Spark can filter the stored digests by it before they are shuffled.
        known = stored.select("digest").join(new.select("digest"), "digest", "left_semi")
        new = new.join(known, "digest", "left_anti")
    new.withColumn("delivery", F.lit(delivery)).write.mode("append").parquet(path)
    return spark.read.parquet(path)
