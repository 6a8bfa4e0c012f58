"""Exact duplicates by sorting content.

Texts are normalised by lower-casing A to Z. :func:`exact_copies` sorts only those that share their length and ends
with another, because the rest have no copy. Copies are first merged within slices of the table, so a
text that makes up a third of all rows reaches the sort as a handful of rows. Sampled splitters then
range-partition the texts by their first characters, then a digest, so that no whole text is sampled. Each partition is
sorted (spilling to disk as needed), and neighbours are compared in full. Everything runs in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuekit.operators.joins import checked_broadcast
from valuekit.tables import read_table

SLICES = 16
PREFIX = 16
#: Characters at each end of a text by which texts that may be equal are found.
ENDS = 64

EXACT_COPIES_SQL = """
WITH digests AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents
), groups AS (
  SELECT text_sha256, max(doc_id) AS keep_id, count(*) AS group_size FROM digests GROUP BY text_sha256
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id, text_sha256) AS copy FROM digests
)
SELECT doc_id, keep_id, group_size,
       doc_id IS NOT DISTINCT FROM keep_id AND copy = 1 AS kept, text_sha256
FROM ranked JOIN groups USING (text_sha256)
"""


def normalised(text: Column) -> Column:
    """The text with A to Z in lower case and nothing else changed; null counts as empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), upper, upper.lower())


def length_and_ends(text: Column) -> Column:
    """A number that texts share if they are equal once normalised, and seldom otherwise.

    Normalising turns malformed bytes into replacement characters, so all texts with either share one number.
    """
    valid = F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))
    first, last = (normalised(F.substring(valid, start, ENDS)) for start in (1, -ENDS))
    return F.when(F.contains(valid, F.lit("\ufffd")), F.lit(0)).otherwise(F.xxhash64(F.octet_length(valid), first, last))


def by_content(rows: DataFrame, norm: str) -> tuple[DataFrame, list[str]]:
    """Rows range-partitioned by content, and the columns by which equal texts are neighbours."""
    keys = {"__first": F.substring(norm, 1, PREFIX), "__digest": F.xxhash64(norm)}
    return rows.withColumns(keys).repartitionByRange(*keys), [*keys, norm]


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Of equal texts the row with the smallest (or ``keep="largest"``) id stays. Null and empty texts are
    equal. A null id stays only where the whole group has none; of rows that repeat both id and text, one
    stays. Other columns are ignored, whatever their names; an empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    pick = F.max if keep == "largest" else F.min
    ends = length_and_ends(F.col(text_col)).alias("ends")
    # The hint counts where there are too many to broadcast: then whole texts need no sort to find them.
    shared = checked_broadcast(docs.select(ends).groupBy("ends").count().where("count > 1").select("ends").hint("shuffle_hash"))
    alike = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), ends).join(shared, "ends", "left_semi")
    rows = alike.select("doc_id", normalised(F.col("text")).alias("norm"))
    merged = rows.groupBy("norm", F.pmod(F.hash("doc_id"), F.lit(SLICES)).alias("slice")).agg(
        pick("doc_id").alias("best"), F.count(F.lit(1)).alias("n")
    )
    order = F.desc_nulls_last("best") if keep == "largest" else F.asc_nulls_last("best")
    sorted_rows, content = by_content(merged, "norm")
    run = Window.partitionBy(*content).orderBy(order)
    groups = (
        sorted_rows.select(
            F.sha2("norm", 256).alias("text_sha256"),
            F.col("best").alias("keep_id"),
            F.sum("n").over(run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("group_size"),
            F.row_number().over(run).alias("place"),
        )
        .where("place = 1")
        .drop("place")
    )
    members = docs.select(F.col(id_col).alias("doc_id"), F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256"))
    again = Window.partitionBy("doc_id", "text_sha256").orderBy("doc_id")
    found = members.withColumn("copy", F.row_number().over(again)).join(groups, "text_sha256", "left")
    alone = F.col("group_size").isNull()
    return found.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256",
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row of each group of equal texts, with its columns unchanged: the row that :func:`exact_copies` keeps.

    Whole rows go through the sort; copies are first thinned out within slices, before and after they move.
    """
    order = F.desc_nulls_last(id_col) if keep == "largest" else F.asc_nulls_last(id_col)
    rows = docs.withColumns({"__norm": normalised(F.col(text_col)), "__slice": F.pmod(F.hash(id_col), F.lit(SLICES))})

    def best(table: DataFrame, *by: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*by).orderBy(order))
        return table.withColumn("__place", place).where("__place = 1").drop("__place")

    thinned = best(rows, "__norm", "__slice").drop("__slice")
    sorted_rows, content = by_content(thinned, "__norm")
    return best(sorted_rows, *content).drop(*content)


def exact_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents; the copy with the largest id stays."""
    return exact_copies(read_table(spark, data_dir, "documents"), keep="largest")
