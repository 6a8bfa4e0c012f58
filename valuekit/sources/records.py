"""Ragged JSON records as one typed table: a column for every key found, with the narrowest type that holds its values.

Portals write numbers as text, so a value's type is told by its text and not by its JSON kind. One pass over all
records finds the keys, their types and ranges; only these reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuekit.sources.feed import latest_usable, parse_responses
from valuekit.tables import read_table
from valuekit.workspace import Workspace

#: A number as JSON writes it; codes with leading zeros or spaces are none.
WHOLE = r"^-?(?:0|[1-9][0-9]*)\z"
NUMBER = r"^-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def describe_keys(records: DataFrame, record_col: str = "record") -> DataFrame:
    """One row for each key of the records (maps of text): ``col_name, col_type, filled, missing, low, high``.

    ``col_type`` is ``bigint`` or ``double`` where every value is such a number, else ``string``, also for a key without
    values. ``low`` and ``high`` are the smallest and largest number. Absent keys and nulls are missing.
    """
    total = records.count()
    value = F.col("value")
    whole = value.rlike(WHOLE) & value.try_cast("bigint").isNotNull()
    number = F.when(value.rlike(NUMBER), value.try_cast("double"))
    found = records.select(F.explode(record_col).alias("key", "value")).groupBy(F.col("key").alias("col_name")).agg(
        F.count("value").alias("filled"), F.count(F.when(whole, 1)).alias("wholes"), F.count(number).alias("numbers"),
        F.min(number).alias("low"), F.max(number).alias("high"),
    )
    all_of = lambda c: (F.col("filled") > 0) & (F.col(c) == F.col("filled"))
    kind = F.when(all_of("wholes"), "bigint").when(all_of("numbers"), "double").otherwise("string")
    only = lambda c: F.when(all_of("numbers"), F.col(c)).alias(c)
    return found.select("col_name", kind.alias("col_type"), "filled", (F.lit(total) - F.col("filled")).alias("missing"), only("low"), only("high"))


def typed_table(records: DataFrame, keys: DataFrame, record_col: str = "record") -> DataFrame:
    """One row for each record and one column for each row of ``keys``, named exactly as the key, in order of name."""
    columns = [(r["col_name"], r["col_type"]) for r in keys.select("col_name", "col_type").orderBy("col_name").collect()]
    return records.select(*[F.col(record_col)[name].cast(kind).alias(name) for name, kind in columns])


def write_typed(records: DataFrame, work: Workspace, name: str, record_col: str = "record") -> DataFrame:
    """Write the typed table of the records, replacing an earlier one, and return what :func:`describe_keys` says of it.

    Keys that differ only in case are columns of their own; to read such a table back, set ``spark.sql.caseSensitive``.
    """
    spark = records.sparkSession
    keys = work.write_parquet(describe_keys(records, record_col), f"{name}_keys")
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        typed_table(records, keys, record_col).write.mode("overwrite").parquet(work.path(name))
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)
    return keys


def feed_records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's records as a typed table of this run; returns its columns with their types and ranges."""
    work = Workspace(spark)
    pages = latest_usable(parse_responses(read_table(spark, data_dir, "feed_pages")))
    records = work.write_parquet(pages.select(F.explode("records").alias("record")), "records")
    return write_typed(records, work, "typed_records")
