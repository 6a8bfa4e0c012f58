"""CSV folders: writing tables so that text, nulls and doubles read back exactly, and reading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options used both ways: inner quotes are doubled, nothing is trimmed, null is an empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
    "multiLine": "true",
}
# Empty text is written as a quoted empty field. The reader would turn that into null as well, so
# it reads it as a marker first and turns the marker back into empty text.
_EMPTY_MARK = "\u0000empty\u0000"
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": _EMPTY_MARK}


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of CSV part files, each with a header.

    Doubles are written in the JVM's round-tripping text, so they read back bit for bit. An existing
    folder is an error unless ``mode`` says otherwise (jobs replace only folders of their own run).
    """
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema: str | T.StructType, glob: str = "part-*") -> DataFrame:
    """Read every part file of a CSV folder with a declared schema (no inference pass)."""
    df = spark.read.schema(schema).options(**READ_OPTIONS).option("pathGlobFilter", glob).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def csv_scan(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """Read CSV with a header: with a declared schema, or inferring types in one extra pass."""
    reader = spark.read.options(**READ_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def csv_dir_scan(spark: SparkSession, directory: str) -> DataFrame:
    """Every ``*.csv`` file of a folder with headers, all columns as text (no type inference)."""
    return spark.read.options(**READ_OPTIONS).option("pathGlobFilter", "*.csv").csv(directory)


def union_shards(spark: SparkSession, paths: list[str], schema: str | T.StructType) -> DataFrame:
    """UNION ALL of the ``part-*`` CSV files of several folders, each file with its own header."""
    frames = [read_csv_folder(spark, p, schema) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
