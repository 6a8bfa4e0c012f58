"""Finding assessments that contradict each other, and communities that are spelled in several ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuekit.operators.joins import checked_broadcast, null_safe_join
from valuekit.operators.rows import dedup_rows
from valuekit.plans.cleaning import assessments
from valuekit.spec import DEFAULT_SPEC, AssessmentSpec
from valuekit.workspace import Workspace

CONFLICTING_ASSESSMENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM assessments WHERE roll_year IS NOT NULL),
g AS (
  SELECT roll_number, roll_year, count(*) AS versions, min(assessed_value) AS lowest, max(assessed_value) AS highest,
         count(DISTINCT coalesce(address, chr(1))) > 1 AS c1, count(DISTINCT coalesce(assessed_value, -1e300)) > 1 AS c2,
         count(DISTINCT coalesce(re_assessed_value, -1e300)) > 1 AS c3, count(DISTINCT coalesce(nr_assessed_value, -1e300)) > 1 AS c4,
         count(DISTINCT coalesce(fl_assessed_value, -1e300)) > 1 AS c5, count(DISTINCT coalesce(comm_code, chr(1))) > 1 AS c6,
         count(DISTINCT coalesce(comm_name, chr(1))) > 1 AS c7, count(DISTINCT coalesce(year_of_construction, -1e300)) > 1 AS c8,
         count(DISTINCT coalesce(land_use_designation, chr(1))) > 1 AS c9, count(DISTINCT coalesce(property_type, chr(1))) > 1 AS c10,
         count(DISTINCT coalesce(land_size_sm, -1e300)) > 1 AS c11, count(DISTINCT coalesce(land_size_sf, -1e300)) > 1 AS c12,
         count(DISTINCT coalesce(land_size_ac, -1e300)) > 1 AS c13, count(DISTINCT coalesce(multipolygon, chr(1))) > 1 AS c14
  FROM d GROUP BY roll_number, roll_year HAVING count(*) > 1
)
SELECT roll_number, roll_year, versions,
       concat_ws(',', CASE WHEN c1 THEN 'address' END, CASE WHEN c2 THEN 'assessed_value' END, CASE WHEN c3 THEN 're_assessed_value' END,
         CASE WHEN c4 THEN 'nr_assessed_value' END, CASE WHEN c5 THEN 'fl_assessed_value' END, CASE WHEN c6 THEN 'comm_code' END,
         CASE WHEN c7 THEN 'comm_name' END, CASE WHEN c8 THEN 'year_of_construction' END, CASE WHEN c9 THEN 'land_use_designation' END,
         CASE WHEN c10 THEN 'property_type' END, CASE WHEN c11 THEN 'land_size_sm' END, CASE WHEN c12 THEN 'land_size_sf' END,
         CASE WHEN c13 THEN 'land_size_ac' END, CASE WHEN c14 THEN 'multipolygon' END) AS differing,
       lowest, highest
FROM g
"""

MERGE_COMMUNITY_SPELLINGS_SQL = r"""
WITH s AS (
  SELECT comm_name, upper(trim(regexp_replace(comm_name, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS community,
         count(*) AS n, sum(assessed_value) AS total, count(assessed_value) AS valued
  FROM (SELECT DISTINCT * FROM assessments) WHERE comm_name IS NOT NULL GROUP BY ALL
)
SELECT comm_name, first(comm_name) OVER (PARTITION BY community ORDER BY n DESC, comm_name) AS merged_name, n,
       total / nullif(valued, 0) AS mean_value,
       sum(total) OVER (PARTITION BY community) / nullif(sum(valued) OVER (PARTITION BY community), 0) AS merged_mean
FROM s
"""


def conflicting_rows(table: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """One row for each key that several different rows share: ``versions``, the ``differing`` columns, lowest and highest value.

    A null equals a null only. Rows that share their key with no other row are left out before any wide row moves. Long
    texts are compared by digest, so they do not move. Rows are reduced within tasks first, however many share a key.
    """
    shared = table.groupBy(*keys).count().where("count > 1").select(*keys)
    texts = [c for c, kind in table.dtypes if kind == "string" and c not in keys]
    # A digest has 64 characters, so it never equals a text that is kept as it is.
    narrow = table.withColumns({c: F.when(F.octet_length(c) < 64, F.col(c)).otherwise(F.sha2(c, 256)) for c in texts})
    rows = dedup_rows(null_safe_join(narrow, checked_broadcast(shared), keys, "left_semi"))
    others = [c for c in table.columns if c not in keys]
    differs = {c: (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))) for c in others}
    names = F.concat_ws(",", *[F.when(test, F.lit(c)) for c, test in differs.items()])
    found = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"), names.alias("differing"), F.min(value_col).alias("lowest"), F.max(value_col).alias("highest")
    )
    return found.where("versions > 1")


def plain_name(name: Column) -> Column:
    """A name without regard to case and spacing: no white space at its ends, one space for each run inside, upper case."""
    spaced = F.regexp_replace(name, r"(?U)\s+", " ")
    return F.upper(F.trim(spaced))


def merged_names(rows: DataFrame, name_col: str, value_col: str) -> DataFrame:
    """One row for each spelling: ``merged_name``, the most frequent spelling of the same name, and means before and after merging."""
    spelled = rows.where(F.col(name_col).isNotNull()).groupBy(name_col).agg(
        F.count(F.lit(1)).alias("n"), F.sum(value_col).alias("total"), F.count(value_col).alias("valued")
    ).withColumn("same", plain_name(F.col(name_col)))
    merged = spelled.groupBy("same").agg(
        F.min_by(name_col, F.struct(-F.col("n"), F.col(name_col))).alias("merged_name"),
        F.try_divide(F.sum("total"), F.sum("valued")).alias("merged_mean"),
    )
    return spelled.join(merged, "same").select(name_col, "merged_name", "n", F.try_divide("total", "valued").alias("mean_value"), "merged_mean")


def conflicting_assessments(spark: SparkSession, data_dir: str, spec: AssessmentSpec = DEFAULT_SPEC) -> DataFrame:
    """Properties with different assessments for the same roll year, and what differs."""
    table = assessments(spark, data_dir).where(F.col(spec.roll_year_col).isNotNull())
    return conflicting_rows(table, [spec.key_col, spec.roll_year_col], spec.value_col)


def merge_community_spellings(spark: SparkSession, data_dir: str, spec: AssessmentSpec = DEFAULT_SPEC) -> DataFrame:
    """Spellings of each community and what merging them changes; writes this run's ``assessments`` with merged names."""
    work, table = Workspace(spark), assessments(spark, data_dir)
    names = work.write_parquet(merged_names(dedup_rows(table), spec.group_col, spec.value_col), "community_names")
    small = checked_broadcast(names.select(spec.group_col, "merged_name"))
    merged = null_safe_join(table, small, [spec.group_col], "left").withColumn(spec.group_col, F.col("merged_name")).drop("merged_name")
    work.write_parquet(merged.select(*table.columns), "assessments")
    return names
