"""Jobs over the raw and cleaned assessment tables: cleaning steps one at a time, derived columns,
group means, top communities, quick looks and category numbering.

Each job takes a Spark session and the folder holding the tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuekit.functions.scalar import age_guarded, age_plain, smoothed_ratio
from valuekit.operators.categories import index_categories, one_hot_encode
from valuekit.operators.groups import group_mean, top_groups, with_group_mean
from valuekit.operators.outliers import column_quantiles, iqr_fences, iqr_filter
from valuekit.operators.rows import (
    cast_to_int,
    dedup_rows,
    fill_defaults,
    head_rows,
    select_by_type,
    select_required,
)
from valuekit.plans.cleaning import assessments, clean_table, prepare_for_fences
from valuekit.spec import DEFAULT_SPEC
from valuekit.workspace import Workspace

SPEC = DEFAULT_SPEC


def dedup_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct whole assessment row."""
    return dedup_rows(assessments(spark, data_dir))


def fill_assessment_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessments with nulls replaced by the cleaning defaults."""
    return fill_defaults(assessments(spark, data_dir), SPEC.fill_defaults)


def cast_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll year and construction year as integers, fractions truncated."""
    df = assessments(spark, data_dir).select(SPEC.key_col, SPEC.roll_year_col, SPEC.year_col)
    return cast_to_int(df, [SPEC.roll_year_col, SPEC.year_col])


def _fence_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_defaults(dedup_rows(assessments(spark, data_dir)), SPEC.fill_defaults)


def column_quartiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of the four value columns over the distinct, filled rows."""
    return column_quantiles(_fence_input(spark, data_dir), SPEC.value_cols, (0.25, 0.75), 0.0)


def column_quartiles_approx(spark: SparkSession, data_dir: str, relative_error: float = 0.001) -> DataFrame:
    """Quartiles of the four value columns within a rank error, in one sketch pass."""
    return column_quantiles(_fence_input(spark, data_dir), SPEC.value_cols, (0.25, 0.75), relative_error)


def value_fences(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Interquartile fences of the four value columns."""
    return iqr_fences(_fence_input(spark, data_dir), SPEC.value_cols, k, 0.0)


def value_outlier_filter(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Raw rows whose assessed and residential values both lie inside their fences."""
    return iqr_filter(assessments(spark, data_dir), ["assessed_value", "re_assessed_value"], k, 0.0)


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feature stage's required columns, then project them."""
    return select_required(assessments(spark, data_dir), SPEC.feature_inputs, stage="feature engineering")


def property_age_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age as the cleaning stage computes it (0 for an unknown year)."""
    df = assessments(spark, data_dir)
    return df.select(SPEC.key_col, SPEC.roll_year_col, age_guarded(SPEC.year_col, SPEC.as_of_year).alias("property_age"))


def property_age_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age as the feature stage computes it (no guard for an unknown year)."""
    df = assessments(spark, data_dir)
    return df.select(SPEC.key_col, SPEC.roll_year_col, age_plain(SPEC.year_col, SPEC.as_of_year).alias("property_age"))


def price_per_sqft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessed value per square foot of lot, with one square foot added to the area."""
    df = assessments(spark, data_dir)
    ratio = smoothed_ratio(SPEC.value_col, SPEC.area_col, SPEC.ratio_offset)
    return df.select(SPEC.key_col, SPEC.roll_year_col, ratio.alias("price_per_sqft"))


def with_community_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with the mean assessed value of its community attached."""
    return with_group_mean(assessments(spark, data_dir), [SPEC.group_col], SPEC.value_col, SPEC.group_mean_col)


def community_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean assessed value and row count per community, rows without a community left out."""
    return group_mean(assessments(spark, data_dir), [SPEC.group_col], SPEC.value_col, "mean_assessed_value", "n")


def top_communities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The communities with the highest mean assessed value in the raw table."""
    return top_groups(community_mean(spark, data_dir), SPEC.group_col, "mean_assessed_value", k, extra=["n"])


def _cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows for jobs that only aggregate them (the staged input is still written once)."""
    return clean_table(assessments(spark, data_dir), workspace=Workspace(spark))


def top_communities_after_cleaning(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The communities with the highest mean assessed value after cleaning."""
    means = group_mean(_cleaned_rows(spark, data_dir), [SPEC.group_col], SPEC.value_col, "mean_assessed_value", "n")
    return top_groups(means, SPEC.group_col, "mean_assessed_value", k, extra=["n"])


def first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first rows of the assessments ordered by every column."""
    return head_rows(assessments(spark, data_dir), n)


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer and floating columns of the assessments."""
    return select_by_type(assessments(spark, data_dir), "numeric")


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property types and communities of the cleaned table, numbered by falling frequency."""
    return index_categories(_cleaned_rows(spark, data_dir), ["property_type", "comm_name"])


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot vectors of property types and communities, last category dropped."""
    return one_hot_encode(category_index(spark, data_dir))


def guarded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning steps 1 to 5, before the outlier filter."""
    return prepare_for_fences(assessments(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables. -------------------

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM assessments"

FILL_DEFAULTS_SQL = """
SELECT roll_number, roll_year, address,
  CASE WHEN assessed_value IS NULL OR isnan(assessed_value) THEN 0.0 ELSE assessed_value END AS assessed_value,
  CASE WHEN re_assessed_value IS NULL OR isnan(re_assessed_value) THEN 0.0 ELSE re_assessed_value END AS re_assessed_value,
  CASE WHEN nr_assessed_value IS NULL OR isnan(nr_assessed_value) THEN 0.0 ELSE nr_assessed_value END AS nr_assessed_value,
  CASE WHEN fl_assessed_value IS NULL OR isnan(fl_assessed_value) THEN 0.0 ELSE fl_assessed_value END AS fl_assessed_value,
  comm_code, coalesce(comm_name, 'Unknown') AS comm_name,
  CASE WHEN year_of_construction IS NULL OR isnan(year_of_construction) THEN 0.0 ELSE year_of_construction END AS year_of_construction,
  coalesce(land_use_designation, 'Unknown') AS land_use_designation,
  coalesce(property_type, 'Unknown') AS property_type,
  CASE WHEN land_size_sm IS NULL OR isnan(land_size_sm) THEN 0.0 ELSE land_size_sm END AS land_size_sm,
  CASE WHEN land_size_sf IS NULL OR isnan(land_size_sf) THEN 0.0 ELSE land_size_sf END AS land_size_sf,
  CASE WHEN land_size_ac IS NULL OR isnan(land_size_ac) THEN 0.0 ELSE land_size_ac END AS land_size_ac,
  multipolygon
FROM assessments
"""

CAST_YEARS_SQL = """
SELECT roll_number, CAST(roll_year AS INTEGER) AS roll_year,
  CASE WHEN isnan(year_of_construction) OR isinf(year_of_construction)
            OR trunc(year_of_construction) > 2147483647 OR trunc(year_of_construction) < -2147483648 THEN NULL
       ELSE CAST(trunc(year_of_construction) AS INTEGER) END AS year_of_construction
FROM assessments
"""

COLUMN_QUARTILES_EXACT_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM assessments),
g AS (
  SELECT coalesce(CASE WHEN isnan(assessed_value) THEN NULL ELSE assessed_value END, 0.0) AS assessed_value,
         coalesce(CASE WHEN isnan(re_assessed_value) THEN NULL ELSE re_assessed_value END, 0.0) AS re_assessed_value,
         coalesce(CASE WHEN isnan(nr_assessed_value) THEN NULL ELSE nr_assessed_value END, 0.0) AS nr_assessed_value,
         coalesce(CASE WHEN isnan(fl_assessed_value) THEN NULL ELSE fl_assessed_value END, 0.0) AS fl_assessed_value
  FROM f
), l AS (
  UNPIVOT g ON assessed_value, re_assessed_value, nr_assessed_value, fl_assessed_value INTO NAME col_name VALUE value
)
SELECT col_name, CAST(0.25 AS DOUBLE) AS prob, quantile_disc(value, 0.25) AS value FROM l GROUP BY col_name
UNION ALL
SELECT col_name, CAST(0.75 AS DOUBLE) AS prob, quantile_disc(value, 0.75) AS value FROM l GROUP BY col_name
"""

IQR_FENCES_SQL = f"""
WITH q AS ({COLUMN_QUARTILES_EXACT_SQL}),
w AS (
  SELECT col_name, max(CASE WHEN prob = 0.25 THEN value END) AS q1, max(CASE WHEN prob = 0.75 THEN value END) AS q3
  FROM q GROUP BY col_name
)
SELECT col_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM w
"""

IQR_FILTER_SQL = """
WITH q AS (
  SELECT quantile_disc(assessed_value, 0.25) AS a1, quantile_disc(assessed_value, 0.75) AS a3,
         quantile_disc(re_assessed_value, 0.25) AS r1, quantile_disc(re_assessed_value, 0.75) AS r3
  FROM assessments
)
SELECT assessments.* FROM assessments, q
WHERE assessed_value BETWEEN a1 - 1.5 * (a3 - a1) AND a3 + 1.5 * (a3 - a1)
  AND re_assessed_value BETWEEN r1 - 1.5 * (r3 - r1) AND r3 + 1.5 * (r3 - r1)
"""

REQUIRED_COLUMNS_SQL = "SELECT assessed_value, land_size_sf, year_of_construction, comm_name FROM assessments"

_TRUNC_YEAR = """CASE WHEN isnan(year_of_construction) OR isinf(year_of_construction)
            OR abs(trunc(year_of_construction)) > 2147483647 THEN NULL
       ELSE CAST(trunc(year_of_construction) AS INTEGER) END"""

PROPERTY_AGE_GUARDED_SQL = f"""
SELECT roll_number, roll_year,
  CAST(CASE WHEN {_TRUNC_YEAR} = 0 THEN 0 ELSE 2024 - {_TRUNC_YEAR} END AS INTEGER) AS property_age
FROM assessments
"""

PROPERTY_AGE_PLAIN_SQL = f"SELECT roll_number, roll_year, CAST(2024 - {_TRUNC_YEAR} AS INTEGER) AS property_age FROM assessments"

PRICE_PER_SQFT_SQL = """
SELECT roll_number, roll_year,
  CASE WHEN land_size_sf + 1 = 0 THEN NULL ELSE assessed_value / (land_size_sf + 1) END AS price_per_sqft
FROM assessments
"""

WITH_COMMUNITY_MEAN_SQL = "SELECT *, avg(assessed_value) OVER (PARTITION BY comm_name) AS avg_comm_value FROM assessments"

COMMUNITY_MEAN_SQL = """
SELECT comm_name, avg(assessed_value) AS mean_assessed_value, count(*) AS n
FROM assessments WHERE comm_name IS NOT NULL GROUP BY comm_name
"""

TOP_COMMUNITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_assessed_value DESC, comm_name) AS INTEGER) AS rank,
       comm_name, mean_assessed_value, n
FROM ({COMMUNITY_MEAN_SQL}) WHERE mean_assessed_value IS NOT NULL
ORDER BY mean_assessed_value DESC, comm_name LIMIT 10
"""

HEAD_ROWS_SQL = """
SELECT * FROM assessments
ORDER BY roll_number NULLS FIRST, roll_year NULLS FIRST, address NULLS FIRST, assessed_value NULLS FIRST,
  re_assessed_value NULLS FIRST, nr_assessed_value NULLS FIRST, fl_assessed_value NULLS FIRST,
  comm_code NULLS FIRST, comm_name NULLS FIRST, year_of_construction NULLS FIRST,
  land_use_designation NULLS FIRST, property_type NULLS FIRST, land_size_sm NULLS FIRST,
  land_size_sf NULLS FIRST, land_size_ac NULLS FIRST, multipolygon NULLS FIRST
LIMIT 5
"""

SELECT_BY_TYPE_SQL = """
SELECT roll_number, roll_year, assessed_value, re_assessed_value, nr_assessed_value, fl_assessed_value,
       year_of_construction, land_size_sm, land_size_sf, land_size_ac
FROM assessments
"""
