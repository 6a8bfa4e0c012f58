"""Cleaning and feature derivation of raw assessments, and the jobs that run them on a table folder.

``clean_table`` runs the cleaning steps in a fixed order, and the order is part of the result
(the distinct runs before filling, so rows equal only after filling all stay; the fences come from
the unfiltered, filled rows). ``engineer_features`` then adds the model features.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuekit.functions.scalar import age_guarded, age_plain, smoothed_ratio
from valuekit.operators.groups import with_group_mean
from valuekit.operators.outliers import fence_bounds, iqr_fences, iqr_filter
from valuekit.operators.rows import (
    cast_to_int,
    dedup_rows,
    drop_columns,
    fill_defaults,
    lowercase_columns,
    require_columns,
)
from valuekit.spec import DEFAULT_SPEC, AssessmentSpec
from valuekit.tables import read_table
from valuekit.workspace import Workspace

log = logging.getLogger(__name__)


def prepare_for_fences(df: DataFrame, spec: AssessmentSpec = DEFAULT_SPEC) -> DataFrame:
    """Cleaning steps 1 to 5: distinct, defaults, drop, integer years, guarded age."""
    # Columns that are dropped below only tell rows apart; a digest does that without moving lot outlines.
    texts = {c for c, kind in df.dtypes if kind == "string"}
    out = dedup_rows(df.withColumns({c: F.sha2(c, 256) for c in spec.drop_cols if c in texts}))
    out = fill_defaults(out, spec.fill_defaults)
    out = drop_columns(out, spec.drop_cols)
    out = cast_to_int(out, [spec.roll_year_col, spec.year_col])
    return out.withColumn(spec.age_col, age_guarded(spec.year_col, spec.as_of_year))


def clean_table(
    df: DataFrame,
    spec: AssessmentSpec = DEFAULT_SPEC,
    relative_error: float | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Clean raw assessments: distinct, fill, drop, cast, age, then remove value outliers.

    The rows after step 5 are staged once in ``workspace`` (when given) so that the fence passes
    and the filter read a stored table instead of recomputing the distinct.
    """
    rel = spec.fence_relative_error if relative_error is None else relative_error
    staged = prepare_for_fences(df, spec)
    if workspace is not None:
        staged = workspace.write_parquet(staged, "staged_for_fences")
    bounds = fence_bounds(iqr_fences(staged, spec.value_cols, spec.fence_k, rel))
    log.info("cleaning fences: %s", bounds)
    flat = {c for c, (lo, hi) in bounds.items() if lo == hi and not spec.fence_flat_columns}
    return iqr_filter(staged, [c for c in spec.value_cols if c not in flat], spec.fence_k, rel, bounds=bounds)


def engineer_features(df: DataFrame, spec: AssessmentSpec = DEFAULT_SPEC) -> DataFrame:
    """Lower-case names, check the required columns, then add price per area, age and group mean."""
    out = lowercase_columns(df)
    require_columns(out, spec.feature_inputs, stage="feature engineering")
    out = out.withColumn(spec.ratio_col, smoothed_ratio(spec.value_col, spec.area_col, spec.ratio_offset))
    age = age_guarded if spec.guard_feature_age else age_plain
    out = out.withColumn(spec.age_col, age(spec.year_col, spec.as_of_year))
    return with_group_mean(out, [spec.group_col], spec.value_col, spec.group_mean_col)


# Jobs over a folder of tables -------------------------------------------------------------------


def assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assessments")


def cleaned_assessments(
    spark: SparkSession,
    data_dir: str,
    relative_error: float = 0.0,
    workspace: Workspace | None = None,
    spec: AssessmentSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Clean the assessments table and write the result as this run's cleaned table."""
    ws = workspace or Workspace(spark)
    cleaned = clean_table(assessments(spark, data_dir), spec, relative_error, ws)
    return ws.write_parquet(cleaned, "cleaned")


def engineered_assessments(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None, spec: AssessmentSpec = DEFAULT_SPEC
) -> DataFrame:
    """Clean, derive features and write the result as this run's engineered table."""
    ws = workspace or Workspace(spark)
    cleaned = cleaned_assessments(spark, data_dir, workspace=ws, spec=spec)
    return ws.write_parquet(engineer_features(cleaned, spec), "engineered")


def clean_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned assessments with exact quartile fences."""
    return cleaned_assessments(spark, data_dir)


def clean_with_coarse_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned assessments with coarse sketch quartiles (rank error 0.1) for the fences."""
    return cleaned_assessments(spark, data_dir, relative_error=0.1)


def engineer_assessment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of the cleaned assessments."""
    return engineered_assessments(spark, data_dir)


CLEAN_ASSESSMENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM assessments),
f AS (
  SELECT roll_number, roll_year, address,
         coalesce(CASE WHEN isnan(assessed_value) THEN NULL ELSE assessed_value END, 0.0) AS assessed_value,
         coalesce(CASE WHEN isnan(re_assessed_value) THEN NULL ELSE re_assessed_value END, 0.0) AS re_assessed_value,
         coalesce(CASE WHEN isnan(nr_assessed_value) THEN NULL ELSE nr_assessed_value END, 0.0) AS nr_assessed_value,
         coalesce(CASE WHEN isnan(fl_assessed_value) THEN NULL ELSE fl_assessed_value END, 0.0) AS fl_assessed_value,
         coalesce(comm_name, 'Unknown') AS comm_name,
         CAST(trunc(coalesce(CASE WHEN isnan(year_of_construction) THEN NULL ELSE year_of_construction END, 0.0)) AS INTEGER) AS year_of_construction,
         coalesce(land_use_designation, 'Unknown') AS land_use_designation,
         coalesce(property_type, 'Unknown') AS property_type,
         coalesce(CASE WHEN isnan(land_size_sm) THEN NULL ELSE land_size_sm END, 0.0) AS land_size_sm,
         coalesce(CASE WHEN isnan(land_size_sf) THEN NULL ELSE land_size_sf END, 0.0) AS land_size_sf,
         coalesce(CASE WHEN isnan(land_size_ac) THEN NULL ELSE land_size_ac END, 0.0) AS land_size_ac
  FROM d
), a AS (
  SELECT *, CAST(CASE WHEN year_of_construction = 0 THEN 0 ELSE 2024 - year_of_construction END AS INTEGER) AS property_age
  FROM f
), q AS (
  SELECT quantile_disc(assessed_value, 0.25) AS a1, quantile_disc(assessed_value, 0.75) AS a3,
         quantile_disc(re_assessed_value, 0.25) AS r1, quantile_disc(re_assessed_value, 0.75) AS r3,
         quantile_disc(nr_assessed_value, 0.25) AS n1, quantile_disc(nr_assessed_value, 0.75) AS n3,
         quantile_disc(fl_assessed_value, 0.25) AS f1, quantile_disc(fl_assessed_value, 0.75) AS f3
  FROM a
)
SELECT a.* FROM a, q
WHERE assessed_value BETWEEN a1 - 1.5 * (a3 - a1) AND a3 + 1.5 * (a3 - a1)
  AND re_assessed_value BETWEEN r1 - 1.5 * (r3 - r1) AND r3 + 1.5 * (r3 - r1)
  AND nr_assessed_value BETWEEN n1 - 1.5 * (n3 - n1) AND n3 + 1.5 * (n3 - n1)
  AND fl_assessed_value BETWEEN f1 - 1.5 * (f3 - f1) AND f3 + 1.5 * (f3 - f1)
"""

ENGINEER_FEATURES_SQL = f"""
WITH c AS ({CLEAN_ASSESSMENTS_SQL})
SELECT roll_number, roll_year, address, assessed_value, re_assessed_value, nr_assessed_value,
       fl_assessed_value, comm_name, year_of_construction, land_use_designation, property_type,
       land_size_sm, land_size_sf, land_size_ac,
       CAST(2024 - year_of_construction AS INTEGER) AS property_age,
       CASE WHEN land_size_sf + 1 = 0 THEN NULL ELSE assessed_value / (land_size_sf + 1) END AS price_per_sqft,
       avg(assessed_value) OVER (PARTITION BY comm_name) AS avg_comm_value
FROM c
"""

TOP_COMMUNITIES_AFTER_CLEANING_SQL = f"""
WITH c AS ({CLEAN_ASSESSMENTS_SQL}),
m AS (SELECT comm_name, avg(assessed_value) AS mean_assessed_value, count(*) AS n FROM c GROUP BY comm_name)
SELECT CAST(row_number() OVER (ORDER BY mean_assessed_value DESC, comm_name) AS INTEGER) AS rank,
       comm_name, mean_assessed_value, n
FROM m ORDER BY mean_assessed_value DESC, comm_name LIMIT 10
"""

INDEX_CATEGORIES_SQL = f"""
WITH c AS ({CLEAN_ASSESSMENTS_SQL}),
l AS (SELECT 'property_type' AS col_name, property_type AS category FROM c
      UNION ALL SELECT 'comm_name', comm_name FROM c),
n AS (SELECT col_name, category, count(*) AS n FROM l GROUP BY ALL)
SELECT col_name, category, n,
       CAST(row_number() OVER (PARTITION BY col_name ORDER BY n DESC, category) - 1 AS INTEGER) AS category_index
FROM n
"""

KEYED_SPLIT_SQL = f"""
WITH e AS ({ENGINEER_FEATURES_SQL}),
h AS (SELECT roll_number, roll_year,
             ((roll_number % 2147483647) * 48271 + 42) % 2147483647 AS h FROM e),
b AS (SELECT roll_number, roll_year, (h * h) % 2147483647 AS b FROM h)
SELECT roll_number, roll_year, CASE WHEN b % 100 < 80 THEN 'train' ELSE 'test' END AS side,
       CASE WHEN b % 100 < 80 THEN CAST((b // 100) % 5 AS INTEGER) END AS fold
FROM b
"""

MODEL_INPUT_VALIDATION_SQL = f"""
WITH e AS ({ENGINEER_FEATURES_SQL}),
r AS (
  SELECT roll_number, roll_year, concat_ws(',',
    CASE WHEN assessed_value IS NULL OR isnan(assessed_value) OR isinf(assessed_value) THEN 'assessed_value' END,
    CASE WHEN land_size_sf IS NULL OR isnan(land_size_sf) OR isinf(land_size_sf) THEN 'land_size_sf' END,
    CASE WHEN property_age IS NULL THEN 'property_age' END,
    CASE WHEN price_per_sqft IS NULL OR isnan(price_per_sqft) OR isinf(price_per_sqft) THEN 'price_per_sqft' END,
    CASE WHEN avg_comm_value IS NULL OR isnan(avg_comm_value) OR isinf(avg_comm_value) THEN 'avg_comm_value' END,
    CASE WHEN re_assessed_value IS NULL OR isnan(re_assessed_value) OR isinf(re_assessed_value) THEN 're_assessed_value' END
  ) AS reason FROM e
)
SELECT * FROM r WHERE reason <> ''
"""
