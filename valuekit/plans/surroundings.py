"""Comparing each assessment with those of the properties around it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuekit.functions.scalar import is_finite
from valuekit.operators.nearest import nearest_rows
from valuekit.operators.rows import dedup_rows
from valuekit.plans.cleaning import assessments
from valuekit.spec import DEFAULT_SPEC, AssessmentSpec
from valuekit.workspace import Workspace

#: A point of a WKT outline: x, white space, y.
POINT = r"([-+0-9.eE]+)\s+([-+0-9.eE]+)"

COMPARE_WITH_NEIGHBOURS_SQL = r"""
WITH one AS (
  SELECT roll_number, roll_year, min(upper(property_type)) AS property_type, avg(assessed_value) AS v, min(multipolygon) AS outline
  FROM (SELECT DISTINCT * FROM assessments) WHERE roll_year IS NOT NULL GROUP BY roll_number, roll_year
), points AS (
  SELECT *, list_transform(regexp_extract_all(outline, '([-+0-9.eE]+)\s+([-+0-9.eE]+)', 1), lambda t: CAST(t AS DOUBLE)) AS xs,
         list_transform(regexp_extract_all(outline, '([-+0-9.eE]+)\s+([-+0-9.eE]+)', 2), lambda t: CAST(t AS DOUBLE)) AS ys
  FROM one WHERE property_type IS NOT NULL AND v IS NOT NULL
), p AS (
  SELECT roll_number, roll_year, property_type, v, (list_min(xs) + list_max(xs)) / 2 AS x, (list_min(ys) + list_max(ys)) / 2 AS y
  FROM points WHERE len(xs) > 0
), near AS (
  SELECT a.roll_number, a.roll_year, b.v, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
  FROM p a JOIN p b ON a.roll_year = b.roll_year AND a.property_type = b.property_type AND a.roll_number <> b.roll_number
  QUALIFY row_number() OVER (PARTITION BY a.roll_number, a.roll_year ORDER BY distance, b.roll_number) <= 10
), s AS (
  SELECT roll_number, roll_year, count(*) AS n, max(distance) AS farthest, median(v) AS middle FROM near GROUP BY ALL
)
SELECT p.roll_number, p.roll_year, p.property_type, p.v AS assessed_value, CAST(coalesce(s.n, 0) AS INTEGER) AS neighbours,
       s.farthest, s.middle AS neighbour_median, p.v / nullif(s.middle, 0) AS ratio
FROM p LEFT JOIN s ON p.roll_number = s.roll_number AND p.roll_year = s.roll_year
"""


def outline_centre(outline: Column) -> tuple[Column, Column]:
    """Centre of the bounding box of a WKT outline; null where it has no point."""
    axes = [F.transform(F.regexp_extract_all(outline, F.lit(POINT), F.lit(i)), lambda t: t.try_cast("double")) for i in (1, 2)]
    x, y = ((F.array_min(axis) + F.array_max(axis)) / 2 for axis in axes)
    return x, y


def located_assessments(table: DataFrame, spec: AssessmentSpec = DEFAULT_SPEC) -> DataFrame:
    """One row for each property and year with a value, a type and a place: ``id, roll_year, property_type, value, x, y``.

    Different rows of one property and year count as one assessment: the mean value, the first type and outline.
    """
    one = dedup_rows(table).where(F.col(spec.roll_year_col).isNotNull()).groupBy(F.col(spec.key_col).alias("id"), spec.roll_year_col).agg(
        F.min(F.upper("property_type")).alias("property_type"), F.avg(spec.value_col).alias("value"), F.min("multipolygon").alias("outline")
    )
    x, y = outline_centre(F.col("outline"))
    placed = one.select("id", spec.roll_year_col, "property_type", "value", x.alias("x"), y.alias("y"))
    return placed.where(F.col("property_type").isNotNull() & F.col("value").isNotNull() & is_finite("x") & is_finite("y"))


def with_neighbour_figures(rows: DataFrame) -> DataFrame:
    """Number, greatest distance and median value of the rows in ``near``, and the row's own value relative to that median."""
    values = F.sort_array(F.transform("near", lambda row: row["value"]))
    n = F.size("near")
    middle = (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2
    out = rows.withColumn("neighbours", n).withColumn("farthest", F.try_element_at("near", F.lit(-1))["distance"])
    out = out.withColumn("neighbour_median", F.when(n > 0, middle))
    return out.withColumn("ratio", F.try_divide("value", "neighbour_median"))


def compare_with_neighbours(spark: SparkSession, data_dir: str, spec: AssessmentSpec = DEFAULT_SPEC) -> DataFrame:
    """Each assessment beside the ten nearest ones of its type and year, to find values out of line with their surroundings."""
    points = Workspace(spark).write_parquet(located_assessments(assessments(spark, data_dir), spec), "located_assessments")
    compared = with_neighbour_figures(nearest_rows(points, [spec.roll_year_col, "property_type"]))
    return compared.select(
        F.col("id").alias(spec.key_col), spec.roll_year_col, "property_type", F.col("value").alias(spec.value_col),
        "neighbours", "farthest", "neighbour_median", "ratio",
    )
