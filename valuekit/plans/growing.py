"""Jobs for a roll that grows: new years and new deliveries are read alone, whatever the roll already holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuekit.operators.outliers import fence_bounds, fences_of_quartiles, iqr_filter
from valuekit.operators.sketches import merged_quantiles, store_part_sketches
from valuekit.plans.cleaning import assessments, prepare_for_fences
from valuekit.plans.ingest import land_feed_pages, snapshot_records, typed_raw
from valuekit.sources.deliveries import add_delivery
from valuekit.spec import DEFAULT_SPEC, AssessmentSpec
from valuekit.workspace import Workspace


def stored_fences(table: DataFrame, path: str, spec: AssessmentSpec = DEFAULT_SPEC, again: tuple = ()) -> DataFrame:
    """Fences of the whole roll from one sketch for each roll year and value column, kept at ``path``.

    Only years without a sketch are read, and those named in ``again``, such as restated ones.
    """
    # Filters on the year pass through the preparation into the scan, because rows of different years never repeat each other.
    sketches = store_part_sketches(prepare_for_fences(table, spec), spec.roll_year_col, spec.value_cols, path, again)
    return fences_of_quartiles(merged_quantiles(sketches), spec.fence_k)


def fences_from_year_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier fences of the value columns; in a named run, only years that are new since the last one are read."""
    return stored_fences(assessments(spark, data_dir), Workspace(spark).path("year_sketches"))


def clean_latest_year(spark: SparkSession, data_dir: str, spec: AssessmentSpec = DEFAULT_SPEC) -> DataFrame:
    """Clean the newest roll year by the fences of the whole roll, without reading earlier years that are sketched already."""
    table = assessments(spark, data_dir)
    bounds = fence_bounds(stored_fences(table, Workspace(spark).path("year_sketches"), spec))
    newest = table.agg(F.max(spec.roll_year_col)).first()[0]
    rows = prepare_for_fences(table.where(F.col(spec.roll_year_col) == F.lit(newest)), spec)
    return iqr_filter(rows, spec.value_cols, spec.fence_k, bounds=bounds)


def combine_feed_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct assessment row that the feed or the CSV export holds, and which of them brought it first."""
    work = Workspace(spark)
    path = work.path("deliveries")
    add_delivery(typed_raw(land_feed_pages(spark, data_dir, work)), path, "feed")
    records, _ = snapshot_records(spark, data_dir, typed=False)
    export = typed_raw(records.toDF(*[c.lower() for c in records.columns]))
    return add_delivery(export, path, "export").drop("digest")
