"""Reviewing the prediction files of earlier model runs: union the shards, parse them strictly,
then score each run and summarise its errors as the review charts would show them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuekit.operators import distributions as D
from valuekit.operators.metrics import median_abs_error, regression_metrics
from valuekit.sources.csvlines import prediction_shards, review_predictions
from valuekit.tables import read_table


def union_prediction_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records of every prediction run's part files, as text, repeated records kept."""
    return prediction_shards(read_table(spark, data_dir, "prediction_lines"))


def review_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction records with their run, numbers parsed strictly and residuals added."""
    return review_predictions(prediction_shards(read_table(spark, data_dir, "prediction_lines"), keep_guard=True))


def label_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest actual value per run."""
    rev = review_prediction_files(spark, data_dir)
    return rev.groupBy("run").agg(F.min("re_assessed_value").alias("lo"), F.max("re_assessed_value").alias("hi"))


def prediction_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, RMSE, R² and MAE per run."""
    return regression_metrics(review_prediction_files(spark, data_dir), "re_assessed_value", "prediction", ["run"])


def median_abs_error_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median absolute error per run."""
    m = median_abs_error(review_prediction_files(spark, data_dir), "re_assessed_value", "prediction", ["run"])
    return m.select("run", "median_abs_error")


def median_abs_error_approx(spark: SparkSession, data_dir: str, relative_error: float = 0.001) -> DataFrame:
    """Median absolute error per run from a one-pass sketch."""
    m = median_abs_error(review_prediction_files(spark, data_dir), "re_assessed_value", "prediction", ["run"], relative_error)
    return m.select("run", "n", "median_abs_error")


def actual_vs_predicted_grid(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Count grid of actual against predicted values per run."""
    rev = review_prediction_files(spark, data_dir)
    return D.grid_density(rev, ["run"], "re_assessed_value", "prediction", bins)


def residual_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of residuals per run."""
    rev = review_prediction_files(spark, data_dir)
    return D.histogram(rev, ["run"], "residual", bins, lo_col="lo", hi_col="hi")


def residual_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Kernel density of residuals per run on a 200-point grid."""
    return D.kde(review_prediction_files(spark, data_dir), ["run"], "residual", points)


def residual_vs_predicted_grid(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Count grid of residuals across the prediction range per run."""
    rev = review_prediction_files(spark, data_dir)
    return D.grid_density(rev, ["run"], "prediction", "residual", bins)


# Reference SQL (DuckDB) -----------------------------------------------------------------------

_FIELDS = """regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1)"""


def _unquote(expr: str) -> str:
    return (
        f"CASE WHEN starts_with({expr}, '\"') AND ends_with({expr}, '\"') AND length({expr}) >= 2 "
        f"THEN replace({expr}[2:length({expr}) - 1], '\"\"', '\"') WHEN {expr} = '' THEN NULL ELSE {expr} END"
    )


UNION_PREDICTION_SHARDS_SQL = f"""
WITH r AS (
  SELECT path, line_no, {_FIELDS} AS f FROM prediction_lines
  WHERE starts_with(string_split(path, '/')[-1], 'part-') AND line_no > 1
)
SELECT path, line_no, {_unquote('f[1]')} AS features, {_unquote('f[2]')} AS re_assessed_value,
       {_unquote('f[3]')} AS prediction
FROM r
"""

REVIEW_PREDICTION_FILES_SQL = f"""
SELECT path, line_no, string_split(path, '/')[-2] AS run, features,
       CAST(re_assessed_value AS DOUBLE) AS re_assessed_value, CAST(prediction AS DOUBLE) AS prediction,
       CAST(re_assessed_value AS DOUBLE) - CAST(prediction AS DOUBLE) AS residual
FROM ({UNION_PREDICTION_SHARDS_SQL})
"""

LABEL_RANGE_SQL = f"""
SELECT run, min(re_assessed_value) AS lo, max(re_assessed_value) AS hi FROM ({REVIEW_PREDICTION_FILES_SQL}) GROUP BY run
"""

PREDICTION_METRICS_BY_RUN_SQL = f"""
SELECT run, count(*) AS n, sqrt(avg(residual * residual)) AS rmse,
       CASE WHEN var_pop(re_assessed_value) > 0
            THEN 1 - sum(residual * residual) / (var_pop(re_assessed_value) * count(*)) END AS r2,
       avg(abs(residual)) AS mae
FROM ({REVIEW_PREDICTION_FILES_SQL}) GROUP BY run
"""

MEDIAN_ABS_ERROR_BY_RUN_SQL = f"""
SELECT run, quantile_cont(abs(residual), 0.5) AS median_abs_error FROM ({REVIEW_PREDICTION_FILES_SQL}) GROUP BY run
"""

_GRID_SQL = """
WITH l AS (SELECT run, {x} AS x, {y} AS y FROM ({src})),
s AS (
  SELECT run,
    CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xlo, CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS xhi,
    CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS ylo, CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS yhi
  FROM l GROUP BY run
)
SELECT l.run,
  CAST(least(30, 1 + floor((30 * (x - xlo)) / (xhi - xlo))) AS INTEGER) AS x_bin,
  CAST(least(30, 1 + floor((30 * (y - ylo)) / (yhi - ylo))) AS INTEGER) AS y_bin,
  count(*) AS n, avg(x) AS x_mean, avg(y) AS y_mean
FROM l JOIN s USING (run) GROUP BY ALL
"""

ACTUAL_VS_PREDICTED_GRID_SQL = _GRID_SQL.format(x="re_assessed_value", y="prediction", src=REVIEW_PREDICTION_FILES_SQL)
RESIDUAL_VS_PREDICTED_GRID_SQL = _GRID_SQL.format(x="prediction", y="residual", src=REVIEW_PREDICTION_FILES_SQL)

RESIDUAL_HISTOGRAM_SQL = f"""
WITH l AS (SELECT run, residual AS value FROM ({REVIEW_PREDICTION_FILES_SQL})),
s AS (
  SELECT run, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
              CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM l GROUP BY run
),
c AS (
  SELECT l.run, CAST(least(30, 1 + floor((30 * (value - lo)) / (hi - lo))) AS INTEGER) AS bin, count(*) AS n
  FROM l JOIN s USING (run) GROUP BY ALL
),
g AS (SELECT run, lo, hi, CAST(b AS INTEGER) AS bin FROM s, range(1, 31) t(b))
SELECT g.run, g.bin, lo + ((g.bin - 1) * (hi - lo)) / 30 AS lo, lo + (g.bin * (hi - lo)) / 30 AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c ON g.run = c.run AND g.bin = c.bin
"""

RESIDUAL_DENSITY_SQL = f"""
WITH l AS (SELECT run, residual AS value FROM ({REVIEW_PREDICTION_FILES_SQL})),
s AS (
  SELECT run, count(*) AS n, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi
  FROM l GROUP BY run HAVING count(*) >= 2 AND stddev_samp(value) > 0
),
g AS (SELECT run, n, sd * pow(n, -0.2) AS h, lo, hi, CAST(i AS INTEGER) AS i,
             lo + (i * (hi - lo)) / 199 AS x FROM s, range(0, 200) t(i))
SELECT g.run, g.i, g.x, sum(exp(-0.5 * pow((g.x - l.value) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN l ON g.run = l.run
GROUP BY g.run, g.i, g.x, g.n, g.h
"""
