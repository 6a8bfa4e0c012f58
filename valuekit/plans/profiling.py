"""The exploration job: distributions, correlations, box statistics and scatter grids of the
engineered table, with columns chosen by type. Each figure's numbers come back as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuekit.operators import distributions as D
from valuekit.operators.quantiles import value_long
from valuekit.operators.ranks import rank_correlations
from valuekit.operators.rows import dedup_rows
from valuekit.plans.cleaning import ENGINEER_FEATURES_SQL, assessments, engineered_assessments
from valuekit.spec import DEFAULT_SPEC, PROFILE_COLUMNS
from valuekit.workspace import Workspace

# Categorical columns whose categories get box plots of the target.
BOX_CATEGORIES = ("property_type", "land_use_designation", "comm_name")
TARGET = "assessed_value"


def numeric_profile_columns(df: DataFrame) -> list[str]:
    """The profiled numeric columns present in ``df``, in table order."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
    present = {f.name for f in df.schema.fields if isinstance(f.dataType, numeric)}
    return [c for c in PROFILE_COLUMNS if c in present]


def columns_by_type(df: DataFrame) -> tuple[list[str], list[str]]:
    """All numeric and all text columns of ``df``, in table order."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    return numeric, [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _long(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return value_long(df, columns or numeric_profile_columns(df))


def histograms_of(df: DataFrame, bins: int = 30, columns: list[str] | None = None) -> DataFrame:
    return D.histogram(_long(df, columns), ["col_name"], "value", bins, broadcast_stats=True)


def kde_of(df: DataFrame, points: int = 200, binned: bool = False, columns: list[str] | None = None) -> DataFrame:
    fn = D.kde_binned if binned else D.kde
    return fn(_long(df, columns), ["col_name"], "value", points, broadcast_stats=True)


def box_long(df: DataFrame, categories=BOX_CATEGORIES, target: str = TARGET, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(col_name, category, keep..., target)`` rows: one per input row and categorical column."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in categories], *keep, target).unpivot(
        [*keep, target], list(categories), "col_name", "category"
    ).select("col_name", "category", *keep, target)


def box_stats_of(df: DataFrame, relative_error: float = 0.0) -> DataFrame:
    return D.box_stats(box_long(df), ["col_name", "category"], TARGET, relative_error)


def scatter_of(df: DataFrame, bins: int = 30, columns: list[str] | None = None) -> DataFrame:
    xs = [c for c in columns or numeric_profile_columns(df) if c != TARGET]
    long = df.select(*[F.col(c).cast("double").alias(c) for c in xs], F.col(TARGET).cast("double").alias("__y")).unpivot(
        ["__y"], xs, "col_name", "__x"
    )
    return D.grid_density(long, ["col_name"], "__x", "__y", bins, broadcast_stats=True)


def profile_table(df: DataFrame) -> DataFrame:
    """All figures of the exploration job, over every column of ``df`` by its type, in one long table.

    ``figure`` names the figure (histogram, density, correlation, box, scatter); ``col_name`` and
    ``other`` the columns or category; ``i``/``j`` the bin or grid indices; ``n`` a count; ``a``,
    ``b``, ``c`` the figure's numbers (bin edges, x and density, r, quartiles, cell means); ``d`` and ``e`` a box's whiskers.
    """
    numeric, text = columns_by_type(df)
    hist = histograms_of(df, columns=numeric).select(
        F.lit("histogram").alias("figure"), "col_name", F.lit(None).cast("string").alias("other"),
        F.col("bin").alias("i"), F.lit(None).cast("int").alias("j"), "n",
        F.col("bin_lo").alias("a"), F.col("bin_hi").alias("b"), F.lit(None).cast("double").alias("c"),
    )
    dens = kde_of(df, binned=True, columns=numeric).select(
        F.lit("density").alias("figure"), "col_name", F.lit(None).cast("string").alias("other"),
        "i", F.lit(None).cast("int").alias("j"), F.lit(None).cast("long").alias("n"),
        F.col("x").alias("a"), F.col("density").alias("b"), F.lit(None).cast("double").alias("c"),
    )
    corr = D.correlation_matrix(df, numeric).select(
        F.lit("correlation").alias("figure"), F.col("col_a").alias("col_name"), F.col("col_b").alias("other"),
        F.lit(None).cast("int").alias("i"), F.lit(None).cast("int").alias("j"), F.lit(None).cast("long").alias("n"),
        F.col("r").alias("a"), F.lit(None).cast("double").alias("b"), F.lit(None).cast("double").alias("c"),
    )
    boxes = D.box_stats(box_long(df, text), ["col_name", "category"], TARGET, 0.001)
    box = boxes.select(
        F.lit("box").alias("figure"), "col_name", F.col("category").alias("other"),
        F.lit(None).cast("int").alias("i"), F.lit(None).cast("int").alias("j"), "n",
        F.col("q1").alias("a"), F.col("median").alias("b"), F.col("q3").alias("c"),
        F.col("whisker_lo").alias("d"), F.col("whisker_hi").alias("e"),
    )
    scatter = scatter_of(df, columns=numeric).select(
        F.lit("scatter").alias("figure"), "col_name", F.lit(TARGET).alias("other"),
        F.col("x_bin").alias("i"), F.col("y_bin").alias("j"), "n",
        F.col("x_mean").alias("a"), F.col("y_mean").alias("b"), F.lit(None).cast("double").alias("c"),
    )
    figures = box.select("figure", "col_name", "other", "i", "j", "n", "a", "b", "c", "d", "e")
    for figure in (hist, dens, corr, scatter):
        figures = figures.unionByName(figure, allowMissingColumns=True)
    return figures


# Jobs over a folder of tables -------------------------------------------------------------------


def value_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins per profiled column of the engineered table."""
    return histograms_of(engineered_assessments(spark, data_dir), bins)


def price_per_sqft_histogram_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of price per square foot with the bin count chosen from the data."""
    eng = engineered_assessments(spark, data_dir)
    long = eng.select(F.lit("price_per_sqft").alias("col_name"), F.col("price_per_sqft").alias("value"))
    stats = D.auto_bin_count(long, ["col_name"], "value")
    hist = D.histogram(long, ["col_name"], "value", stats=stats, broadcast_stats=True)
    return hist.select("bin", "bin_lo", "bin_hi", "n")


def kde_curves(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Exact Gaussian kernel density per profiled column on a 200-point grid."""
    return kde_of(engineered_assessments(spark, data_dir), points)


def kde_curves_binned(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Kernel density per profiled column from a fine linear binning, at a cost independent of points times rows."""
    return kde_of(engineered_assessments(spark, data_dir), points, binned=True)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of profiled columns of the engineered table."""
    eng = engineered_assessments(spark, data_dir)
    return D.correlation_matrix(eng, numeric_profile_columns(eng))


def rank_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of every pair of numeric columns of the raw assessments, which outliers do not rule."""
    spec = DEFAULT_SPEC
    columns = [spec.roll_year_col, *spec.value_cols, spec.year_col, *spec.area_cols]
    return rank_correlations(dedup_rows(assessments(spark, data_dir)), columns, Workspace(spark))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of assessed value per category of the text columns."""
    return box_stats_of(engineered_assessments(spark, data_dir))


def box_stats_approx(spark: SparkSession, data_dir: str, relative_error: float = 0.001) -> DataFrame:
    """Box-plot statistics with sketch quartiles, for categories too large to sort."""
    return box_stats_of(engineered_assessments(spark, data_dir), relative_error)


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessed values beyond the whiskers of their own category."""
    eng = engineered_assessments(spark, data_dir)
    stats = box_stats_of(eng)
    long = box_long(eng, keep=("roll_number", "roll_year"))
    return D.box_outliers(long, stats, ["col_name", "category"], TARGET, ["roll_number", "roll_year"])


def scatter_density(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Count grid of each profiled column against assessed value."""
    return scatter_of(engineered_assessments(spark, data_dir), bins)


def profile_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All exploration figures of the engineered table in one long table."""
    return profile_table(engineered_assessments(spark, data_dir))


# Reference SQL (DuckDB) ----------------------------------------------------------------------

_PROFILE_LONG_SQL = f"""
WITH e AS ({ENGINEER_FEATURES_SQL}),
w AS (
  SELECT CAST(roll_year AS DOUBLE) AS roll_year, assessed_value, re_assessed_value, nr_assessed_value,
         fl_assessed_value, CAST(year_of_construction AS DOUBLE) AS year_of_construction, land_size_sm,
         land_size_sf, land_size_ac, CAST(property_age AS DOUBLE) AS property_age, price_per_sqft, avg_comm_value
  FROM e
)
SELECT col_name, value FROM (
  UNPIVOT w ON roll_year, assessed_value, re_assessed_value, nr_assessed_value, fl_assessed_value,
     year_of_construction, land_size_sm, land_size_sf, land_size_ac, property_age, price_per_sqft, avg_comm_value
  INTO NAME col_name VALUE value
) WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
"""

VALUE_HISTOGRAMS_SQL = f"""
WITH l AS ({_PROFILE_LONG_SQL}),
s AS (
  SELECT col_name,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM l GROUP BY col_name
),
c AS (
  SELECT l.col_name, CAST(least(30, 1 + floor((30 * (value - lo)) / (hi - lo))) AS INTEGER) AS bin, count(*) AS n
  FROM l JOIN s USING (col_name) GROUP BY ALL
),
g AS (SELECT col_name, lo, hi, CAST(b AS INTEGER) AS bin FROM s, range(1, 31) t(b))
SELECT g.col_name, g.bin, lo + ((g.bin - 1) * (hi - lo)) / 30 AS bin_lo, lo + (g.bin * (hi - lo)) / 30 AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c ON g.col_name = c.col_name AND g.bin = c.bin
"""

KDE_CURVES_SQL = f"""
WITH l AS ({_PROFILE_LONG_SQL}),
s AS (
  SELECT col_name, count(*) AS n, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi
  FROM l GROUP BY col_name HAVING count(*) >= 2 AND stddev_samp(value) > 0
),
g AS (SELECT col_name, n, sd * pow(n, -0.2) AS h, lo, hi, CAST(i AS INTEGER) AS i,
             lo + (i * (hi - lo)) / 199 AS x FROM s, range(0, 200) t(i))
SELECT g.col_name, g.i, g.x, sum(exp(-0.5 * pow((g.x - l.value) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN l ON g.col_name = l.col_name
GROUP BY g.col_name, g.i, g.x, g.n, g.h
"""

CORRELATION_MATRIX_SQL = f"""
WITH e AS ({ENGINEER_FEATURES_SQL}),
w AS (
  SELECT CAST(roll_year AS DOUBLE) AS roll_year, assessed_value, re_assessed_value, nr_assessed_value,
         fl_assessed_value, CAST(year_of_construction AS DOUBLE) AS year_of_construction, land_size_sm,
         land_size_sf, land_size_ac, CAST(property_age AS DOUBLE) AS property_age, price_per_sqft, avg_comm_value,
         row_number() OVER () AS rid
  FROM e
),
l AS (
  SELECT rid, col_name, value FROM (
    UNPIVOT w ON roll_year, assessed_value, re_assessed_value, nr_assessed_value, fl_assessed_value,
       year_of_construction, land_size_sm, land_size_sf, land_size_ac, property_age, price_per_sqft, avg_comm_value
    INTO NAME col_name VALUE value)
  WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
),
names AS (SELECT DISTINCT col_name FROM l)
SELECT a.col_name AS col_a, b.col_name AS col_b,
  CASE WHEN regr_count(y.value, x.value) >= 2 AND regr_sxx(y.value, x.value) > 0 AND regr_syy(y.value, x.value) > 0
       THEN CASE WHEN a.col_name = b.col_name THEN 1.0 ELSE corr(y.value, x.value) END END AS r
FROM names a CROSS JOIN names b
LEFT JOIN l x ON x.col_name = a.col_name
LEFT JOIN l y ON y.col_name = b.col_name AND y.rid = x.rid
GROUP BY a.col_name, b.col_name
"""

_BOX_LONG_SQL = f"""
WITH e AS ({ENGINEER_FEATURES_SQL})
SELECT col_name, category, roll_number, roll_year, assessed_value AS value FROM (
  UNPIVOT (SELECT roll_number, roll_year, assessed_value, property_type, land_use_designation, comm_name FROM e)
  ON property_type, land_use_designation, comm_name INTO NAME col_name VALUE category)
WHERE assessed_value IS NOT NULL AND NOT isnan(assessed_value) AND NOT isinf(assessed_value)
"""

BOX_STATS_SQL = f"""
WITH l AS ({_BOX_LONG_SQL}),
q AS (
  SELECT col_name, category, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM l GROUP BY col_name, category
)
SELECT q.col_name, q.category, CAST(q.n AS BIGINT) AS n, q1, median, q3,
       least(q1, min(CASE WHEN value >= q1 - 1.5 * (q3 - q1) THEN value END)) AS whisker_lo,
       greatest(q3, max(CASE WHEN value <= q3 + 1.5 * (q3 - q1) THEN value END)) AS whisker_hi
FROM q JOIN l ON q.col_name = l.col_name AND q.category = l.category
GROUP BY q.col_name, q.category, q.n, q1, median, q3
"""

BOX_OUTLIERS_SQL = f"""
WITH l AS ({_BOX_LONG_SQL}), b AS ({BOX_STATS_SQL})
SELECT l.col_name, l.category, l.roll_number, l.roll_year, l.value
FROM l JOIN b ON l.col_name = b.col_name AND l.category = b.category
WHERE l.value < b.whisker_lo OR l.value > b.whisker_hi
"""

SCATTER_DENSITY_SQL = f"""
WITH e AS ({ENGINEER_FEATURES_SQL}),
w AS (
  SELECT assessed_value AS y, CAST(roll_year AS DOUBLE) AS roll_year, re_assessed_value, nr_assessed_value,
         fl_assessed_value, CAST(year_of_construction AS DOUBLE) AS year_of_construction, land_size_sm,
         land_size_sf, land_size_ac, CAST(property_age AS DOUBLE) AS property_age, price_per_sqft, avg_comm_value
  FROM e
),
l AS (
  SELECT col_name, x, y FROM (
    UNPIVOT w ON roll_year, re_assessed_value, nr_assessed_value, fl_assessed_value, year_of_construction,
       land_size_sm, land_size_sf, land_size_ac, property_age, price_per_sqft, avg_comm_value
    INTO NAME col_name VALUE x)
  WHERE x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x) AND y IS NOT NULL AND NOT isnan(y) AND NOT isinf(y)
),
s AS (
  SELECT col_name,
    CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xlo, CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS xhi,
    CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS ylo, CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS yhi
  FROM l GROUP BY col_name
)
SELECT l.col_name,
  CAST(least(30, 1 + floor((30 * (x - xlo)) / (xhi - xlo))) AS INTEGER) AS x_bin,
  CAST(least(30, 1 + floor((30 * (y - ylo)) / (yhi - ylo))) AS INTEGER) AS y_bin,
  count(*) AS n, avg(x) AS x_mean, avg(y) AS y_mean
FROM l JOIN s USING (col_name)
GROUP BY ALL
"""
