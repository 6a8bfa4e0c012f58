"""Regression models on assessment features, fitted by MLlib on the executors.

Splits are keyed: a row's side and fold come from a hash of its roll number, so every row of one
property lands on the same side and the split never depends on partitioning. Training inputs are
laid out deterministically (sorted within partitions) and cached while MLlib iterates over them.
The linear model with five features is solved from one pass of sufficient statistics
(MLlib's normal-equation solver, which handles the elastic-net penalty locally).
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuekit.functions.scalar import is_finite, keyed_fold, keyed_side, vector_text
from valuekit.spec import DEFAULT_SPEC, AssessmentSpec

log = logging.getLogger(__name__)

# The tuning grid of the linear model: regularisation strength by elastic-net mix.
REG_PARAMS = (0.1, 0.3, 0.5)
ELASTIC_NET_PARAMS = (0.0, 0.5, 1.0)


class InvalidModelInputError(ValueError):
    """Rows with a missing or non-finite feature or label would stop training."""


def with_split(df: DataFrame, spec: AssessmentSpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``side`` ('train'/'test') and ``fold`` (training rows only) from the keyed hash."""
    side = keyed_side(spec.key_col, spec.split_seed, spec.train_percent)
    return df.withColumn("side", side).withColumn(
        "fold", F.when(side == "train", keyed_fold(spec.key_col, spec.split_seed, spec.folds))
    )


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42) -> DataFrame:
    """The seeded random split MLlib users know (``randomSplit``), as a ``side`` column.

    Each row is drawn independently; membership depends on partitioning, unlike :func:`with_split`.
    """
    u = F.rand(seed)
    return df.withColumn("side", F.when(u < F.lit(weights[0] / sum(weights)), F.lit("train")).otherwise(F.lit("test")))


def invalid_rows(df: DataFrame, spec: AssessmentSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows whose features or label are null, NaN or infinite, with the offending column names."""
    cols = [*spec.features, spec.label]
    names = F.concat_ws(",", *[F.when(~is_finite(c), F.lit(c)) for c in cols])
    return df.select(spec.key_col, spec.roll_year_col, names.alias("reason")).filter(F.col("reason") != "")


def check_model_input(df: DataFrame, spec: AssessmentSpec = DEFAULT_SPEC) -> None:
    """Fail, naming the count, when any row cannot be used for training."""
    bad = invalid_rows(df, spec).count()
    if bad:
        raise InvalidModelInputError(f"{bad} rows have a missing or non-finite feature or label")


def assembler(spec: AssessmentSpec = DEFAULT_SPEC, output: str = "features") -> VectorAssembler:
    """Packs the features into a vector in their fixed order; a null or NaN fails the job."""
    return VectorAssembler(inputCols=list(spec.features), outputCol=output, handleInvalid="error")


def features_array(df: DataFrame, spec: AssessmentSpec = DEFAULT_SPEC) -> DataFrame:
    """The five features as an array of doubles next to the label; a null feature fails the job."""
    feats = [F.col(c).cast("double") for c in spec.features]
    any_null = F.exists(F.array(*feats), lambda x: x.isNull())
    arr = F.when(any_null, F.raise_error(F.lit("a model feature is null"))).otherwise(F.array(*feats))
    return df.select(spec.key_col, spec.roll_year_col, arr.alias("features"), spec.label)


def training_layout(df: DataFrame, spec: AssessmentSpec = DEFAULT_SPEC) -> DataFrame:
    """A layout that reruns reproduce: rows sorted within their partitions by features and label.

    Rows that tie on those columns are the same training example, so their order cannot change a
    fit; sorting by the few numeric columns is much cheaper than by whole rows.
    """
    return df.sortWithinPartitions(*spec.features, spec.label)


def linear_estimator(spec: AssessmentSpec = DEFAULT_SPEC, reg: float | None = None, l1: float | None = None) -> LinearRegression:
    return LinearRegression(
        featuresCol="features",
        labelCol=spec.label,
        predictionCol="prediction",
        regParam=spec.reg_param if reg is None else reg,
        elasticNetParam=spec.elastic_net_param if l1 is None else l1,
        maxIter=spec.max_iter,
        tol=spec.tol,
        standardization=True,
        fitIntercept=True,
        solver="auto",
    )


def tree_estimator(spec: AssessmentSpec = DEFAULT_SPEC, max_depth: int = 5, seed: int = 42) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(featuresCol="features", labelCol=spec.label, maxDepth=max_depth, seed=seed)


def forest_estimator(
    spec: AssessmentSpec = DEFAULT_SPEC, trees: int = 50, max_depth: int = 10, seed: int = 42
) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol="features", labelCol=spec.label, numTrees=trees, maxDepth=max_depth, seed=seed, bootstrap=True
    )


def boosted_estimator(
    spec: AssessmentSpec = DEFAULT_SPEC, trees: int = 20, max_depth: int = 5, seed: int = 42
) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol=spec.label, maxIter=trees, maxDepth=max_depth, seed=seed)


def fit(train: DataFrame, estimator, spec: AssessmentSpec = DEFAULT_SPEC) -> PipelineModel:
    """Fit assembler and estimator as one pipeline. See :func:`fit_all`."""
    return fit_all(train, {"model": estimator}, spec)["model"]


def fit_all(
    train: DataFrame, estimators: dict, spec: AssessmentSpec = DEFAULT_SPEC, parallelism: int = 4
) -> dict[str, PipelineModel]:
    """Fit assembler and each named estimator as a pipeline on the same cached, deterministically laid out rows.

    Fits run ``parallelism`` at a time, so that small steps of one leave no cores idle. Rows with a missing or
    non-finite feature or label stop all of them with their count.
    """
    rows = training_layout(train, spec).persist()
    try:
        check_model_input(rows, spec)
        inherit = inheritable_thread_target(rows.sparkSession)
        fits = [inherit(partial(Pipeline(stages=[assembler(spec), est]).fit, rows)) for est in estimators.values()]
        with ThreadPoolExecutor(parallelism) as pool:
            return dict(zip(estimators, pool.map(lambda run: run(), fits), strict=True))
    finally:
        rows.unpersist()


def coefficients(model: PipelineModel, spec: AssessmentSpec = DEFAULT_SPEC) -> list[tuple[str, float]]:
    """``('intercept', b)`` then ``(feature, β)`` for a fitted linear pipeline."""
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [
        (name, float(c)) for name, c in zip(spec.features, lr.coefficients.toArray())
    ]


def predictions_with_text(model: PipelineModel, rows: DataFrame, spec: AssessmentSpec = DEFAULT_SPEC) -> DataFrame:
    """Score rows: key, roll year, the features as dense text, label and prediction."""
    scored = model.transform(rows)
    return scored.select(
        spec.key_col,
        spec.roll_year_col,
        vector_text(vector_to_array("features")).alias("features"),
        spec.label,
        "prediction",
    )


def usual_grids(spec: AssessmentSpec = DEFAULT_SPEC) -> dict:
    """The linear, tree and forest regressors with the settings that are tried for each."""
    lr, tree, forest = linear_estimator(spec), tree_estimator(spec), forest_estimator(spec)
    return {
        "LinearRegression": (lr, linear_grid(lr)),
        "DecisionTree": (tree, ParamGridBuilder().addGrid(tree.maxDepth, [5, 3]).build()),
        "RandomForest": (forest, ParamGridBuilder().addGrid(forest.maxDepth, [10, 5]).build()),
    }


@dataclass
class CrossValidation:
    results: DataFrame
    model: object
    best_reg: float
    best_l1: float


def tune(train: DataFrame, estimator, grid: list, spec: AssessmentSpec = DEFAULT_SPEC, parallelism: int = 9) -> CrossValidatorModel:
    """Fit every setting of ``grid`` on all folds but one at a time; folds are taken from the ``fold`` column.

    Fits run ``parallelism`` at a time. The setting with the lowest mean RMSE is refitted on all training rows.
    """
    rows = training_layout(train.select(*spec.features, spec.label, spec.key_col, spec.roll_year_col, "fold"), spec).persist()
    try:
        check_model_input(rows, spec)
        counts = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
        empty = [f for f in range(spec.folds) if not counts.get(f)]
        if empty:
            raise ValueError(f"cross-validation folds without rows: {empty}")
        cv = CrossValidator(
            estimator=Pipeline(stages=[assembler(spec), estimator]),
            estimatorParamMaps=grid,
            evaluator=RegressionEvaluator(labelCol=spec.label, predictionCol="prediction", metricName="rmse"),
            numFolds=spec.folds,
            foldCol="fold",
            parallelism=parallelism,
            seed=spec.split_seed,
        )
        return cv.fit(rows)
    finally:
        rows.unpersist()


def linear_grid(lr: LinearRegression) -> list:
    return ParamGridBuilder().addGrid(lr.regParam, list(REG_PARAMS)).addGrid(lr.elasticNetParam, list(ELASTIC_NET_PARAMS)).build()


def cross_validate_linear(
    train: DataFrame, spec: AssessmentSpec = DEFAULT_SPEC, parallelism: int = 9
) -> CrossValidation:
    """Mean fold RMSE of the linear model at each grid point; the best one (the first, where equal) is refitted. See :func:`tune`."""
    lr = linear_estimator(spec)
    grid = linear_grid(lr)
    cv_model = tune(train, lr, grid, spec, parallelism)
    results = []
    for pm, metric in zip(grid, cv_model.avgMetrics):
        results.append((float(pm[lr.regParam]), float(pm[lr.elasticNetParam]), float(metric)))
    best = min(results, key=lambda r: (r[2], r[0], r[1]))
    spark = train.sparkSession
    table = spark.createDataFrame(results, "reg_param double, elastic_net_param double, rmse double")
    return CrossValidation(table, cv_model.bestModel, best[0], best[1])
