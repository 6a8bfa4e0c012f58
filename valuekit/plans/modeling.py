"""Model jobs: split, assemble, fit, score, save, compare and tune regressors of the residential
assessed value on the engineered features, and the end-to-end valuation job.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import reduce

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuekit.functions.scalar import age_plain, smoothed_ratio, vector_text
from valuekit.models import training as T
from valuekit.operators.groups import pivot_grid, with_out_of_fold_mean
from valuekit.operators.joins import checked_broadcast, null_safe_join
from valuekit.operators.metrics import median_abs_error, regression_metrics
from valuekit.operators.outliers import fence_bounds, iqr_fences, iqr_filter
from valuekit.operators.rows import cast_to_int, fill_defaults
from valuekit.plans.cleaning import assessments, clean_table, engineer_features, engineered_assessments, prepare_for_fences
from valuekit.plans.ingest import ingest_raw, land_feed_pages, typed_raw
from valuekit.sources.files import csv_sink, read_csv_folder
from valuekit.spec import DEFAULT_SPEC, AssessmentSpec
from valuekit.workspace import Workspace

log = logging.getLogger(__name__)
SPEC = DEFAULT_SPEC

PREDICTION_SCHEMA = "features string, re_assessed_value double, prediction double"


class ModelNotFoundError(FileNotFoundError):
    """The saved model is missing or cannot be read."""


def _engineered_split(spark: SparkSession, data_dir: str, ws: Workspace) -> DataFrame:
    return T.with_split(engineered_assessments(spark, data_dir, ws))


def keyed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side and fold of every engineered row from the keyed hash of its roll number."""
    df = _engineered_split(spark, data_dir, Workspace(spark))
    return df.select(SPEC.key_col, SPEC.roll_year_col, "side", "fold")


def random_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded random 80/20 split of engineered rows."""
    df = T.random_split(engineered_assessments(spark, data_dir))
    return df.select(SPEC.key_col, SPEC.roll_year_col, "side")


def model_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engineered rows the model cannot take, with the offending columns."""
    return T.invalid_rows(engineered_assessments(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five features of each engineered row as an array, next to the label."""
    return T.features_array(engineered_assessments(spark, data_dir))


def vector_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's feature vector as dense ``[a,b,c,d,e]`` text."""
    arr = assemble_features(spark, data_dir)
    return arr.select(SPEC.key_col, SPEC.roll_year_col, vector_text("features").alias("features"))


def train_and_evaluate_table(
    engineered: DataFrame, ws: Workspace, spec: AssessmentSpec = SPEC
) -> tuple[DataFrame, PipelineModel, dict]:
    """Split, fit the elastic-net model on the training rows, score the test rows, measure, save.

    Returns the test predictions (key, year, feature text, label, prediction), the fitted model
    and the test metrics. The model and the predictions folder are written to ``ws``.
    """
    split = T.with_split(engineered, spec)
    train = split.filter(F.col("side") == "train")
    test = split.filter(F.col("side") == "test")
    model = T.fit(train, T.linear_estimator(spec), spec)
    model.write().overwrite().save(ws.path("model"))
    preds = ws.write_parquet(T.predictions_with_text(model, test, spec), "test_predictions")
    csv_sink(preds.select("features", spec.label, "prediction"), ws.path("predictions"), mode="overwrite")
    m = regression_metrics(preds, spec.label, "prediction").first()
    metrics = {"n": m["n"], "rmse": m["rmse"], "r2": m["r2"], "mae": m["mae"]}
    log.info("test metrics: %s", metrics)
    return preds, model, metrics


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of the elastic-net model trained on the keyed 80% split."""
    ws = Workspace(spark)
    preds, _, _ = train_and_evaluate_table(engineered_assessments(spark, data_dir, ws), ws)
    return preds


def fit_linear_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of the elastic-net model fitted on the training rows."""
    ws = Workspace(spark)
    train = _engineered_split(spark, data_dir, ws).filter(F.col("side") == "train")
    model = T.fit(train, T.linear_estimator(SPEC))
    return spark.createDataFrame(T.coefficients(model), "term string, value double")


def regression_metrics_of_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, RMSE, R² and MAE of the training job's test predictions."""
    return regression_metrics(train_and_evaluate(spark, data_dir), SPEC.label, "prediction")


def prediction_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job's predictions folder read back: feature text, label and prediction."""
    ws = Workspace(spark)
    train_and_evaluate_table(engineered_assessments(spark, data_dir, ws), ws)
    return read_csv_folder(spark, ws.path("predictions"), PREDICTION_SCHEMA)


def load_model(path: str) -> PipelineModel:
    """A saved pipeline model, or a clear error when it is missing or unreadable."""
    try:
        return PipelineModel.load(path)
    except Exception as e:
        raise ModelNotFoundError(f"no readable model at {path}: {e}") from e


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every engineered row scored by the model the training job saved."""
    ws = Workspace(spark)
    eng = engineered_assessments(spark, data_dir, ws)
    train_and_evaluate_table(eng, ws)
    model = load_model(ws.path("model"))
    scored = model.transform(eng).select(SPEC.key_col, SPEC.roll_year_col, "prediction")
    return ws.write_parquet(scored, "scored")


def value_records(
    records: DataFrame, engineered: DataFrame, model: PipelineModel, spec: AssessmentSpec = SPEC
) -> DataFrame:
    """``records`` with the features of the model and its ``prediction``; every record stays.

    Missing values get the defaults of cleaning. Group means are those of the ``engineered`` assessments, so no
    record's prediction depends on another record. Where a feature is null, as the mean of an unknown group is,
    so is the prediction.
    """
    rows = cast_to_int(fill_defaults(records, spec.fill_defaults), [spec.roll_year_col, spec.year_col])
    rows = rows.withColumn(spec.ratio_col, smoothed_ratio(spec.value_col, spec.area_col, spec.ratio_offset))
    rows = rows.withColumn(spec.age_col, age_plain(spec.year_col, spec.as_of_year))
    means = checked_broadcast(engineered.groupBy(spec.group_col).agg(F.first(spec.group_mean_col).alias(spec.group_mean_col)))
    rows = null_safe_join(rows, means, [spec.group_col], "left")
    lenient = model.copy()
    lenient.stages[0].setHandleInvalid("keep")
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.features])
    return lenient.transform(rows).withColumn("prediction", F.when(complete, F.col("prediction")))


def value_feed_records(spark: SparkSession, data_dir: str, ws: Workspace) -> DataFrame:
    """Value the feed's records with the model and engineered table that a training job left in ``ws``.

    A missing model fails the job. The valued records are written, and those without a prediction are counted.
    """
    model = load_model(ws.path("model"))
    place = ("feed", "page_offset", "record_index")
    records = typed_raw(land_feed_pages(spark, data_dir, ws), *place)
    valued = value_records(records, spark.read.parquet(ws.path("engineered")), model)
    columns = [*place, SPEC.key_col, SPEC.roll_year_col, SPEC.group_col, SPEC.value_col, "prediction"]
    valued = ws.write_parquet(valued.select(*columns), "valued_records")
    log.info("records without a prediction: %s", valued.where(F.col("prediction").isNull()).count())
    return valued


def value_new_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the assessments, then value the feed's records with the model it saved."""
    ws = Workspace(spark)
    train_and_evaluate_table(engineered_assessments(spark, data_dir, ws), ws)
    return value_feed_records(spark, data_dir, ws)


def _tree_predictions(spark: SparkSession, data_dir: str, estimator) -> DataFrame:
    ws = Workspace(spark)
    split = _engineered_split(spark, data_dir, ws)
    model = T.fit(split.filter(F.col("side") == "train"), estimator)
    scored = model.transform(split.filter(F.col("side") == "test"))
    return scored.select(SPEC.key_col, SPEC.roll_year_col, SPEC.label, "prediction")


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of a regression tree of depth at most five."""
    return _tree_predictions(spark, data_dir, T.tree_estimator(SPEC))


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of a forest of fifty bootstrapped trees of depth at most ten."""
    return _tree_predictions(spark, data_dir, T.forest_estimator(SPEC))


def usual_regressors(spec: AssessmentSpec = SPEC) -> dict[str, Estimator]:
    """The linear, tree and forest regressors that are compared by default."""
    return {
        "LinearRegression": T.linear_estimator(spec),
        "DecisionTree": T.tree_estimator(spec),
        "RandomForest": T.forest_estimator(spec),
    }


def compare_regressors(
    split: DataFrame, regressors: dict[str, Estimator], spec: AssessmentSpec = SPEC, by: tuple[str, ...] = ()
) -> tuple[DataFrame, dict[str, PipelineModel]]:
    """Fit any named regressors on the training rows; their errors on the test rows, for each group of ``by``."""
    if not regressors:
        raise ValueError("no regressors to compare")
    train = split.filter(F.col("side") == "train")
    test = split.filter(F.col("side") == "test")
    models = T.fit_all(train, regressors, spec)
    scored = [m.transform(test).select(F.lit(name).alias("model"), *by, spec.label, "prediction") for name, m in models.items()]
    return regression_metrics(reduce(DataFrame.unionByName, scored), spec.label, "prediction", ["model", *by]), models


def compare_models_table(split: DataFrame, spec: AssessmentSpec = SPEC) -> tuple[DataFrame, dict]:
    """Fit the linear, tree and forest models on one split; RMSE and R² of each on the test rows."""
    table, models = compare_regressors(split, usual_regressors(spec), spec)
    return table.select("model", "rmse", "r2"), models


def compare_regressors_all_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of four regressors for each property type, with business and farm properties kept.

    Most properties have no business or farm value, so the usual fences of these columns would remove all that do.
    """
    spec = replace(SPEC, fence_flat_columns=False, guard_feature_age=True)
    split = T.with_split(engineered_assessments(spark, data_dir, spec=spec), spec)
    regressors = usual_regressors(spec) | {"BoostedTrees": T.boosted_estimator(spec)}
    return compare_regressors(split, regressors, spec, by=("property_type",))[0]


def backtest_by_roll_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors on each roll year of the linear model fitted on all earlier years."""
    return backtest(engineered_assessments(spark, data_dir))


def backtest(engineered: DataFrame, spec: AssessmentSpec = SPEC) -> DataFrame:
    """One row for each roll year but the first: ``roll_year, train_n, n, rmse, r2, mae``.

    Group means come from the training rows alone; a group they lack gets their overall mean. Rows without a
    roll year are left out. There is one fit for each year, and only the list of years reaches the driver.
    """
    year, mean = spec.roll_year_col, spec.group_mean_col
    dated = engineered.where(F.col(year).isNotNull()).drop(mean)
    years = sorted(r[0] for r in dated.select(year).distinct().collect())
    scored = []
    for now in years[1:]:
        past = dated.where(F.col(year) < now)
        overall = past.agg(F.count(F.lit(1)).alias("n"), F.avg(spec.value_col).alias("mean")).first()
        known = checked_broadcast(past.groupBy(spec.group_col).agg(F.avg(spec.value_col).alias(mean)))
        rows = null_safe_join(dated.where(F.col(year) <= now), known, [spec.group_col], "left").fillna({mean: overall["mean"]})
        model = T.fit(rows.where(F.col(year) < now), T.linear_estimator(spec), spec)
        test = model.transform(rows.where(F.col(year) == now))
        scored.append(test.select(year, F.lit(overall["n"]).cast("long").alias("train_n"), spec.label, "prediction"))
    if not scored:
        return engineered.sparkSession.createDataFrame([], f"{year} int, train_n long, n long, rmse double, r2 double, mae double")
    return regression_metrics(reduce(DataFrame.unionByName, scored), spec.label, "prediction", [year, "train_n"])


def honest_training_rows(raw: DataFrame, ws: Workspace, spec: AssessmentSpec = SPEC) -> DataFrame:
    """Cleaned rows with features, ``side`` and ``fold``, where test rows have shaped nothing.

    Fences come from the training rows and filter both sides. A training row's group mean leaves out its own fold; a test
    row's takes all training rows.
    """
    rows = ws.write_parquet(T.with_split(prepare_for_fences(raw, spec), spec), "split_for_fences")
    bounds = fence_bounds(iqr_fences(rows.where("side = 'train'"), spec.value_cols, spec.fence_k, spec.fence_relative_error))
    kept = ws.write_parquet(iqr_filter(rows, spec.value_cols, bounds=bounds), "split_and_cleaned")
    kept = kept.withColumn(spec.ratio_col, smoothed_ratio(spec.value_col, spec.area_col, spec.ratio_offset))
    kept = kept.withColumn(spec.age_col, age_plain(spec.year_col, spec.as_of_year))
    return with_out_of_fold_mean(kept, [spec.group_col], spec.value_col, spec.group_mean_col, spec.folds)


def train_without_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept row with the prediction of a linear model whose test scores are honest. The model is saved."""
    ws = Workspace(spark)
    rows = ws.write_parquet(honest_training_rows(assessments(spark, data_dir), ws), "honest_rows")
    model = T.fit(rows.where("side = 'train'"), T.linear_estimator(SPEC))
    model.write().overwrite().save(ws.path("model"))
    columns = [SPEC.key_col, SPEC.roll_year_col, "side", "fold", SPEC.group_col, SPEC.group_mean_col, SPEC.label, "prediction"]
    scored = ws.write_parquet(model.transform(rows).select(*columns), "honest_predictions")
    metrics = regression_metrics(scored.where("side = 'test'"), SPEC.label, "prediction").first()
    log.info("test rmse %s, r2 %s", metrics["rmse"], metrics["r2"])
    return scored


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and R² on the test rows of the linear, tree and forest models."""
    table, _ = compare_models_table(_engineered_split(spark, data_dir, Workspace(spark)))
    return table


def best_of_three_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compared model with the lowest test RMSE (ties by name), saved for later scoring."""
    ws = Workspace(spark)
    table, models = compare_models_table(_engineered_split(spark, data_dir, ws))
    table = ws.write_parquet(table, "model_comparison")
    best = table.orderBy(F.col("rmse").asc_nulls_last(), F.col("model").asc()).first()
    models[best["model"]].write().overwrite().save(ws.path("best_model"))
    log.info("best model: %s (rmse %s)", best["model"], best["rmse"])
    return ws.write_parquet(table.filter(F.col("model") == best["model"]), "best_model_choice")


def _cross_validation(spark: SparkSession, data_dir: str, ws: Workspace) -> tuple[T.CrossValidation, DataFrame]:
    split = _engineered_split(spark, data_dir, ws)
    cv = T.cross_validate_linear(split.filter(F.col("side") == "train"))
    return cv, split


def cross_validate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean five-fold RMSE of the linear model at each of the nine grid points."""
    cv, _ = _cross_validation(spark, data_dir, Workspace(spark))
    return cv.results


def tune_regressors(split: DataFrame, grids: dict, ws: Workspace, spec: AssessmentSpec = SPEC) -> DataFrame:
    """The best setting of each regressor by cross-validation, its errors on the test rows, and which one is ``chosen``.

    Only cross-validation decides. The chosen model, refitted on all training rows, and the table are written to ``ws``.
    """
    train, test = split.where("side = 'train'"), split.where("side = 'test'")
    tuned, scored = {}, []
    for name, (estimator, grid) in grids.items():
        found = T.tune(train, estimator, grid, spec)
        score, best = min((float(x), i) for i, x in enumerate(found.avgMetrics))
        tuned[name] = score, ", ".join(f"{p.name}={v}" for p, v in grid[best].items()), found.bestModel
        scored.append(found.bestModel.transform(test).select(F.lit(name).alias("model"), spec.label, "prediction"))
    winner = min(tuned, key=lambda name: (tuned[name][0], name))
    tuned[winner][2].write().overwrite().save(ws.path("best_model"))
    rows = [(name, settings, score, name == winner) for name, (score, settings, _) in tuned.items()]
    table = split.sparkSession.createDataFrame(rows, "model string, settings string, cv_rmse double, chosen boolean")
    errors = regression_metrics(reduce(DataFrame.unionByName, scored), spec.label, "prediction", ["model"])
    return ws.write_parquet(table.join(errors, "model", "left").select("model", "settings", "cv_rmse", "rmse", "r2", "chosen"), "tuned_models")


def tune_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear, tree and forest models, each tuned by cross-validation and tested; the best one is saved."""
    ws = Workspace(spark)
    return tune_regressors(_engineered_split(spark, data_dir, ws), T.usual_grids(SPEC), ws)


def _refit_predictions(spark: SparkSession, data_dir: str, ws: Workspace) -> DataFrame:
    cv, split = _cross_validation(spark, data_dir, ws)
    cv.model.write().overwrite().save(ws.path("tuned_model"))
    scored = cv.model.transform(split.filter(F.col("side") == "test"))
    return scored.select(
        SPEC.key_col,
        SPEC.roll_year_col,
        SPEC.label,
        "prediction",
        F.lit(cv.best_reg).alias("reg_param"),
        F.lit(cv.best_l1).alias("elastic_net_param"),
    )


def best_model_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of the best grid point refitted on all training rows."""
    return _refit_predictions(spark, data_dir, Workspace(spark))


def best_model_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, R², MAE and median absolute error of the tuned model on the test rows."""
    ws = Workspace(spark)
    preds = ws.write_parquet(_refit_predictions(spark, data_dir, ws), "tuned_predictions")
    keyed = preds.withColumn("__all", F.lit(1))
    m = regression_metrics(keyed, SPEC.label, "prediction", ["__all"])
    med = median_abs_error(keyed, SPEC.label, "prediction", ["__all"]).select("__all", "median_abs_error")
    out = m.join(med, "__all", "left")
    p = preds.select("reg_param", "elastic_net_param").first()
    return out.select(
        F.lit(p["reg_param"] if p else None).cast("double").alias("reg_param"),
        F.lit(p["elastic_net_param"] if p else None).cast("double").alias("elastic_net_param"),
        "n",
        "rmse",
        "r2",
        "mae",
        "median_abs_error",
    )


def tuning_grid_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated RMSE by regularisation strength (rows) and elastic-net mix (columns)."""
    results = cross_validate_linear(spark, data_dir)
    return pivot_grid(
        results,
        "reg_param",
        "elastic_net_param",
        "rmse",
        list(T.ELASTIC_NET_PARAMS),
        ["rmse_enet_0_0", "rmse_enet_0_5", "rmse_enet_1_0"],
    )


def cleaned_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table written as a CSV folder with headers and read back unchanged."""
    ws = Workspace(spark)
    from valuekit.plans.cleaning import cleaned_assessments

    cleaned = cleaned_assessments(spark, data_dir, workspace=ws)
    csv_sink(cleaned, ws.path("cleaned_csv"), mode="overwrite")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cleaned.schema.fields)
    return read_csv_folder(spark, ws.path("cleaned_csv"), schema)


def run_valuation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with fallback, clean, derive features, train, evaluate and save, end to end."""
    ws = Workspace(spark)
    raw, source = ingest_raw(spark, data_dir, ws)
    log.info("valuation job input from the %s", source)
    cleaned = ws.write_parquet(clean_table(typed_raw(raw), workspace=ws), "cleaned")
    engineered = ws.write_parquet(engineer_features(cleaned), "engineered")
    preds, _, metrics = train_and_evaluate_table(engineered, ws)
    log.info("valuation job test rmse %s, r2 %s", metrics["rmse"], metrics["r2"])
    return preds
