"""Model fitting: linear coefficients against an independent solver, tree laws, round trips."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from valuekit.models import training as T
from valuekit.spec import AssessmentSpec

SPEC = AssessmentSpec(features=("x1", "x2"), label="y", key_col="k", roll_year_col="yr")


def data(spark, n=400, seed=1):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(10, 3, n)
    x2 = rng.normal(-5, 1, n)
    y = 3 * x1 - 2 * x2 + rng.normal(0, 1, n)
    rows = [(int(i), 2024, float(a), float(b), float(c)) for i, (a, b, c) in enumerate(zip(x1, x2, y))]
    return spark.createDataFrame(rows, "k bigint, yr int, x1 double, x2 double, y double"), x1, x2, y


def elastic_net_reference(x, y, reg, l1, iters=20000):
    """Coordinate descent on the standardised objective, solved independently of Spark."""
    mu, sd = x.mean(0), x.std(0)
    my, sy = y.mean(), y.std()
    xs, ys = (x - mu) / sd, (y - my) / sy
    lam = reg / sy
    w = np.zeros(x.shape[1])
    c = xs.T @ xs / len(y)
    r = xs.T @ ys / len(y)
    for _ in range(iters):
        for j in range(len(w)):
            rho = r[j] - c[j] @ w + c[j, j] * w[j]
            w[j] = np.sign(rho) * max(abs(rho) - lam * l1, 0) / (c[j, j] + lam * (1 - l1))
    beta = w * sy / sd
    return my - beta @ mu, beta


@pytest.mark.parametrize("reg,l1", [(0.3, 0.8), (0.5, 0.0), (0.1, 1.0)])
def test_linear_matches_objective(spark, reg, l1):
    df, x1, x2, y = data(spark)
    model = T.fit(df, T.linear_estimator(SPEC, reg, l1), SPEC)
    terms = dict(T.coefficients(model, SPEC))
    b0, beta = elastic_net_reference(np.column_stack([x1, x2]), y, reg, l1)
    assert terms["intercept"] == pytest.approx(b0, rel=1e-6, abs=1e-6)
    assert [terms["x1"], terms["x2"]] == pytest.approx(list(beta), rel=1e-6)


def test_tree_laws_and_rerun(spark):
    df, *_ = data(spark, 600, 2)
    split = T.with_split(df, SPEC)
    train, test = split.filter("side = 'train'"), split.filter("side = 'test'")
    model = T.fit(train, T.tree_estimator(SPEC), SPEC)
    preds = [r.prediction for r in model.transform(test).select("prediction").collect()]
    ys = [r.y for r in train.select("y").collect()]
    assert len(set(preds)) <= 32
    assert min(ys) <= min(preds) and max(preds) <= max(ys)
    test_y = np.array([r.y for r in test.select("y").collect()])
    rmse = np.sqrt(np.mean((test_y - np.array(preds)) ** 2))
    assert rmse < np.sqrt(np.mean((test_y - np.mean(ys)) ** 2))
    again = [r.prediction for r in T.fit(train, T.tree_estimator(SPEC), SPEC).transform(test).select("prediction").collect()]
    assert again == preds


def test_split_is_disjoint_and_complete(spark):
    df, *_ = data(spark, 1000, 3)
    s = T.with_split(df, SPEC)
    counts = {r.side: r["count"] for r in s.groupBy("side").count().collect()}
    assert counts["train"] + counts["test"] == 1000
    assert s.filter("side = 'test' AND fold IS NOT NULL").count() == 0
    assert {r.fold for r in s.filter("side = 'train'").select("fold").distinct().collect()} == {0, 1, 2, 3, 4}


def test_invalid_rows_named(spark):
    df = spark.createDataFrame([(1, 2024, 1.0, None, 3.0), (2, 2024, float("nan"), 1.0, float("inf")), (3, 2024, 1.0, 1.0, 1.0)],
                               "k bigint, yr int, x1 double, x2 double, y double")
    got = {r.k: r.reason for r in T.invalid_rows(df, SPEC).collect()}
    assert got == {1: "x2", 2: "x1,y"}
    with pytest.raises(T.InvalidModelInputError, match="2 rows"):
        T.check_model_input(df, SPEC)
    with pytest.raises(T.InvalidModelInputError):
        T.fit(df, T.linear_estimator(SPEC), SPEC)
    assert df.select(F.lit(1)).count() == 3


def test_forest_laws(spark):
    df, *_ = data(spark, 500, 4)
    split = T.with_split(df, SPEC)
    train, test = split.filter("side = 'train'"), split.filter("side = 'test'")
    model = T.fit(train, T.forest_estimator(SPEC, trees=20, max_depth=6), SPEC)
    preds = np.array([r.prediction for r in model.transform(test).orderBy("k").select("prediction").collect()])
    ys = np.array([r.y for r in train.select("y").collect()])
    test_y = np.array([r.y for r in test.orderBy("k").select("y").collect()])
    assert ys.min() <= preds.min() and preds.max() <= ys.max()
    assert np.sqrt(np.mean((test_y - preds) ** 2)) < np.sqrt(np.mean((test_y - ys.mean()) ** 2))
    again = T.fit(train, T.forest_estimator(SPEC, trees=20, max_depth=6), SPEC)
    assert [r.prediction for r in again.transform(test).orderBy("k").select("prediction").collect()] == list(preds)


def test_saved_model_scores_the_same(spark, tmp_path):
    from valuekit.plans.modeling import ModelNotFoundError, load_model

    df, *_ = data(spark, 300, 5)
    model = T.fit(df, T.linear_estimator(SPEC), SPEC)
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    before = [r.prediction for r in model.transform(df).orderBy("k").collect()]
    after = [r.prediction for r in load_model(path).transform(df).orderBy("k").collect()]
    assert after == pytest.approx(before, rel=1e-12)
    with pytest.raises(ModelNotFoundError):
        load_model(str(tmp_path / "missing"))


def test_compare_and_choose(spark):
    from valuekit.plans.modeling import compare_models_table

    df, *_ = data(spark, 500, 6)
    table, models = compare_models_table(T.with_split(df, SPEC), SPEC)
    rows = {r.model: r for r in table.collect()}
    assert set(rows) == {"LinearRegression", "DecisionTree", "RandomForest"} == set(models)
    best = min(rows.values(), key=lambda r: (r.rmse, r.model))
    assert all(best.rmse <= r.rmse for r in rows.values())


def test_cross_validation_table(spark):
    df, *_ = data(spark, 400, 7)
    cv = T.cross_validate_linear(T.with_split(df, SPEC).filter("side = 'train'"), SPEC)
    rows = cv.results.collect()
    assert len(rows) == 9 and all(r.rmse > 0 for r in rows)
    best = min(rows, key=lambda r: (r.rmse, r.reg_param, r.elastic_net_param))
    assert (cv.best_reg, cv.best_l1) == (best.reg_param, best.elastic_net_param)


def test_random_split_share(spark):
    df = spark.range(20000).selectExpr("id AS k", "2024 AS yr")
    n_train = T.random_split(df).filter("side = 'train'").count()
    assert abs(n_train - 0.8 * 20000) <= 4 * np.sqrt(0.16 * 20000)


def test_the_lowest_cross_validated_error_is_chosen(spark):
    from pyspark.ml.tuning import ParamGridBuilder

    from valuekit.plans.modeling import load_model, tune_regressors
    from valuekit.workspace import Workspace

    split = T.with_split(data(spark)[0], SPEC)
    lr, tree = T.linear_estimator(SPEC), T.tree_estimator(SPEC)
    grids = {
        "Tree": (tree, ParamGridBuilder().addGrid(tree.maxDepth, [1, 4]).build()),
        "Linear": (lr, ParamGridBuilder().addGrid(lr.regParam, [5.0, 0.0]).build()),
    }
    work = Workspace(spark)
    got = {r.model: r for r in tune_regressors(split, grids, work, SPEC).collect()}
    assert (got["Linear"].settings, got["Tree"].settings) == ("regParam=0.0", "maxDepth=4")
    assert got["Linear"].chosen and not got["Tree"].chosen and got["Linear"].cv_rmse < got["Tree"].cv_rmse
    scored = load_model(work.path("best_model")).transform(split.where("side = 'test'"))
    assert scored.select(F.sqrt(F.avg((F.col("y") - F.col("prediction")) ** 2))).first()[0] == pytest.approx(got["Linear"].rmse)
