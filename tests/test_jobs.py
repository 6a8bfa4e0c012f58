"""Training, tuning and exploration jobs on small tables, against values worked out by hand or in NumPy."""

from __future__ import annotations

import json

import numpy as np
import pytest

from test_models import SPEC, data, elastic_net_reference
from valuekit.models import training as T
from valuekit.operators.groups import pivot_grid
from valuekit.plans import modeling, profiling
from valuekit.sources.files import read_csv_folder
from valuekit.workspace import RUN_KEY, Workspace


def columns(rows) -> tuple[np.ndarray, np.ndarray]:
    return np.array([[r.x1, r.x2] for r in rows]), np.array([r.y for r in rows])


def test_training_job_predicts_measures_and_writes(spark, tmp_path):
    df, *_ = data(spark, 400, 8)
    ws = Workspace(spark, root=str(tmp_path), run_id="train")
    preds, _, metrics = modeling.train_and_evaluate_table(df, ws, SPEC)
    sides = T.with_split(df, SPEC).collect()
    b0, beta = elastic_net_reference(*columns([r for r in sides if r.side == "train"]), SPEC.reg_param, SPEC.elastic_net_param, 500)
    got = preds.collect()
    assert {r.k for r in got} == {r.k for r in sides if r.side == "test"}
    expected = {r.k: b0 + beta @ np.array([r.x1, r.x2]) for r in sides}
    assert [r.prediction for r in got] == pytest.approx([expected[r.k] for r in got], rel=1e-6)
    errors = np.array([r.y - r.prediction for r in got])
    labels = np.array([r.y for r in got])
    assert metrics == pytest.approx({
        "n": len(got), "rmse": np.sqrt(np.mean(errors**2)), "mae": np.abs(errors).mean(),
        "r2": 1 - (errors**2).sum() / ((labels - labels.mean()) ** 2).sum(),
    })
    written = read_csv_folder(spark, ws.path("predictions"), "features string, y double, prediction double").collect()
    assert sorted(map(tuple, written)) == sorted((r.features, r.y, r.prediction) for r in got)


def test_tuning_scores_and_their_grid(spark):
    df, *_ = data(spark, 300, 9)
    train = T.with_split(df, SPEC).where("side = 'train'")
    rows = train.collect()
    want = {}
    for reg in T.REG_PARAMS:
        for mix in T.ELASTIC_NET_PARAMS:
            scores = []
            for fold in range(SPEC.folds):
                b0, beta = elastic_net_reference(*columns([r for r in rows if r.fold != fold]), reg, mix, 500)
                x, y = columns([r for r in rows if r.fold == fold])
                scores.append(np.sqrt(np.mean((y - b0 - x @ beta) ** 2)))
            want[reg, mix] = np.mean(scores)
    cv = T.cross_validate_linear(train, SPEC)
    assert {(r.reg_param, r.elastic_net_param): r.rmse for r in cv.results.collect()} == pytest.approx(want, rel=1e-6)
    grid = pivot_grid(cv.results, "reg_param", "elastic_net_param", "rmse", list(T.ELASTIC_NET_PARAMS), ["a", "b", "c"])
    assert {(r.reg_param, m): r[c] for r in grid.collect() for m, c in zip(T.ELASTIC_NET_PARAMS, "abc")} == pytest.approx(want, rel=1e-6)


def test_profile_covers_every_column_by_type(spark):
    values = {"a": [1.0, 2.0, 3.0, 4.0, 5.0], "b": [10.0, 11.0, 12.0, 13.0, 100.0]}
    rows = [(v, 2 * v, kind) for kind, own in values.items() for v in own]
    got = profiling.profile_table(spark.createDataFrame(rows, "assessed_value double, added double, kind string")).collect()
    boxes = {r.other: (r.n, r.a, r.b, r.c, r.d, r.e) for r in got if r.figure == "box" and r.col_name == "kind"}
    assert boxes == {"a": (5, 2, 3, 4, 1, 5), "b": (5, 11, 12, 13, 10, 13)}
    for column in ("assessed_value", "added"):
        assert sum(r.n for r in got if r.figure == "histogram" and r.col_name == column) == 10
        assert any(r.figure == "density" and r.col_name == column for r in got)
    assert all(r.a == pytest.approx(1.0) for r in got if r.figure == "correlation")
    assert sum(r.n for r in got if r.figure == "scatter" and r.col_name == "added") == 10


def test_whole_job_leaves_the_model_that_made_its_predictions(spark, sf0001):
    spark.conf.set(RUN_KEY, "whole-job-test")
    try:
        got = modeling.run_valuation_job(spark, sf0001).collect()
        terms = dict(T.coefficients(modeling.load_model(Workspace(spark).path("model"))))
    finally:
        spark.conf.unset(RUN_KEY)
    assert got
    b0, *beta = terms.values()
    assert [r.prediction for r in got] == pytest.approx([b0 + np.dot(beta, json.loads(r.features)) for r in got], rel=1e-9)
