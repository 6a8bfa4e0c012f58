"""Refreshing the roll, year-on-year changes, back-tests and valuing records on small hand-made tables."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from valuekit.models import training as T
from valuekit.plans import modeling
from valuekit.plans.cleaning import clean_table
from valuekit.spec import DEFAULT_SPEC, RAW_COLUMNS, RAW_TYPES

SCHEMA = ", ".join(f"{c} {RAW_TYPES[c]}" for c in RAW_COLUMNS)


def roll(spark, *rows):
    """Rows of (roll_number, roll_year, comm_name, assessed_value), all else null."""
    names = ("roll_number", "roll_year", "comm_name", "assessed_value")
    return spark.createDataFrame([tuple(dict(zip(names, r)).get(c) for c in RAW_COLUMNS) for r in rows], SCHEMA)


def engineered(spark, years=(2022, 2023, 2024), n=60):
    draw = np.random.default_rng(5)
    rows = []
    for year in years:
        for i in range(n):
            value, area, age = draw.uniform(1e5, 9e5), draw.uniform(100, 900), float(draw.integers(1, 90))
            comm = "new" if year == years[-1] and i < 5 else "AB"[i % 2]
            rows.append((i, year, comm, value, 0.9 * value + 1000 * age, area, 2024 - int(age), age, value / (area + 1), 0.0))
    return spark.createDataFrame(
        rows, "roll_number long, roll_year int, comm_name string, assessed_value double, re_assessed_value double, land_size_sf double, "
        "year_of_construction int, property_age double, price_per_sqft double, avg_comm_value double"
    )


def test_backtest_knows_only_the_past(spark):
    table = engineered(spark)
    got = {r.roll_year: r for r in modeling.backtest(table).collect()}
    assert {y: (r.train_n, r.n) for y, r in got.items()} == {2023: (60, 60), 2024: (120, 60)}
    later = table.withColumn("re_assessed_value", F.when(F.col("roll_year") == 2024, 0.0).otherwise(F.col("re_assessed_value")))
    assert {r.roll_year: r for r in modeling.backtest(later).collect()}[2023].rmse == pytest.approx(got[2023].rmse)

    past, now = (table.where(c).toPandas() for c in ("roll_year < 2024", "roll_year = 2024"))
    means = past.groupby("comm_name").assessed_value.mean()
    for part in (past, now):
        part["avg_comm_value"] = part.comm_name.map(means).fillna(past.assessed_value.mean())
    model = T.fit(spark.createDataFrame(past), T.linear_estimator())
    weights = dict(T.coefficients(model))
    guess = weights["intercept"] + sum(now[c] * weights[c] for c in DEFAULT_SPEC.features)
    assert got[2024].rmse == pytest.approx(np.sqrt(((now.re_assessed_value - guess) ** 2).mean()), rel=1e-6)
    assert modeling.backtest(table.where("roll_year = 2022")).count() == 0


def test_values_of_records(spark):
    table = engineered(spark).withColumn("avg_comm_value", F.when(F.col("comm_name") == "A", 4e5).otherwise(6e5))
    model = T.fit(table, T.linear_estimator())
    records = roll(spark, (1, 2024, "A", 3e5), (2, 2024, "elsewhere", 3e5), (3, 2024, "A", None), (1, 2024, "A", 3e5))
    got = modeling.value_records(records, table, model).select("roll_number", "prediction").collect()
    weights = dict(T.coefficients(model))

    def by_hand(value):  # no lot area and no year: defaults of 0
        return weights["intercept"] + sum(w * weights[c] for c, w in zip(DEFAULT_SPEC.features, (value, 0, 2024, value, 4e5), strict=True))

    want = {1: by_hand(3e5), 2: None, 3: by_hand(0.0)}
    assert len(got) == 4 and all(r.prediction == (want[r[0]] and pytest.approx(want[r[0]])) for r in got)


def test_comparison_takes_any_regressors(spark):
    split = T.with_split(engineered(spark))
    table, models = modeling.compare_regressors(split, {"shallow": T.tree_estimator(max_depth=1), "boosted": T.boosted_estimator(trees=5)}, by=("comm_name",))
    rows = table.collect()
    assert {r.model for r in rows} == {"shallow", "boosted"} == set(models)
    tested = {r[0]: r[1] for r in split.where("side = 'test'").groupBy("comm_name").count().collect()}
    assert all(r.n == tested[r.comm_name] and r.mae <= r.rmse for r in rows) and len(rows) == 2 * len(tested)
    with pytest.raises(ValueError):
        modeling.compare_regressors(split, {})


def test_compared_regressors_share_their_training_rows(spark, monkeypatch):
    """Rows are laid out once for all of them, and each model is the one that it would be alone."""
    split = T.with_split(engineered(spark))
    regressors = {"linear": T.linear_estimator(), "tree": T.tree_estimator(), "boosted": T.boosted_estimator(trees=3)}
    alone = {name: T.fit(split.where("side = 'train'"), est) for name, est in regressors.items()}
    laid_out, layout = [], T.training_layout
    monkeypatch.setattr(T, "training_layout", lambda *a: laid_out.append(a) or layout(*a))
    models = modeling.compare_regressors(split, regressors)[1]
    assert len(laid_out) == 1 and list(models) == list(regressors)
    for name, model in models.items():
        want, got = ([r.prediction for r in m.transform(split).select("prediction").collect()] for m in (alone[name], model))
        assert got == want


def test_flat_columns_may_remove_nothing(spark):
    farm = roll(spark, *((i, 2024, "A", 100.0 + i) for i in range(9))).withColumn("fl_assessed_value", F.expr("if(roll_number = 3, 50D, null)"))
    assert clean_table(farm).count() == 8
    assert clean_table(farm, replace(DEFAULT_SPEC, fence_flat_columns=False)).count() == 9
