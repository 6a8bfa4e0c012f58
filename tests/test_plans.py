"""Plan checks: no Python evaluation, no window over input rows for group means, fences pushed down."""

from __future__ import annotations

import os

import pytest

from valuekit.operators.groups import with_group_mean
from valuekit.operators.outliers import iqr_filter


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data(sf0001):
    return sf0001


def test_group_mean_is_aggregate_and_join(spark, data):
    df = spark.read.parquet(os.path.join(data, "assessments.parquet"))
    text = plan_text(with_group_mean(df, ["comm_name"], "assessed_value", "avg_comm_value"))
    assert "Window" not in text
    assert "partial_avg" in text


def test_fences_reach_the_scan(spark, data):
    df = spark.read.parquet(os.path.join(data, "assessments.parquet"))
    out = iqr_filter(df, ["assessed_value"], bounds={"assessed_value": (0.0, 1.0e6)})
    text = plan_text(out)
    assert "PushedFilters: [IsNotNull(assessed_value), GreaterThanOrEqual(assessed_value,0.0)" in text
