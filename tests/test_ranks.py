"""Rank correlations and out-of-fold means against NumPy, on small rows with ties, nulls and constants."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from valuekit.operators.groups import with_out_of_fold_mean
from valuekit.operators.ranks import join_ranks, rank_correlations
from valuekit.workspace import Workspace


def mean_ranks(x: np.ndarray) -> np.ndarray:
    return np.array([(x < v).sum() + ((x == v).sum() + 1) / 2 for v in x])


def test_rank_correlations_match_numpy(spark):
    draw = np.random.default_rng(3)
    a = draw.integers(0, 9, 400).astype(float)
    columns = {"a": a, "b": np.exp(a) + draw.normal(size=400) * 50, "c": draw.normal(size=400) ** 3, "flat": np.full(400, 7.0), "rare": draw.normal(size=400)}
    columns["b"][::7], columns["c"][::5], columns["rare"][1:] = np.nan, np.inf, np.nan
    rows = [tuple(None if math.isnan(x) and i % 2 else float(x) for x in row) for i, row in enumerate(zip(*columns.values(), strict=True))]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns))
    got = {(r.col_a, r.col_b): (r.n, r.r) for r in rank_correlations(df, list(columns), Workspace(spark)).collect()}
    assert len(got) == 25
    for (x, y), (n, r) in got.items():
        both = np.isfinite(columns[x]) & np.isfinite(columns[y])
        assert n == both.sum()
        own = [mean_ranks(columns[c][both]) for c in (x, y)]
        if n < 2 or min(np.ptp(own[0]), np.ptp(own[1])) == 0:
            assert r is None
        else:
            assert r == pytest.approx(np.corrcoef(*own)[0, 1], abs=1e-12)
    assert {r.n for r in rank_correlations(df.limit(0), ["a", "b"], Workspace(spark)).collect()} == {0}


def test_rows_with_a_common_value_do_not_meet_in_one_task(spark):
    rows = spark.range(0, 8000, 1, 8).select(F.col("id").alias("row"), F.lit(0).alias("col"), F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(5).cast("double").alias("value"))
    placed = rows.groupBy("col", "value").agg(F.array(F.min("row").cast("double")).alias("ranks"), (F.count("*") > 8).alias("common"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sizes = [r["count"] for r in join_ranks(rows, placed).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sum(sizes) == 8000 and max(sizes) <= 1000


@pytest.mark.parametrize("prior", [0.0, 5.0])
def test_no_mean_depends_on_its_own_fold(spark, prior):
    draw = np.random.default_rng(4)
    rows = [(i, draw.choice(["x", "y", "z"]), float(draw.integers(1, 99)), int(draw.integers(0, 3)) if i % 4 else None) for i in range(200)]
    rows += [(900, "alone", 5.0, 1), (901, "unlearned", 6.0, None), (902, None, 7.0, 0), (903, None, 9.0, 1)]
    df = spark.createDataFrame([(i, str(k) if k else None, v, f) for i, k, v, f in rows], "id long, g string, v double, fold int")
    for r in with_out_of_fold_mean(df, ["g"], "v", "mean", 3, prior=prior).collect():
        learned = [(k, v) for _, k, v, f in rows if f is not None and f != r.fold]
        overall = np.mean([v for _, v in learned])
        own = [v for k, v in learned if k == r.g]
        want = (sum(own) + prior * overall) / (len(own) + prior) if own or prior else overall
        assert r["mean"] == pytest.approx(want)
    assert with_out_of_fold_mean(df.limit(0), ["g"], "v", "mean", 3).count() == 0
    with_flag = with_out_of_fold_mean(df, ["g"], "v", "mean", 3, learn=F.col("id") < 0)
    assert with_flag.where("mean IS NOT NULL").count() == 0
