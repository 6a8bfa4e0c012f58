"""Quantiles, histograms, densities, correlations, box plots and metrics against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from valuekit.operators import distributions as D
from valuekit.operators.metrics import median_abs_error, regression_metrics
from valuekit.operators.quantiles import approx_quantiles, exact_quantiles


def test_small_quantiles(spark):
    df = spark.createDataFrame([("g", float(v)) for v in [1, 2, 3, 4]], "g string, v double")
    disc = {r.prob: r.value for r in exact_quantiles(df, ["g"], "v", [0.25, 0.75]).collect()}
    lin = {r.prob: r.value for r in exact_quantiles(df, ["g"], "v", [0.25, 0.75], method="linear").collect()}
    assert disc == {0.25: 1.0, 0.75: 3.0}
    assert lin == {0.25: 1.75, 0.75: 3.25}


def test_grouped_quantiles_brute_force(spark):
    rng = random.Random(3)
    rows = []
    # A hot group with many repeated values, small groups, and a null group key.
    for _ in range(20000):
        rows.append(("hot", float(rng.choice([0, 0, 0, rng.randint(0, 500)]))))
    for g in ["a", "b", None]:
        for _ in range(rng.randint(1, 40)):
            rows.append((g, float(rng.gauss(0, 10))))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    got_d = {(r.g, r.prob): r.value for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    got_l = {(r.g, r.prob): r.value for r in exact_quantiles(df, ["g"], "v", probs, method="linear").collect()}
    groups: dict = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        s = sorted(vals)
        n = len(s)
        for p in probs:
            assert got_d[(g, p)] == s[max(1, math.ceil(p * n)) - 1]
            assert got_l[(g, p)] == pytest.approx(float(np.quantile(s, p)), rel=1e-12, abs=1e-9)


def test_narrowing_passes_stay_exact(spark):
    rng = random.Random(9)
    vals = [float(rng.choice([7, 7, rng.randint(0, 100000)])) for _ in range(30000)]
    df = spark.createDataFrame([("g", v) for v in vals] + [("h", 1.0)], "g string, v double")
    probs = [0.01, 0.25, 0.5, 0.9, 1.0]
    got = {r.prob: r.value for r in exact_quantiles(df, ["g"], "v", probs, accuracy=100, final_limit=50).collect() if r.g == "g"}
    s = sorted(vals)
    assert got == {p: s[max(1, math.ceil(p * len(s))) - 1] for p in probs}


def test_approx_quantile_rank_error(spark):
    rng = random.Random(5)
    vals = [rng.random() for _ in range(50000)]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double")
    s = sorted(vals)
    for r in approx_quantiles(df, ["g"], "v", [0.25, 0.75], 0.001).collect():
        rank = s.index(r.value) + 1
        assert abs(rank - r.prob * len(s)) <= 0.001 * len(s) + 1


def test_histogram_edges_and_counts(spark):
    df = spark.createDataFrame([("x", float(v)) for v in [0, 1, 2, 3, 4]] + [("c", 1.0), ("c", 1.0)], "g string, v double")
    h = {(r.g, r.bin): (r.bin_lo, r.bin_hi, r.n) for r in D.histogram(df, ["g"], "v", 2).collect()}
    assert h[("x", 1)][2] == 2 and h[("x", 2)][2] == 3
    assert h[("c", 1)] == (0.5, 1.0, 0) and h[("c", 2)] == (1.0, 1.5, 2)


def test_kde_exact_and_binned(spark):
    rng = random.Random(11)
    vals = [rng.gauss(0, 1) for _ in range(3000)] + [rng.gauss(8, 0.5) for _ in range(500)]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, value double")
    exact = {r.i: r for r in D.kde(df, ["g"], "value", 200).collect()}
    binned = {r.i: r for r in D.kde_binned(df, ["g"], "value", 200).collect()}
    arr = np.array(vals)
    n = len(arr)
    h = arr.std(ddof=1) * n ** -0.2
    lo, hi = arr.min(), arr.max()
    peak = 0.0
    for i in (0, 17, 100, 199):
        x = lo + i * (hi - lo) / 199
        ref = np.exp(-0.5 * ((x - arr) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi))
        assert exact[i].density == pytest.approx(ref, rel=1e-9)
    peak = max(r.density for r in exact.values())
    assert all(abs(binned[i].density - exact[i].density) <= 1e-3 * peak for i in exact)
    assert all(binned[i].x == exact[i].x for i in exact)


def test_correlation_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.1), (3.0, 5.0, 5.9)], "a double, c double, b double")
    r = {(x.col_a, x.col_b): x.r for x in D.correlation_matrix(df, ["a", "c", "b"]).collect()}
    assert r[("a", "c")] is None and r[("c", "c")] is None
    assert r[("a", "a")] == 1.0
    assert r[("a", "b")] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4.1, 5.9])[0, 1])
    assert r[("a", "b")] == r[("b", "a")]


def test_metrics_hand_case(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (4.0, 8.0)], "y double, p double")
    m = regression_metrics(df, "y", "p").first()
    assert m.n == 4 and m.rmse == pytest.approx(math.sqrt(4.5)) and m.r2 == pytest.approx(-2.6) and m.mae == 1.5
    med = median_abs_error(df.selectExpr("'all' AS g", "y", "p"), "y", "p", ["g"]).first()
    assert med.median_abs_error == 1.0
    empty = regression_metrics(df.filter("y > 100"), "y", "p").first()
    assert empty.n == 0 and empty.rmse is None and empty.r2 is None


def test_box_stats_whiskers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([("c", "k", v) for v in vals], "col_name string, category string, v double")
    b = D.box_stats(df, ["col_name", "category"], "v").first()
    q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
    assert (b.q1, b.median, b.q3) == (q1, med, q3)
    assert b.whisker_lo == 1.0 and b.whisker_hi == 4.0 and b.n == 5
    out = D.box_outliers(df, D.box_stats(df, ["col_name", "category"], "v"), ["col_name", "category"], "v", [])
    assert [r.value for r in out.collect()] == [100.0]


def test_kde_binned_heavy_tail_and_gaps(spark):
    rng = random.Random(21)
    # Made-up values: a dense bulk, a far outlier cluster and a wide empty gap between them.
    vals = [rng.gauss(100, 5) for _ in range(4000)] + [rng.gauss(5000, 1) for _ in range(30)] + [40000.0]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, value double")
    exact = {r.i: r.density for r in D.kde(df, ["g"], "value", 200).collect()}
    binned = {r.i: r.density for r in D.kde_binned(df, ["g"], "value", 200).collect()}
    peak = max(exact.values())
    assert set(exact) == set(binned) == set(range(200))
    assert max(abs(binned[i] - exact[i]) for i in exact) <= 1e-3 * peak


def test_repeated_value_needs_no_further_pass(spark):
    """A column of nearly all zeros is bracketed by the first sketch, so no bracket is sketched again."""
    from unittest.mock import patch

    from valuekit.operators import quantiles

    df = spark.range(20_000).selectExpr("'g' AS g", "IF(id % 100 = 0, id, 0) * 1.0D AS v")
    with patch.object(quantiles.F, "percentile_approx", wraps=quantiles.F.percentile_approx) as sketch:
        got = quantiles.exact_quantiles(df, ["g"], "v", [0.25, 0.75, 0.995], final_limit=100).collect()
    assert sketch.call_count == 1
    assert {r.prob: r.value for r in got} == {0.25: 0.0, 0.75: 0.0, 0.995: 9900.0}
