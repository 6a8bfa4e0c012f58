"""Nearest rows against a search of all pairs, on places made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from valuekit.operators import nearest
from valuekit.operators.nearest import MOST_CUTS, _place, nearest_rows
from valuekit.plans.surroundings import outline_centre


def test_nearest_rows_match_all_pairs(spark):
    """A dense town, scattered farms, a grid full of ties, a tower with many rows at one place, a street along x, and tiny groups."""
    draw = np.random.default_rng(3)
    town, farms = draw.normal(0, 0.01, (300, 2)), draw.uniform(-5, 5, (60, 2))
    grid = np.array([(i, j) for i in range(12) for j in range(12)]) / 10.0 + 1
    places = np.concatenate([town, farms, grid, np.full((80, 2), 0.25)])
    ids = draw.permutation(len(places))
    rows = [("a", int(i), float(x), float(y), float(i % 17)) for i, (x, y) in zip(ids, places, strict=True)]
    rows += [("b", 1, 0.0, 0.0, 5.0), ("b", 2, 3.0, 4.0, 6.0), ("c", 1, 0.0, 0.0, 5.0)]
    rows += [("d", i, float(i * i % 101), 7.0, float(i)) for i in range(120)]
    points = spark.createDataFrame(rows, "kind string, id long, x double, y double, value double")
    got = {(r.kind, r.id): [tuple(n) for n in r.near] for r in nearest_rows(points, ["kind"], k=4, block_rows=25).collect()}
    assert len(got) == len(rows)
    for kind, i, x, y, _ in rows:
        others = [(float(np.sqrt((x - r[2]) ** 2 + (y - r[3]) ** 2)), r[1], r[4]) for r in rows if r[0] == kind and r[1] != i]
        assert got[kind, i] == sorted(others)[:4]
    assert nearest_rows(points.limit(0), ["kind"]).count() == 0
    with pytest.raises(ValueError):
        nearest_rows(points, ["kind"], k=0)


def test_rows_are_stored_once_for_both_searches(spark, monkeypatch):
    stored, write = [], nearest.Workspace.write_parquet
    monkeypatch.setattr(nearest.Workspace, "write_parquet", lambda work, table, name: stored.append(name) or write(work, table, name))
    points = spark.createDataFrame([("a", i, float(i), 0.0, 1.0) for i in range(9)], "kind string, id long, x double, y double, value double")
    assert nearest_rows(points, ["kind"], k=2, block_rows=3).count() == 9
    assert stored == ["nearest_rows_in_strips", "nearest_in_own_strip"]


@pytest.mark.parametrize("n", [0, 1, 6, MOST_CUTS - 1])
def test_places_between_cuts(spark, n):
    cuts = [float(i // 2) for i in range(n)]
    values = [-np.inf, -1.0, 0.0, 0.5, 1.0, n / 4, n / 2, np.inf]
    table = spark.createDataFrame([(cuts, float(v)) for v in values], "cuts array<double>, v double")
    assert [r[0] for r in table.select(_place("cuts", table.v)).collect()] == np.searchsorted(cuts, values, side="right").tolist()


def test_centre_of_outlines(spark):
    texts = ["MULTIPOLYGON (((0 1, 4 1, 4 -3.5, 0 1)), ((-2 0, 1E1 0)))", "MULTIPOLYGON EMPTY", "", None]
    table = spark.createDataFrame([(t,) for t in texts], "outline string")
    assert [tuple(r) for r in table.select(*outline_centre(table.outline)).collect()] == [(4.0, -1.25), (None, None), (None, None), (None, None)]
