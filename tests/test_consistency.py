"""Contradicting rows and spellings of communities, on rows and names made up for the test."""

from __future__ import annotations

from valuekit.plans import consistency


def test_names_without_case_and_spacing(spark):
    names = ["Élan  Glen", "ÉLAN GLEN", "ÉLAN GLEN", " élan glen ", "Elan Glen", "ELAN GLEN", "", " \t", None]
    df = spark.createDataFrame([(x, float(i)) for i, x in enumerate(names)], "name string, value double")
    got = {r.name: (r.merged_name, r.n, r.mean_value, r.merged_mean) for r in consistency.merged_names(df, "name", "value").collect()}
    same = "ÉLAN GLEN"
    assert got == {
        "Élan  Glen": (same, 1, 0.0, 1.5), same: (same, 2, 1.5, 1.5), " élan glen ": (same, 1, 3.0, 1.5),
        "Elan Glen": ("ELAN GLEN", 1, 4.0, 4.5), "ELAN GLEN": ("ELAN GLEN", 1, 5.0, 4.5), "": ("", 1, 6.0, 6.5), " \t": ("", 1, 7.0, 6.5),
    }


def test_conflicting_rows(spark):
    """Repeated rows, null keys, nulls beside values, and texts long enough to be compared by digest."""
    long = "x" * 70
    rows = [
        (1, 2020, "a", 5.0, long), (2, 2020, "a", 5.0, long), (2, 2020, "a", 5.0, long), (3, 2020, "a", 5.0, long), (3, 2020, "A", 7.0, long),
        (3, 2020, "A", 7.0, long), (4, 2020, None, None, long), (4, 2020, None, None, long + "y"), (5, 2020, None, None, ""), (5, 2020, "", 1.0, ""),
        (None, 2020, "a", 1.0, None), (None, 2020, "b", 1.0, None), (None, None, "a", 1.0, None), (6, None, "a", 1.0, "é"), (6, None, "a", 2.0, "é"),
    ]
    table = spark.createDataFrame(rows, "id long, year int, kind string, value double, outline string")
    found = consistency.conflicting_rows(table, ["id", "year"], "value")
    assert {tuple(r) for r in found.collect()} == {
        (3, 2020, 2, "kind,value", 5.0, 7.0), (4, 2020, 2, "outline", None, None), (5, 2020, 2, "kind,value", 1.0, 1.0),
        (None, 2020, 2, "kind", 1.0, 1.0), (6, None, 2, "value", 1.0, 2.0),
    }
    assert consistency.conflicting_rows(table.limit(0), ["id", "year"], "value").count() == 0


def test_rows_alone_under_their_key_do_not_move(spark):
    table = spark.createDataFrame([(1, "a", 5.0), (2, "a", 5.0)], "id long, kind string, value double")
    plan = consistency.conflicting_rows(table, ["id"], "value")._jdf.queryExecution().executedPlan().toString()
    below = plan.split("LeftSemi")[1].splitlines()
    assert not any("hashpartitioning" in line and "kind" in line for line in below)
