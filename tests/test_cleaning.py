"""Cleaning and feature derivation on a small hand-computed table."""

from __future__ import annotations

from valuekit.operators.outliers import iqr_fences
from valuekit.plans.cleaning import clean_table, engineer_features, prepare_for_fences
from valuekit.spec import RAW_COLUMNS, RAW_TYPES

SCHEMA = ", ".join(f"{c} {RAW_TYPES[c]}" for c in RAW_COLUMNS)


def raw_rows(spark):
    base = dict.fromkeys(RAW_COLUMNS)

    def row(rn, comm, av, re, nr, sf, year):
        r = dict(base, roll_number=rn, comm_name=comm, assessed_value=av, re_assessed_value=re,
                 nr_assessed_value=nr, land_size_sf=sf, year_of_construction=year)
        return tuple(r[c] for c in RAW_COLUMNS)

    rows = [
        row(1, "A", 100.0, 100.0, None, 99.0, 2000.0),
        row(1, "A", 100.0, 100.0, None, 99.0, 2000.0),
        row(2, "A", 200.0, 200.0, None, 199.0, None),
        row(3, "B", 300.0, 300.0, None, None, 1990.7),
        row(4, "B", 400.0, 400.0, None, -1.0, 2025.0),
        row(5, None, 500.0, 500.0, None, 249.0, 1974.0),
        row(6, "B", 600.0, None, 600.0, 299.0, 2010.0),
        row(7, "A", 1200.0, 1100.0, None, 599.0, 2020.0),
        row(8, "A", 9000.0, 9000.0, None, 99.0, 2020.0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_fences(spark):
    staged = prepare_for_fences(raw_rows(spark))
    f = {r.col_name: (r.lo, r.hi) for r in iqr_fences(staged, ["assessed_value", "re_assessed_value", "nr_assessed_value", "fl_assessed_value"]).collect()}
    assert f["assessed_value"] == (-400.0, 1200.0)
    assert f["re_assessed_value"] == (-500.0, 1100.0)
    assert f["nr_assessed_value"] == (0.0, 0.0)
    assert f["fl_assessed_value"] == (0.0, 0.0)


def test_clean_and_engineer(spark):
    cleaned = clean_table(raw_rows(spark))
    assert "multipolygon" not in cleaned.columns and "comm_code" not in cleaned.columns
    ages = {r.roll_number: r.property_age for r in cleaned.collect()}
    assert ages == {1: 24, 2: 0, 3: 34, 4: -1, 5: 50, 7: 4}
    eng = {r.roll_number: r for r in engineer_features(cleaned).collect()}
    assert {k: r.property_age for k, r in eng.items()} == {1: 24, 2: 2024, 3: 34, 4: -1, 5: 50, 7: 4}
    assert {k: r.price_per_sqft for k, r in eng.items()} == {1: 1.0, 2: 1.0, 3: 300.0, 4: None, 5: 2.0, 7: 2.0}
    assert {k: r.avg_comm_value for k, r in eng.items()} == {1: 500.0, 2: 500.0, 3: 350.0, 4: 350.0, 5: 500.0, 7: 500.0}
    assert eng[5].comm_name == "Unknown"


def test_missing_columns_named_together(spark):
    import pytest

    from valuekit.operators.rows import MissingColumnsError

    df = raw_rows(spark).drop("land_size_sf", "comm_name")
    with pytest.raises(MissingColumnsError) as e:
        engineer_features(df)
    assert e.value.missing == ["land_size_sf", "comm_name"]
