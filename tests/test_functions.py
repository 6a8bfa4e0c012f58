"""Scalar expressions: ages, ratios, keyed split, strict parsing, double text and CSV fields."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from valuekit.functions.csvtext import split_fields
from valuekit.functions.scalar import (
    age_guarded,
    age_plain,
    double_text,
    keyed_bucket,
    keyed_fold,
    keyed_side,
    smoothed_ratio,
    strict_double,
    truncate_to_int,
)


def jvm_text(x: float) -> str:
    """Shortest round-tripping decimal in the JVM's layout, computed independently in Python."""
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    d = Decimal(repr(abs(x))).as_tuple()
    digits = "".join(map(str, d.digits)).rstrip("0") or "0"
    exp = d.exponent + len(d.digits) - 1
    sign = "-" if x < 0 else ""
    if 1e-3 <= abs(x) < 1e7:
        if exp >= 0:
            return sign + digits[: exp + 1].ljust(exp + 1, "0") + "." + (digits[exp + 1 :] or "0")
        return sign + "0." + "0" * (-exp - 1) + digits
    return sign + digits[0] + "." + (digits[1:] or "0") + "E" + str(exp)


def test_double_text_matches_shortest_form(spark):
    rng = random.Random(7)
    values = [612000.0, 1e7, 0.001, 1e-4, 5.12e7, 0.5, -1607.62, 2e23, 0.1 + 0.2, 121.6709052879806, 0.0]
    values += [rng.random() * 10 ** rng.randint(-5, 11) * rng.choice([1, -1]) for _ in range(500)]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", double_text("x").alias("s")).collect()
    bad = [(r.x, r.s) for r in rows if r.s != jvm_text(r.x)]
    assert not bad


def test_ages_and_ratio(spark):
    df = spark.createDataFrame(
        [(2000.0, 99.0, 100.0), (0.0, 0.0, 300.0), (1990.7, -1.0, 400.0), (None, None, 5.0), (2025.0, 1.0, 8.0)],
        "y double, area double, v double",
    )
    rows = df.select(
        age_guarded("y").alias("g"), age_plain("y").alias("p"), smoothed_ratio("v", "area").alias("r")
    ).collect()
    assert [r.g for r in rows] == [24, 0, 34, None, -1]
    assert [r.p for r in rows] == [24, 2024, 34, None, -1]
    assert [r.r for r in rows] == [1.0, 300.0, None, None, 4.0]


def test_truncate_to_int_text_and_bad_values(spark):
    df = spark.createDataFrame([("1990.0",), ("abc",), ("1990.7",), ("NaN",), ("1e12",)], "s string")
    assert [r[0] for r in df.select(truncate_to_int("s")).collect()] == [1990, None, 1990, None, None]


def test_keyed_split_matches_integer_arithmetic(spark):
    keys = [0, 1, 42, 2147483646, 2147483647, 1006458952, 9_999_999_999]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    rows = df.select("k", keyed_bucket("k").alias("b"), keyed_side("k").alias("s"), keyed_fold("k").alias("f")).collect()
    p = 2147483647
    for r in rows:
        h = ((r.k % p) * 48271 + 42) % p
        b = h * h % p
        assert r.b == b
        assert r.s == ("train" if b % 100 < 80 else "test")
        assert r.f == (b // 100) % 5


def test_strict_double_rejects_text(spark):
    ok = spark.createDataFrame([("612000.0",), ("-1607.62",), ("5.12E7",)], "s string")
    assert [r[0] for r in ok.select(strict_double("s")).collect()] == [612000.0, -1607.62, 5.12e7]
    for bad in ["", "abc", "1,0"]:
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "s string").select(strict_double("s")).collect()


def test_csv_fields(spark):
    # Lines made up for the test: quoted commas, doubled quotes, outer spaces, empty fields.
    lines = [
        'a,"say ""hi"", ok",c',
        ',x,""',
        '" lead ",  b ,',
        '2022,"UNIT 1, 2 MAIN ST",005',
    ]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r[0] for r in df.select(split_fields("line")).collect()]
    assert got[0] == ["a", 'say "hi", ok', "c"]
    assert got[1] == [None, "x", ""]
    assert got[2] == [" lead ", "  b ", None]
    assert got[3] == ["2022", "UNIT 1, 2 MAIN ST", "005"]


def test_vector_text_dense(spark):
    from valuekit.functions.scalar import vector_text

    df = spark.createDataFrame([([1.0, 0.0, 0.0, 5.0e7, 0.5],)], "a array<double>")
    assert df.select(vector_text("a")).first()[0] == "[1.0,0.0,0.0,5.0E7,0.5]"
    assert df.select(F.lit(1)).count() == 1
