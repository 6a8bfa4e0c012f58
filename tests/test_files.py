"""CSV folder round trips keep text, nulls and doubles exactly."""

from __future__ import annotations

from valuekit.sources.files import csv_sink, read_csv_folder


def test_round_trip_odd_values(spark, tmp_path):
    # Values made up for the test: commas, quotes, outer spaces, accents, leading zeros, empty and null text.
    rows = [
        ("UNIT 5, 12 MAIN ST", "005", 0.1 + 0.2, 1),
        ('8 "THE" CRESCENT', " lead", 1.2345e7, None),
        ("trail ", "ÉLAN Ö", -0.0, 3),
        ("", None, 5e-324, 4),
        (None, "x", 123456789.123, 5),
    ]
    schema = "address string, code string, v double, n int"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "out")
    csv_sink(df, path)
    csv_sink(df, path, mode="overwrite")
    back = read_csv_folder(spark, path, schema).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)
