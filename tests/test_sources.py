"""CSV files given as text lines, the ingest fallback, and category numbering."""

from __future__ import annotations

import csv
import io

import pytest

from valuekit.operators.categories import index_categories, one_hot_encode
from valuekit.sources.csvlines import read_csv_lines

# Lines made up for the test: quoted commas and quotes, outer spaces, a leading-zero code, an empty
# quoted field, a truncated line, a line with an extra field, and a file that is not CSV.
FILES = {
    "a.csv": [
        "ID,NAME,CODE,VALUE",
        '1,"UNIT 5, 12 MAIN ST",005,424000.0',
        '2," lead and trail ",010,',
        '3,"8 ""THE"" CRESCENT",,1.5E7',
        '4,"",7,abc',
        "5,TRUNCATED",
        "6,a,b,1.0,extra",
    ],
    "b.csv": ["NAME,ID,VALUE,CODE", "ÉLAN,7,2.5,x"],
    "README.txt": ["not,a,csv,file", "1,2,3,4"],
}
TYPES = {"ID": "bigint", "VALUE": "double"}


def lines_table(spark):
    rows = [(f, i + 1, line) for f, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def expected():
    out = {}
    for f, lines in FILES.items():
        if not f.endswith(".csv"):
            continue
        header = lines[0].split(",")
        for i, line in enumerate(lines[1:], start=2):
            fields = next(csv.reader(io.StringIO(line)))
            if len(fields) != len(header):
                continue
            # The csv module cannot tell an empty quoted field from an empty one; mark them apart.
            raw = line.split(",")
            quoted_empty = [j < len(raw) and raw[j] == '""' for j in range(len(fields))]
            rec = {}
            for name, value, qe in zip(header, fields, quoted_empty):
                rec[name] = value if value != "" or qe else None
            out[(f, i)] = rec
    return out


def test_read_lines_text(spark):
    records, quarantine = read_csv_lines(lines_table(spark))
    got = {(r.file_name, r.line_no): {k: r[k] for k in ("ID", "NAME", "CODE", "VALUE")} for r in records.collect()}
    assert got == expected()
    assert sorted((r.file_name, r.line_no) for r in quarantine.collect()) == [("a.csv", 6), ("a.csv", 7)]


def test_read_lines_typed(spark):
    records, _ = read_csv_lines(lines_table(spark), TYPES)
    got = {(r.file_name, r.line_no): (r.ID, r.CODE, r.VALUE) for r in records.collect()}
    assert got[("a.csv", 2)] == (1, "005", 424000.0)
    assert got[("a.csv", 3)] == (2, "010", None)
    assert got[("a.csv", 4)] == (3, None, 1.5e7)
    assert got[("a.csv", 5)] == (4, "7", None)
    assert got[("b.csv", 2)] == (7, "x", 2.5)


def test_category_numbering_and_one_hot(spark):
    df = spark.createDataFrame([(c,) for c in "bbaaccc"], "t string")
    idx = {r.category: (r.n, r.category_index) for r in index_categories(df, ["t"]).collect()}
    assert idx == {"c": (3, 0), "a": (2, 1), "b": (2, 2)}
    vec = {r.category: r.vec for r in one_hot_encode(index_categories(df, ["t"])).collect()}
    assert vec == {"c": [1.0, 0.0], "a": [0.0, 1.0], "b": [0.0, 0.0]}
    one = spark.createDataFrame([("only",)], "t string")
    assert [r.vec for r in one_hot_encode(index_categories(one, ["t"])).collect()] == [[]]


def test_csv_scans_and_shards(spark, tmp_path):
    from valuekit.operators.distributions import column_range
    from valuekit.sources.files import csv_dir_scan, csv_scan, csv_sink, union_shards

    # A made-up field with doubled quotes and a comma.
    path = tmp_path / "one.csv"
    path.write_text('name,n\n"say ""hi"", ok",7\n', encoding="utf-8")
    typed = csv_scan(spark, str(path))
    assert [tuple(r) for r in typed.collect()] == [('say "hi", ok', 7)]
    (tmp_path / "dir").mkdir()
    (tmp_path / "dir" / "a.csv").write_text("code\n005\n", encoding="utf-8")
    (tmp_path / "dir" / "notes.txt").write_text("ignored\n", encoding="utf-8")
    assert [r.code for r in csv_dir_scan(spark, str(tmp_path / "dir")).collect()] == ["005"]
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 5.0)], "x double, y double")
    csv_sink(df, str(tmp_path / "r1"))
    csv_sink(df, str(tmp_path / "r2"))
    both = union_shards(spark, [str(tmp_path / "r1"), str(tmp_path / "r2")], "x double, y double")
    assert both.count() == 4
    rng = {r.col_name: (r.lo, r.hi) for r in column_range(both, ["x", "y"]).collect()}
    assert rng == {"x": (1.0, 1.0), "y": (2.0, 5.0)}


def test_category_numbering_by_slices_matches_window(spark):
    import random

    rng = random.Random(12)
    # Many categories with tied counts, so both orderings are exercised.
    rows = [(f"c{rng.randint(0, 400)}", f"d{rng.randint(0, 30)}") for _ in range(5000)]
    df = spark.createDataFrame(rows, "a string, b string")
    plain = {(r.col_name, r.category): r.category_index for r in index_categories(df, ["a", "b"]).collect()}
    sliced = {(r.col_name, r.category): r.category_index for r in index_categories(df, ["a", "b"], window_limit=10).collect()}
    assert sliced == plain


def test_text_after_a_closing_quote_is_kept(spark):
    lines = ["A,B,C", '"abc" ,x,', '"ab"cd,"1, 2" ""," ""q"" "', '"a ""b"" c",,"" ']
    rows = spark.createDataFrame([("q.csv", i + 1, x) for i, x in enumerate(lines)], "file_name string, line_no bigint, line string")
    records, quarantine = read_csv_lines(rows)
    got = [(r.A, r.B, r.C) for r in records.orderBy("line_no").collect()]
    assert got == [("abc ", "x", None), ("abcd", '1, 2 ""', ' "q" '), ('a "b" c', None, " ")] and quarantine.count() == 0
