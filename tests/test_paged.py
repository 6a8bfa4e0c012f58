"""Feeds read page by page, and their records as a typed table. All records are made up for the tests."""

from __future__ import annotations

import json

import pytest
from valuekit.sources.records import describe_keys, write_typed
from valuekit.workspace import Workspace


def stored(sizes: dict[str, int], most: int = 7, failures: int = 1):
    """Feeds of so many records, served at most ``most`` at a time; some requests fail ``failures`` times first."""
    tries = {}

    def fetch(feed: str, limit: int, offset: int) -> str:
        tried = tries[feed, offset] = tries.get((feed, offset), 0) + 1
        if offset % 3 == 0 and tried <= failures:
            if tried % 2:
                raise TimeoutError("no answer")
            return '{"error": "busy"}'
        end = min(offset + min(limit, most - offset % 2), sizes[feed])
        return json.dumps([{"roll_number": str(i), "address": f" {i} ", "unique_key": feed} for i in range(offset, end)])

    return fetch


def test_types_of_ragged_records(spark):
    bodies = ["""[{"n": "12", "code": "005", "x": 1.5, "place": {"at": [1, 2]}, "none": null, "big": "9223372036854775808"},
                  {"n": -3, "code": "7", "x": "2e3", "N": "a", "mixed": 1}]""", '[{"mixed": "one"}, {}]']
    texts = spark.createDataFrame([(b,) for b in bodies], "body string")
    records = texts.selectExpr("explode(from_json(body, 'array<map<string,string>>')) AS record")
    got = {r.col_name: tuple(r)[1:] for r in describe_keys(records).collect()}
    assert got == {
        "n": ("bigint", 2, 2, -3.0, 12.0), "code": ("string", 2, 2, None, None), "x": ("double", 2, 2, 1.5, 2000.0),
        "place": ("string", 1, 3, None, None), "none": ("string", 0, 4, None, None), "N": ("string", 1, 3, None, None),
        "big": ("double", 1, 3, 2.0**63, 2.0**63), "mixed": ("string", 2, 2, None, None),
    }
    work = Workspace(spark)
    write_typed(records, work, "typed")
    import pyarrow.dataset as ds

    table = ds.dataset(work.path("typed").removeprefix("file:")).to_table()
    assert sorted(table.column_names) == sorted(got) and sorted(x for x in table.column("n").to_pylist() if x) == [-3, 12]
    assert '{"at":[1,2]}' in table.column("place").to_pylist()
