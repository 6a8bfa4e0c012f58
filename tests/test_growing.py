"""Sketches kept by year and deliveries compared by digest, against work over all rows at once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from valuekit.sources.deliveries import add_delivery


def test_deliveries_hold_each_row_once(spark, tmp_path):
    path, schema = str(tmp_path / "store"), "a string, b string, x double"
    first = [("a", "bc", 0.0), ("a", "bc", -0.0), ("ab", "c", 0.0), (None, "", 1.5), ("", None, 1.5), (None, None, None)]
    second = [("ab", "c", -0.0), (None, "-", 1.5), (None, None, None), ("é", "b", float("nan")), ("é", "b", float("nan"))]
    one, two = spark.createDataFrame(first, schema), spark.createDataFrame(second, schema)
    assert add_delivery(one, path, "one").count() == 5
    for _ in range(2):
        store = add_delivery(two, path, "two")
        assert store.count() == one.union(two).distinct().count() == 7
        assert store.where("delivery = 'two'").count() == 2
    assert add_delivery(one.limit(0), path, "none").count() == 7
    with pytest.raises(ValueError):
        add_delivery(one.withColumn("many", F.array("a")), path, "nested")
