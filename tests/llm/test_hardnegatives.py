"""Hard negatives against all scores. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from valuekit.llm import hardnegatives


def by_hand(ids, labels, vectors, positives=5, negatives=5):
    out = []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        own = [i for i in order if labels[i] == labels[a] and i != a][:positives]
        for p in own:
            fits = [i for i in order if labels[i] != labels[a] and scores[i] <= scores[p] and 5 * scores[i] >= 4 * scores[p]]
            out += [(int(ids[a]), int(ids[p]), k + 1, int(ids[i]), scores[p], scores[i]) for k, i in enumerate(fits[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("bucket_rows", [60, 4096])
def test_matches_all_scores(spark, monkeypatch, bucket_rows):
    """Clustered vectors of very different lengths, with ties; odd rows take no part."""
    monkeypatch.setattr(hardnegatives, "BUCKET_ROWS", bucket_rows)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 8))
    n = 700
    vectors = np.floor(40 * (centres[draw.integers(0, 12, n)] + 0.3 * draw.normal(size=(n, 8))) * draw.choice([0.2, 1, 3], n)[:, None])
    vectors[5], vectors[20] = vectors[6], 0
    labels, ids = draw.integers(0, 3, n), draw.permutation(n)
    rows = [(int(i), x.tolist(), int(k)) for i, x, k in zip(ids, vectors, labels, strict=True)]
    odd = [(2000, None, 1), (2010, [1.0] * 8, None), (2020, [float("nan")] * 8, 1), (None, [9.0] * 8, 1), (2030, [None] * 8, 1), (2040, [1.0], 1), rows[3]]
    docs = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, label int, bucket int")
    got = sorted(map(tuple, hardnegatives.hard_negatives(docs, F.col("id") % 10 == 0).collect()))
    assert got == by_hand(ids, labels, vectors)
    assert hardnegatives.hard_negatives(docs.limit(0), F.col("id") % 10 == 0).count() == 0


def test_ranges_leave_rows_out_but_none_that_reach_the_score():
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(2000, 6))
    bucket, looked = hardnegatives.Bucket(vectors), 0
    for anchor in draw.normal(size=(200, 6)):
        score = float(np.sort(vectors @ anchor)[-10])
        rows = bucket.reaching(anchor, score)
        assert set(np.flatnonzero(vectors @ anchor >= score)) <= set(rows.tolist())
        looked += len(rows)
    assert looked < 0.5 * 200 * 2000
