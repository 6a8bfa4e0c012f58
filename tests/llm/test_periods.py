"""Periodic runs against every period of every place. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from valuekit.llm import periods


def runs_by_hand(words: list, least_words: int = 6, least_repeats: int = 4) -> list[tuple[int, int, int]]:
    found = {}
    for p in range(1, len(words) // least_repeats + 1):
        i = 0
        while i + p < len(words):
            if words[i] != words[i + p]:
                i += 1
                continue
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            length = i - start + p
            if length >= max(least_words, least_repeats * p):
                found.setdefault((start, length), p)  # the smallest period comes first
    return sorted((start, length, p) for (start, length), p in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    drop = {i for start, length, p in runs for i in range(start + p, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in drop)


def text_with_runs(draw: random.Random, size: int, letters: str) -> list[str]:
    words = []
    while len(words) < size:
        part = [draw.choice(letters) for _ in range(draw.randrange(1, draw.choice([3, 12, 60])))]
        words += (part * draw.randrange(1, 9))[: draw.randrange(1, 300)]
    return words


@pytest.mark.parametrize("letters", ["ab", "abcdefgh"])
def test_stretches_match_brute_force(letters):
    draw = random.Random(3)
    for size in [1, 2, 5, 6, 7, 8, *range(20, 900, 23)]:
        words = text_with_runs(draw, size, letters)
        codes = periods.mix(np.array([ord(w) for w in words], dtype=np.uint64))
        p, start, stop = periods.matching_stretches(codes, len(words) // 4)
        got = sorted((a, b - a + q, q) for q, a, b in zip(p.tolist(), start.tolist(), stop.tolist(), strict=True) if b - a + q >= 6)
        assert got == runs_by_hand(words)


@pytest.mark.parametrize("tile_words", [64, periods.TILE_WORDS])
def test_runs_of_texts(spark, tile_words):
    """Short tiles cut long texts into many; the result is the same. Nulls, empty texts and repeated rows are among them."""
    draw = random.Random(9)
    rows = [(1, None), (2, ""), (3, "one two"), (4, "no no no no no no"), (4, "no no no no no no"), (None, "a b " * 40), (None, "x y z"), (5, " a\n a\t a a  a a b")]
    rows += [(10 + i, " ".join(text_with_runs(draw, draw.randrange(5, 1500), "abcdef"))) for i in range(40)]
    rows.append((99, "x " * 3000))
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, runs int")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periods.periodic_runs(docs, tile_words=tile_words).collect()]
    want = []
    for i, text in rows:
        words = (text or "").split()
        runs = runs_by_hand(words)
        want.append((i, runs, collapsed(words, runs)))
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert periods.periodic_runs(docs.limit(0)).count() == 0
    best = {r.doc_id: r for r in periods.with_digests(periods.periodic_runs(docs)).collect()}
    assert (best[4].n_runs, best[4].start, best[4].length, best[4].period, best[4].exponent_milli) == (1, 0, 6, 1, 6000)
    assert (best[3].n_runs, best[3].start, best[3].exponent_milli) == (0, None, None)
