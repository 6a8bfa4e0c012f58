"""Host rules against plain counts. All pages are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from valuekit.llm import hostrules


def counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(covered)


def test_measures_and_verdicts_match_plain_counts(spark):
    draw = random.Random(2)
    rows = [(1, None, "a"), (2, "", "a"), (3, "é ß x 漢字\n \né ß x 漢字\n#1 $", "b"), (None, "w " * 3000, None), (3, "same line\nsame line\nSame line\n", "b")]
    for i in range(10, 200):
        words = [draw.choice(["ab", "cde", "fgh", "*", "&x"]) + draw.choice(" \n\t") for _ in range(draw.randrange(60))]
        rows.append((i, "".join(words * draw.randrange(1, 3)), draw.choice("abc")))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, n_words int")
    got = hostrules.apply_host_rules(docs, ["doc_id", "text"], "source").collect()
    assert len(got) == len(rows)
    for r in got:
        n, *_, repeated = own = counts(r.text)
        assert tuple(r[c] for c in hostrules.MEASURES) == own
        assert r.base_failed == (n < 20 or 100 * repeated > 30 * n) and not (r.kept and r.base_failed)
    assert hostrules.apply_host_rules(docs.limit(0), ["doc_id"], "source").count() == 0


def test_bad_hosts_go_and_small_ones_get_the_usual_rate(spark):
    """At most hosts a fifth of pages have many symbols; one large host is junk; a tiny one had bad luck with its only page."""
    good = lambda i: " ".join(f"word{(i * 7 + k) % 90}" for k in range(40))
    junk = lambda i: " ".join(f"<b{k}> ${i}" for k in range(40))
    rows = [(i, good(i) if i % 5 else junk(i), f"site{i % 31}") for i in range(3000)]
    rows += [(5000 + i, good(i) if i % 10 == 0 else junk(i), "spam") for i in range(400)] + [(9000, junk(1), "tiny"), (9001, good(1), "new")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.source: r.share for r in hostrules.apply_host_rules(docs, ["source"], "source").groupBy("source").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept.pop("spam") == 0 and set(kept.values()) == {1.0}


def test_prior_finds_the_spread_of_hosts(spark):
    """Failure rates drawn from a beta distribution with parameters 2 and 6 give its mean and about its size."""
    draw = random.Random(4)
    rows = []
    for _ in range(3000):
        rate, n = draw.betavariate(2, 6), draw.randrange(5, 60)
        rows.append((n, sum(draw.random() < rate for _ in range(n))))
    a, b = hostrules.beta_priors(spark.createDataFrame(rows, "n long, failed_x long"), ["x"])["x"]
    assert a / (a + b) == pytest.approx(0.25, abs=0.01) and a + b == pytest.approx(8, abs=1)
