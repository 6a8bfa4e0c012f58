"""The language model against exact seatings and a plain version of itself. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from valuekit.llm import pitmanyor, seating


def exact_tables(customers: int, opening: float, base: float) -> tuple[float, float]:
    """Mean and standard deviation of the number of tables, by the recursion over single customers."""
    ways = np.full(customers, -np.inf)
    ways[0] = 0.0
    for c in range(1, customers):
        with np.errstate(divide="ignore"):
            stay = ways + np.log(np.maximum(c - np.arange(1, customers + 1) * seating.DISCOUNT, 0))
        ways = np.logaddexp(stay, np.concatenate([[-np.inf], ways[:-1]]))
    logs = ways + np.cumsum(np.log(opening + seating.DISCOUNT * np.arange(customers)) + np.log(base))
    p, t = np.exp(logs - logs.max()), np.arange(1, customers + 1)
    p /= p.sum()
    return p @ t, np.sqrt(p @ t**2 - (p @ t) ** 2)


@pytest.mark.parametrize("customers", [1, 2, 40, 130, 1500])
def test_tables_follow_their_exact_distribution(customers):
    draw = np.random.default_rng(1)
    for opening, base in ((1.0, 0.5), (20.0, 0.01), (900.0, 0.2)):
        mean, spread = exact_tables(customers, opening, base)
        tables = np.ones(6000, dtype=np.int64)
        for _ in range(2):
            tables = seating.draw_tables(np.full(6000, customers), tables, np.full(6000, opening), np.full(6000, base), draw)
        assert tables.mean() == pytest.approx(mean, abs=0.06 * spread + 1e-9) and tables.std() == pytest.approx(spread, rel=0.06, abs=0.02)


def plain_scores(texts: list[str], learned: list[bool], rounds: int = 60, burn: int = 20) -> list[float]:
    """Seat one customer after the other, again and again; average the probabilities over rounds."""
    d, draw = seating.DISCOUNT, random.Random(0)
    tokens = [["</s>", *t.split(), "</s>"] for t in texts]
    pairs = [(u, w) for t, learn in zip(tokens, learned, strict=True) if learn for u, w in zip(t, t[1:], strict=False)]
    flat = 1 / (len({w for _, w in pairs}) + 1)
    seats, tables, parent = defaultdict(list), defaultdict(int), defaultdict(list)
    customers, served = defaultdict(int), defaultdict(int)
    chosen: list = [None] * len(pairs)

    def above(w):
        n, t = sum(map(sum, parent.values())), sum(map(len, parent.values()))
        return (sum(parent[w]) - d * len(parent[w]) + (1 + d * t) * flat) / (1 + n)

    def p(u, w):
        return (served[u, w] - d * len(seats[u, w]) + (1 + d * tables[u]) * above(w)) / (1 + customers[u])

    def sit(where, opening):
        k = draw.choices(range(len(where) + 1), [max(x - d, 0) for x in where] + [opening])[0]
        where += [0] * (k == len(where))
        where[k] += 1
        return k

    total = [[] for _ in texts]
    for step in range(rounds):
        for i, (u, w) in enumerate(pairs):
            if chosen[i] is not None:  # any of the dish's customers may leave, by the size of their table
                k = draw.choices(range(len(seats[u, w])), seats[u, w])[0]
                seats[u, w][k] -= 1
                customers[u], served[u, w] = customers[u] - 1, served[u, w] - 1
                if not seats[u, w][k]:
                    seats[u, w].pop(k)
                    tables[u] -= 1
                    j = draw.choices(range(len(parent[w])), parent[w])[0]
                    parent[w][j] -= 1
                    parent[w] = [x for x in parent[w] if x]
            before = len(seats[u, w])
            chosen[i] = sit(seats[u, w], (1 + d * tables[u]) * above(w))
            customers[u], served[u, w] = customers[u] + 1, served[u, w] + 1
            if len(seats[u, w]) > before:
                tables[u] += 1
                sit(parent[w], (1 + d * sum(map(len, parent.values()))) * flat)
        if step >= burn:
            for own, t in zip(total, tokens, strict=True):
                own.append([p(u, w) for u, w in zip(t, t[1:], strict=False)])
    return [float(np.log10(np.mean(own, axis=0)).sum()) for own in total]


def test_scores_match_a_plain_sampler(spark):
    draw, rows = random.Random(7), []
    for i in range(60):
        k = draw.randrange(12)
        rows.append((i, " ".join(draw.choice([f"w{(k + j) % 12}", "the"]) for j in range(25)) + (" new" if i % 5 == 0 else ""), i % 5 == 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    got = [r.score for r in pitmanyor.score_texts(docs, "held").orderBy("doc_id").collect()]
    want = plain_scores([t for _, t, _ in rows], [not held for *_, held in rows])
    assert np.abs(np.array(got) - want).max() < 0.03 * np.abs(want).mean()


def test_probabilities_of_a_restaurant_sum_to_one():
    """Over the whole vocabulary and one unknown word."""
    words = [f"w{i}" for i in range(40)]
    own = np.array(sorted(int(pitmanyor.tokens_of(np.frombuffer(w.encode(), np.uint8), np.array([0, len(w)]))[0][0]) for w in words), dtype=np.uint64)
    pairs = np.random.default_rng(1).choice(own, (3000, 2))
    keys = np.concatenate([pitmanyor.pairs_of(p, own)[1:] for p in pairs])
    bucket = pitmanyor.Bucket(*pitmanyor.add_up(keys, np.ones(len(keys)), np.ones(len(keys))))
    rounds = []
    for _ in range(3):
        rounds.append(pitmanyor.Totals.of(bucket.sums(bucket.seat(rounds, 1))))
    seatings = bucket.seat(rounds, 1, pitmanyor.SAMPLES)
    totals = pitmanyor.Totals.of(bucket.sums(seatings))
    rest = np.array([bucket.customers(t) - seating.DISCOUNT * p for t, p in seatings])
    served = pitmanyor.Served(
        np.append(bucket.words, pitmanyor.LAST), np.append(bucket.word_counts, 0), np.column_stack([rest, np.zeros(len(rest))]),
        np.append(bucket.keys, pitmanyor.LAST), np.append(bucket.counts - seating.DISCOUNT * np.mean([t for t, _ in seatings], axis=0), 0.0),
    )
    for context in range(len(own)):
        every = np.append(own, np.uint64(12345 << 20)) >> pitmanyor.CONTEXT_BITS << pitmanyor.CONTEXT_BITS | np.uint64(context)
        assert (10 ** served.look_up(every, totals)[2]).sum() == pytest.approx(1, abs=1e-6)


def test_context_helps_on_texts_not_seen(spark):
    draw, rows = random.Random(4), []
    for i in range(300):
        k = draw.randrange(50)
        rows.append((i, " ".join(f"w{(k + j) % 50}" for j in range(40)), i % 5 == 0))
    got = pitmanyor.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held boolean"), "held")
    full, base = got.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert full > base / 3
    assert pitmanyor.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held boolean").limit(0), "held").count() == 0


def test_rarer_words_have_restaurants_of_their_own(spark):
    """Each of many rare words is followed by one word of its own; scores do not depend on which words count as frequent."""
    draw, rows = random.Random(7), []
    for i in range(400):
        pairs = [draw.choice([f"a{k} b{k}", f"c{k % 9} the"]) for k in (draw.randrange(6000) for _ in range(30))]
        rows.append((i, " ".join(pairs), i % 5 == 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    few, all_words = ([r.score for r in pitmanyor.score_texts(docs, "held", most_frequent=n).orderBy("doc_id").collect()] for n in (8, pitmanyor.OWN))
    assert np.abs(np.array(few) - all_words).max() < 0.03 * np.abs(all_words).mean()
