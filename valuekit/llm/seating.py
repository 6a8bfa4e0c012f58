"""How many tables the customers of a dish take in a Chinese restaurant, drawn given everybody else.

Of all ways to seat ``c`` customers of one dish at ``t`` tables only their total weight matters. For few customers it comes from
an exact recursion. For many it comes from a saddle point of the generating function. That is too low where tables are few and
large, by a factor that depends on ``t / c ** DISCOUNT`` alone once c is large; the factor is read off the recursion.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

DISCOUNT = 0.75
#: Up to so many customers all numbers of tables are weighed; beyond, so many at a time.
FEW, AT_ONCE = 128, 64


def _next_ways(ways: np.ndarray, c: int) -> np.ndarray:
    """From the log weights for c customers, by number of tables from 1 on, to those for one more."""
    with np.errstate(divide="ignore"):
        joined = ways + np.log(np.maximum(c - np.arange(1, len(ways) + 1) * DISCOUNT, 0))
    return np.logaddexp(joined, np.concatenate([[-np.inf], ways[:-1]]))


@lru_cache(maxsize=1)
def few_ways() -> np.ndarray:
    """Log weight of all ways to seat c customers at t tables, at ``[c, t - 1]``."""
    ways = np.full((FEW + 1, FEW), -np.inf)
    ways[1, 0] = 0.0
    for c in range(1, FEW):
        ways[c + 1] = _next_ways(ways[c], c)
    return ways


def log_factorial(n: np.ndarray) -> np.ndarray:
    """For numbers from 0 on, by Stirling's series for the factorial of n + 7."""
    n = np.asarray(n, dtype=float)
    z = n + 8.0
    series = (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3)
    return series - np.log(np.prod([n + k for k in range(1, 8)], axis=0))


@lru_cache(maxsize=1)
def _saddles() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For log c/t in order: what each table adds to the log weight, and the log spread of the size of tables."""
    y = np.concatenate([1 - np.logspace(-7, -1.01, 40_000), np.logspace(-0.046, -44, 80_000)])
    x, power = 1 - y, y**DISCOUNT
    size = DISCOUNT * x * power / y / (1 - power)
    spread = size * (1 + (1 - DISCOUNT) * x / y - size)
    return np.log(size), np.log((1 - power) / DISCOUNT) - size * np.log1p(-y), np.log(np.maximum(spread, 1e-300))


def _saddle_ways(c: np.ndarray, t: np.ndarray) -> np.ndarray:
    sizes, each, spread = _saddles()
    at = np.log(c / t)
    return t * np.interp(at, sizes, each) - log_factorial(t) - 0.5 * (np.log(t) + np.interp(at, sizes, spread))


@lru_cache(maxsize=1)
def _factors(customers: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """The log factor that the saddle point lacks, by the log of tables over ``customers ** DISCOUNT``."""
    ways = np.full(customers, -np.inf)
    ways[0] = 0.0
    for c in range(1, customers):
        ways = _next_ways(ways, c)
    t = np.arange(1, customers // 2 + 1)
    lacks = ways[: len(t)] - _saddle_ways(np.full(len(t), float(customers)), t)
    return np.log(t / customers**DISCOUNT), lacks - lacks[-1]


def many_ways(c: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Log weight of all ways to seat c customers at t tables, less a term of c alone."""
    at, lacks = _factors()
    u = np.log(t / c**DISCOUNT)
    return _saddle_ways(c, t) + np.interp(u, at, lacks) + np.maximum(at[0] - u, 0)


def _pick(logs: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """A column of each row, drawn by the exponentials."""
    sums = np.cumsum(np.exp(logs - logs.max(axis=1, keepdims=True)), axis=1)
    return (sums <= draw.random((len(logs), 1)) * sums[:, -1:]).sum(axis=1)


def draw_tables(customers: np.ndarray, tables: np.ndarray, opening: np.ndarray, base: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """New numbers of tables for many dishes at once.

    ``opening`` is the restaurant's strength, and a discount for each table of other dishes there; ``base`` is the
    dish's probability in the parent. Up to FEW customers the draw is exact; for more it starts from ``tables``
    and takes steps of three sizes, each to one of many numbers by their weights.
    """
    out = np.minimum(customers, 1).astype(np.int64)
    order = np.argsort(customers, kind="stable")
    cuts = np.searchsorted(customers[order], np.arange(2, FEW + 2))
    for c, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True), start=2):
        if b > a:
            rows = order[a:b]
            each = np.log(opening[rows, None] + DISCOUNT * np.arange(c)) + np.log(base[rows, None])
            out[rows] = 1 + _pick(np.cumsum(each, axis=1) + few_ways()[c, :c], draw)
    rows = order[cuts[-1] :]
    if len(rows):
        c, at, first = customers[rows, None].astype(float), np.clip(tables[rows], 1, customers[rows] - 1).astype(float), opening[rows, None] / DISCOUNT
        for stride in (np.ceil(c / AT_ONCE), np.ceil(np.sqrt(c) / 8), np.ones_like(c)):
            t = at[:, None] + stride * (np.arange(AT_ONCE) - draw.integers(0, AT_ONCE, (len(rows), 1)))
            inside = (t >= 1) & (t < c)
            near = np.where(inside, t, 1.0)
            # The rising product of opening weights as a quotient of factorials.
            logs = many_ways(c, near) + log_factorial(first + near - 1) - log_factorial(first - 1) + near * np.log(DISCOUNT * base[rows, None])
            at = t[np.arange(len(rows)), _pick(np.where(inside, logs, -np.inf), draw)]
        out[rows] = at.astype(np.int64)
    return out
