"""Linear classifiers over sparse text features: hinge loss by dual coordinate descent, calibrated to probabilities.

Models are fitted in the driver on a bounded sample of labelled rows; features are computed by Spark, for
the sample as for the scoring of all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuekit.llm.textscan import slices


@dataclass
class Rows:
    """Sparse rows: those of row i are ``cols[ptr[i]:ptr[i + 1]]`` and the values beside them."""

    ptr: np.ndarray
    cols: np.ndarray
    vals: np.ndarray

    def __len__(self) -> int:
        return len(self.ptr) - 1

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.ptr)[rows]
        ptr = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.ptr[rows] - ptr[:-1], sizes) + np.arange(ptr[-1])
        return Rows(ptr, self.cols[at], self.vals[at])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(weights[self.cols] * self.vals)])
        return sums[self.ptr[1:]] - sums[self.ptr[:-1]]


def fit_hinge(rows: Rows, positive: np.ndarray, dims: int, cost: float = 1.0, epochs: int = 12, seed: int = 7) -> np.ndarray:
    """Weights, and the bias last, of an L2-regularised squared-hinge SVM; both classes weigh the same."""
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, positive.mean(), 1 - positive.mean())
    slack = 1 / (2 * cost * (0.5 / np.maximum(share, 1e-9)))
    squares = np.concatenate([[0.0], np.cumsum(rows.vals**2)])
    curvature = squares[rows.ptr[1:]] - squares[rows.ptr[:-1]] + 1 + slack
    weights, bias, alpha = np.zeros(dims + 1), 0.0, np.zeros(len(y))
    draw, ptr = np.random.default_rng(seed), rows.ptr.tolist()
    for _ in range(epochs):
        for i in draw.permutation(len(y)).tolist():
            cols, vals = rows.cols[ptr[i] : ptr[i + 1]], rows.vals[ptr[i] : ptr[i + 1]]
            gradient = y[i] * (weights[cols] @ vals + bias) - 1 + slack[i] * alpha[i]
            moved = max(alpha[i] - gradient / curvature[i], 0.0) - alpha[i]
            if moved:
                alpha[i] += moved
                weights[cols] += moved * y[i] * vals
                bias += moved * y[i]
    weights[dims] = bias
    return weights


def fit_sigmoid(margins: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities, by Newton's method with smoothed targets."""
    n_pos, n_neg = positive.sum(), (~positive).sum()
    target = np.where(positive, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    slope, shift = 1.0, 0.0
    for _ in range(50):
        p = sigmoid(slope * margins + shift)
        pull, bend = p - target, np.maximum(p * (1 - p), 1e-9)
        gradient = np.array([pull @ margins + 1e-3 * (slope - 1), pull.sum()])
        cross = bend @ margins
        step = np.linalg.solve([[bend @ margins**2 + 1e-3, cross], [cross, bend.sum() + 1e-6]], gradient)
        step /= max(1.0, float(np.abs(step).max()))
        slope, shift = slope - step[0], shift - step[1]
        if np.abs(step).max() < 1e-6:
            break
    return float(max(slope, 1e-3)), float(shift)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def folds_of(n: int, folds: int, seed: int = 11) -> np.ndarray:
    """A fold for each of n rows, of equal size but for one."""
    return np.random.default_rng(seed).permutation(n) % folds


def held_out(id_col: str | Column, modulus: int, remainder: int) -> Column:
    """Whether a document is kept from learning: CRC-32 of its id as text leaves ``remainder``. A null id is not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def bounded_sample(rows: DataFrame, id_col: str, bound: int) -> DataFrame:
    """About ``bound`` of the rows at most, chosen by a hash of their id, so a rerun chooses the same."""
    total = rows.count()
    return rows.where(sampled(id_col, F.lit(bound / total))) if total > bound else rows


def sampled(id_col: str, share: Column) -> Column:
    """Whether a row belongs to a sample of about that share of all rows, chosen by a hash of its id."""
    return F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1 << 62)) < F.least(share, F.lit(1.0)) * F.lit(float(1 << 62))


def carry_scores(
    docs: DataFrame, text_col: str, carried: list[str], added: str,
    score: Callable[[np.ndarray, np.ndarray, pa.RecordBatch], list[pa.Array]],
) -> DataFrame:
    """``carried`` columns of each row, and the ``added`` columns that ``score(bytes, bounds, rows)`` returns."""
    own = docs.withColumn("__text", F.col(text_col).cast("string"))
    schema = T.StructType([*own.select(*carried).schema, *T.StructType.fromDDL(added)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches, "__text"):
            columns = [rows.column(c) for c in carried] + score(data, bounds, rows)
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return own.select(*dict.fromkeys([*carried, "__text"])).mapInArrow(run, schema)
