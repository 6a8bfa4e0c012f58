"""Quality classifier: naive Bayes support vectors over n-gram indicators.

An indicator says that a text holds an n-gram: a word, or one to three consecutive word shapes (case, length,
closing punctuation, whether the word repeats the one before). Each is scaled by the log ratio of its
smoothed shares in the two classes; a linear hinge-loss model on the scaled indicators is fitted by dual
coordinate descent, and its margins are calibrated on held-out folds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuekit.llm.linear import (
    Rows, bounded_sample, carry_scores, fit_hinge, fit_sigmoid, folds_of, held_out, sigmoid,
)
from valuekit.llm.textscan import mix, ngram_hashes, span_hashes, word_spans
from valuekit.tables import read_table

#: Labelled documents that the model is fitted on, at most (about).
FIT_DOCUMENTS = 5_000
BITS = 20
THRESHOLD = 0.3


def indicators(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text: all of them in order of text, and n + 1 bounds."""
    starts, ends, words = word_spans(data, bounds)
    hashes = span_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(words))
    found = [(text, hashes)]
    if len(starts):
        first, second, last = data[starts], data[np.minimum(starts + 1, ends - 1)], data[ends - 1]
        upper = lambda c: (c >= 65) & (c <= 90)
        letter = lambda c: upper(c) | ((c >= 97) & (c <= 122)) | (c >= 128)
        repeats = np.zeros(len(starts), dtype=np.uint64)
        repeats[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
        closing = np.where(letter(last), 0, last).astype(np.uint64)
        size = np.minimum(np.log2(ends - starts).astype(np.uint64), np.uint64(4))
        shape = closing | (size << np.uint64(8)) | (repeats << np.uint64(12))
        shape |= (upper(first).astype(np.uint64) << np.uint64(13)) | (upper(second).astype(np.uint64) << np.uint64(14))
        shape = mix(shape + np.uint64(1))
        for n in (1, 2, 3):
            whole = text[: len(text) - n + 1] == text[n - 1 :] if len(text) >= n else np.zeros(0, bool)
            found.append((text[: len(whole)][whole], ngram_hashes(shape, n)[whole]))
    keys = np.unique(np.concatenate([(t << np.uint64(BITS)) | (h >> np.uint64(64 - BITS)) for t, h in found]))
    owner = (keys >> np.uint64(BITS)).astype(np.int64)
    return (keys & np.uint64((1 << BITS) - 1)).astype(np.int32), np.searchsorted(owner, np.arange(len(bounds)))


@dataclass
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float

    def rows(self, features: np.ndarray, ptr: np.ndarray) -> Rows:
        values = self.ratios[features].astype(float)
        sums = np.concatenate([[0.0], np.cumsum(values**2)])
        norms = np.sqrt(sums[ptr[1:]] - sums[ptr[:-1]]) + 1e-9
        return Rows(ptr, features, values / np.repeat(norms, np.diff(ptr)))

    def score(self, features: np.ndarray, ptr: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * (self.rows(features, ptr).dot(self.weights) + self.weights[-1]) + self.shift)


def _ratios(features: np.ndarray, ptr: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Log ratio of each feature's smoothed share of documents in the two classes."""
    of = np.repeat(good, np.diff(ptr))
    held = [np.bincount(features[of == side], minlength=1 << BITS) for side in (True, False)]
    ratio = np.log((held[0] + 1) / (good.sum() + 2)) - np.log((held[1] + 1) / ((~good).sum() + 2))
    ratio[held[0] + held[1] < 3] = 0
    return ratio.astype(np.float32)


def fit_quality(features: np.ndarray, ptr: np.ndarray, good: np.ndarray, folds: int = 3) -> QualityModel:
    """Fit on documents given by their features. Without both classes all texts get the same score, by their shares."""
    if good.all() or not good.any():
        odds = (good.sum() + 1) / ((~good).sum() + 1)
        return QualityModel(np.zeros(1 << BITS, np.float32), np.zeros((1 << BITS) + 1, np.float32), 1.0, float(np.log(odds)))
    own, margins = folds_of(len(good), folds), np.zeros(len(good))
    plain = Rows(ptr, features, np.ones(len(features), dtype=np.float32))
    for fold in [*range(folds), None]:
        learn = np.flatnonzero(own != fold) if fold is not None else np.arange(len(good))
        part = plain.take(learn)
        model = QualityModel(_ratios(part.cols, part.ptr, good[learn]), np.zeros(1), 1.0, 0.0)
        model.weights = fit_hinge(model.rows(part.cols, part.ptr), good[learn], 1 << BITS)
        if fold is not None:
            rest = np.flatnonzero(own == fold)
            kept = plain.take(rest)
            margins[rest] = model.rows(kept.cols, kept.ptr).dot(model.weights) + model.weights[-1]
    model.slope, model.shift = fit_sigmoid(margins, good)
    model.weights = model.weights.astype(np.float32)
    return model


def labelled_features(docs: DataFrame, labels: DataFrame, names: list[str], bound: int) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Features and labels of a bounded sample; a document labelled twice takes the larger label, a null label none."""
    known = labels.groupBy("doc_id").agg(*[F.max(c).alias(c) for c in names]).dropna()
    chosen = bounded_sample(known, "doc_id", bound)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def listed(data: np.ndarray, bounds: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        features, ptr = indicators(data, bounds)
        return [pa.ListArray.from_arrays(pa.array(ptr, pa.int32()), pa.array(features))]

    found = carry_scores(texts, "text", ["doc_id", *names], "features array<int>", listed).toArrow().combine_chunks()
    lists = found.column("features").combine_chunks() if found.num_rows else pa.array([], pa.list_(pa.int32()))
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    ptr = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    return lists.flatten().to_numpy(), ptr, {c: found.column(c).to_numpy() for c in names}


def train_quality(docs: DataFrame, labels: DataFrame, bound: int = FIT_DOCUMENTS) -> QualityModel:
    """Fit on documents whose labels (``doc_id``, ``quality`` 0 or 1) may be learned from.

    Documents that share an id share its label; one labelled twice takes the larger label. See :func:`fit_quality`
    for tables without labels.
    """
    features, ptr, known = labelled_features(docs, labels, ["quality"], bound)
    return fit_quality(features, ptr, known["quality"] == 1)


def score_quality(docs: DataFrame, model: QualityModel, carried: list[str], text_col: str = "text", name: str = "score") -> DataFrame:
    """``carried`` columns and the likelihood, from 0 to 1, that a text is good. A null text counts as empty.

    Every row is scored, repeated ones too; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(data: np.ndarray, bounds: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(shared.value.score(*indicators(data, bounds)), pa.float64())]

    return carry_scores(docs, text_col, carried, f"{name} double", score)


def learnable_labels(spark: SparkSession, data_dir: str, modulus: int = 5) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~held_out("doc_id", modulus, 0))


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that learns from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality(docs, learnable_labels(spark, data_dir))
    return score_quality(docs, model, ["doc_id"]).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
