"""Toxicity by a chain of linear classifiers.

Categories are predicted in a fixed order. The model of each category sees the words of a text (runs
of letters), the beginnings of its words, and the probabilities of all earlier categories. While the chain is fitted, those
probabilities come from models that did not see the document, as they will when new texts are scored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuekit.llm.linear import Rows, bounded_sample, carry_scores, fit_hinge, fit_sigmoid, folds_of, sigmoid
from valuekit.llm.textscan import NOT_LETTER, mix, span_hashes, word_spans
from valuekit.tables import read_table

#: Labelled documents that the chain is fitted on, at most (about).
FIT_DOCUMENTS = 5_000
BITS = 20
BEGINNINGS = (4, 5, 6)
THRESHOLD = 0.5


def word_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words and word beginnings of each text, and n + 1 bounds."""
    starts, ends, words = word_spans(data, bounds, NOT_LETTER)
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(words))
    kinds = [span_hashes(data, starts, ends)]
    kinds += [mix(span_hashes(data, starts, np.minimum(starts + n, ends)) + np.uint64(n)) for n in BEGINNINGS]
    keys = np.unique(np.concatenate([(text << np.uint64(BITS)) | (h >> np.uint64(64 - BITS)) for h in kinds]))
    owner = (keys >> np.uint64(BITS)).astype(np.int64)
    return (keys & np.uint64((1 << BITS) - 1)).astype(np.int32), np.searchsorted(owner, np.arange(len(bounds)))


def _evidence(features: np.ndarray, ptr: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Log ratio of each feature's shares in the two classes, less two standard errors: 0 where chance explains it."""
    of = np.repeat(positive, np.diff(ptr))
    held = [np.bincount(features[of == side], minlength=1 << BITS) + 0.5 for side in (True, False)]
    ratio = np.log(held[0] / (positive.sum() + 1)) - np.log(held[1] / ((~positive).sum() + 1))
    return (np.sign(ratio) * np.maximum(np.abs(ratio) - 2 * np.sqrt(1 / held[0] + 1 / held[1]), 0)).astype(np.float32)


def _weighted(features: np.ndarray, ptr: np.ndarray, evidence: np.ndarray, earlier: np.ndarray) -> Rows:
    """Rows of the features that tell something, then one column for each earlier category."""
    values = evidence[features]
    told = np.flatnonzero(values)
    ptr = np.searchsorted(told, ptr)
    n, known = earlier.shape
    at = np.repeat(ptr[1:], known)
    cols = np.insert(features[told], at, np.tile((1 << BITS) + np.arange(known), n))
    return Rows(ptr + known * np.arange(n + 1), cols, np.insert(values[told].astype(float), at, earlier.ravel()))


@dataclass
class ToxicityChain:
    categories: list[str]
    evidence: list[np.ndarray] = field(default_factory=list, repr=False)
    weights: list[np.ndarray] = field(default_factory=list, repr=False)
    curves: list[tuple[float, float]] = field(default_factory=list)

    def predict(self, features: np.ndarray, ptr: np.ndarray) -> np.ndarray:
        """A probability for each text and category."""
        known = np.zeros((len(ptr) - 1, 0))
        for evidence, weights, (slope, shift) in zip(self.evidence, self.weights, self.curves, strict=True):
            margins = _weighted(features, ptr, evidence, known).dot(weights) + weights[-1]
            known = np.column_stack([known, sigmoid(slope * margins + shift)])
        return known


def fit_chain(features: np.ndarray, ptr: np.ndarray, labels: dict[str, np.ndarray], folds: int = 4) -> ToxicityChain:
    """Fit categories in the order given; one without both classes gets the same probability everywhere."""
    n = len(ptr) - 1
    chain, known, own = ToxicityChain(list(labels)), np.zeros((n, 0)), folds_of(n, folds)
    words = Rows(ptr, features, np.ones(len(features), dtype=np.float32))
    for label in labels.values():
        positive, margins, dims = label > 0, np.zeros(n), (1 << BITS) + known.shape[1]
        if positive.all() or not positive.any():
            odds = float(np.log((positive.sum() + 1) / ((~positive).sum() + 1)))
            chain.evidence.append(np.zeros(1 << BITS, np.float32))
            chain.weights.append(np.zeros(dims + 1, np.float32))
            chain.curves.append((1.0, odds))
            known = np.column_stack([known, np.full(n, sigmoid(np.array(odds)))])
            continue
        for fold in [*range(folds), None]:
            learn = np.flatnonzero(own != fold) if fold is not None else np.arange(n)
            part = words.take(learn)
            evidence = _evidence(part.cols, part.ptr, positive[learn])
            weights = fit_hinge(_weighted(part.cols, part.ptr, evidence, known[learn]), positive[learn], dims)
            if fold is not None:
                rest = np.flatnonzero(own == fold)
                part = words.take(rest)
                margins[rest] = _weighted(part.cols, part.ptr, evidence, known[rest]).dot(weights) + weights[-1]
        slope, shift = fit_sigmoid(margins, positive)
        known = np.column_stack([known, sigmoid(slope * margins + shift)])
        chain.evidence.append(evidence)
        chain.weights.append(weights.astype(np.float32))
        chain.curves.append((slope, shift))
    return chain


def train_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], bound: int = FIT_DOCUMENTS) -> ToxicityChain:
    """Fit on documents with 0/1 labels; one labelled twice takes the larger label, a null label teaches nothing.

    Without labelled documents every text gets the same probability.
    """
    known = labels.groupBy("doc_id").agg(*[F.max(c).cast("int").alias(c) for c in categories]).dropna()
    texts = docs.select("doc_id", "text").join(F.broadcast(bounded_sample(known, "doc_id", bound)), "doc_id")

    def listed(data: np.ndarray, bounds: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        features, ptr = word_features(data, bounds)
        return [pa.array(np.split(features, ptr[1:-1]), pa.list_(pa.int32()))]

    got = carry_scores(texts, "text", categories, "features array<int>", listed).toPandas()
    ptr = np.concatenate([[0], np.cumsum(got["features"].map(len))]).astype(np.int64)
    features = np.concatenate([np.zeros(0, np.int32), *got["features"]]).astype(np.int32)
    return fit_chain(features, ptr, {c: got[c].to_numpy() for c in categories})


def score_toxicity(docs: DataFrame, chain: ToxicityChain, carried: list[str], text_col: str = "text") -> DataFrame:
    """``carried`` columns and a probability ``p_<category>`` for each category. A null text counts as empty.

    Every row is scored, repeated ones too; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def score(data: np.ndarray, bounds: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(column) for column in shared.value.predict(*word_features(data, bounds)).T]

    return carry_scores(docs, text_col, carried, ", ".join(f"p_{c} double" for c in chain.categories), score)


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: abuse within junk text first, then toxic text of any kind."""
    docs = read_table(spark, data_dir, "documents")
    junk = ((F.col("toxic") == 1) & (F.col("quality") == 0)).cast("int")
    labels = read_table(spark, data_dir, "labels").withColumn("toxic_junk", junk)
    chain = train_toxicity(docs, labels, ["toxic_junk", "toxic"])
    return score_toxicity(docs, chain, ["doc_id"]).withColumn("is_toxic", F.col("p_toxic") >= THRESHOLD)
