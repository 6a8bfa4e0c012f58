"""Language identification in two steps: language family first, then the languages within it.

Features are the shares of two- and three-byte sequences of the lower-cased text. Families are found by
merging the languages whose mean profiles are most alike. Linear support vector machines tell each family from
all others; within a family there is one for every pair of languages, fitted on these two alone, and the
language with the largest sum of margins wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuekit.llm.linear import Rows, carry_scores, fit_hinge, held_out, sampled
from valuekit.llm.textscan import _LOWER
from valuekit.tables import read_table

#: Documents of each language that the models are fitted on, at most (about).
FIT_DOCUMENTS = 600
PAIRS, TRIPLES = 1 << 16, 1 << 16
UNDETERMINED = "und"
#: A text with a lower score is as likely in another language. Texts of all learned languages score well above it.
LEAST_SCORE = 0.3


def sequences(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature of the byte pair and of the byte triple that begin at each byte; those across texts count as spaces."""
    low = _LOWER[data].astype(np.uint32)
    padded = np.concatenate([low, np.full(2, 32, dtype=np.uint32)])
    after, then = padded[1:-1].copy(), padded[2:].copy()
    ends = bounds[1:][np.diff(bounds) > 0] - 1
    after[ends], then[ends] = 32, 32
    then[(ends - 1)[ends > 0]] = 32
    pair = (low << 8) | after
    triple = (((pair << 8) | then) * np.uint32(2654435761)) >> 16
    return pair.astype(np.int32), triple.astype(np.int32) + PAIRS


def profiles(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The features of each text and their shares of it."""
    pair, triple = sequences(data, bounds)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        found, counts = np.unique(np.concatenate([pair[a:b], triple[a:b]]), return_counts=True)
        yield found, (counts / max(b - a, 1)).astype(np.float32)


@dataclass
class LanguageModel:
    families: list[list[str]]
    #: One column for each family, then one for each pair of languages in the order of the families.
    weights: np.ndarray = field(repr=False)
    bias: np.ndarray = field(repr=False)
    sharpness: float = 4.0

    def margins(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        pair, triple = sequences(data, bounds)
        sizes = np.diff(bounds)
        out = np.repeat(self.bias[None, :], len(sizes), axis=0)
        full = np.flatnonzero(sizes)
        for k in range(len(self.bias) if len(full) else 0):
            column = self.weights[k]
            sums = np.add.reduceat(column[pair] + column[triple], bounds[:-1][full])
            out[full, k] += sums / sizes[full]
        return out

    def predict(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most likely language of each text, within its most likely family, and how sure that is, from 0 to 1."""
        if not self.families:
            return np.full(len(bounds) - 1, UNDETERMINED, dtype=object), np.zeros(len(bounds) - 1)
        margins = self.margins(data, bounds) * self.sharpness
        family, sure = _choice(margins[:, : len(self.families)])
        names, score, at = np.empty(len(margins), dtype=object), sure.copy(), len(self.families)
        for k, members in enumerate(self.families):
            rows = np.flatnonzero(family == k)
            sums = np.zeros((len(rows), len(members)))
            for i, j in combinations(range(len(members)), 2):
                sums[:, i] += margins[rows, at]
                sums[:, j] -= margins[rows, at]
                at += 1
            inner, likely = _choice(sums / max(len(members) - 1, 1))
            names[rows], score[rows] = np.array(members, dtype=object)[inner], sure[rows] * likely
        return names, score


def _choice(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(margins) or margins.shape[1] == 1:
        return np.zeros(len(margins), dtype=int), np.ones(len(margins))
    odds = np.exp(margins - margins.max(axis=1, keepdims=True))
    return odds.argmax(axis=1), odds.max(axis=1) / odds.sum(axis=1)


def find_families(means: dict[str, np.ndarray]) -> list[list[str]]:
    """Merge the most alike groups of languages until about the square root of their number is left."""
    groups = [[x] for x in sorted(means)]
    unit = {x: np.sqrt(v) / np.linalg.norm(np.sqrt(v)) for x, v in means.items()}
    while len(groups) > max(1, round(np.sqrt(len(means)))):
        alike = {
            (i, j): np.mean([unit[a] @ unit[b] for a in groups[i] for b in groups[j]])
            for j in range(len(groups)) for i in range(j)
        }
        i, j = max(alike, key=alike.get)
        groups[i] = sorted(groups[i] + groups.pop(j))
    return groups


def fit_languages(rows: Rows, langs: np.ndarray) -> LanguageModel:
    """Fit on texts given by their profiles. Without texts the model knows no language."""
    dims = PAIRS + TRIPLES
    if not len(langs):
        return LanguageModel([], np.zeros((0, dims), dtype=np.float32), np.zeros(0))
    means = {}
    for lang in sorted(set(langs)):
        own = rows.take(np.flatnonzero(langs == lang))
        means[lang] = np.bincount(own.cols, weights=own.vals, minlength=dims) / len(own)
    scale = 1 / np.sqrt(sum(means.values()) / len(means) + 1e-5)
    scaled = Rows(rows.ptr, rows.cols, rows.vals * scale[rows.cols])
    families = find_families(means)
    family = np.array([k for x in langs for k, members in enumerate(families) if x in members])
    one = len(families) == 1
    weights = [np.zeros(dims + 1) if one else fit_hinge(scaled, family == k, dims, epochs=6) for k in range(len(families))]
    for first, second in (pair for members in families for pair in combinations(members, 2)):
        own = np.flatnonzero((langs == first) | (langs == second))
        weights.append(fit_hinge(scaled.take(own), langs[own] == first, dims, epochs=6))
    found = np.array(weights)
    return LanguageModel(families, (found[:, :dims] * scale).astype(np.float32), found[:, dims])


def learnable_texts(docs: DataFrame, bound: int) -> DataFrame:
    """``doc_id``, ``lang`` and ``text`` of about ``bound`` documents of each language at most.

    There is one row of counts, and at least one row of weights, for each language, so the counts are broadcast and
    texts stay where they are read.
    """
    known = docs.select("doc_id", "lang", "text").where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    return known.join(F.broadcast(counts), "lang").where(sampled("doc_id", F.lit(float(bound)) / F.col("n")))


def train_languages(docs: DataFrame, bound: int = FIT_DOCUMENTS) -> LanguageModel:
    """Learn from columns ``text`` and ``lang``; rows without either, or without a letter, teach nothing.

    Repeated rows count each. An empty table gives a model without languages.
    """
    def listed(data: np.ndarray, bounds: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        found = list(profiles(data, bounds))
        return [pa.array([x for x, _ in found], pa.list_(pa.int32())), pa.array([x for _, x in found], pa.list_(pa.float32()))]

    got = carry_scores(learnable_texts(docs, bound), "text", ["lang"], "cols array<int>, vals array<float>", listed).toPandas()
    ptr = np.concatenate([[0], np.cumsum(got["cols"].map(len))]).astype(np.int64)
    cols, vals = (np.concatenate([np.zeros(0, kind), *got[c]]) for c, kind in (("cols", np.int32), ("vals", np.float32)))
    return fit_languages(Rows(ptr, cols, vals), got["lang"].to_numpy())


def has_letter(text: Column) -> Column:
    return F.coalesce(text.cast("string").rlike(r"\p{L}"), F.lit(False))


def identify_languages(
    docs: DataFrame, model: LanguageModel, carried: list[str], text_col: str = "text", names: tuple[str, str] = ("lang_pred", "score")
) -> DataFrame:
    """``carried`` columns, the language and its score, called ``names``.

    A text that is null or has no letter is ``und`` with score 0, as is every text where no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(data: np.ndarray, bounds: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        found, sure = shared.value.predict(data, bounds)
        written = rows.column("__letter").to_numpy(zero_copy_only=False)
        return [pa.array(np.where(written, found, UNDETERMINED), pa.string()), pa.array(np.where(written, sure, 0.0))]

    marked = docs.withColumn("__letter", has_letter(F.col(text_col)))
    return carry_scores(marked, text_col, [*carried, "__letter"], f"{names[0]} string, {names[1]} double", score).drop("__letter")


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by models that learn from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = train_languages(docs.where(~held_out("doc_id", 5, 0)))
    return identify_languages(docs, model, ["doc_id"]).select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")
