"""Hard negatives: for an anchor and a row of its own label, the rows of other labels that score almost as high.

Scores are inner products. Rows are dealt to buckets by length, so all in a bucket are about as long. A score that is
high enough then needs a small angle to the anchor, and a small angle confines each coordinate of a row to a range. A
bucket keeps its coordinates in sorted lists: the ranges of the anchor's largest coordinates are looked up there, and
only rows that lie in all of them are compared in full. No row outside can reach the score, so nothing is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuekit.workspace import Workspace

#: Rows in a bucket, and anchors that are compared with it at once (about).
BUCKET_ROWS, ANCHOR_ROWS = 4096, 16_384
#: Coordinates of an anchor that are looked up.
FOCUS = 3
#: Rows of an anchor's label that are scored first, to know what a high score is.
FIRST_LOOK = 256


class Bucket:
    """Rows of like length with a sorted list for each coordinate of their directions."""

    def __init__(self, vectors: np.ndarray):
        lengths = np.sqrt((vectors**2).sum(axis=1))
        self.vectors, self.longest = vectors, float(lengths.max(initial=0.0))
        directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.sorted = np.take_along_axis(directions, self.order, axis=0)

    def reaching(self, anchor: np.ndarray, score: float) -> np.ndarray | None:
        """Rows whose inner product with the anchor may be ``score`` or more; None if it may be any."""
        length = float(np.sqrt(anchor @ anchor))
        if score <= 0:
            return None
        cosine = score / (length * self.longest) if length * self.longest > 0 else 2.0
        if cosine > 1 + 1e-9:
            return np.zeros(0, dtype=np.int64)
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        own, most = np.arccos(np.clip(anchor[focus] / length, -1, 1)), np.arccos(min(cosine, 1.0)) + 1e-7
        low, high = np.cos(np.minimum(own + most, np.pi)) - 1e-9, np.cos(np.maximum(own - most, 0.0)) + 1e-9
        inside = None
        for f, a, b in zip(focus.tolist(), low.tolist(), high.tolist(), strict=True):
            first, last = np.searchsorted(self.sorted[:, f], [a, b])
            if last - first < len(self.vectors):
                here = np.zeros(len(self.vectors), dtype=bool)
                here[self.order[first:last, f]] = True
                inside = here if inside is None else inside & here
        return None if inside is None else np.flatnonzero(inside)

    def scores(self, anchor: np.ndarray, score: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may reach ``score``, and their inner products."""
        rows = self.reaching(anchor, score)
        if rows is None:
            return np.arange(len(self.vectors)), self.vectors @ anchor
        return rows, self.vectors[rows] @ anchor


def _best(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows with the highest scores, ties by smaller id."""
    if len(rows) > count:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
        rows, scores = rows[near], scores[near]
    order = np.lexsort((ids[rows], -scores))[:count]
    return rows[order], scores[order]


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("vector").combine_chunks().flatten().to_numpy()
    return flat.reshape(table.num_rows, -1) if table.num_rows else np.zeros((0, 1))


def usable_rows(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` (doubles) of the rows that take part.

    Rows with a null id, label, vector or component, or with a component that is no finite number, are left out, as are
    those of another size than most. Rows that repeat an id are one: the smallest by label, then vector.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), vector.alias("vector"))
    known = known.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    size = known.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    one = known.where(F.size("vector") == (size["size"] if size else 0)).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return one.select("id", "row.label", "row.vector")


def into_buckets(rows: DataFrame, work: Workspace) -> tuple[DataFrame, int]:
    """Rows with the number of their ``bucket``, in order of length; written, so that a rerun finds the same."""
    rows = work.write_parquet(rows, "rows")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    wanted = max(1, round(rows.count() / BUCKET_ROWS))
    ranged = rows.withColumn("length", length).repartitionByRange(wanted, "length", "id")
    dealt = work.write_parquet(ranged.withColumn("bucket", F.spark_partition_id().cast("long")).drop("length"), "buckets")
    return dealt, (dealt.agg(F.max("bucket")).first()[0] or 0) + 1


def _meet(dealt: DataFrame, buckets: int, anchors: DataFrame, crowds: int, compare, schema: str) -> DataFrame:
    """``compare`` every bucket with every crowd of anchors, one pair at a time."""
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = anchors.withColumn("crowd", F.pmod(F.xxhash64("id"), F.lit(crowds))).withColumn("bucket", each(buckets))
    right = dealt.withColumn("crowd", each(crowds))
    return left.groupBy("bucket", "crowd").cogroup(right.groupBy("bucket", "crowd")).applyInArrow(compare, schema)


def top(found: DataFrame, by: list[str], score: str, other: str, count: int) -> DataFrame:
    """The ``count`` highest of each group with their ``rank``; each task first keeps its own highest."""
    place = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), other))
    return found.withColumn("rank", place).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = 5, negatives: int = 5, least: tuple[int, int] = (4, 5),
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels that do not beat it.

    ``is_anchor`` is a condition on column ``id``. A negative's score is at most that of the positive, and at least the
    fraction ``least`` of it. Higher scores come first, ties by smaller id; all are returned where there are fewer. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``; whole-numbered vectors give exact
    scores. See :func:`usable_rows` for the rows that take part; other columns are ignored.
    """
    work = Workspace(rows.sparkSession)
    dealt, buckets = into_buckets(usable_rows(rows, id_col, vector_col, label_col), work)
    anchors = work.write_parquet(dealt.where(is_anchor).drop("bucket"), "anchors")
    crowds = max(1, round(anchors.count() / ANCHOR_ROWS))
    part, whole = least

    def own_label(some: pa.Table, members: pa.Table) -> pa.Table:
        bucket, ids, out = Bucket(_matrix(members)), members.column("id").to_numpy(), []
        labels, anchor_labels = members.column("label").to_numpy(), some.column("label").to_numpy()
        alike = {x: np.flatnonzero(labels == x) for x in np.unique(anchor_labels).tolist()}
        for anchor, label, vector in zip(some.column("id").to_pylist(), anchor_labels.tolist(), _matrix(some), strict=True):
            first = bucket.vectors[alike[label][:FIRST_LOOK]] @ vector
            known = float(np.partition(first, -positives - 1)[-positives - 1]) if len(first) > positives else -np.inf
            found, scores = bucket.scores(vector, known)
            same = (labels[found] == label) & (ids[found] != anchor)
            best, scores = _best(found[same], scores[same], ids, positives)
            out += zip([anchor] * len(best), ids[best].tolist(), scores.tolist(), strict=True)
        names = ["anchor_id", "positive_id", "positive_score"]
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*out, strict=True)) or [[]] * 3, (pa.int64(), pa.int64(), pa.float64()), strict=True)], names=names)

    near = _meet(dealt, buckets, anchors, crowds, own_label, "anchor_id long, positive_id long, positive_score double")
    near = work.write_parquet(top(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")

    def other_labels(some: pa.Table, members: pa.Table) -> pa.Table:
        bucket, ids, out = Bucket(_matrix(members)), members.column("id").to_numpy(), []
        labels = members.column("label").to_numpy()
        wanted = some.column("wanted").to_pylist()
        for anchor, label, vector, own in zip(some.column("id").to_pylist(), some.column("label").to_pylist(), _matrix(some), wanted, strict=True):
            found, scores = bucket.scores(vector, min(x["positive_score"] for x in own) * part / whole)
            other = labels[found] != label
            found, scores = found[other], scores[other]
            for x in own:
                fits = (scores <= x["positive_score"]) & (whole * scores >= part * x["positive_score"])
                best, high = _best(found[fits], scores[fits], ids, negatives)
                out += [(anchor, x["positive_id"], i, x["positive_score"], s) for i, s in zip(ids[best].tolist(), high.tolist(), strict=True)]
        kinds = {"anchor_id": pa.int64(), "positive_id": pa.int64(), "negative_id": pa.int64(), "positive_score": pa.float64(), "negative_score": pa.float64()}
        return pa.table({c: pa.array(x, t) for (c, t), x in zip(kinds.items(), list(zip(*out, strict=True)) or [[]] * 5, strict=True)})

    wanted = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("wanted"))
    found = _meet(
        dealt, buckets, anchors.join(wanted, "id"), crowds, other_labels,
        "anchor_id long, positive_id long, negative_id long, positive_score double, negative_score double",
    )
    return top(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
