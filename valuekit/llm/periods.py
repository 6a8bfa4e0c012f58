"""Periodic runs: stretches of a text that repeat the same few words, or the same pages, again and again.

Periods are searched octave by octave. For the octave from d to 2d - 1 words, boundaries lie d words apart; any run of four
periods holds a boundary from which 2d words equal those one period later. So each position is compared with one
boundary only, and from those that agree the match is followed to both sides as far as the next boundaries.

A text is cut into overlapping tiles that are solved on their own. Long periods need long tiles, so each band of octaves
has its own cut. What tiles find is shuffled by document and period, and pieces that overlap are stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuekit.llm.textscan import mix, slices, span_hashes, word_spans
from valuekit.workspace import Workspace

LEAST_WORDS, LEAST_REPEATS = 6, 4
#: Words in the shortest tiles. They overlap by half, and serve periods of up to a sixteenth of their length.
TILE_WORDS = 1 << 16
BAND_OCTAVES = 4
KEYS = ["doc_id", "text_key"]
PIECE = "period long, start long, stop long"


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right)


def matching_stretches(codes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Periods up to about ``longest``, and where codes equal those one period later: ``start`` up to but not ``stop``.

    Only stretches of at least three periods count, and only the smallest period of each.
    """
    found = [np.zeros((3, 0), dtype=np.int64)]
    levels = [codes]  # level j stands for the 2^j codes from each position on
    known = np.zeros((2, 0), dtype=np.int64)
    octave = 0
    while (d := 1 << octave) <= longest and len(levels[-1]) > d:
        levels.append(_joined(levels[-1][:-d], levels[-1][d:]))
        double = levels[-1]
        later = np.flatnonzero(double[d:] == np.repeat(double[::d], d)[: max(len(double) - d, 0)]) + d
        start = (later // d - 1) * d
        period = later - start
        # Where a run of a smaller period goes on all the way, this period is a multiple of it.
        wide = known[:, known[1] - known[0] >= 3 * d]
        if wide.shape[1] and len(start):
            at = np.searchsorted(wide[0], start, side="right") - 1
            new = (at < 0) | (wide[1][at] < later + 2 * d)
            start, period = start[new], period[new]
        stop = start + 2 * d
        for j in range(octave - 1, -1, -1):
            same, step = levels[j], 1 << j
            before = start - step
            start = np.where((before >= 0) & (same[before] == same[before + period]), before, start)
            ahead = np.minimum(stop + period, len(same) - 1)
            stop = np.where((stop + period < len(same)) & (same[ahead - period] == same[ahead]), stop + step, stop)
        order = np.lexsort((start, period))
        start, stop, period = start[order], stop[order], period[order]
        first = np.ones(len(start), dtype=bool)
        first[1:] = (period[1:] != period[:-1]) | (start[1:] > stop[:-1])
        last = np.append(first[1:], True)[: len(first)]
        runs = np.array([period[first], start[first], stop[last]])
        runs = runs[:, runs[2] - runs[1] >= 3 * runs[0]]
        found.append(runs)
        known = np.concatenate([known, [runs[1], runs[2] + runs[0]]], axis=1)
        known = known[:, np.argsort(known[0], kind="stable")]
        octave += 1
    return tuple(np.concatenate(found, axis=1))


def _apart(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The words of several texts in a row, each text followed by a code that no other place has."""
    return np.insert(hashes, words[1:], mix(np.arange(1, len(words), dtype=np.uint64) + np.uint64(1 << 63)))


def tiles_of(n_words: int, tile_words: int) -> Iterator[tuple[int, int, int, int]]:
    """Cuts of a text of ``n_words``: first and last word, and the shortest and longest period that the tile serves."""
    shortest, size = 1, tile_words
    while True:
        whole = n_words <= size
        longest = n_words // 4 if whole else size // 16
        for a in range(0, 1 if whole else n_words - size // 2, size // 2):
            yield a, min(a + size, n_words), shortest, longest
        if whole:
            return
        shortest, size = longest, size << BAND_OCTAVES


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).withColumn("text_key", F.xxhash64("text"))


def find_pieces(texts: DataFrame, tile_words: int) -> tuple[DataFrame, DataFrame]:
    """All texts, with what repeats in those that fit into one tile, and what repeats within the tiles of longer ones.

    The former are solved where they are read. The latter's tiles are dealt out to all tasks.
    """
    short = F.octet_length("text") <= 2 * tile_words  # a word and the space after it take two bytes at least

    def solve_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches, "text"):
            starts, ends, words = word_spans(data, bounds)
            period, start, stop = matching_stretches(_apart(span_hashes(data, starts, ends, lower=False), words), int(np.diff(words).max()) // 4)
            begins = words + np.arange(len(words))
            text = np.searchsorted(begins, start, side="right") - 1
            order = np.argsort(text, kind="stable")
            cuts = pa.array(np.searchsorted(text[order], np.arange(len(words))), pa.int32())
            pieces = [pa.ListArray.from_arrays(cuts, pa.array(x[order])) for x in (period, start - begins[text], stop - begins[text])]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in (*KEYS, "text")), *pieces], names=[*KEYS, "text", "periods", "starts", "stops"])

    lists = "periods array<long>, starts array<long>, stops array<long>"
    near = texts.where(short).select(*KEYS, "text").mapInArrow(solve_texts, f"doc_id long, text_key long, text string, {lists}")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches, "text"):
            starts, ends, words = word_spans(data, bounds)
            hashes = span_hashes(data, starts, ends, lower=False)
            for i, (a, b) in enumerate(zip(words[:-1].tolist(), words[1:].tolist(), strict=True)):
                for first, last, shortest, longest in tiles_of(b - a, tile_words):
                    own = rows.slice(i, 1).select(KEYS)
                    values = [pa.array([x], pa.int64()) for x in (first, shortest, longest)]
                    codes = pa.array([hashes[a + first : a + last].tobytes()], pa.binary())
                    yield pa.RecordBatch.from_arrays([*own.columns, *values, codes], names=[*KEYS, "first", "shortest", "longest", "codes"])

    def solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                period, start, stop = matching_stretches(np.frombuffer(row["codes"], dtype=np.uint64), row["longest"])
                served = np.flatnonzero(period >= row["shortest"])
                keys = [pa.array([row[c]] * len(served), pa.int64()) for c in KEYS]
                columns = [pa.array(x[served]) for x in (period, start + row["first"], stop + row["first"])]
                yield pa.RecordBatch.from_arrays([*keys, *columns], names=[*KEYS, "period", "start", "stop"])

    tiles = texts.where(~short).select(*KEYS, "text").mapInArrow(cut, "doc_id long, text_key long, first long, shortest long, longest long, codes binary")
    far = tiles.repartition("text_key", "first", "shortest").mapInArrow(solve_tiles, f"doc_id long, text_key long, {PIECE}")
    return near.unionByName(texts.where(~short), allowMissingColumns=True), far


def stitch(pieces: DataFrame, least_words: int, least_repeats: int) -> DataFrame:
    """Join overlapping pieces of each document and period to runs; ``runs`` of a document are ordered by start, then period."""
    along = Window.partitionBy(*KEYS, "period").orderBy("start", "stop")
    reached = F.max("stop").over(along.rowsBetween(Window.unboundedPreceding, -1))
    parted = pieces.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("long"))
    whole = parted.withColumn("run", F.sum("new").over(along)).groupBy(*KEYS, "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    length = F.col("stop") - F.col("start") + F.col("period")
    runs = whole.select(*KEYS, F.struct("start", length.alias("length"), "period").alias("run"))
    enough = F.col("run.length") >= F.greatest(F.lit(least_words), least_repeats * F.col("run.period"))
    return runs.where(enough).groupBy(*KEYS).agg(F.sort_array(F.collect_list("run")).alias("runs"))


def collapse(found: DataFrame) -> DataFrame:
    """Add ``collapsed``: the words of ``text`` with one space between them, less those that repeat the first period of a run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, texts = batch.slice(at, 256), []
                for text, runs in zip(part.column("text"), part.column("runs"), strict=True):
                    words = text.as_py().encode().split()
                    drop = np.zeros(len(words) + 1, dtype=np.int64)
                    for r in runs.as_py() or ():
                        drop[r["start"] + r["period"]] += 1
                        drop[r["start"] + r["length"]] -= 1
                    if drop.any():
                        words = [words[i] for i in np.flatnonzero(np.cumsum(drop)[:-1] == 0).tolist()]
                    texts.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("runs"), pa.array(texts, pa.string())], names=["doc_id", "runs", "collapsed"])

    kind = "array<struct<start:long,length:long,period:long>>"
    return found.select("doc_id", "text", F.col("runs").cast(kind)).mapInArrow(run, f"doc_id long, runs {kind}, collapsed string")


def periodic_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS,
    least_repeats: int = LEAST_REPEATS, tile_words: int = TILE_WORDS,
) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row.

    A run is a stretch of words with smallest period ``period`` that no neighbouring word extends, of at least ``least_words``
    words and ``least_repeats`` (four or more) periods. ``runs`` gives the number of its first word, its length and its
    period. Words are separated by ASCII white space and compared exactly. ``collapsed`` keeps the first period of each
    run. Null and empty texts have no runs and an empty ``collapsed``; repeated rows are each returned; other columns are
    ignored.
    """
    if least_repeats < 4:
        raise ValueError("runs of fewer than four periods are not found")
    if tile_words < 64:
        raise ValueError("tiles of fewer than 64 words are too short to overlap")
    work = Workspace(docs.sparkSession)
    described, far = find_pieces(_texts(docs, id_col, text_col), tile_words)
    described = work.write_parquet(described, "texts")
    pieces = described.select(*KEYS, F.explode(F.arrays_zip("periods", "starts", "stops")).alias("piece")).select(
        *KEYS, F.col("piece.periods").alias("period"), F.col("piece.starts").alias("start"), F.col("piece.stops").alias("stop")
    )
    runs = stitch(pieces.unionByName(far), least_words, least_repeats)
    # Texts in which nothing repeats stay where they are.
    plain = F.coalesce(F.size("periods") == 0, F.lit(False))
    some = described.where(~plain).alias("a").join(
        runs.alias("b"), F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.text_key") == F.col("b.text_key")), "left"
    )
    return collapse(described.where(plain).select("doc_id", "text", F.lit(None).alias("runs")).unionByName(some.select("a.doc_id", "text", "runs"))).withColumn(
        "runs", F.coalesce("runs", F.array().cast("array<struct<start:long,length:long,period:long>>"))
    )


def most_repeated(runs: Column) -> Column:
    """The run with most repeats of its period; of equals the first. Null where there is none."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(runs, F.try_element_at(runs, F.lit(1)), lambda best, run: F.when(more(run, best), run).otherwise(best))


def with_digests(found: DataFrame) -> DataFrame:
    """What :func:`periodic_runs` returns, told by numbers and digests instead of lists and texts."""
    line = lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")])
    listed = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    best = F.col("best")
    return found.withColumn("best", most_repeated(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
