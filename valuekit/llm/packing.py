"""Packing tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared lengths, as
attention stays within a document). Pieces are dealt at random to blocks of bounded size; within a block
the longest go first, each to the open sequence that holds it under every capacity and scores best: the
smallest weighted norm of what would be left (``norm``), or the largest weighted dot product of the
piece's needs and what is left (``dot``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuekit.llm.wordtokens import tokenizer_file, word_tokens
from valuekit.tables import read_table
from valuekit.workspace import Workspace

SEQUENCE_TOKENS = 4096
BLOCK_PIECES = 20_000
#: Tokens decide; documents and attention cost break ties between sequences that are equally full.
WEIGHTS = (1.0, 1e-3, 1e-3)
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
    size: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Each text's ids and its end id, cut every ``size`` tokens: ``doc_id, piece, start, length, ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text is one piece with the end id.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokens(tokenizer_path).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                part = batch.slice(at, 256)
                for doc, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    ids = encode(text.as_py() or "") + end
                    for k, a in enumerate(range(0, len(ids), 4 * size)):
                        piece = ids[a : a + 4 * size]
                        rows.append((doc, k, a // 4, len(piece) // 4, piece))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(cut, PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``capacity`` is tokens, documents and attention cost."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    left, names = np.empty((3, len(lengths))), np.empty(len(lengths), dtype=np.int64)
    n_open = made = 0
    least = lengths.min(initial=1)
    for i in order.tolist():
        length = float(lengths[i])
        need = np.array([length / capacity[0], 1 / capacity[1], length * length / capacity[2]])
        rest = left[:, :n_open] - need[:, None]
        score = (weights[:, None] * rest**2).sum(0) if rule == "norm" else -(weights * need) @ left[:, :n_open]
        score[(rest < -1e-12).any(0)] = np.inf
        at = int(score.argmin()) if n_open else 0
        if not n_open or score[at] == np.inf:
            if (need > 1 + 1e-12).any():
                raise ValueError(f"a piece of {int(length)} tokens exceeds an empty sequence")
            at, n_open = n_open, n_open + 1
            left[:, at], names[at], made = 1.0, made, made + 1
        bins[i], offsets[i] = names[at], round((1 - left[0, at]) * capacity[0])
        left[:, at] -= need
        if left[0, at] * capacity[0] < least - 1e-6 or left[1, at] * capacity[1] < 1 - 1e-6:
            n_open -= 1  # full: the last open one takes its place
            left[:, at], names[at] = left[:, n_open], names[n_open]
    return bins, offsets


def pack(
    pieces: DataFrame, n_pieces: int, max_tokens: int = SEQUENCE_TOKENS, max_documents: int | None = None,
    max_attention: int | None = None, weights: tuple[float, float, float] = WEIGHTS, rule: str = "norm",
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with columns ``doc_id, piece, length``.

    ``n_pieces`` is their number; it sets how many blocks there are. Without limits of their own, document
    count and attention cost are bounded by what ``max_tokens`` allows anyway. Columns named like the added
    ones are replaced. Repeated rows are packed each; an empty table stays empty.
    """
    capacity = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens**2], dtype=float)
    blocks = max(1, round(n_pieces / BLOCK_PIECES))
    pieces = pieces.drop("sequence_id", "offset", "block")
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def place(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(block["length"].to_numpy(), capacity, np.array(weights), rule)
        return block.drop(columns="block").assign(sequence_id=bins + (int(key[0]) << 32), offset=offsets)

    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    return dealt.groupBy("block").applyInPandas(place, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Pack whole documents; ``ids_crc32`` tells what each piece holds. See :func:`token_pieces` and :func:`pack`."""
    pieces = token_pieces(docs, tokenizer_path, end_id)
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    kept = Workspace(docs.sparkSession).write_parquet(slim, "pieces")
    return pack(kept, kept.count())


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens, each document followed by id 1."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
