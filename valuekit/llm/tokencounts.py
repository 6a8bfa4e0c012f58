"""Document lengths from flat token files that have no index.

A file is a row of fixed-width token ids in which each document ends with a separator. Files are read in
blocks of bounded size; each block is searched for separators in one vectorised pass. A prefix scan over the
blocks then tells each how many documents ended before it and where the last of them did, so a document that
spans blocks is counted once and in full. The scan has two levels and no task sees all blocks of a large file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuekit.llm.wordtokens import word_tokens

BLOCK_TOKENS = 4 << 20
SEGMENT_BLOCKS = 4096
BLOCK_SCHEMA = "path string, block long, ends array<long>, closed boolean"


def find_separators(files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Positions of the separators in each block of the files given by ``path`` (a URI) and ``length`` in bytes.

    Where a file does not end with a separator, its length counts as one more end, and ``closed`` is false.
    """
    width = np.dtype(dtype).itemsize

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        for batch in batches:
            for row in batch.to_pylist():
                first = row["block"] * block_tokens
                store, path = FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as source:
                    source.seek(first * width)
                    tokens = np.frombuffer(source.read(block_tokens * width), dtype=dtype)
                ends = np.flatnonzero(tokens == separator) + first
                total = row["length"] // width
                closed = not (first + len(tokens) == total and tokens[-1] != separator)
                ends = ends if closed else np.append(ends, total)
                yield pa.RecordBatch.from_pylist(
                    [{"path": row["path"], "block": row["block"], "ends": ends, "closed": closed}],
                    schema=pa.schema([("path", pa.string()), ("block", pa.int64()), ("ends", pa.list_(pa.int64())), ("closed", pa.bool_())]),
                )

    blocks = files.where(F.col("length") >= width).select(
        "path", "length", F.explode(F.sequence(F.lit(0), F.floor((F.floor(F.col("length") / width) - 1) / block_tokens))).alias("block")
    )
    return blocks.repartition("path", "block").mapInArrow(scan, BLOCK_SCHEMA)


def stitch(blocks: DataFrame) -> DataFrame:
    """One row per document: ``path``, ``document`` (from 0), ``start``, ``n_tokens`` without separator, ``closed``."""
    segment = F.floor(F.col("block") / SEGMENT_BLOCKS).alias("segment")
    own = blocks.select("path", "block", segment, "ends", "closed", F.size("ends").alias("n"), F.array_max("ends").alias("last"))

    def before(by: list[str], order: str) -> list:
        past = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum("n").over(past), F.lit(0)), F.coalesce(F.max("last").over(past), F.lit(-1))]

    inner = before(["path", "segment"], "block")
    outer = before(["path"], "segment")
    within = own.withColumns({"n_in": inner[0], "last_in": inner[1]})
    segments = own.groupBy("path", "segment").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    carried = segments.select("path", "segment", outer[0].alias("n_out"), outer[1].alias("last_out"))
    placed = within.join(carried, ["path", "segment"]).select(
        "path", "closed", "ends", (F.col("n_in") + F.col("n_out")).alias("first"),
        F.greatest("last_in", "last_out").alias("last"), "n",
    )
    previous = F.when(F.col("at") == 0, F.col("last")).otherwise(F.try_element_at("ends", F.col("at")))
    return (
        placed.select("*", F.posexplode("ends").alias("at", "end"))
        .withColumn("start", previous + 1)
        .select(
            "path", (F.col("first") + F.col("at")).alias("document"), "start",
            (F.col("end") - F.col("start")).alias("n_tokens"), (F.col("closed") | (F.col("at") < F.col("n") - 1)).alias("closed"),
        )
    )


def count_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Document lengths of all ``*.bin`` files in a folder; an empty file or folder has no documents. See :func:`stitch`."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder).select("path", "length")
    return stitch(find_separators(files, separator, dtype, block_tokens))


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, separator: int, dtype: str = "<u2") -> DataFrame:
    """Write each partition's texts to a ``*.bin`` file of token ids below a folder given as a URI.

    Every text is followed by the separator; null and empty texts have no other id. Returns ``doc_id``, the file's ``name``
    and the number of the ``document`` in it. Repeated rows are written each.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        encode, end = word_tokens(tokenizer_path).encode, np.array([separator], dtype=dtype).tobytes()
        name, at = f"{uuid.uuid4().hex}.bin", 0  # an attempt that fails leaves a file that no row names
        store, path = FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                for text in batch.column(1):
                    out.write(np.frombuffer(encode(text.as_py() or ""), dtype="<u4").astype(dtype).tobytes() + end)
                n = batch.num_rows
                columns = [batch.column(0), pa.array([name] * n), pa.array(range(at, at + n), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "name", "document"])
                at += n

    return docs.select("doc_id", "text").mapInArrow(write, "doc_id long, name string, document long")
