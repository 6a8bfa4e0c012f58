"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a table that is written and read again as the next
stage's ``docs``. Filtering stages return the rows they keep with all columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuekit.llm import copies, language, neardup, packing, quality
from valuekit.llm.wordtokens import tokenizer_file
from valuekit.tables import read_table
from valuekit.workspace import Workspace


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without a letter, or as likely in one as in another.

    Where no document names its language, only those without a letter go.
    """
    model = language.train_languages(docs)
    if not model.families:
        return docs.where(language.has_letter(F.col("text")))
    found = language.identify_languages(docs, model, docs.columns, names=("__language", "__sure"))
    return found.where(F.col("__sure") >= language.LEAST_SCORE).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model takes for junk."""
    model = quality.train_quality(docs, read_table(spark, data_dir, "labels"))
    scored = quality.score_quality(docs, model, docs.columns, name="__quality")
    return scored.where(F.col("__quality") >= quality.THRESHOLD).drop("__quality")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that are equal but for the case of A to Z, keep the one with the largest id."""
    return copies.without_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by similar word shingles, keep the one with the smallest id."""
    return neardup.without_near_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of at most 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs, work = read_table(spark, data_dir, "documents"), Workspace(spark)
    for i, (_, stage) in enumerate(STAGES):
        docs = work.write_parquet(stage(spark, docs, data_dir), f"stage-{i}")
    return docs
