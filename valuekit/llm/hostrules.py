"""Quality rules judged by host: a site whose pages mostly fail is dropped as a whole.

Every text is measured in one scan. Failures of each rule are added up by host. A host with few pages says little
about itself, so its failure rate is shrunk towards the usual one: a beta prior is fitted to the rates of all hosts,
and the host's pages update it. Verdicts are joined back to the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuekit.llm.linear import carry_scores
from valuekit.llm.textscan import IS_SPACE, mix, ngram_hashes, span_hashes, word_spans
from valuekit.tables import read_table
from valuekit.workspace import Workspace

WINDOW = 8
#: A host goes when more than this share of its pages is expected to fail one of the rules.
HOST_LIMIT = 0.5
SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_BREAK = np.arange(256) == 10
#: All bytes but the later ones of a character.
_BEGINS = (np.arange(256) & 0xC0) != 0x80
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def rules() -> dict[str, Column]:
    """What a page fails by. The first two also drop the page itself."""
    n, share = F.col("n_words"), lambda c, percent: 100 * F.col(c) > percent * F.col("n_words")
    return {
        "few_words": n < 20,
        "repeated_words": share("n_repeat_words", 30),
        "symbols": share("n_symbols", 10),
        "word_length": (F.col("word_chars") < 3 * n) | (F.col("word_chars") > 10 * n),
        "repeated_lines": 100 * F.col("n_dup_lines") > 30 * F.col("n_lines"),
    }


def _sums(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many marks lie between each bound and the next."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[bounds])


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs more than once, and whether it occurred before."""
    _, first, which, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return counts[which] > 1, first[which] != np.arange(len(keys))


def measure(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The numbers that rules look at, for each text, in the order of MEASURES."""
    starts, ends, words = word_spans(data, bounds)
    written = ~IS_SPACE[data]
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(words))
    # A window belongs to a text if its last word does.
    windows = ngram_hashes(span_hashes(data, starts, ends, lower=False), WINDOW)
    at = np.flatnonzero(text[: len(windows)] == text[WINDOW - 1 :][: len(windows)])
    at = at[_repeated(mix(windows[at] + mix(text[at])))[0]]
    change = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + WINDOW, -1)

    line_starts, line_ends, lines = word_spans(data, bounds, _IS_BREAK)
    seen = np.concatenate([[0], np.cumsum(written, dtype=np.int64)])
    full = seen[line_ends] > seen[line_starts]
    own = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(lines))[full]
    again = np.zeros(len(full), dtype=bool)
    again[full] = _repeated(mix(span_hashes(data, line_starts[full], line_ends[full], lower=False) + mix(own)))[1]
    return [
        np.diff(words), _sums(written & _BEGINS[data], bounds), _sums(_IS_SYMBOL[data], bounds),
        _sums(full, lines), _sums(again, lines), _sums(np.cumsum(change[:-1]) > 0, words),
    ]


def measure_texts(docs: DataFrame, carried: list[str], text_col: str = "text") -> DataFrame:
    """``carried`` columns of every row and the MEASURES of its whole text; null and empty texts have zeros.

    Words are separated by ASCII white space and compared exactly; a line counts if it has a word.
    """

    def score(data: np.ndarray, bounds: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(x, pa.int64()) for x in measure(data, bounds)]

    return carry_scores(docs, text_col, carried, ", ".join(f"{c} long" for c in MEASURES), score)


def beta_priors(hosts: DataFrame, names: list[str]) -> dict[str, tuple[float, float]]:
    """For each rule the two parameters of the beta distribution that its hosts' failure rates suggest.

    ``hosts`` has ``n`` pages and ``failed_<rule>`` for each host. The spread of rates beyond what chance gives pages of
    equal quality sets how much a host's own pages count. Only sums over all hosts reach the driver.
    """
    n = F.col("n")
    sums = [F.count(F.lit(1)).alias("hosts"), F.sum("n").alias("pages"), F.sum(n.cast("double") * n).alias("squares")]
    for c in names:
        failed = F.col(f"failed_{c}")
        sums += [F.sum(failed).alias(f"{c}_sum"), F.sum(failed.cast("double") * failed / n).alias(f"{c}_squares")]
    total = hosts.agg(*sums).first()
    priors = {}
    for c in names:
        pages = total["pages"] or 0
        mean = (total[f"{c}_sum"] + 0.5) / (pages + 1) if pages else 0.5
        spread = (total[f"{c}_squares"] - total[f"{c}_sum"] ** 2 / pages) / (mean * (1 - mean)) if pages else 0.0
        chance = total["hosts"] - 1
        most = pages - total["squares"] / pages - chance if pages else 0.0
        alike = min(max((spread - chance) / most, 1e-3), 0.5) if most > 0 else 1e-3
        size = 1 / alike - 1
        priors[c] = (mean * size, (1 - mean) * size)
    return priors


def judge_hosts(measured: DataFrame, host_col: str, work: Workspace, limit: float = HOST_LIMIT) -> DataFrame:
    """One row for each host: its pages, its shrunk failure rate by each rule, and whether it ``host_failed``.

    A host with a third of all pages is added up within tasks first. Rows without a host belong to none.
    """
    failing = rules()
    failed = [F.sum(F.coalesce(rule, F.lit(False)).cast("long")).alias(f"failed_{c}") for c, rule in failing.items()]
    known = measured.where(F.col(host_col).isNotNull())
    hosts = work.write_parquet(known.groupBy(F.col(host_col).alias("host")).agg(F.count(F.lit(1)).alias("n"), *failed), "host_counts")
    priors = beta_priors(hosts, list(failing))
    rates = {f"rate_{c}": (F.col(f"failed_{c}") + a) / (F.col("n") + a + b) for c, (a, b) in priors.items()}
    worst = F.greatest(*rates.values())
    return hosts.withColumns(rates).withColumn("host_failed", worst > limit)


def apply_host_rules(docs: DataFrame, carried: list[str], host_col: str, text_col: str = "text") -> DataFrame:
    """``carried`` columns, MEASURES, ``base_failed`` and ``kept`` for every row.

    A page goes if it fails a base rule itself, or if its host failed. A null host has no verdict. Repeated rows count
    each; an empty table gives an empty result. Texts are read once; only the numbers and the host are written.
    """
    work = Workspace(docs.sparkSession)
    names = [f"__{i}" for i in range(len(carried))]  # so that no carried column clashes with a measure
    renamed = docs.select(*[F.col(c).alias(n) for c, n in zip(carried, names, strict=True)], F.col(host_col).alias("__host"), F.col(text_col).alias("__page"))
    measured = work.write_parquet(measure_texts(renamed, [*names, "__host"], "__page"), "measured")
    bad = work.write_parquet(judge_hosts(measured, "__host", work).where("host_failed").select("host", "host_failed"), "bad_hosts")
    own = rules()
    base = F.coalesce(own["few_words"] | own["repeated_words"], F.lit(False))
    return measured.join(bad, F.col("__host") == F.col("host"), "left").select(
        *[F.col(n).alias(c) for c, n in zip(carried, names, strict=True)], *MEASURES, base.alias("base_failed"),
        (~base & F.col("host_failed").isNull()).alias("kept"),
    )


def host_rules_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents by the rules, with their source as host."""
    return apply_host_rules(read_table(spark, data_dir, "documents"), ["doc_id"], "source")
