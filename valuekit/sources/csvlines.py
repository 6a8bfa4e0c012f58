"""Reading CSV files that arrive as tables of text lines ``(file, line number, line)``.

Each file's first line is its header; every other line is a record. Fields are split with built-in
regular-expression functions on the executors (see :mod:`valuekit.functions.csvtext`). A record
whose field count differs from its header's is set aside with its file and line number instead of
being read into the wrong columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuekit.operators.joins import checked_broadcast
from valuekit.functions.csvtext import split_fields
from valuekit.functions.scalar import strict_double

# Declared types of the assessment export's columns; all others are text.
SNAPSHOT_TYPES = {
    "ROLL_YEAR": "int",
    "ROLL_NUMBER": "bigint",
    "ASSESSED_VALUE": "double",
    "RE_ASSESSED_VALUE": "double",
    "NR_ASSESSED_VALUE": "double",
    "FL_ASSESSED_VALUE": "double",
    "YEAR_OF_CONSTRUCTION": "double",
    "LAND_SIZE_SM": "double",
    "LAND_SIZE_SF": "double",
    "LAND_SIZE_AC": "double",
}


def header_names(lines: DataFrame, file_col: str, line_no_col: str, line_col: str) -> list[str]:
    """Column names of the files' headers, in first-seen order across files.

    Only the distinct header lines reach the driver (one per layout, not per file or record).
    """
    rows = (
        lines.filter(F.col(line_no_col) == 1)
        .groupBy(F.col(line_col).alias("h"))
        .agg(F.min(file_col).alias("first_file"))
        .orderBy("first_file")
        .select(split_fields(F.col("h")).alias("names"))
        .collect()
    )
    names: list[str] = []
    for r in rows:
        for n in r["names"]:
            if n is not None and n not in names:
                names.append(n)
    return names


def read_csv_lines(
    lines: DataFrame,
    types: dict[str, str] | None = None,
    suffix: str | None = ".csv",
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> tuple[DataFrame, DataFrame]:
    """Parse the records of every file into ``(records, quarantine)``.

    ``records`` has the file column, the line number and one column per header name, as written,
    typed by ``types`` (others text; a field that does not parse as its type is null).
    ``quarantine`` holds malformed lines with their file, line number, text and field counts.
    Files whose name does not end with ``suffix`` are skipped.
    """
    types = types or {}
    src = lines
    if suffix:
        src = src.filter(F.col(file_col).endswith(suffix))
    names = header_names(src, file_col, line_no_col, line_col)
    headers = src.filter(F.col(line_no_col) == 1).select(
        F.col(file_col).alias("__file"), split_fields(F.col(line_col)).alias("__hdr")
    )
    headers = checked_broadcast(headers)  # one row per file: the lines are not shuffled to meet it
    body = src.filter(F.col(line_no_col) > 1).withColumn("__fields", split_fields(F.col(line_col)))
    joined = body.join(headers, body[file_col] == headers["__file"]).drop("__file")
    ok = F.size("__fields") == F.size("__hdr")
    good = joined.filter(ok)

    def field(name: str):
        pos = F.array_position(F.col("__hdr"), F.lit(name))
        raw = F.when(pos > 0, F.element_at(F.col("__fields"), pos.cast("int")))
        t = types.get(name)
        return (raw.try_cast(t) if t else raw).alias(name)

    records = good.select(F.col(file_col), F.col(line_no_col), *[field(n) for n in names])
    quarantine = joined.filter(~ok).select(
        F.col(file_col),
        F.col(line_no_col),
        F.col(line_col),
        F.size("__fields").alias("fields"),
        F.size("__hdr").alias("expected"),
    )
    return records, quarantine


def prediction_shards(
    lines: DataFrame, path_col: str = "path", line_no_col: str = "line_no", line_col: str = "line", keep_guard: bool = False
) -> DataFrame:
    """Records of every ``part-*`` prediction file, fields named by position and kept as text.

    Each file's first line is its header and is skipped; a record without exactly three fields
    fails the job. Checks that fail the job carry the record test inside their own condition, so
    they hold whatever order the optimizer evaluates predicates in; ``keep_guard`` keeps that test
    as the column ``__rec`` for later checks.
    """
    name = F.element_at(F.split(F.col(path_col), "/"), -1)
    is_record = name.startswith("part-") & (F.col(line_no_col) > 1)
    fields = split_fields(F.col(line_col))
    bad = F.concat(F.lit("prediction record without three fields: "), F.col(path_col), F.lit(":"), F.col(line_no_col).cast("string"))
    checked = F.when(is_record & (F.size(fields) != 3), F.raise_error(bad)).when(is_record, fields)
    out = lines.select(path_col, line_no_col, checked.alias("__f"), is_record.alias("__rec")).filter(F.col("__rec"))
    cols = [
        path_col,
        line_no_col,
        F.col("__f")[0].alias("features"),
        F.col("__f")[1].alias("re_assessed_value"),
        F.col("__f")[2].alias("prediction"),
    ]
    if keep_guard:
        cols.append("__rec")
    return out.select(*cols)


def review_predictions(shards: DataFrame, path_col: str = "path") -> DataFrame:
    """Shards with the run (the folder above each file), strictly parsed numbers and residuals.

    ``shards`` should carry the ``__rec`` guard of :func:`prediction_shards`.
    """
    guard = F.col("__rec") if "__rec" in shards.columns else F.lit(True)
    label = F.when(guard, strict_double("re_assessed_value", "re_assessed_value"))
    pred = F.when(guard, strict_double("prediction", "prediction"))
    return shards.select(
        path_col,
        "line_no",
        F.element_at(F.split(F.col(path_col), "/"), -2).alias("run"),
        "features",
        # Reads the prediction too, so that a malformed one fails jobs that use only the label.
        F.when(F.hash(pred) >= F.lit(-(1 << 31)), label).alias("re_assessed_value"),
        pred.alias("prediction"),
    ).withColumn("residual", F.col("re_assessed_value") - F.col("prediction"))
