"""Row-level and projection operators: deduplication, defaults, casts, renames and column checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuekit.functions.scalar import truncate_to_int


class MissingColumnsError(ValueError):
    """Raised once with every required column that a table lacks."""

    def __init__(self, missing: list[str], stage: str = "stage"):
        self.missing = missing
        super().__init__(f"{stage} is missing required columns: {', '.join(missing)}")


def dedup_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct whole row; nulls compare equal. Aggregates map-side before shuffling."""
    return df.dropDuplicates()


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace nulls (and NaN in floating columns) per column; column types are kept.

    Columns named in ``defaults`` but absent from ``df`` are ignored.
    """
    present = {c.lower(): c for c in df.columns}
    exprs = []
    wanted = {k.lower(): v for k, v in defaults.items()}
    types = dict(df.dtypes)
    for c in df.columns:
        if c.lower() not in wanted:
            exprs.append(F.col(c))
            continue
        value = wanted[c.lower()]
        col = F.col(c)
        if types[c] in ("double", "float"):
            filled = F.when(col.isNull() | F.isnan(col), F.lit(value).cast(types[c])).otherwise(col)
        else:
            filled = F.coalesce(col, F.lit(value).cast(types[c]))
        exprs.append(filled.alias(c))
    del present
    return df.select(*exprs)


def drop_columns(df: DataFrame, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Remove columns by name, ignoring names that are absent."""
    return df.drop(*cols)


def cast_to_int(df: DataFrame, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Cast columns to int, truncating fractions; unparsable, NaN or out-of-range values become null."""
    wanted = {c.lower() for c in cols}
    return df.select(
        *[truncate_to_int(c).alias(c) if c.lower() in wanted else F.col(c) for c in df.columns]
    )


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, rejecting names that would collide."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"lower-casing column names makes duplicates: {df.columns}")
    return df.toDF(*lowered)


def rename_positional(df: DataFrame, names: list[str] | tuple[str, ...]) -> DataFrame:
    """Rename all columns by position."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def require_columns(df: DataFrame, cols: list[str] | tuple[str, ...], stage: str = "stage") -> None:
    """Fail once, naming every column of ``cols`` missing from ``df`` (names match regardless of case)."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in cols if c.lower() not in present]
    if missing:
        raise MissingColumnsError(missing, stage)


def select_required(
    df: DataFrame, cols: list[str] | tuple[str, ...], keep_rest: bool = False, stage: str = "stage"
) -> DataFrame:
    """Check that ``cols`` exist (any case), then project them in the given order and spelling."""
    require_columns(df, cols, stage)
    by_lower = {c.lower(): c for c in df.columns}
    chosen = [F.col(by_lower[c.lower()]).alias(c) for c in cols]
    if keep_rest:
        wanted = {c.lower() for c in cols}
        chosen += [F.col(c) for c in df.columns if c.lower() not in wanted]
    return df.select(*chosen)


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Project the integer and floating columns (``numeric``) or the string columns (``text``), in order."""
    if kind == "numeric":
        keep = [
            f.name
            for f in df.schema.fields
            if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType))
        ]
    elif kind == "text":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    else:
        raise ValueError(f"kind must be 'numeric' or 'text', not {kind!r}")
    return df.select(*keep)


def head_rows(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (all columns when omitted), ascending with nulls first.

    Runs as a top-k: each partition keeps its own best ``n`` rows before one small merge.
    """
    cols = order_by if order_by is not None else df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def to_numeric(df: DataFrame, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Parse text columns strictly as doubles; any non-number fails the job."""
    from valuekit.functions.scalar import strict_double

    wanted = set(cols)
    return df.select(*[strict_double(c, c).alias(c) if c in wanted else F.col(c) for c in df.columns])
