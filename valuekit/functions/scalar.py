"""Column expressions. All are built-in Spark functions, so they run inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest prime below 2**31, the modulus of the keyed split.
SPLIT_MODULUS = 2147483647
# Multiplier of the keyed split's hash (the MINSTD generator's constant).
SPLIT_MULTIPLIER = 48271


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(c: Column | str) -> Column:
    """The value where it is finite, otherwise null."""
    c = col_of(c)
    return F.when(is_finite(c), c)


def truncate_to_int(c: Column | str) -> Column:
    """Integer part of a number or numeric text, truncated toward zero.

    Text goes through double first, so ``'1990.0'`` gives 1990. NaN, infinite, unparsable and
    out-of-range values give null instead of an error.
    """
    c = col_of(c)
    return c.try_cast("double").try_cast("int")


def age_guarded(year: Column | str, as_of: int = 2024) -> Column:
    """Years since construction as of ``as_of``; 0 when the year is 0 (unknown), null when null."""
    y = truncate_to_int(year)
    return F.when(y == 0, F.lit(0)).otherwise(F.lit(as_of) - y).cast("int")


def age_plain(year: Column | str, as_of: int = 2024) -> Column:
    """``as_of`` minus the construction year, with no guard: a year of 0 gives ``as_of``."""
    return (F.lit(as_of) - truncate_to_int(year)).cast("int")


def smoothed_ratio(num: Column | str, den: Column | str, offset: float = 1.0) -> Column:
    """``num / (den + offset)``; null when an input is null or the divisor is zero, never an error."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double") + F.lit(float(offset)))


def residual(label: Column | str, prediction: Column | str) -> Column:
    """Actual minus predicted."""
    return col_of(label) - col_of(prediction)


def keyed_bucket(key: Column | str, seed: int = 42) -> Column:
    """Repeatable pseudo-random number in [0, 2**31 - 1) from a non-negative integer key.

    ``h = ((key mod P) * 48271 + seed) mod P`` and ``b = h * h mod P`` in exact 64-bit arithmetic;
    the result depends only on the key, never on partitioning or row order.
    """
    p = F.lit(SPLIT_MODULUS).cast("long")
    k = F.pmod(col_of(key).cast("long"), p)
    h = F.pmod(k * F.lit(SPLIT_MULTIPLIER).cast("long") + F.lit(seed).cast("long"), p)
    return F.pmod(h * h, p)


def keyed_side(key: Column | str, seed: int = 42, train_percent: int = 80) -> Column:
    """``'train'`` when the key's bucket falls in the first ``train_percent`` of 100, else ``'test'``."""
    return F.when(F.pmod(keyed_bucket(key, seed), F.lit(100)) < train_percent, F.lit("train")).otherwise(
        F.lit("test")
    )


def keyed_fold(key: Column | str, seed: int = 42, folds: int = 5) -> Column:
    """Fold number ``floor(b / 100) mod folds`` of the key's bucket."""
    return F.pmod(F.floor(keyed_bucket(key, seed) / F.lit(100)), F.lit(folds)).cast("int")


_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strict_double(c: Column | str, what: str = "value") -> Column:
    """Parse text as a double, failing the job on anything that is not a decimal number.

    Accepts the JVM's forms such as ``612000.0``, ``-1607.62`` and ``5.12E7``. Empty text and null fail too.
    """
    c = col_of(c)
    ok = c.isNotNull() & c.rlike(_NUMBER_PATTERN)
    return F.when(ok, c.try_cast("double")).otherwise(
        F.raise_error(F.concat(F.lit(f"not a number in {what}: "), F.coalesce(c, F.lit("NULL"))))
    )


def _shortest_scientific(x: Column) -> Column:
    """Shortest round-tripping ``d.ddde±NN`` text of a finite double, trying precisions 0 to 16 in turn."""

    def attempt(acc: Column, p: Column) -> Column:
        s = F.printf(F.concat(F.lit("%."), p.cast("string"), F.lit("e")), x)
        return F.coalesce(acc, F.when(s.try_cast("double") == x, s))

    return F.aggregate(F.sequence(F.lit(0), F.lit(16)), F.lit(None).cast("string"), attempt)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element ``transform``)."""
    return F.transform(F.array(value), body)[0]


def _jvm_from_digits(digits: Column, exp: Column, negative: Column) -> Column:
    """The JVM's text of ``±0.d1d2d3... × 10^(exp+1)``: plain for 1e-3 <= |x| < 1e7, else scientific."""
    nd = F.length(digits)
    int_part = F.when(nd > exp + 1, F.substr(digits, F.lit(1), exp + 1)).otherwise(F.rpad(digits, exp + 1, "0"))
    frac_part = F.when(nd > exp + 1, F.substr(digits, exp + 2)).otherwise(F.lit("0"))
    plain_pos = F.concat(int_part, F.lit("."), frac_part)
    plain_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.when(exp >= 0, plain_pos).otherwise(plain_neg)
    rest = F.when(nd > 1, F.substr(digits, F.lit(2))).otherwise(F.lit("0"))
    sci_form = F.concat(F.substr(digits, F.lit(1), F.lit(1)), F.lit("."), rest, F.lit("E"), exp.cast("string"))
    body = F.when((exp >= -3) & (exp < 7), plain).otherwise(sci_form)
    return F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), body)


def _jvm_from_scientific(sci: Column, negative: Column) -> Column:
    """Turn ``d.ddde±NN`` into the JVM's text of a double (``612000.0``, ``5.12E7``, ``1.0E-4``)."""

    def parts(s: Column) -> Column:
        mant = F.regexp_extract(s, r"^([0-9.]+)e", 1)
        digits = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), r"0+$", "")
        digits = F.when(digits == "", F.lit("0")).otherwise(digits)
        return F.struct(digits.alias("d"), F.regexp_extract(s, r"e([+-][0-9]+)$", 1).cast("int").alias("e"))

    return _let(parts(sci), lambda t: _jvm_from_digits(t["d"], t["e"], negative))


def double_text(c: Column | str) -> Column:
    """Text of a double in the JVM's style, always the shortest decimal that reads back exactly.

    The JVM's own conversion is used when it is short; long outputs (16 or more significant digits),
    where older JVMs can emit a digit too many, are replaced by the shortest round-tripping form.
    """
    x = col_of(c).cast("double")

    def text(v: Column) -> Column:
        jvm = v.cast("string")
        mant = F.regexp_extract(jvm, r"^-?([0-9.]+)", 1)
        sig = F.regexp_replace(F.regexp_replace(F.regexp_replace(mant, r"\.", ""), r"^0+", ""), r"0+$", "")
        long_form = is_finite(v) & (v != 0) & (F.length(sig) >= 16)
        short = _let(_shortest_scientific(F.abs(v)), lambda s: _jvm_from_scientific(s, v < 0))
        return F.when(long_form, short).otherwise(jvm)

    return _let(x, text)


def vector_text(values: Column | str) -> Column:
    """Dense ``[a,b,c]`` text of an array of doubles, each number as :func:`double_text` writes it."""
    arr = col_of(values)
    return F.concat(F.lit("["), F.array_join(F.transform(arr, double_text), ","), F.lit("]"))
