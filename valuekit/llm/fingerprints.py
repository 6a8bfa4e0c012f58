"""Document fingerprints that add up: sums of wide vectors hashed from paragraphs, modulo powers of two.

A paragraph's vector has lanes that identify it and lanes that count its word pairs by the bits of their
hashes. A document's fingerprint is the sum over its paragraphs. It does not depend on their order, and
paragraphs can be added or taken away without reading the rest. Equal sums mean equal paragraphs; the
counting lanes tell how much of two texts is the same. Everything runs in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuekit.tables import read_table

IDENTITY_LANES = 4
IDENTITY_BITS = 40
#: Each counting lane holds two counters, for bits k and k + 31 of the word pairs' hashes; each further 31 lanes hash once more.
COUNTING_LANES = 62
COUNTER_BITS = 31
SPACE = "[ \t-\r]+"


def _elements(paragraph: Column, words: Column) -> Column:
    """Two hashes of the paragraph, then one for each word and the word after it."""
    pairs = F.transform(words, lambda word, i: F.xxhash64(word, F.try_element_at(words, i + 2)))
    return F.concat(F.array(F.xxhash64(paragraph), F.xxhash64(paragraph, F.lit(1))), pairs)


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` and ``lanes`` of each text; ``keys`` must tell rows apart. Null counts as empty, one empty paragraph."""
    paragraphs = texts.select(*keys, F.explode(F.split(F.coalesce(text_col, F.lit("")), "\n")).alias("__paragraph"))
    # The words are a column of their own, so that they are split once and not for every pair.
    split = paragraphs.withColumn("__words", F.split("__paragraph", SPACE))
    elements = split.select(*keys, F.posexplode(_elements(F.col("__paragraph"), F.col("__words"))).alias("__at", "__h"))
    low = (1 << IDENTITY_BITS) - 1
    lanes = [
        F.sum(F.when(F.col("__at") == k // 2, F.shiftrightunsigned("__h", 24 * (k % 2)).bitwiseAND(F.lit(low))).otherwise(F.lit(0)))
        for k in range(IDENTITY_LANES)
    ]
    bits = F.lit(1 | 1 << COUNTER_BITS)
    hashed = [f"__h{j}" if j else "__h" for j in range(-(-COUNTING_LANES // COUNTER_BITS))]
    for before, after in zip(hashed, hashed[1:]):
        elements = elements.withColumn(after, F.xxhash64(before))
    counters = [F.shiftright(hashed[k // COUNTER_BITS], k % COUNTER_BITS) for k in range(COUNTING_LANES)]
    lanes += [F.count(F.lit(1))] + [F.sum(counter.bitwiseAND(bits)) for counter in counters]
    names = [f"__lane_{k}" for k in range(len(lanes))]
    summed = elements.groupBy(*keys).agg(*[lane.alias(name) for lane, name in zip(lanes, names, strict=True)])
    kept = [F.col(c).bitwiseAND(F.lit(low)) if k < IDENTITY_LANES else F.col(c) for k, c in enumerate(names)]
    return summed.select(*keys, F.array(*kept).alias("lanes"))


def _modulo(lanes: Column) -> Column:
    low = F.lit((1 << IDENTITY_BITS) - 1)
    return F.transform(lanes, lambda x, i: F.when(i < IDENTITY_LANES, x.bitwiseAND(low)).otherwise(x))


def with_paragraphs(lanes: Column, more: Column) -> Column:
    """The fingerprint of a document and the paragraphs that ``more`` is the fingerprint of."""
    return _modulo(F.zip_with(lanes, more, lambda a, b: a + b))


def without_paragraphs(lanes: Column, some: Column) -> Column:
    """The fingerprint of a document without some of its paragraphs."""
    return _modulo(F.zip_with(lanes, some, lambda a, b: a - b))


def as_text(lanes: Column) -> Column:
    return F.array_join(F.transform(lanes, lambda x: F.lower(F.hex(x))), "-")


def _signed(lanes: Column) -> Column:
    """Counters as sums of +1 and -1, so that unlike texts cancel out."""
    n, low = lanes[IDENTITY_LANES], F.lit((1 << COUNTER_BITS) - 1)
    counters = F.slice(lanes, IDENTITY_LANES + 2, COUNTING_LANES)
    both = F.concat(
        F.transform(counters, lambda x: x.bitwiseAND(low)), F.transform(counters, lambda x: F.shiftright(x, COUNTER_BITS))
    )
    return F.transform(both, lambda x: (2 * x - n).cast("double"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word pairs that two texts have in common, from 0 to 1; 1 for equal fingerprints."""
    x, y = _signed(a), _signed(b)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, v: s + v)
    dot = total(F.zip_with(x, y, lambda p, q: p * q))
    size = total(F.zip_with(x, y, lambda p, q: p * p + q * q))
    return F.when(a == b, 1.0).when(size == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), 2 * dot / size)))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text, and the text with its last third replaced by the beginning of the next document.

    Documents follow each other by descending id, null ids last, rows of one id by a hash of their text; after the
    last comes the first. They are sorted within ranges of ids, and each range also gets the first row of the next.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    """
    ranges = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # Ranges hold about as many ids each, however the ids are spread; rows without an id are dealt by hash.
    cuts = rows.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or []
    above = F.size(F.filter(F.lit(sorted(set(cuts))).cast("array<bigint>"), lambda cut: cut >= F.col("doc_id")))
    unnamed = F.shiftright(F.xxhash64("text"), 54).cast("int") + 512
    place = F.when(F.col("doc_id").isNull(), unnamed).otherwise(above - len(cuts) - 1)
    order = F.struct(F.col("doc_id").isNull().alias("x"), F.bitwise_not("doc_id").alias("y"), F.xxhash64("text").alias("z"))
    ranged = rows.select(place.alias("range"), F.lit(False).alias("next_range"), order.alias("order"), "doc_id", "text")

    # At most one row for each range: the first of the next range, or of all. Ranges are put in order without their texts.
    along = Window.orderBy("range")
    last = F.max("range").over(along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    before = ranged.select("range").distinct().withColumn("before", F.coalesce(F.lag("range").over(along), last))
    firsts = ranged.groupBy("range").agg(F.min_by(F.struct("order", "doc_id", "text"), "order").alias("first"))
    borrowed = firsts.join(F.broadcast(before), "range").select(F.col("before").alias("range"), F.lit(True).alias("next_range"), "first.*")

    inside = Window.partitionBy("range").orderBy("next_range", "order")
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    paired = ranged.union(borrowed).select(
        "range", F.row_number().over(inside).alias("at"), "next_range", "doc_id", "text", F.coalesce(F.lead("text").over(inside), F.lit("")).alias("next")
    )
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next", F.lit(1), third))
    both = paired.select("range", "at", "next_range", "doc_id", n.cast("long").alias("n_chars"), "text", edited.alias("edited")).select(
        "range", "at", "next_range", "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("side", "text"),
    )
    keys = ["range", "at", "next_range", "doc_id", "n_chars", "edited_sha256"]
    sides = fingerprints(both, [*keys, "side"]).groupBy(*keys).agg(
        *[F.max(F.when(F.col("side") == k, F.col("lanes"))).alias(name) for k, name in enumerate(("own", "changed"))]
    )
    following = F.lead("own").over(Window.partitionBy("range").orderBy("at"))
    return sides.withColumn("following", following).where("NOT next_range").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def fingerprints_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how near each is to an edit of itself and to the next document."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
