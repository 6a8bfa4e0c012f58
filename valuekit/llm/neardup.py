"""Near-duplicate documents by an exact Jaccard join on word shingles, filtered under several token orders.

Two sets that are alike enough share a token among the first few of each, whatever order all tokens are put
in. Every order used here puts tokens that one document alone holds first, so a document that is mostly its
own has nothing to look up and leaves early. What is left is looked up by its rarest shared tokens, must also
share a first token under each of the other orders, and is then compared in full.

Documents with equal sets are one node, so exact copies cost nothing more. All other pairs that pass are compared,
also within a component. Sets are compared block by block: a large group of near copies is spread over many tasks,
and each set is sent once for each block that it meets, not once for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuekit.llm.components import connected_components
from valuekit.llm.linear import carry_scores
from valuekit.llm.textscan import mix, shingle_sets, span_hashes, word_spans
from valuekit.tables import read_table
from valuekit.workspace import Workspace

SHINGLE_WORDS = 5
PERCENT = 80
#: Orders besides "rarest first" under which a pair must share a first token.
MORE_ORDERS = (1, 2)
#: About how many sets, and shingles in all, are compared at once with as many others.
BLOCK_SETS, BLOCK_SHINGLES = 128, 1 << 16


def _sets(data: np.ndarray, bounds: np.ndarray, n: int) -> Iterator[np.ndarray]:
    starts, ends, words = word_spans(data, bounds)
    return shingle_sets(span_hashes(data, starts, ends), words, n)


def _set_id(shingles: np.ndarray) -> int:
    """One number for a set: equal for equal sets."""
    return int(mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def _first(shingles: np.ndarray, share: float) -> np.ndarray:
    """The tokens of the part of the token space that is looked at first."""
    return shingles[: np.searchsorted(shingles, np.uint64(int(share * 2**64)))]


def _spread(owners: np.ndarray, tokens: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Tokens and their owners as one row for each bucket of tokens."""
    bucket = (tokens % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    owners, tokens = owners[order], tokens[order]
    found, starts = np.unique(bucket[order], return_index=True)
    ends = [*starts[1:].tolist(), len(tokens)][: len(starts)]
    cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(starts.tolist(), ends, strict=True)], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(found), cut(tokens), cut(owners)], names=["bucket", "tokens", "owners"])


def _shared(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of one bucket: owner, token and number of owners, for each token that several sets hold; by owner."""
    tokens = np.frombuffer(b"".join(group.column("tokens").to_pylist()), dtype=np.uint64)
    owners = np.frombuffer(b"".join(group.column("owners").to_pylist()), dtype=np.int64)
    order = np.lexsort((owners, tokens))
    tokens, owners = tokens[order], owners[order]
    new = np.ones(len(tokens), dtype=bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owners[1:] != owners[:-1])
    tokens, owners = tokens[new], owners[new]
    _, which, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    held = counts[which]
    several = np.flatnonzero(held > 1)
    several = several[np.argsort(owners[several], kind="stable")]
    return owners[several], tokens[several], held[several]


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and n + 1 bounds."""
    sizes = pc.list_value_length(column).to_numpy()
    return pc.list_flatten(column).to_numpy(), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _common(tokens: tuple[np.ndarray, np.ndarray], a: tuple[int, int], b: tuple[int, int]) -> np.ndarray:
    """How many tokens each of the sets from a[0] to a[1] has in common with each of those from b[0] to b[1]."""
    values, ptr = tokens
    sides = [(values[ptr[i] : ptr[j]], np.repeat(np.arange(j - i), np.diff(ptr[i : j + 1])), j - i) for i, j in (a, b)]
    both = np.intersect1d(sides[0][0], sides[1][0])
    same = np.zeros((sides[0][2], sides[1][2]))
    for k in range(0, len(both), 4096):
        part, holds = both[k : k + 4096], []
        for own, owner, n in sides:
            at = np.minimum(np.searchsorted(part, own), len(part) - 1)
            hit = part[at] == own
            holds.append(np.zeros((n, len(part)), dtype=np.float32))
            holds[-1][owner[hit], at[hit]] = 1
        same += holds[0] @ holds[1].T
    return same


def _roots(x: np.ndarray, y: np.ndarray, n: int) -> np.ndarray:
    """The first of n nodes that each is connected to by the edges between ``x`` and ``y``."""
    root = np.arange(n)
    while True:
        low, before = np.minimum(root[x], root[y]), root.copy()
        for side in (x, y):
            np.minimum.at(root, before[side], low)
            np.minimum.at(root, side, low)
        root = root[root]
        if (root == before).all():
            return root


def _lookups(n: Column, percent: int) -> Column:
    """How many first tokens of a set of n must be looked at to miss no set that is alike enough."""
    return n - F.floor((n * percent + 99) / 100) + 1


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    A component's id is the smallest id that links lead to; ``n_links`` counts the other rows that a row links with.

    Words are lower-cased (A to Z) and split at ASCII white space. Sets link when the intersection is at least
    ``percent`` hundredths of the union. A text with fewer than n words is one shingle; one without words links
    with nothing and is its own component. Rows with equal texts link even if they repeat an id or have none;
    a null id is never a component's id unless all its ids are null. Other columns are ignored.
    """
    return _linked(docs, id_col, text_col, n, percent).select("doc_id", "n_shingles", "component_id", "n_links")


def _text_key(doc_id: Column, text: Column) -> Column:
    """Tells rows without an id apart; null for all others."""
    return F.when(doc_id.isNull(), F.xxhash64(text.cast("string")))


def _linked(docs: DataFrame, id_col: str, text_col: str, n: int, percent: int) -> DataFrame:
    """What :func:`near_copies` returns, with ``text_key``, and ``component_key``, the smallest one of the component."""
    spark = docs.sparkSession
    work = Workspace(spark)
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, (100 - percent) / 100 + 0.1)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.withColumn("text_key", _text_key(F.col("doc_id"), F.col("text")))

    def describe(data: np.ndarray, bounds: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        found = [(len(s), _set_id(s), len(_first(s, share))) for s in _sets(data, bounds, n)]
        return [pa.array(column, pa.int64()) for column in zip(*found, strict=True)]

    described = work.write_parquet(
        carry_scores(texts, "text", ["doc_id", "text_key"], "n_shingles long, set_id long, first long", describe), "sets"
    )
    classes = described.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("least_id"), F.min("text_key").alias("least_key"), F.first("n_shingles").alias("n"), F.first("first").alias("first"), F.count(F.lit(1)).alias("size")
    )

    # Sets that share enough of the first part of the token space to have a first token in common with another.
    def spread_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from valuekit.llm.textscan import slices

        for _, data, bounds in slices(batches, "text"):
            sets = [(_set_id(s), _first(s, share)) for s in _sets(data, bounds, n)]
            owners = np.repeat(np.array([i for i, _ in sets], dtype=np.int64), [len(s) for _, s in sets])
            yield _spread(owners, np.concatenate([s for _, s in sets]), buckets)

    def count_shared(group: pa.Table) -> pa.Table:
        owners, counts = np.unique(_shared(group)[0], return_counts=True)
        return pa.table({"set_id": owners, "shared": counts.astype(np.int64)})

    blobs = "bucket int, tokens binary, owners binary"
    shared = texts.select("text").mapInArrow(spread_first, blobs).groupBy("bucket").applyInArrow(count_shared, "set_id long, shared long")
    shared = shared.groupBy("set_id").agg(F.sum("shared").alias("shared"))
    looked = _lookups(F.col("n"), percent)
    left = classes.join(shared, "set_id", "left").where(F.col("first") - F.coalesce("shared", F.lit(0)) < looked)

    # All shingles of the sets that are left, and which of them several of these sets hold.
    def list_shingles(data: np.ndarray, bounds: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        sets = list(_sets(data, bounds, n))
        return [pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]

    wanted = left.select("least_id", F.when(F.col("least_id").isNull(), F.col("least_key")).alias("key"), F.col("set_id").alias("wanted"))
    chosen = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("least_id")) & F.col("text_key").eqNullSafe(F.col("key")))
    listed = carry_scores(chosen, "text", ["wanted"], "set_id long, shingles array<long>", list_shingles)
    listed = work.write_parquet(listed.where("wanted = set_id").drop("wanted").dropDuplicates(["set_id"]), "shingles")

    def spread_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("shingles").value_lengths().to_numpy(zero_copy_only=False)
            tokens = batch.column("shingles").flatten().to_numpy().view(np.uint64)
            if len(tokens):
                yield _spread(np.repeat(batch.column("set_id").to_numpy(), sizes), tokens, buckets)

    def list_shared(group: pa.Table) -> pa.Table:
        owners, tokens, held = _shared(group)
        home = owners % buckets
        order = np.argsort(home, kind="stable")
        found, starts = np.unique(home[order], return_index=True)
        ends = [*starts[1:].tolist(), len(order)][: len(starts)]
        cut = lambda x: [x[order][i:j].tobytes() for i, j in zip(starts.tolist(), ends, strict=True)]
        columns = [found, *(pa.array(cut(x), pa.binary()) for x in (owners, tokens, held))]
        return pa.table(columns, names=["home", "owners", "tokens", "held"])

    def rank(shared_tokens: pa.Table, sets: pa.Table) -> pa.Table:
        """First tokens of each set under every order: those of the set alone, which come first, are left out."""
        kinds = {"owners": np.int64, "tokens": np.uint64, "held": np.int64}
        owners, tokens, held = (np.frombuffer(b"".join(shared_tokens.column(c).to_pylist()), dtype=t) for c, t in kinds.items())
        order = np.argsort(owners, kind="stable")
        owners, tokens, held = owners[order], tokens[order], held[order]
        ids, sizes = sets.column("set_id").to_numpy(), sets.column("n").to_numpy()
        starts, ends = np.searchsorted(owners, ids), np.searchsorted(owners, ids, side="right")
        rows, kept = [], []
        for i, (size, start, end) in enumerate(zip(sizes.tolist(), starts.tolist(), ends.tolist(), strict=True)):
            look = size - (size * percent + 99) // 100 + 1 - (size - (end - start))
            if look > 0 and end > start:
                own = tokens[start:end]
                orders = [np.lexsort((own, held[start:end])), *(np.argsort(mix(own + np.uint64(k))) for k in MORE_ORDERS)]
                rows.append([end - start, *(own[o[:look]].view(np.int64) for o in orders)])
                kept.append(i)
        lists = list(zip(*rows, strict=True)) or [[]] * (len(MORE_ORDERS) + 2)
        columns = [pa.array(lists[0], pa.int64()), *(pa.array(x, pa.list_(pa.int64())) for x in lists[1:])]
        out = sets.take(pa.array(kept, pa.int64())).select(["set_id", "n", "shingles"])
        for name, column in zip(["common_n", *(f"order_{k}" for k in (0, *MORE_ORDERS))], columns, strict=True):
            out = out.append_column(name, column)
        return out

    parts = listed.mapInArrow(spread_all, blobs).groupBy("bucket").applyInArrow(
        list_shared, "home long, owners binary, tokens binary, held binary"
    )
    sets = listed.select("set_id", F.size("shingles").cast("long").alias("n"), "shingles", F.pmod("set_id", F.lit(buckets)).alias("home"))
    orders = ", ".join(f"order_{k} array<long>" for k in (0, *MORE_ORDERS))
    ranked = work.write_parquet(
        parts.groupBy("home").cogroup(sets.groupBy("home")).applyInArrow(
            rank, f"set_id long, n long, shingles array<long>, common_n long, {orders}"
        ),
        "ranked",
    )

    # "rest" counts the shared tokens from this one on: enough of them, if it is the first that a pair has in common.
    lists = work.write_parquet(
        ranked.select(F.posexplode("order_0").alias("at", "token"), "set_id", "n", "common_n").withColumn("rest", F.col("common_n") - F.col("at")),
        "lists",
    )
    # Sets are put into blocks by the token that they share with most others, so that like sets travel together.
    crowds = lists.groupBy("token").agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("shingles")).where("sets > 1")
    top = lists.join(crowds, "token").groupBy("set_id").agg(F.max(F.struct("sets", "shingles", "token")).alias("top"))
    parts_of_crowd = F.ceil(F.greatest(F.col("top.sets") / BLOCK_SETS, F.col("top.shingles") / BLOCK_SHINGLES))
    blocks = work.write_parquet(
        top.join(classes.select("set_id", "size"), "set_id").select(
            "set_id", "size", F.xxhash64("top.token", F.pmod(F.xxhash64("set_id"), parts_of_crowd)).alias("block")
        ),
        "blocks",
    )
    held = work.write_parquet(
        lists.join(blocks, "set_id").groupBy("token", "block").agg(F.max("rest").alias("rest"), F.min("n").alias("n"), F.count(F.lit(1)).alias("sets")),
        "held",
    )
    enough = F.least("x.rest", "y.rest") * (100 + percent) >= percent * (F.col("x.n") + F.col("y.n"))
    met = held.alias("x").join(held.alias("y"), "token").where("x.block < y.block OR x.block = y.block AND x.sets > 1").where(enough)
    meetings = met.select(F.col("x.block").alias("a"), F.col("y.block").alias("b")).distinct()
    meetings = work.write_parquet(meetings.withColumn("home", F.pmod(F.xxhash64("a", "b"), F.lit(buckets))), "meetings")
    guests = meetings.select(F.col("home").alias("place"), F.explode(F.array("a", "b")).alias("block")).distinct().join(blocks, "block").join(ranked, "set_id")

    def compare(meetings: pa.Table, guests: pa.Table) -> pa.Table:
        """Every pair of sets of two blocks that meet: links of each set, and the smallest set they lead to here."""
        guests = guests.sort_by([("block", "ascending"), ("set_id", "ascending")])
        ids, sizes, ns, block = (guests.column(c).to_numpy() for c in ("set_id", "size", "n", "block"))
        tokens = {c: _lists(guests.column(c)) for c in (*(f"order_{k}" for k in MORE_ORDERS), "shingles")}
        found = [np.zeros((2, 0), dtype=np.int64)]
        ends = [np.searchsorted(block, meetings.column(c).to_numpy(), side).tolist() for c in "ab" for side in ("left", "right")]
        for a, a_end, b, b_end in zip(*ends, strict=True):
            alike = np.ones((a_end - a, b_end - b), dtype=bool)
            if a == b:
                alike = np.triu(alike, 1)
            for k in MORE_ORDERS:
                if alike.any():
                    alike &= _common(tokens[f"order_{k}"], (a, a_end), (b, b_end)) > 0
            if alike.any():
                same = _common(tokens["shingles"], (a, a_end), (b, b_end))
                alike &= 100 * same >= percent * (ns[a:a_end, None] + ns[None, b:b_end] - same)
                found.append(np.array(np.nonzero(alike)) + [[a], [b]])
        x, y = np.concatenate(found, axis=1)
        links = np.bincount(x, weights=sizes[y], minlength=len(ids)) + np.bincount(y, weights=sizes[x], minlength=len(ids))
        linked, root = np.flatnonzero(links), _roots(x, y, len(ids))
        return pa.table({"a": ids[linked], "b": ids[root[linked]], "n_links": links[linked].astype(np.int64)})

    pairs = work.write_parquet(
        meetings.groupBy("home").cogroup(guests.groupBy("place")).applyInArrow(compare, "a long, b long, n_links long"), "links"
    )
    joined = connected_components(pairs.select("a", "b"), work, "linked")

    # A link between two sets is one between each document of the one and each of the other.
    linked = pairs.groupBy(F.col("a").alias("set_id")).agg(F.sum("n_links").alias("others"))
    named = classes.join(joined, F.col("set_id") == F.col("node"), "left").join(linked, "set_id", "left").select(
        "set_id", "least_id", "least_key", F.coalesce("root", "set_id").alias("root"), (F.coalesce("others", F.lit(0)) + F.col("size") - 1).alias("n_links")
    )
    smallest = named.groupBy("root").agg(F.min("least_id").alias("component_id"), F.min("least_key").alias("component_key"))
    placed = named.join(smallest, "root").select("set_id", "component_id", "component_key", "n_links")
    either = lambda found, own: F.when(F.col("n_shingles") > 0, F.col(found)).otherwise(F.col(own)).alias(found)
    return described.join(placed, "set_id", "left").select(
        "doc_id", "text_key", "n_shingles", either("component_id", "doc_id"), either("component_key", "text_key"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The document with the smallest id of each component, with its columns; remove exact copies first.

    Of a component in which no document has an id, one stays.
    """
    first = "doc_id = component_id OR component_id IS NULL AND text_key <=> component_key"
    stay = _linked(docs, id_col, text_col, n, percent).where(first).select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
    key = _text_key(docs[id_col], docs[text_col])
    return docs.join(stay, docs[id_col].eqNullSafe(stay["__id"]) & key.eqNullSafe(stay["__key"]), "left_semi")


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by at least 85 hundredths of their four-word shingles."""
    return near_copies(read_table(spark, data_dir, "documents"), n=4, percent=85)
