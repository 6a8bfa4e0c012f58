"""Language-model scores of texts by a hierarchical Pitman-Yor process.

The word before decides which restaurant a word is served in: every word has its own. All restaurants share a parent,
whose customers are their tables, and the parent's own tables draw from a uniform distribution over the vocabulary and one
unknown word. Seatings are sampled by Gibbs rounds: in each, all customers of every dish are seated anew, given where all
others sat in the round before. Predictive probabilities are averaged over samples after the last round. Those of each
restaurant sum to 1.

Training texts are first reduced to counts of pairs, a word and its restaurant. Restaurants of the OWN most frequent words are
large but few. Their pairs are dealt to tasks by the word served, which has at most OWN of them, and what tasks share is
bounded: the numbers of customers and tables of each such restaurant. Seatings are not stored between rounds: a task draws them
again from the same numbers, in the same order. Restaurants of rarer words are many but small, so each is kept whole in one
task. Their dishes count in the parent with one table each while the others are sampled; then they are seated
themselves, given the parent's probabilities of their dishes.

To score texts, tokens are dealt to tasks by word, and those after a rarer word also by that word; words that would fill a task
alone are few, and are looked up where the text is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuekit.llm.linear import carry_scores, held_out
from valuekit.llm.seating import DISCOUNT, draw_tables
from valuekit.llm.textscan import mix, slices, span_hashes, word_spans
from valuekit.tables import read_table
from valuekit.workspace import Workspace

#: A pair is one number: 48 bits of the word's hash, then the restaurant.
CONTEXT_BITS = np.uint64(16)
CONTEXTS = 1 << 16
OWN = CONTEXTS - 2
#: Stand for the restaurants of all rarer words: their customers of a word, and their tables of it.
RARER, GUESTS = OWN, OWN + 1
CONTEXT = np.uint64(CONTEXTS - 1)
#: Pairs of one word in a slice of the table from which on they are added up in several tasks.
MANY_PAIRS = 512
STRENGTH = 1.0
#: Bytes of text whose pairs are added up before they are shuffled.
SLICE_BYTES = 4 << 20
#: Rows in which the buckets' totals reach the driver.
PARTS = 16
#: Rounds before the samples are drawn, and how many samples are averaged.
ROUNDS, SAMPLES = 2, 2
#: At most so many words are looked up where texts are read.
MOST_FREQUENT = 512
#: Stands for the end of a text, which is a token, and for what comes before its first word.
END = np.uint64(0x9E3779B97F4A7C15)
LAST = np.uint64(2**64 - 1)


def tokens_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and n + 1 bounds."""
    starts, ends, words = word_spans(data, bounds)
    return np.insert(span_hashes(data, starts, ends), words[1:], END), words + np.arange(len(words))


def paired(words: np.ndarray, others: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Each word with the place of another among the frequent ones, which are in order; RARER where it is none."""
    at = np.searchsorted(own, others)
    place = np.where(np.append(own, LAST)[at] == others, at, RARER).astype(np.uint64)
    return (words >> CONTEXT_BITS << CONTEXT_BITS) | place


def words_before(tokens: np.ndarray) -> np.ndarray:
    """Texts end with END, so the first word of the next follows it."""
    return np.concatenate([[END], tokens[:-1]])


def pairs_of(tokens: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Each token and the restaurant it is served in, given the frequent words in order."""
    return paired(tokens, words_before(tokens), own)


def frequent_words(texts: DataFrame, most: int = OWN) -> np.ndarray:
    """The ``most`` most frequent tokens of training texts, in order of their hashes.

    Each slice of the table tells its own most frequent ones only, at most that many.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for _, data, bounds in slices(batches, "text", SLICE_BYTES):
            found, n = np.unique(tokens_of(data, bounds)[0], return_counts=True)
            words, counts = add_up(np.concatenate([words, found]), np.concatenate([counts, n]))
            if len(words) > 8 * OWN:
                top = np.sort(np.argpartition(counts, -4 * OWN)[-4 * OWN :])
                words, counts = words[top], counts[top]
        top = np.argsort(-counts, kind="stable")[:OWN]
        yield pa.RecordBatch.from_pydict({"word": pa.array(words[top].view(np.int64)), "n": pa.array(counts[top])})

    found = texts.where(~F.col("held_out")).select("text").mapInArrow(count, "word long, n long")
    top = found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return np.sort(np.array([row["word"] for row in top.select("word").collect()], dtype=np.int64).view(np.uint64))


def text_ids(tokens: np.ndarray, ptr: np.ndarray) -> np.ndarray:
    """One number for each sequence of tokens."""
    place = np.arange(len(tokens), dtype=np.uint64) - np.repeat(ptr[:-1], np.diff(ptr)).astype(np.uint64)
    return mix(np.add.reduceat(mix(tokens + mix(place)), ptr[:-1])).view(np.int64)


@dataclass
class Totals:
    """What all words share: customers and tables of each restaurant, and tables of their parent, for each sample."""

    customers: np.ndarray
    tables: np.ndarray
    parent_tables: np.ndarray
    #: Training tokens, their distinct words, and all tokens.
    tokens: int
    vocabulary: int
    everything: int

    @classmethod
    def of(cls, sums: np.ndarray) -> Totals:
        """From the sum of what :meth:`Bucket.sums` returns."""
        tables = sums[3 + CONTEXTS :].reshape(-1, CONTEXTS + 1)
        return cls(sums[3 : 3 + CONTEXTS], tables[:, :-1], tables[:, -1], int(sums[0]), int(sums[1]), int(sums[2]))

    def above(self, rest: np.ndarray) -> np.ndarray:
        """The parent's probability of words, for each sample, given their customers there less discounts."""
        new = (STRENGTH + DISCOUNT * self.parent_tables) / (self.vocabulary + 1)
        return (rest + new[:, None]) / (STRENGTH + self.tables.sum(axis=1))[:, None]


def add_up(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of their counts."""
    found, which = np.unique(keys, return_inverse=True)
    return found, *(np.rint(np.bincount(which, weights=c, minlength=len(found))).astype(np.int64) for c in counts)


class Bucket:
    """Some words with all their pairs, in order: how often each occurs, and how often in training texts."""

    def __init__(self, keys: np.ndarray, total: np.ndarray, known: np.ndarray):
        guests, own = keys & CONTEXT == GUESTS, (known > 0) & (keys & CONTEXT < OWN)
        tokens = np.where(guests, 0, known)
        self.words, self.word_totals, self.word_counts, self.guests = add_up(keys >> CONTEXT_BITS, total, tokens, known - tokens)
        self.keys, self.counts = keys[own], known[own]
        self.word = np.searchsorted(self.words, self.keys >> CONTEXT_BITS)
        self.context = (self.keys & CONTEXT).astype(np.int64)

    def sums(self, seatings: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """This bucket's part of the totals, given the tables of each pair and of each word in the parent."""
        per = lambda w: np.rint(np.bincount(self.context, weights=w, minlength=CONTEXTS)).astype(np.int64)
        known = [[self.word_counts.sum(), (self.word_counts > 0).sum(), self.word_totals.sum()], per(self.counts)]
        seated = [(per(tables), [parents.sum()]) for tables, parents in seatings]
        for tables, _ in seated:
            tables[GUESTS] = self.guests.sum()
        return np.concatenate([*known, *(x for both in seated for x in both)])

    def seat(self, rounds: list[Totals], seed: int, samples: int = 1) -> list[tuple[np.ndarray, np.ndarray]]:
        """Tables of each pair, and of each word in the parent, after as many rounds as there are totals of earlier ones.

        All dishes begin at one table. The last round is drawn ``samples`` times.
        """
        draw, state = np.random.default_rng(seed), (np.minimum(self.counts, 1), np.minimum(self.word_counts, 1))
        for totals in rounds[:-1]:
            state = self._round(*state, totals, draw)
        return [self._round(*state, rounds[-1], draw) for _ in range(samples)] if rounds else [state]

    def _round(self, tables: np.ndarray, parents: np.ndarray, totals: Totals, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        above = totals.above(self.customers(tables) - DISCOUNT * parents)[0]
        others = STRENGTH + DISCOUNT * np.maximum(totals.tables[0][self.context] - tables, 0)
        tables = draw_tables(self.counts, tables, others, above[self.word], draw)
        others = STRENGTH + DISCOUNT * np.maximum(totals.parent_tables[0] - parents, 0)
        flat = np.full(len(parents), 1 / (totals.vocabulary + 1))
        return tables, draw_tables(self.customers(tables), parents, others, flat, draw)

    def customers(self, tables: np.ndarray) -> np.ndarray:
        """Of each word in the parent: its tables in all restaurants."""
        return self.guests + np.rint(np.bincount(self.word, weights=tables, minlength=len(self.words))).astype(np.int64)


def small(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def wide(data: bytes, n: int) -> np.ndarray:
    """The n counts that :func:`small` wrote."""
    return np.frombuffer(data, dtype=f"<u{len(data) // n}") if n else np.zeros(0, dtype=np.uint8)


def pack_words(words: np.ndarray) -> bytes:
    """Hashes of 48 bits in six bytes each."""
    return words.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack_words(data: bytes) -> np.ndarray:
    words = np.zeros((len(data) // 6, 8), dtype=np.uint8)
    words[:, :6] = np.frombuffer(data, dtype=np.uint8).reshape(-1, 6)
    return words.view("<u8").ravel()


def pack_keys(keys: np.ndarray) -> dict[str, bytes]:
    """Ordered pairs, each word written once."""
    words, sizes = np.unique(keys >> CONTEXT_BITS, return_counts=True)
    return {"words": pack_words(words), "sizes": small(sizes), "contexts": (keys & CONTEXT).astype(np.uint16).tobytes()}


def unpack_keys(row: dict) -> np.ndarray:
    words = unpack_words(row["words"])
    return np.repeat(words, wide(row["sizes"], len(words))) << CONTEXT_BITS | np.frombuffer(row["contexts"], dtype=np.uint16)


@dataclass
class Served:
    """What the model knows of some words, in order: training count and, for each sample, customers in the parent less
    discounts; and of each pair its customers less discounts, on average."""

    words: np.ndarray
    counts: np.ndarray
    rest: np.ndarray
    keys: np.ndarray
    served: np.ndarray

    @classmethod
    def read(cls, rows: list[dict]) -> Served:
        """Rows of the model's table, in order of their buckets."""
        words = [unpack_words(row["words"]) for row in rows]
        counts = [wide(row["counts"], len(own)) for row, own in zip(rows, words, strict=True)]
        rest, served = ([np.frombuffer(row[c], dtype=np.float32) for row in rows] for c in ("rest", "served"))
        last = np.array([LAST])  # so that a search always finds a place
        return cls(
            np.concatenate([*words, last]), np.concatenate([*counts, [0]], dtype=np.int64), np.concatenate([*(x.reshape(SAMPLES, -1) for x in rest), np.zeros((SAMPLES, 1))], axis=1),
            np.concatenate([*map(unpack_keys, rows), last]), np.concatenate([*served, [0.0]]),
        )

    def holds(self, keys: np.ndarray) -> np.ndarray:
        words = keys >> CONTEXT_BITS
        return self.words[np.searchsorted(self.words, words)] == words

    def look_up(self, keys: np.ndarray, totals: Totals) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each token: whether its word was learned, and its log10 probability alone and after the word before.

        After a rarer word the latter is the parent's; see :class:`Rarer`.
        """
        at, pair = np.searchsorted(self.words, keys >> CONTEXT_BITS), np.searchsorted(self.keys, keys)
        served, context = np.where(self.keys[pair] == keys, self.served[pair], 0.0), (keys & CONTEXT).astype(np.int64)
        known = self.words[at] == keys >> CONTEXT_BITS
        above = totals.above(np.where(known, self.rest[:, at], 0.0))
        new = (STRENGTH + DISCOUNT * totals.tables[:, context]) * above
        p = np.where(context == RARER, above.mean(axis=0), (served + new.mean(axis=0)) / (STRENGTH + totals.customers[context]))
        counts = np.where(known, self.counts[at], 0)
        return counts > 0, np.log10((counts + 1) / (totals.tokens + totals.vocabulary + 1)), np.log10(p)


def pack_dishes(keys: np.ndarray, dishes: np.ndarray) -> dict[str, bytes]:
    """Ordered pairs of a rarer word and the place of its dish; only dishes without a place are written out."""
    return pack_keys(keys) | {"dishes": pack_words(dishes[keys & CONTEXT == RARER])}


def unpack_dishes(row: dict, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = unpack_keys(row)
    dishes = np.append(own, np.zeros(CONTEXTS - len(own), np.uint64))[(keys & CONTEXT).astype(np.int64)] >> CONTEXT_BITS
    dishes[keys & CONTEXT == RARER] = unpack_words(row["dishes"])
    return keys, dishes


def add_up_dishes(keys: np.ndarray, dishes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of a rarer word and a dish in order, and the sums of their counts."""
    order = np.lexsort((dishes, keys))
    keys, dishes = keys[order], dishes[order]
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (dishes[1:] != dishes[:-1]))[: len(keys)])
    return keys[first], dishes[first], np.add.reduceat(counts[order].astype(np.int64), first) if len(first) else counts[:0]


class Rarer:
    """Whole restaurants of rarer words, seated given the parent's probability of each dish."""

    def __init__(self, keys: np.ndarray, dishes: np.ndarray, counts: np.ndarray, above: np.ndarray, seed: int):
        words, which = np.unique(keys >> CONTEXT_BITS, return_inverse=True)
        per = lambda x: np.bincount(which, weights=x, minlength=len(words))
        draw, tables, seatings = np.random.default_rng(seed), np.ones(len(keys), dtype=np.int64), []
        again = np.flatnonzero(counts > 1)
        for _ in range(ROUNDS + SAMPLES):
            others = STRENGTH + DISCOUNT * (per(tables)[which] - tables)[again]
            tables = tables.copy()
            tables[again] = draw_tables(counts[again], tables[again], others, above[again], draw)
            seatings.append(tables)
        tables = np.mean(seatings[ROUNDS:], axis=0)
        new, everyone = STRENGTH + DISCOUNT * per(tables), STRENGTH + per(counts)
        order = np.argsort(ids := self.ids(keys, dishes))
        self.words, self.new = np.append(words, LAST), np.log10(np.append(new / everyone, 1.0))
        self.pairs = np.append(ids[order], LAST)
        self.served = np.append(np.log10(((counts - DISCOUNT * tables) / above + new[which]) / everyone[which])[order], 0.0)

    @staticmethod
    def ids(keys: np.ndarray, dishes: np.ndarray) -> np.ndarray:
        return mix((keys >> CONTEXT_BITS) + mix(dishes)) >> np.uint64(1)

    def look_up(self, keys: np.ndarray, dishes: np.ndarray) -> np.ndarray:
        """How much the log10 probability of each dish after its rarer word exceeds the parent's."""
        words, ids = keys >> CONTEXT_BITS, self.ids(keys, dishes)
        at, pair = np.searchsorted(self.words, words), np.searchsorted(self.pairs, ids)
        return np.where(self.pairs[pair] == ids, self.served[pair], np.where(self.words[at] == words, self.new[at], 0.0))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Equal ranges of hashes; all pairs of a word are in one."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def parts_of(home: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each value of ``home`` and where it stands."""
    order = np.argsort(home, kind="stable")
    found, starts = np.unique(home[order], return_index=True)
    return zip(found.tolist(), np.split(order, starts[1:]), strict=True) if len(found) else iter(())


def table_of(rows: list[dict], columns: tuple[str, ...]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema([("home", pa.int64()), *((c, pa.binary()) for c in columns)]))


def blobs(columns: tuple[str, ...]) -> str:
    return "home long, " + ", ".join(f"{c} binary" for c in columns)


PAIRS = ("words", "sizes", "contexts", "total", "known")
MODEL = ("words", "sizes", "contexts", "counts", "rest", "served")
DISHES = ("words", "sizes", "contexts", "dishes", "known")
TOKENS = ("words", "sizes", "contexts", "dishes", "slice", "places", "ids")
SUMS = ("slice", "places", "ids", "seen", "base", "full")


def _merged(rows: list[dict]) -> tuple[np.ndarray, ...]:
    keys = [unpack_keys(row) for row in rows]
    counts = (np.concatenate([wide(row[c], len(own)) for row, own in zip(rows, keys, strict=True)]) for c in PAIRS[3:])
    return add_up(np.concatenate(keys), *counts)


def count_dishes(texts: DataFrame, own: Broadcast, buckets: int) -> DataFrame:
    """Every dish of the restaurants of rarer words once, with its count in training texts: one row for each bucket of restaurants."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, bounds in slices(batches, "text", SLICE_BYTES):
            keys, dishes, _ = dishes_of(tokens_of(data, bounds)[0], own.value)
            keys, dishes, known = add_up_dishes(keys, dishes, np.ones(len(keys)))
            rows = [{"home": k, "known": small(known[at])} | pack_dishes(keys[at], dishes[at]) for k, at in parts_of(bucket_of(keys, buckets))]
            yield from table_of(rows, DISHES).to_batches()

    def merge(group: pa.Table) -> pa.Table:
        keys, dishes, known = add_up_dishes(*_dishes(group.to_pylist(), own.value))
        return table_of([{"home": group.column("home")[0].as_py(), "known": small(known)} | pack_dishes(keys, dishes)], DISHES)

    found = texts.where(~F.col("held_out")).select("text").mapInArrow(count, blobs(DISHES))
    return found.groupBy("home").applyInArrow(merge, blobs(DISHES))


def dishes_of(tokens: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens after a rarer word: that word and the dish's place, the dish, and where the token stands."""
    before = words_before(tokens)
    at = np.flatnonzero(paired(before, before, own) & CONTEXT == RARER)
    return paired(before[at], tokens[at], own), tokens[at] >> CONTEXT_BITS, at


def _dishes(rows: list[dict], own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = [unpack_dishes(row, own) for row in rows]
    known = [wide(row["known"], len(keys)) for row, (keys, _) in zip(rows, found, strict=True)]
    return np.concatenate([k for k, _ in found]), np.concatenate([d for _, d in found]), np.concatenate(known)


def count_pairs(texts: DataFrame, dishes: DataFrame, own: Broadcast, buckets: int) -> DataFrame:
    """Every pair of a word and a restaurant once, with its counts: one row for each bucket of words.

    ``dishes`` are those of :func:`count_dishes`, each a guest in the parent. Pairs are added up within slices of the table first. A word with many pairs in a slice is then dealt to tasks by
    groups of restaurants, which add up all slices, before its pairs come together.
    """

    def rows_by(home: np.ndarray, keys: np.ndarray, total: np.ndarray, known: np.ndarray) -> pa.Table:
        rows = [{"home": k, "total": small(total[at]), "known": small(known[at])} | pack_keys(keys[at]) for k, at in parts_of(home)]
        return table_of(rows, PAIRS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches, "text", SLICE_BYTES):
            tokens, ptr = tokens_of(data, bounds)
            learn = ~rows.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            keys, total, known = add_up(pairs_of(tokens, own.value), np.ones(len(tokens)), np.repeat(learn, np.diff(ptr)))
            _, which, sizes = np.unique(keys >> CONTEXT_BITS, return_inverse=True, return_counts=True)
            apart = (mix(keys >> np.uint64(3)) % np.uint64(buckets)).astype(np.int64)
            home = np.where(sizes[which] > MANY_PAIRS, apart, bucket_of(keys, buckets))
            yield from rows_by(home, keys, total, known).to_batches()

    def merge(group: pa.Table) -> pa.Table:
        keys, total, known = _merged(group.to_pylist())
        return rows_by(bucket_of(keys, buckets), keys, total, known)

    def finish(group: pa.Table) -> pa.Table:
        keys, total, known = _merged(group.to_pylist())
        return rows_by(np.full(len(keys), group.column("home")[0].as_py()), keys, total, known)

    def send_guests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, tables = np.unique(unpack_dishes(row, own.value)[1], return_counts=True)
                keys = words << CONTEXT_BITS | np.uint64(GUESTS)
                yield from rows_by(bucket_of(keys, buckets), keys, np.zeros_like(tables), tables).to_batches()

    found = texts.select("held_out", "text").mapInArrow(count, blobs(PAIRS)).groupBy("home").applyInArrow(merge, blobs(PAIRS))
    return found.unionByName(dishes.mapInArrow(send_guests, blobs(PAIRS))).groupBy("home").applyInArrow(finish, blobs(PAIRS))


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Bucket, int]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()
            yield Bucket(*_merged(row)), row[0]["home"]


def add_sums(parts: DataFrame) -> Totals:
    """The totals of all buckets, given their ``part`` and ``sums``."""

    def add(group: pa.Table) -> pa.Table:
        return pa.table({"part": group.column("part")[:1], "sums": pa.array([np.sum([np.array(x.as_py()) for x in group.column("sums")], axis=0)])})

    found = parts.groupBy("part").applyInArrow(add, "part long, sums array<long>").collect()
    none = np.zeros(3 + CONTEXTS + SAMPLES * (CONTEXTS + 1), dtype=np.int64)
    return Totals.of(np.sum([row["sums"] for row in found], axis=0) if found else none)


def find_totals(pairs: DataFrame, rounds: list[Totals]) -> Totals:
    """Totals after as many rounds as there are totals of earlier ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, home in _buckets(batches):
            yield pa.RecordBatch.from_pydict({"part": [home % PARTS], "sums": pa.array([own.sums(own.seat(rounds, home))])})

    return add_sums(pairs.mapInArrow(count, "part long, sums array<long>"))


def learn_model(pairs: DataFrame, rounds: list[Totals], buckets: int) -> DataFrame:
    """What :class:`Served` holds, by bucket, and the bucket's ``sums`` of the same seatings.

    Words that make up more than an average bucket are marked ``frequent``, as long as there can be few of them.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, home in _buckets(batches):
            seatings = own.seat(rounds, home, SAMPLES)
            rest = np.array([own.customers(tables) - DISCOUNT * parents for tables, parents in seatings], dtype=np.float32)
            served, sizes = own.counts - DISCOUNT * np.mean([x for x, _ in seatings], axis=0), np.bincount(own.word, minlength=len(own.words))
            frequent, rows = own.word_totals * min(buckets, MOST_FREQUENT) > rounds[-1].everything, []
            for side in (False, True):
                words = frequent == side
                pairs = words[own.word]
                columns = (
                    pack_words(own.words[words]), small(sizes[words]), own.context[pairs].astype(np.uint16).tobytes(),
                    small(own.word_counts[words]), rest[:, words].tobytes(), served[pairs].astype(np.float32).tobytes(),
                )
                rows.append({"home": home} | dict(zip(MODEL, columns, strict=True)) | {"frequent": side, "sums": None if side else own.sums(seatings)})
            kinds = [("home", pa.int64()), *((c, pa.binary()) for c in MODEL), ("frequent", pa.bool_()), ("sums", pa.list_(pa.int64()))]
            yield from pa.Table.from_pylist(rows, pa.schema(kinds)).to_batches()

    return pairs.mapInArrow(learn, blobs(MODEL) + ", frequent boolean, sums array<long>")


def tell_above(dishes: DataFrame, model: DataFrame, totals: Totals, own: Broadcast, buckets: int) -> DataFrame:
    """The parent's probabilities ``above`` of all ``dishes`` that a bucket of rarer words' restaurants serves, in some rows for each."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = np.unique(unpack_dishes(row, own.value)[1])
                parts = parts_of(bucket_of(words << CONTEXT_BITS, buckets))
                rows = [{"home": k, "asks": row["home"], "words": pack_words(words[at])} for k, at in parts]
                yield from pa.Table.from_pylist(rows, pa.schema([("home", pa.int64()), ("asks", pa.int64()), ("words", pa.binary())])).to_batches()

    def tell(asked: pa.Table, known: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return table_of([], ("dishes", "above"))
        words, rest = [unpack_words(x) for x in known.column("words").to_pylist()], known.column("rest").to_pylist()
        above = totals.above(np.concatenate([np.frombuffer(x, np.float32).reshape(SAMPLES, -1) for x in rest], axis=1)).mean(axis=0)
        words = np.concatenate(words)
        order, rows = np.argsort(words), []
        for row in asked.to_pylist():
            at = order[np.searchsorted(words, unpack_words(row["words"]), sorter=order)]
            rows.append({"home": row["asks"], "dishes": row["words"], "above": above[at].astype(np.float32).tobytes()})
        return table_of(rows, ("dishes", "above"))

    asked = dishes.mapInArrow(ask, "home long, asks long, words binary")
    return asked.groupBy("home").cogroup(model.select("home", "words", "rest").groupBy("home")).applyInArrow(tell, blobs(("dishes", "above")))


def score_texts(docs: DataFrame, held: str, id_col: str = "doc_id", text_col: str = "text", most_frequent: int = OWN) -> DataFrame:
    """Score every text by a model of the texts whose boolean column ``held`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``: scores are log10
    probabilities, ``base_score`` that of single words with add-one smoothing. Null texts count as empty and have
    one token, their end. Without training texts every word is unknown. Other columns are ignored. Restaurants of the
    ``most_frequent`` words are shared between tasks, all others are kept whole.
    """
    spark = docs.sparkSession
    work, buckets = Workspace(spark), 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(held).alias("held_out"), F.col(text_col).cast("string").alias("text"))

    own = spark.sparkContext.broadcast(frequent_words(texts, min(most_frequent, OWN)))
    dishes = work.write_parquet(count_dishes(texts, own, buckets), "dishes")
    pairs = work.write_parquet(count_pairs(texts, dishes, own, buckets), "pairs")
    rounds: list[Totals] = []
    for _ in range(ROUNDS + 1):
        rounds.append(find_totals(pairs, rounds))
    model = work.write_parquet(learn_model(pairs, rounds, buckets), "model")
    totals = add_sums(model.where("NOT frequent").select((F.col("home") % PARTS).alias("part"), "sums"))
    often = model.where("frequent AND length(words) > 0").drop("sums")
    frequent = Served.read(sorted((row.asDict() for row in often.collect()), key=lambda row: row["home"]))
    shared = spark.sparkContext.broadcast((totals, frequent))

    def slice_home(number: bytes) -> int:
        return int(mix(np.frombuffer(number, np.uint64))[0] % np.uint64(buckets))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, (_, data, bounds) in enumerate(slices(batches, "text", SLICE_BYTES)):
            tokens, ptr = tokens_of(data, bounds)
            ids, keys = text_ids(tokens, ptr), pairs_of(tokens, own.value)
            number = np.array([TaskContext.get().partitionId() << 32 | i], dtype=np.uint64)
            rest = np.flatnonzero(~shared.value[1].holds(keys))
            after, served, at = dishes_of(tokens, own.value)
            text, rows = np.repeat(np.arange(len(ids), dtype=np.uint16), np.diff(ptr)), [{"home": slice_home(number.tobytes()), "slice": number.tobytes(), "ids": ids.tobytes()}]
            # Homes from ``buckets`` on are those of rarer words' restaurants.
            for first, keys, served, at in ((0, keys[rest], tokens[rest], rest), (buckets, after, served, at)):
                order = np.argsort(keys)
                keys, served, places = keys[order], served[order], text[at[order]]
                cuts = np.searchsorted(bucket_of(keys, buckets), np.arange(buckets + 1)).tolist()
                for home, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True), start=first):
                    if b > a:
                        packed = pack_dishes(keys[a:b], served[a:b]) if first else pack_keys(keys[a:b])
                        rows.append({"home": home, "slice": number.tobytes(), "places": small(places[a:b])} | packed)
            yield from table_of(rows, TOKENS).to_batches()

    def after_rarer(tokens: list[dict], known: list[dict]) -> tuple[np.ndarray, ...]:
        """Nothing but what a token's probability gains by the rarer word before it."""
        keys, served = (np.concatenate(x) for x in zip(*(unpack_dishes(row, own.value) for row in tokens), strict=True))
        pairs, told = [row for row in known if row["known"] is not None], [row for row in known if row["above"] is not None]
        none = np.zeros(len(keys))
        if not pairs:
            return none, none, none
        words, above = np.concatenate([unpack_words(row["dishes"]) for row in told]), np.concatenate([np.frombuffer(row["above"], np.float32) for row in told])
        order, (u, w, counts) = np.argsort(words), _dishes(pairs, own.value)
        above = above[order[np.searchsorted(words, w, sorter=order)]].astype(float)
        return none, none, Rarer(u, w, counts, above, tokens[0]["home"]).look_up(keys, served)

    def score(tokens: pa.Table, known: pa.Table) -> pa.Table:
        rows, sums = [], []
        for row in tokens.to_pylist():
            if row["ids"] is None:
                rows.append(row)
            else:
                sums.append({"home": slice_home(row["slice"]), "slice": row["slice"], "ids": row["ids"]})
        if not rows:
            return table_of(sums, SUMS)
        keys, known = [unpack_keys(row) for row in rows], known.to_pylist()
        told = after_rarer(rows, known) if rows[0]["home"] >= buckets else Served.read(known).look_up(np.concatenate(keys), shared.value[0])
        cuts = np.cumsum([0, *map(len, keys)]).tolist()
        for row, a, b in zip(rows, cuts[:-1], cuts[1:], strict=True):
            places, which = np.unique(wide(row["places"], b - a), return_inverse=True)
            seen, base, full = (np.bincount(which, weights=x[a:b]) for x in told)
            columns = {"places": small(places), "seen": small(np.rint(seen).astype(np.int64)), "base": base.tobytes(), "full": full.astype(np.float32).tobytes()}
            sums.append({"home": slice_home(row["slice"]), "slice": row["slice"]} | columns)
        return table_of(sums, SUMS)

    def gather(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        ids = {row["slice"]: np.frombuffer(row["ids"], np.int64) for row in rows if row["ids"] is not None}
        sums = {number: np.zeros((3, len(own))) for number, own in ids.items()}
        for row in rows:
            if row["ids"] is None:
                base, full = np.frombuffer(row["base"]), np.frombuffer(row["full"], np.float32)
                sums[row["slice"]][:, wide(row["places"], len(base))] += [wide(row["seen"], len(base)), base, full]
        columns = np.concatenate([np.zeros((3, 0)), *sums.values()], axis=1)
        return pa.table({"text_id": np.concatenate([np.zeros(0, np.int64), *ids.values()])} | dict(zip(SUMS[3:], columns, strict=True)))

    rarer = dishes.unionByName(tell_above(dishes, model, totals, own, buckets), allowMissingColumns=True).withColumn("home", F.col("home") + buckets)
    learned = model.where("NOT frequent").drop("sums", "frequent").unionByName(rarer, allowMissingColumns=True)
    parts = texts.select("text").mapInArrow(deal, blobs(TOKENS)).groupBy("home").cogroup(learned.groupBy("home")).applyInArrow(score, blobs(SUMS))
    # Equal texts have equal sums, so one of them stands for all.
    scores = parts.groupBy("home").applyInArrow(gather, "text_id long, seen double, base double, full double").dropDuplicates(["text_id"])

    def describe(data: np.ndarray, bounds: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        """Length and id of each text, and the sums of its frequent words."""
        tokens, ptr = tokens_of(data, bounds)
        keys, (known, often) = pairs_of(tokens, own.value), shared.value
        at = np.flatnonzero(often.holds(keys))
        place = np.repeat(np.arange(len(ptr) - 1), np.diff(ptr))[at]
        sums = [np.bincount(place, weights=x, minlength=len(ptr) - 1) for x in often.look_up(keys[at], known)]
        return [pa.array(np.diff(ptr)), pa.array(text_ids(tokens, ptr)), *(pa.array(x.astype(float)) for x in sums)]

    added = "n_tokens long, text_id long, often_seen double, often_base double, often_full double"
    described = carry_scores(texts, "text", ["doc_id", "held_out"], added, describe)
    both = {c: F.col(f"often_{c}") + F.coalesce(c, F.lit(0.0)) for c in SUMS[3:]}
    return described.join(work.write_parquet(scores, "scores"), "text_id", "left").select(
        "doc_id", "held_out", "n_tokens", F.round(both["seen"]).cast("long").alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"), both["base"].alias("base_score"), both["full"].alias("score"),
    )


def scores_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("__held", held_out("doc_id", 7, 2))
    return score_texts(docs, "__held")
