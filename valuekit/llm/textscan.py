"""Vectorised scans over the bytes of an Arrow text column: words, hashes and word n-grams.

Texts are never turned into Python strings. A batch is cut into slices of a bounded number of bytes,
so memory in a task does not depend on how many rows Arrow puts into a batch; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_ROWS = 60_000
#: Words are hashed in runs of about so many bytes; each needs a few numbers of eight bytes for every byte.
HASH_BYTES = 1 << 17
#: The bytes that separate words: space, and tab to carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, *range(9, 14)]] = True
#: All ASCII characters but letters; what lies between them is letters of any script, or other signs beyond ASCII.
NOT_LETTER = np.ones(256, dtype=bool)
NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit integers over all output bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER_CODES = _BYTE_CODES[_LOWER]
_BASE = 0x5851F42D4C957F2D


@lru_cache(maxsize=8)
def _few_powers(base: int) -> np.ndarray:
    return _new_powers(base, HASH_BYTES + 1)


def _new_powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd number modulo 2^64. Only those that texts of common words need are remembered."""
    return _few_powers(base)[:n] if n <= HASH_BYTES + 1 else _new_powers(base, n)


def slices(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into slices of about ``size`` bytes of text and at most SLICE_ROWS rows: the slice, its bytes, and n + 1 text bounds. Null is empty."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, side="right")) - 1)
            stop = min(stop, start + SLICE_ROWS)
            yield batch.slice(start, stop - start), raw[bounds[start] : bounds[stop]], bounds[start : stop + 1] - bounds[start]
            start = stop


def word_spans(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and n + 1 bounds of each text's words."""
    inside = ~between[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; A to Z count as lower case unless told otherwise."""
    out = np.zeros(len(starts), dtype=np.uint64)
    codes, inverse = (_LOWER_CODES if lower else _BYTE_CODES), pow(_BASE, -1, 1 << 64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, origin + HASH_BYTES, side="right")))
        size = int(ends[stop - 1] - origin)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(codes[data[origin : origin + size]] * powers(_BASE, size), out=sums[1:])
        first, last = starts[at:stop] - origin, ends[at:stop] - origin
        out[at:stop] = (sums[last] - sums[first]) * powers(inverse, size + 1)[first]
        at = stop
    return mix(out ^ (ends - starts).astype(np.uint64))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words that begin at each word but the last n - 1, without regard to text bounds."""
    size = max(len(words) - n + 1, 0)
    total = np.full(size, n, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[i : i + size]
    return mix(total)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-word shingles as sorted hashes; a shorter text is one shingle, an empty one has none."""
    grams = ngram_hashes(words, n)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= n:
            yield np.unique(grams[a : b - n + 1])
        else:
            yield ngram_hashes(words[a:b], b - a) if b > a else grams[:0]
