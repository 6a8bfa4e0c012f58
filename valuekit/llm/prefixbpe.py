"""Byte-level BPE by dynamic programming over prefixes.

Byte pair encoding gives every prefix of a piece exactly one last token: the one that may follow the last
token of what stands before it. Storing that token for each prefix encodes a piece from left to right,
appends bytes exactly, and re-encodes an edit by recomputing prefixes only until they agree with the old ones.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuekit.llm.wordtokens import tokenizer_file
from valuekit.tables import read_table

#: What is encoded separately: contractions, runs of letters, of digits or of other signs with a space before, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 700_000


class PrefixBpe:
    """Encodes bytes by the ranks of mergeable byte strings; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks))
        #: Every ending of a token, with its id where the ending is itself a token, and else -1.
        self.endings = {t[i:]: ranks.get(t[i:], -1) for t in ranks for i in range(len(t))}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.follows: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}
        self.line_break = np.array([ranks[b"\n"]], dtype="<u4").tobytes()
        self.closing = {c: np.array([ranks[c.encode()]], dtype="<u4").tobytes() for c in ".,;:!?"}

    def merged(self, data: bytes) -> list[int]:
        """Ids of a short byte string by merging the lowest-ranked neighbours again and again."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == 1 << 40:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def may_follow(self, before: int, token: int) -> bool:
        """Whether two tokens side by side are what their joined bytes encode to; ``before`` is -1 at the start."""
        known = self.follows.get((before, token))
        if known is None:
            if len(self.follows) > 2 * REMEMBERED:
                self.follows.clear()
            pair = [token] if before < 0 else [before, token]
            joined = b"".join(self.tokens[t] for t in pair)
            known = (before < 0 or joined not in self.ranks) and self.merged(joined) == pair
            self.follows[before, token] = known
        return known

    def extend(self, data: bytes, last: list[int]) -> Iterator[int]:
        """Append to ``last`` the last token of each longer prefix of ``data``, and yield the prefix's length."""
        endings, follows = self.endings.get, self.follows.get
        for end in range(len(last), len(data) + 1):
            start = end - 1
            while True:
                token = endings(data[start:end]) if start >= 0 else None
                if token is None:
                    raise ValueError("a byte has no token")
                if token >= 0:
                    valid = follows((last[start], token))
                    if valid or (valid is None and self.may_follow(last[start], token)):
                        break
                start -= 1
            last.append(token)
            yield end

    def encode_piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) > REMEMBERED:
                self.pieces.clear()
            ids = self.pieces[piece] = np.array(PrefixEncoding(self, piece.encode()).tokens(), dtype="<u4").tobytes()
        return ids

    def _encode_spaced(self, word: str) -> bytes | None:
        """Ids of a word after a single space; None where the space may belong to a longer run of white space."""
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        if word in self.spaced:
            return self.spaced[word]
        if word[-1] in self.closing and word[:-1].isalpha():
            return (self.spaced.get(word[:-1]) or self._encode_spaced(word[:-1])) + self.closing[word[-1]]
        pieces = [" " + word] if word.isalpha() else self.split(" " + word)
        ids = [t for p in pieces for t in PrefixEncoding(self, p.encode()).tokens()]
        known = self.spaced[word] = np.array(ids, dtype="<u4").tobytes()
        return known

    def learn(self, texts: list[str]) -> None:
        """Encode the new words of many texts in alphabetical order, each from where it differs from the one before."""
        if len(self.spaced) > REMEMBERED:
            self.spaced.clear()
        met = set().union(*(text.replace("\n", " ").split(" ") for text in texts)).difference(self.spaced)
        plain = {word[:-1] if word[-1:] in self.closing else word for word in met}
        one = PrefixEncoding(self)
        for word in sorted(word for word in plain.difference(self.spaced) if word.isalpha()):
            piece = b" " + word.encode()
            same = len(commonprefix((one.data, piece)))
            one.data, one.last = piece[:same], one.last[: same + 1]
            one.append(piece[same:])
            self.spaced[word] = np.array(one.tokens(), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers.

        Pieces never cross a single space or line break between other characters, so lines are encoded
        separately and ids are kept per word. Any longer run of white space sends the whole text to the pattern.
        """
        lines, spaced = [], self.spaced
        for line in text.split("\n"):
            first, *words = line.split(" ")
            found = list(map(spaced.get, words))
            for i, ids in enumerate(found):
                if ids is None:
                    found[i] = self._encode_spaced(words[i])
            if None in found or not first or first[0].isspace() or first[-1].isspace():
                return b"".join(map(self.encode_piece, self.split(text)))
            lines.append((self.encode_piece(first) if first.isalpha() else b"".join(map(self.encode_piece, self.split(first)))) + b"".join(found))
        return self.line_break.join(lines)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


class PrefixEncoding:
    """One piece with the last token of each of its prefixes; it can be appended to and edited."""

    def __init__(self, bpe: PrefixBpe, data: bytes = b""):
        self.bpe, self.data, self.last = bpe, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        self.data += more
        for _ in self.bpe.extend(self.data, self.last):
            pass

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of ``data[start:stop]``; later prefixes are kept once enough of them agree in a row."""
        old, shift = self.last, len(new) - (stop - start)
        data = self.data[:start] + new + self.data[stop:]
        last, agree = old[: start + 1], 0
        for end in self.bpe.extend(data, last):
            same = end - shift > stop and last[end] == old[end - shift]
            agree = agree + 1 if same else 0
            if agree >= self.bpe.longest:
                last += old[end - shift + 1 :]
                break
        self.data, self.last = data, last

    def tokens(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.bpe.tokens[self.last[end]])
        return out[::-1]


@lru_cache(maxsize=2)
def prefix_bpe(path: str) -> PrefixBpe:
    """The encoder of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return PrefixBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of every whole text; null and empty texts have no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = prefix_bpe(ranks_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [text or "" for text in part.column(1).to_pylist()]
                bpe.learn(texts)
                ids = [bpe.encode(text) for text in texts]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Columns ``doc_id`` and ``ids``, and the bytes that the ids stand for as ``decoded``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = prefix_bpe(ranks_path).decode
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = pa.array([decode(ids.as_py()) for ids in part.column(1)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    both = decode_texts(encode_texts(read_table(spark, data_dir, "documents"), path), path)
    return both.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
