"""Token ids of whole texts by a word-level BPE tokenizer file, encoded once per distinct word.

The tokenizer drops white space and never merges across it, so a text's ids are the ids of its words in
order. Each Python worker keeps the ids of words it has met.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

#: Bytes that the remembered words of a worker take, at most (about); a word takes some 200 besides its text and ids.
REMEMBERED_BYTES = 64 << 20
WORD_BYTES = 200
_SEPARATOR = "\x00"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokens:
    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.separator = self._ids(_SEPARATOR)
        self.ends = {c: self._ids(c).tobytes() for c in ".,;:!?"}
        #: Whether an id ends a run of letters: then such words need no character between them to be told apart.
        tokens = sorted(self.tokenizer.get_vocab().items(), key=lambda x: x[1])
        self.closes = np.zeros(tokens[-1][1] + 1, dtype=bool)
        self.closes[[i for t, i in tokens if t.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}
        self.held = 0

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _learn(self, words: list[str]) -> None:
        """Encode many words in one call, told apart by a character that none of them holds."""
        self.held += WORD_BYTES * len(words) + 3 * sum(map(len, words))
        letters = [w for w in words if w.isalpha()] if self.closes.any() else []
        for i in range(0, len(letters), 2000):
            part = letters[i : i + 2000]
            ids = self._ids(" ".join(part))
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == len(part):  # else a letter changes into several characters in lower case
                for word, a, b in zip(part, [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                    self.known[word] = ids[a:b].tobytes()
        words = [w for w in words if w not in self.known]
        for i in range(0, len(words), 2000):
            part = [w for w in words[i : i + 2000] if _SEPARATOR not in w]
            ids = self._ids(f" {_SEPARATOR} ".join(part))
            cuts = np.flatnonzero(ids == self.separator[0])
            if part and len(cuts) != len(part) - 1:
                raise ValueError("the tokenizer does not keep words apart")
            for word, a, b in zip(part, [0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)], strict=True):
                self.known[word] = ids[a:b].tobytes()
        self.known |= {w: self._ids(w).tobytes() for w in words if _SEPARATOR in w}

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        known = self.known
        found = list(map(known.get, words))
        if None in found:
            plain: dict[int, tuple[str, bytes]] = {}
            for i, ids in enumerate(found):
                if ids is None:
                    word, end = words[i], b""
                    if word[-1] in self.ends and word[:-1].isalpha():
                        word, end = word[:-1], self.ends[word[-1]]
                    plain[i] = (word.lower() if word.isascii() else word), end
            if new := list({w for w, _ in plain.values() if w not in known}):
                if self.held > REMEMBERED_BYTES:
                    known.clear()
                    known[""], self.held = b"", 0
                    new = list({w for w, _ in plain.values()})
                self._learn(new)
            for i, (word, end) in plain.items():
                found[i] = known[word] + end
        return b"".join(found)


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)
