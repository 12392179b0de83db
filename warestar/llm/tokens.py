"""Token ids of whole texts with a tokenizer file, encoding each repeated word once."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Distinct words remembered per Python worker.
REMEMBERED = 1_000_000
#: New words that are encoded as one text.
_TOGETHER = 500
_WORDS = re.compile(r"[ \n]*(?:[^\W_]+(?=[.,])|[^ \n]+)|[ \n]+")
# Other white space right before a space or line break forms one token with it.
_MIXED_SPACE = re.compile(r"[^\S \n][ \n]")
# Where none of these occur, every space, line break, full stop and comma begins a word.
_RUNS = re.compile(r"[., \n](?<=[\W_][.,]|\s[ \n])")


def _perhaps_runs() -> tuple[np.ndarray, np.ndarray]:
    """What a byte and the one after it tell about :data:`_RUNS`: a match needs a bit that both have."""
    before, now = np.zeros(256, np.uint8), np.zeros(256, np.uint8)
    for i in range(256):
        char = chr(i)
        before[i] = 3 if i >= 128 else (not char.isalnum()) | char.isspace() << 1
    now[list(b".,")], now[list(b" \n")] = 1, 2
    return before, now


_BEFORE, _NOW = _perhaps_runs()


def _with_runs(texts: pa.Array) -> np.ndarray:
    """Which texts can match :data:`_RUNS`, told from their bytes."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    found = np.zeros(len(texts), bool)
    at = np.flatnonzero(_BEFORE[raw[:-1]] & _NOW[raw[1:]])
    found[np.searchsorted(offsets, at, side="right") - 1] = True
    return found


def _marked(text: str, perhaps_runs: bool = True) -> str | None:
    """The text with a null character between its words, each of which keeps the white space before it.

    None if the text has to stay whole.
    """
    if "\0" in text or perhaps_runs and _RUNS.search(text):
        return None if "\0" in text or _MIXED_SPACE.search(text) else "\0".join(_WORDS.findall(text))
    for mark in " \n.,":
        text = text.replace(mark, "\0" + mark)
    return text


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)``.

    The supported tokenizers split a text before a space or line break that follows another
    character, and before a full stop or comma that follows a letter or digit, and merge nothing
    across these points. So a text's ids are those of its words, each with the white space
    before it, and words come back often enough to remember them.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        # Tokens that begin or end a word, told by their marks for a space before and for a word's end.
        vocabulary = self.tokenizer.get_vocab()
        self.begins, self.ends = np.zeros((2, max(vocabulary.values()) + 1), bool)
        for token, i in vocabulary.items():
            self.begins[i], self.ends[i] = token.startswith("\u0120"), token.endswith("</w>")
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, self.dtype)
        self.starts = np.zeros(REMEMBERED + 1, np.int64)

    def _learn(self, words: list[str]) -> None:
        # A space and letters are one piece for these tokenizers: many such words are encoded as one text.
        plain = [w for w in words if w[:1] == " " and w[1:].isalpha()]
        others = [w for w in words if w[:1] != " " or not w[1:].isalpha()]
        together = [plain[i : i + _TOGETHER] for i in range(0, len(plain), _TOGETHER)]
        for part, e in zip(together, self.tokenizer.encode_batch_fast(["".join(p) for p in together], add_special_tokens=False)):
            ids = np.array(e.ids, self.dtype)
            opens = self.begins[ids]
            opens[1:] |= self.ends[ids[:-1]]
            cuts = np.append(np.flatnonzero(opens | (np.arange(len(ids)) == 0)), len(ids))
            if len(cuts) == len(part) + 1:
                self._remember(part, ids, np.diff(cuts))
            else:
                others += part
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        self._remember(others, np.fromiter(chain.from_iterable(encoded), self.dtype), np.array([len(e) for e in encoded], np.int64))

    def _remember(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        first = len(self.slots)
        begin = self.starts[first]
        if len(self.starts) <= first + len(words):
            self.starts = np.concatenate([self.starts, np.zeros(first + len(words), np.int64)])
        if len(self.ids) < begin + len(ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(ids), self.dtype)])
        self.ids[begin : begin + len(ids)] = ids
        self.starts[first + 1 : first + 1 + len(words)] = begin + np.cumsum(sizes)
        self.slots.update(zip(words, range(first, first + len(words))))

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        marked = list(map(_marked, texts, _with_runs(pa.array(texts, pa.large_string())).tolist()))
        # Arrow splits the texts and tells the different words, so each is looked up once.
        words = pc.split_pattern(pa.array(marked, pa.large_string()), "\0")
        each = words.flatten().dictionary_encode()
        different = each.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.slots) >= REMEMBERED:
            self._forget()
        if new := [w for w in different if w not in self.slots]:
            self._learn(new)
        slots = np.fromiter(map(self.slots.__getitem__, different), np.int64, len(different))[each.indices.to_numpy()]
        starts = self.starts[slots]
        sizes = self.starts[slots + 1] - starts
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        cuts = ends[np.cumsum([0, *pc.fill_null(pc.list_value_length(words), 0).to_pylist()])]
        return [self._whole(t) if m is None else ids[a:b] for t, m, a, b in zip(texts, marked, cuts, cuts[1:])]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept for all tasks of a Python worker."""
    return WordEncoder(path)
