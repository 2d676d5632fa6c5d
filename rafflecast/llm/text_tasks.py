"""Helpers that the Python tasks of the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np


def text_chunks(texts: Iterable[str | None], max_chars: int = 300_000) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``max_chars`` characters; null becomes the empty text.

    A longer text forms a list of its own, so working memory follows the longest
    text and never the size of an Arrow batch.
    """
    chunk: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if chunk and size + len(text) > max_chars:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


class _Slots(dict):
    def __missing__(self, word):
        slot = self[word] = len(self)
        return slot


class WordTable:
    """Memo of per-word features: every distinct word gets a row, computed in bulk once.

    ``features`` maps a list of new words to an array with one row per word. The
    table empties itself beyond ``max_words``, which costs time but never changes
    a result.
    """

    def __init__(self, features: Callable[[list[str]], np.ndarray], max_words: int = 120_000):
        self._features, self._max_words = features, max_words
        self._slots, self._rows = _Slots(), None
        self._filled = 0

    def lookup(self, docs: list[list[str]]) -> tuple[list[np.ndarray], np.ndarray]:
        """Row numbers of each document's words, and the rows themselves."""
        if len(self._slots) > self._max_words:
            self._slots, self._rows, self._filled = _Slots(), None, 0
        slot = self._slots.__getitem__
        numbers = [np.fromiter(map(slot, words), np.int32, len(words)) for words in docs]
        if len(self._slots) > self._filled or self._rows is None:
            new = list(self._slots)[self._filled:]
            rows = self._features(new)
            if self._rows is None:
                self._rows = rows
            else:
                if len(self._rows) < len(self._slots):
                    spare = np.zeros((len(self._slots) * 2, *rows.shape[1:]), rows.dtype)
                    spare[:self._filled] = self._rows[:self._filled]
                    self._rows = spare
                self._rows[self._filled:len(self._slots)] = rows
            self._filled = len(self._slots)
        return numbers, self._rows


class PairTable:
    """Open-addressing hash table from pairs of 31-bit numbers to a number, looked up in bulk."""

    def __init__(self, left: np.ndarray, right: np.ndarray, value: np.ndarray):
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        bits = max(4, int(len(keys) * 3).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.full(1 << bits, -1, np.int64)
        self._values = np.full(1 << bits, -1, np.int32)
        self._probes = 0
        slot, left_over = self._hash(keys), np.arange(len(keys))
        while len(left_over):
            self._probes += 1
            free = left_over[self._keys[slot[left_over]] == -1]
            _, first = np.unique(slot[free], return_index=True)
            placed = free[first]
            self._keys[slot[placed]] = keys[placed]
            self._values[slot[placed]] = value[placed]
            left_over = left_over[self._keys[slot[left_over]] != keys[left_over]]
            slot[left_over] = (slot[left_over] + 1) & self._mask

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> self._shift).astype(np.int64)

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The value of every pair, or -1."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slot = self._hash(keys)
        out = np.where(self._keys[slot] == keys, self._values[slot], np.int32(-1))
        open_ = np.flatnonzero((self._keys[slot] != keys) & (self._keys[slot] != -1))
        for _ in range(self._probes):
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) & self._mask
            found = self._keys[slot[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self._values[slot[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out
