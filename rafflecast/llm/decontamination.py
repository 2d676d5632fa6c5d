"""Benchmark decontamination: latent semantic retrieval, then sequence checks.

Benchmark texts are cut into passages whose TF-IDF vectors span a latent space. Every
document is read in overlapping windows; a window close to a passage by cosine makes its
item a candidate. A candidate counts when most of the item's words occur in order near the
window, or a smaller part of them together with its answer, the last sentence.

Words are compared in lower case without punctuation. A window that holds a whole item word
for word counts in any case: an item's rarest word shows where such windows can be. Items of
fewer than ``MIN_WORDS`` words are found only so, since loose matches of a few words mean
little. Null and empty texts match nothing. Repeated items are each reported.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rafflecast.llm.latent import latent_directions
from rafflecast.llm.storage import prepare
from rafflecast.llm.text_tasks import text_chunks

MIN_WORDS = 8
#: Words of a window and of a passage, and the distance between windows.
WINDOW, STRIDE = 24, 12
#: Cosine from which a window is looked at more closely.
CLOSE = 0.45
#: Share of an item's words found in order: enough alone, or with the item's answer.
ALONE, WITH_ANSWER = 0.7, 0.5

#: Benchmark items searched at once; more are searched in further passes over the documents.
BLOCK_ITEMS = 20_000

words_of = re.compile(r"\w+").findall


def common_length(masks: dict[str, int], size: int, words: list[str]) -> int:
    """Length of the longest common subsequence of ``words`` and a text of ``size`` words.

    ``masks`` has, for each word of that text, a bit at each place where it stands.
    """
    open_ = full = (1 << size) - 1
    for word in words:
        if at := open_ & masks.get(word, 0):
            open_ = ((open_ + at) | (open_ - at)) & full
    return size - open_.bit_count()


class Item:
    """An item's words, with what the sequence check needs."""

    def __init__(self, item_id: int, text: str):
        self.item_id, self.words = item_id, words_of(text.lower())
        self.masks: dict[str, int] = {}
        for i, word in enumerate(self.words):
            self.masks[word] = self.masks.get(word, 0) | 1 << i
        sentences = [s for s in re.split(r"[.!?\n]+", text.lower()) if len(words_of(s)) >= 3]
        self.answer = " ".join(["", *words_of(sentences[-1]), ""]) if len(sentences) > 1 else None

    def share_in(self, words: list[str]) -> float:
        """Share of the item's words found in order, or 0 if that is too little."""
        share = common_length(self.masks, len(self.words), words) / len(self.words)
        if share >= ALONE:
            return share
        holds = self.answer and self.answer in " ".join(["", *words, ""])
        return share if share >= WITH_ANSWER and holds else 0.0


class PassageIndex:
    """Latent vectors of the passages of a block of items."""

    def __init__(self, items: list[Item], vocabulary: dict[str, int], idf: np.ndarray,
                 directions: np.ndarray):
        self.items, self._vocabulary = items, vocabulary
        # One more row, of zeros, fills up short windows.
        self._mass = np.append(idf ** 2, 0).astype(np.float32)
        self._weights = np.vstack([idf[:, None] * directions, 0 * directions[:1]]).astype(np.float32)
        passages = [(i, self._terms(item.words[at:at + WINDOW])) for i, item in enumerate(items)
                    for at in range(0, max(1, len(item.words) - MIN_WORDS), WINDOW)
                    if len(item.words) >= MIN_WORDS]
        self._owner = np.array([i for i, _ in passages], int)
        self._vectors = self._unit([terms for _, terms in passages])
        # Items by their rarest word, with its place in them.
        self._by_rarest: dict[int, list[tuple[int, int]]] = {}
        for i, item in enumerate(items):
            terms = self._terms(item.words)
            at = int(self._mass[terms].argmax())
            self._by_rarest.setdefault(int(terms[at]), []).append((i, at))
        self._rarest = np.zeros(len(idf), bool)
        self._rarest[list(self._by_rarest)] = True

    def _unit(self, windows: list[np.ndarray]) -> np.ndarray:
        """Latent vectors of windows of terms, over the length of their full TF-IDF vectors."""
        terms = np.full((len(windows), WINDOW), len(self._mass) - 1, np.int32)
        for row, window in zip(terms, windows, strict=True):
            row[:len(window)] = window
        times = (terms[:, :, None] == terms[:, None, :]).sum(axis=2, dtype=np.float32)
        times[terms == 0] = 1  # unknown words count as different ones
        length = np.sqrt((self._mass[terms] * times).sum(axis=1))
        return self._weights[terms].sum(axis=1) / length[:, None]

    def _terms(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self._vocabulary.get, words, repeat(0)), np.int32, len(words))

    def matches(self, text: str) -> list[tuple[int, float]]:
        """Items that the text holds, with the share of their words found in order."""
        words = words_of(text.lower())
        if not words:
            return []
        terms = self._terms(words)
        found = {i: 1.0 for at in np.flatnonzero(self._rarest[terms]).tolist()
                 for i, place in self._by_rarest[int(terms[at])] if at >= place
                 and words[at - place:at - place + len(self.items[i].words)] == self.items[i].words}
        return [(self.items[i].item_id, share) for i, share in self._close(words, terms, found).items() if share]

    def _close(self, words: list[str], terms: np.ndarray, found: dict[int, float]) -> dict[int, float]:
        """``found``, with the items that windows of the text come close to."""
        start = np.arange(0, max(1, len(words) - WINDOW + STRIDE), STRIDE)
        stop = np.minimum(start + WINDOW, len(words))
        total = np.concatenate([[0], np.cumsum(self._mass[terms], dtype=np.float64)])
        known = np.concatenate([[0], np.cumsum(np.where(terms > 0, self._mass[terms], 0), dtype=np.float64)])
        norm = total[stop] - total[start]
        # Words outside the vocabulary add nothing to a product, which bounds the cosine.
        near = np.flatnonzero(known[stop] - known[start] >= CLOSE ** 2 * norm)
        if not len(near) or not len(self._owner):
            return found
        cosine = self._unit([terms[start[i]:stop[i]] for i in near]) @ self._vectors.T
        for row, passage in zip(*np.nonzero(cosine >= CLOSE), strict=True):
            owner = self._owner[passage]
            item, at = self.items[owner], start[near[row]]
            if found.get(owner, 0) < 1:
                around = words[max(0, at - len(item.words)):at + WINDOW + len(item.words)]
                found[owner] = max(found.get(owner, 0), item.share_in(around))
        return found


def build_indexes(benchmark: DataFrame, rank: int = 80) -> Iterator[PassageIndex]:
    """An index for each block of benchmark items (item_id, text)."""
    spark = benchmark.sparkSession
    usable = benchmark.where("text IS NOT NULL")
    blocks = -(-usable.count() // BLOCK_ITEMS)
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block)
        items = [item for row in rows.select("item_id", "text").collect()
                 if (item := Item(row.item_id, row.text)).words]
        frequency = Counter(word for item in items for word in set(item.words))
        if not items:
            continue
        # Number 0 stands for all words that no item has, as rare as a word can be.
        vocabulary = {word: i for i, word in enumerate(sorted(frequency), 1)}
        idf = np.log((len(items) + 1) / np.array([0.5, *(frequency[w] for w in vocabulary)]))
        idf = np.maximum(idf, 0.05)
        counted = [Counter(vocabulary[w] for w in item.words) for item in items]
        vectors = spark.createDataFrame(
            [([*c], [float(idf[t] * n) for t, n in c.items()]) for c in counted],
            "terms array<int>, weights array<double>")
        directions = latent_directions(vectors, len(idf), min(rank, len(items)))
        # Random directions for what the latent ones leave out keep odd passages findable.
        other = np.random.default_rng(1).normal(size=(len(idf), rank)) / np.sqrt(rank)
        directions = np.hstack([directions, other - directions @ (directions.T @ other)])
        directions[0] = 0
        yield PassageIndex(items, vocabulary, idf, directions)


def leak_column(index: PassageIndex, docs: DataFrame, text: Column) -> Column:
    """Benchmark items that a text of ``docs`` holds: an array of ``item_id, share``."""
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(index)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64())]))

    @F.arrow_udf("array<struct<item_id: bigint, share: double>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([[{"item_id": i, "share": s} for i, s in shared.value.matches(text)]
                            for chunk in text_chunks(value.as_py() for value in batch)
                            for text in chunk], kind)
    return find(text)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, share`` for every benchmark item that a document holds."""
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, share double")
    for index in build_indexes(benchmark):
        held = docs.select("doc_id", F.explode(leak_column(index, docs, F.col("text"))).alias("leak"))
        found = found.union(held.select("doc_id", "leak.*"))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns."""
    for index in build_indexes(benchmark):
        docs = docs.where(F.size(leak_column(index, docs, F.col("text"))) == 0)
    return docs
