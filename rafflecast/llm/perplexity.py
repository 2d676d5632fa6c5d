"""Cross-entropy difference of documents between a target and a background language model.

Both are bigram models over one vocabulary with the same smoothing; the background's
counts are scaled to the size of the target's. A document's score is the mean over its
words of the target's loss less the background's: the lower, the more target-like.

The corpus is halved by a hash of the text, and each document is scored by models of the
other half: a model never knows the document, or an exact copy of it, from its own counts.

All words and pairs of neighbours count, over all documents; words are told apart by 64-bit
hashes. Tasks know the counts of the most frequent words and pairs, a list of limited length.
They score every word as if all other words and pairs were missing from the other half. What
may be there goes to the task that counts it, which corrects the sums of the documents.

Null and empty texts have no words and a null score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rafflecast.llm.ngram_join import mixed, word_hashes
from rafflecast.llm.storage import combined, prepare, stored
from rafflecast.llm.text_tasks import text_chunks

#: Words' worth of single-word odds in every estimate of a word after another.
SMOOTHING = 50.0

#: Tasks know the counts of up to so many words and pairs: the most frequent words, and pairs that occur
#: several times in a batch of texts. Pairs with twice the share ``FREQUENT`` of all words are always known.
KNOWN_WORDS, KNOWN_PAIRS, FREQUENT, SEVERAL = 1 << 18, 1 << 19, 1e-4, 4

#: Words that are counted together in one group, at least and at most, and the groups to have in between.
GROUP_WORDS, GROUPS = (20_000, 1_000_000), 500

#: Texts taken together at most, so that the place of one and two flags fit into 16 bits.
_TEXTS = 1 << 14

_COUNTS = [f"{kind}_{half}" for kind in ("target", "background") for half in (0, 1)]
_FIRST, _UNKNOWN = np.uint64(1 << 62), np.uint64(1 << 63)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

#: Sums of a text's losses, and blocks of words on their way to the group that counts them.
_SUMS = {"row": pa.int64(), "n_words": pa.int64(), "target_loss": pa.float64(), "background_loss": pa.float64()}
_BLOCKS = {"group": pa.int32(), "word": pa.binary(), "before": pa.binary(), "place": pa.binary()}
_SUMS_DDL = "row long, n_words long, target_loss double, background_loss double"
_BLOCKS_DDL = "group int, word binary, before binary, place binary"


def _texts(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Lower-case texts of both kinds with their half; only background texts have a ``row``."""
    half = F.coalesce(F.crc32(F.col("text").cast("binary")) % 2, F.lit(0)).cast("int").alias("half")
    text = F.lower("text").alias("text")
    return docs.select(text, half, F.monotonically_increasing_id().alias("row"), "doc_id").union(
        target.select(text, half, F.lit(None).cast("long"), F.lit(None).cast(docs.schema["doc_id"].dataType)))


@dataclass
class _Words:
    """All words of some texts: hashes, each one's text, and whether it is the first or last there."""

    batch: pa.RecordBatch
    sizes: np.ndarray
    word: np.ndarray
    text: np.ndarray
    half: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @property
    def is_target(self) -> bool:
        return self.batch.column("row").null_count > 0

    def before(self, values: np.ndarray) -> np.ndarray:
        """What ``values`` holds for the word before each; meaningless for first words."""
        return np.roll(values, 1)

    def pairs(self) -> np.ndarray:
        """Hashes of every word with the one before it; zero for first words."""
        return np.where(self.first, np.uint64(0), mixed(self.word * _FACTOR + self.before(self.word)))

    def count(self, at: np.ndarray, size: int) -> np.ndarray:
        """How often each number below ``size`` occurs in ``at``: a row of the four counts for each."""
        column = self.half + (0 if self.is_target else 2)
        return np.bincount(at * 4 + column, minlength=size * 4).reshape(size, 4)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    for whole in batches:
        for start in range(0, whole.num_rows, _TEXTS):
            batch = whole.slice(start, _TEXTS)
            sizes, hashes = [], []
            for chunk in text_chunks(text.as_py() for text in batch.column("text")):
                split = [text.split() for text in chunk]
                sizes += map(len, split)
                hashes.append(word_hashes(f" {' '.join(map(' '.join, split))} ".encode())[0])
            sizes, word = np.array(sizes), np.concatenate(hashes)
            text = np.repeat(np.arange(len(sizes)), sizes)
            edge = np.flatnonzero(np.diff(text, prepend=-1, append=-1)) if len(text) else np.zeros(1, int)
            first, last = np.zeros(len(word), bool), np.zeros(len(word), bool)
            first[edge[:-1]], last[edge[1:] - 1] = True, True
            yield _Words(batch, sizes, word, text, batch.column("half").to_numpy()[text], first, last)


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key is in the sorted ones; their number for a key that is missing."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64)
    # Keys in order are found several times faster, sorting included.
    order = np.argsort(keys)
    at = np.empty(len(keys), np.int64)
    at[order] = np.searchsorted(sorted_keys, keys[order])
    return np.where(sorted_keys[np.minimum(at, len(sorted_keys) - 1)] == keys, at, len(sorted_keys))


def count_words(texts: DataFrame) -> DataFrame:
    """The four counts of every word, and of pairs as far as they are frequent in a batch of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _read(batches):
            for is_pair, items in ((False, words.word), (True, words.pairs())):
                found, at = np.unique(items, return_inverse=True)
                counts = words.count(at, len(found))
                if is_pair:
                    kept = (counts.sum(1) >= min(SEVERAL, FREQUENT * len(items))) & (found > 0)
                    found, counts = found[kept], counts[kept]
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(np.full(len(found), is_pair)),
                                       *map(pa.array, counts.T.astype(np.int64))], ["item", "is_pair", *_COUNTS])
    listed = texts.mapInArrow(run, f"item long, is_pair boolean, {', '.join(f'{c} long' for c in _COUNTS)}")
    return listed.groupBy("item", "is_pair").agg(*[F.sum(c).alias(c) for c in _COUNTS])


def other_half(half: np.ndarray) -> np.ndarray:
    """Columns of the target's and the background's counts in the other half."""
    return np.stack([1 - half, 3 - half])


def _least(items: DataFrame, limit: int) -> int:
    """The smallest total that no more than ``limit`` items reach."""
    # There are few different totals: items with n different ones occur n * n / 2 times at least.
    steps = sorted(items.groupBy("total").count().collect(), reverse=True)
    fitting = np.cumsum([step["count"] for step in steps]) <= limit
    return min((step.total for step, fits in zip(steps, fitting, strict=True) if fits), default=1 << 62)


@dataclass
class Model:
    """Counts of the known words and pairs by sorted hash, with a last row of zeros, and the totals."""

    words: np.ndarray
    word_counts: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray
    totals: np.ndarray
    vocabulary: int

    def losses(self, half: np.ndarray, word: np.ndarray, pair: np.ndarray, first: np.ndarray,
               last: np.ndarray) -> np.ndarray:
        """Bits that every word adds to the losses of its text: a row for each of the two kinds.

        ``word`` and ``pair`` have such rows too: counts in the ``other_half``. A word's count as the
        one before another is charged to itself, unless it is the last.
        """
        totals = self.totals.reshape(2, 2)
        out = np.empty((2, len(half)))
        for kind in (0, 1):
            by = totals[0].sum() / max(totals[kind].sum(), 1)
            one = word[kind] * by
            odds = (one + 1) / (totals[kind] * by + self.vocabulary)[1 - half]
            after = np.where(first, odds, pair[kind] * by + SMOOTHING * odds)
            out[kind] = np.where(last, 0, np.log2(one + SMOOTHING)) - np.log2(after)
        return out


def fit(texts: DataFrame) -> Model:
    """Count everything, and keep what tasks need to know."""
    items = stored(count_words(texts)).withColumn("total", sum(map(F.col, _COUNTS)))
    words, pairs = items.where("not is_pair"), items.where("is_pair")
    sums = words.agg(F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _COUNTS]).first()
    totals = np.array([sums[c] for c in _COUNTS])
    known = words.where(F.col("total") >= _least(words, KNOWN_WORDS)).select("item", *_COUNTS).toArrow()
    hashes = known.column("item").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    counts = np.stack([known.column(c).to_numpy() for c in _COUNTS], 1)[order]
    often = pairs.where(F.col("total") >= _least(pairs, KNOWN_PAIRS)).select("item").toArrow()
    pairs = np.sort(often.column("item").to_numpy().view(np.uint64))
    shared = texts.sparkSession.sparkContext.broadcast(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(shared.value) + 1, 4), np.int64)
        for words in _read(batches):
            found += words.count(_find(shared.value, words.pairs()), len(found))
        yield pa.record_batch([pa.array([found[:-1].tobytes()], pa.binary())], ["n"])
    pair_counts = combined(texts.mapInArrow(count, "n binary"), len(pairs) * 4, np.int64).reshape(-1, 4)
    none = np.zeros((1, 4), np.int64)
    return Model(hashes[order], np.concatenate([counts, none]), pairs, np.concatenate([pair_counts, none]),
                 totals, sums.n)


def _packed(values: np.ndarray) -> bytes:
    """The bytes of all numbers by significance: those of small or sorted numbers compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(rows: pa.ChunkedArray, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    parts = [np.frombuffer(data.as_buffer(), np.uint8).reshape(width, -1).T for data in rows]
    return np.ascontiguousarray(np.concatenate(parts)).view(dtype).ravel()


def _rows(types: dict[str, pa.DataType], **columns) -> pa.RecordBatch:
    """A batch with all columns of these types; those not given are null."""
    size = len(next(iter(columns.values())))
    return pa.record_batch([pa.nulls(size, kind) if columns.get(name) is None else pa.array(columns[name], kind)
                            for name, kind in types.items()], list(types))


def _summed(row: np.ndarray, losses: np.ndarray) -> list[np.ndarray]:
    """Rows without repeats, and their sums of both losses."""
    found, at = np.unique(row, return_inverse=True)
    return [found, *(np.bincount(at, loss, len(found)) for loss in losses)]


def score_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Losses of every document under models of the ``target`` texts and of all documents."""
    spark = docs.sparkSession
    prepare(spark)
    texts = _texts(docs, stored(target.select("text")))
    fitted = fit(texts)
    size = int(fitted.totals.sum())
    groups = max(min(size // GROUP_WORDS[0], GROUPS), size // GROUP_WORDS[1]) + 1
    shared = spark.sparkContext.broadcast(fitted)
    sums = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_SUMS_DDL}"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for words in _read(batches):
            types = {"doc_id": words.batch.schema.field("doc_id").type} | _SUMS | _BLOCKS
            at, pair_at = _find(model.words, words.word), _find(model.pairs, words.pairs())
            rare = at == len(model.words)
            pair_at[rare] = len(model.pairs)
            rows, n = words.batch.column("row"), len(words.sizes)
            if not words.is_target:
                other = other_half(words.half)
                losses = model.losses(words.half, model.word_counts[at, other], model.pair_counts[pair_at, other],
                                      words.first, words.last)
                yield _rows(types, doc_id=words.batch.column("doc_id"), row=rows, n_words=words.sizes,
                            target_loss=np.bincount(words.text, losses[0], n),
                            background_loss=np.bincount(words.text, losses[1], n),
                            group=-1 - rows.to_numpy() % groups)
            word = np.where(rare, words.word | _UNKNOWN, at.astype(np.uint64))
            before = np.where(words.first, _FIRST, words.before(word))
            sent = np.flatnonzero(rare | (pair_at == len(model.pairs)) & ~words.first)
            if not len(sent):
                continue
            word, before = word[sent], before[sent]
            group = (np.where(rare[sent], words.word[sent], mixed(word * _FACTOR + before))
                     % np.uint64(groups)).astype(np.int32)
            place = words.half[sent] * 2 + words.last[sent]
            if not words.is_target:
                place = place + words.text[sent] * 4
            order = np.argsort(group.astype(np.uint64) << np.uint64(32) | word & np.uint64(0xFFFFFFFF))
            group, word, before, place = group[order], word[order], before[order], place[order].astype(np.uint16)
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            cuts = list(zip(starts, [*starts[1:], len(group)], strict=True))
            first_row = None if words.is_target else np.full(len(cuts), rows[0].as_py())
            yield _rows(types, group=group[starts], row=first_row, **{
                name: pa.array([_packed(values[a:b]) for a, b in cuts], pa.binary())
                for name, values in (("word", word), ("before", before), ("place", place))})

    def correct(table: pa.Table) -> pa.Table:
        """Sums as they are; for words, what their true counts change in the sums of their texts."""
        if table.column("group")[0].as_py() < 0:
            return table.select(["doc_id", *_SUMS])
        model = shared.value
        word, before, place = (_unpacked(table.column(name), dtype) for name, dtype in (
            ("word", np.uint64), ("before", np.uint64), ("place", np.uint16)))
        sizes = [len(data.as_buffer()) // 2 for data in table.column("place")]
        start = np.repeat(table.column("row").fill_null(-1).to_numpy(), sizes)
        order = np.lexsort((before, word))
        word, before, place, start = word[order], before[order], place[order].astype(np.int64), start[order]
        half, last, scored = place >> 1 & 1, (place & 1).astype(bool), start >= 0
        new_word = np.diff(word, prepend=~word[:1]) != 0
        new_pair = new_word | (np.diff(before, prepend=before[:1]) != 0)
        column = half + np.where(scored, 2, 0)

        def counted(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = np.cumsum(new) - 1
            return np.bincount(at * 4 + column, minlength=(at[-1] + 1) * 4).reshape(-1, 4), at
        (words, word_at), (pairs, pair_at) = counted(new_word), counted(new_pair)
        rare = word >= _UNKNOWN
        # Only what occurs in the other half too changes a loss.
        other = other_half(half)
        word_counts, pair_counts = words[word_at, other], pairs[pair_at, other]
        changed = np.flatnonzero(scored & ((pair_counts > 0).any(0) | rare & (word_counts > 0).any(0)))
        known = model.word_counts[np.where(rare, np.uint64(len(model.words)), word)[changed].astype(np.int64),
                                  other[:, changed]]
        count, pair = np.where(rare[changed], word_counts[:, changed], known), pair_counts[:, changed]
        ends = before[changed] == _FIRST, last[changed]
        losses = (model.losses(half[changed], count, pair, *ends)
                  - model.losses(half[changed], known, np.zeros_like(pair), *ends))
        row, target_loss, background_loss = _summed(start[changed] + (place[changed] >> 2), losses)
        return pa.Table.from_batches([_rows(
            {"doc_id": table.schema.field("doc_id").type} | _SUMS, row=row, n_words=np.zeros(len(row), np.int64),
            target_loss=target_loss, background_loss=background_loss)])

    parts = texts.mapInArrow(score, f"{sums}, {_BLOCKS_DDL}").groupBy("group").applyInArrow(correct, sums)
    summed = parts.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_words").alias("n_words"),
        *[F.sum(c).alias(c) for c in ("target_loss", "background_loss")])
    mean = {c: F.when(F.col("n_words") > 0, F.col(c) / F.col("n_words")) for c in ("target_loss", "background_loss")}
    return summed.withColumns(mean).drop("row").withColumn("score", F.col("target_loss") - F.col("background_loss"))
