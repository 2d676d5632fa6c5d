"""Phrases whose words belong together, mined per language with Toivonen's method.

A sample of the corpus proposes phrases. A pass over the whole corpus then counts every
word, and every longer phrase whose beginning (all words but the last) was proposed: the
proposals and the border around them. Where a phrase turns out frequent that nobody had
proposed, the border was too narrow: further passes count all phrases that begin with it, of
any length, which closes it. The sample thus decides only how much the passes have to count.

These passes count by 64-bit keys, so that the many rare phrases stay small. A key that two
phrases share can only add to a count, never hide a phrase: the last pass counts the frequent
ones again, by their words.

Words are separated by blanks and tabs, phrases end at punctuation and line ends, and A-Z
count as lower case. Null texts have no words; a null language is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rafflecast.llm.storage import prepare, stored
from rafflecast.session import materialize

UNKNOWN = "und"
MAX_WORDS = 4

#: Share of every portion of the corpus that proposes phrases.
SAMPLE = 1 / 16
#: Keys that one pass can look for. Each takes eight bytes in every task; more take more passes.
PASS_SIZE = 8_000_000
#: Bytes of text that are encoded as one portion.
PORTION = 500_000
#: Rows that a task adds up before it passes them on.
_ROWS = 400_000

_PLAIN = bytes(range(256)).translate(bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n"))
_FACTOR = np.uint64(0x9FB21C651E98DF25)
_EVEN = ~np.uint64(1)
#: Number of the end of a phrase in every portion; words have larger ones.
_END = 0


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _cut(data: bytes) -> Iterator[bytes]:
    """Parts of about ``PORTION`` bytes that end where phrases do."""
    start = 0
    while start < len(data):
        end = len(data)
        if end - start > PORTION:
            end = data.rfind(b"\n", start, start + PORTION)
            if end <= start:
                end = data.find(b"\n", start + PORTION)
            end = len(data) if end < 0 else end
        yield data[start:end]
        start = end + 1


def encoded(docs: DataFrame) -> DataFrame:
    """The corpus in portions of one language: their distinct ``words``, and all words as ``numbers``.

    Both are packed into binary values, lines and 32-bit integers, which Spark moves as they are.
    """
    def portion(lang: str, data: bytes) -> pa.RecordBatch:
        known = _Numbers({b"\n": _END})
        found = data.replace(b"\n", b" \n ").split(b" ")
        blank = known[b""]
        numbers = np.fromiter(map(known.__getitem__, found), np.int32, len(found))
        words = b"\n".join([b"", *list(known)[1:]])
        return pa.record_batch([pa.array([lang]), pa.array([words], pa.binary()),
                                pa.array([numbers[numbers != blank].tobytes()], pa.binary())],
                               ["lang", "words", "numbers"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(*batch.columns, strict=True):
                text = text.as_py().encode().translate(_PLAIN)
                waiting.setdefault(lang.as_py(), []).append(text)
                size += len(text)
                if size > PORTION:
                    yield from (portion(name, data) for name, texts in waiting.items()
                                for data in _cut(b"\n".join(texts)))
                    waiting, size = {}, 0
        yield from (portion(name, data) for name, texts in waiting.items() for data in _cut(b"\n".join(texts)))
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where("text is not null")
    return texts.mapInArrow(run, "lang string, words binary, numbers binary")


class Portion:
    """A portion's words with the keys of the phrases that start at each of them."""

    def __init__(self, lang: str, words: list[bytes], numbers: np.ndarray):
        self.words, self.size = words, len(numbers)
        self.numbers = np.concatenate([numbers, np.full(MAX_WORDS, _END, numbers.dtype)])
        self._start = np.uint64(xxhash.xxh64_intdigest(lang))
        self._hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))

    def phrases(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For 1 to ``MAX_WORDS`` words: where phrases start, their keys, and which of the last phrases go on.

        Only keys of phrases with ``MAX_WORDS`` words are odd.
        """
        at = np.flatnonzero(self.numbers[:self.size] != _END)
        keys = np.full(len(at), self._start)
        for n in range(MAX_WORDS):
            following = self.numbers[at + n]
            on = following != _END
            at = at[on]
            keys = (keys[on] + self._hashes[following[on]]) * _FACTOR & _EVEN | np.uint64(n == MAX_WORDS - 1)
            yield at, keys, on


class KeySet:
    """A fixed set of keys, asked for many at once."""

    def __init__(self, keys: np.ndarray):
        self._keys = np.sort(keys.view(np.uint64))
        self._marks = np.zeros(1 << 22, bool)
        self._marks[self._keys >> np.uint64(42)] = True

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = self._marks[keys >> np.uint64(42)]
        at = np.flatnonzero(found)
        if len(at):
            # Keys in order are found several times faster, sorting included.
            at = at[np.argsort(keys[at])]
            place = np.minimum(np.searchsorted(self._keys, keys[at]), len(self._keys) - 1)
            found[at] = self._keys[place] == keys[at]
        return found


def _portions(batches: Iterator[pa.RecordBatch], share: float = 1.0) -> Iterator[tuple[str, Portion]]:
    for batch in batches:
        for lang, words, numbers in zip(*batch.columns, strict=True):
            numbers = np.frombuffer(numbers.as_buffer(), np.int32)
            yield lang.as_py(), Portion(lang.as_py(), words.as_py().split(b"\n"),
                                        numbers[:int(len(numbers) * share)])


def proposals(corpus: DataFrame, share: float, least: int) -> DataFrame:
    """Keys of the phrases that occur ``least`` times in a share of every portion."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _tally((n, keys) for _, portion in _portions(batches, share)
                      for n, (_, keys, _) in enumerate(islice(portion.phrases(), MAX_WORDS - 1)))
    return _frequent(corpus.mapInArrow(run, "key long, count long"), least)


def _tally(found: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """How often each key occurs, added up over many arrays of keys with their number of words."""
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for n, each in found:
        if not len(each):
            continue
        parts = waiting.setdefault(n, [])
        parts.append(np.unique(each, return_counts=True))
        if sum(len(keys) for keys, _ in parts) > _ROWS:
            # Words recur, so their total stays small; most longer phrases don't and are passed on.
            parts[:] = [_added(parts)]
            if len(parts[0][0]) > _ROWS // 2:
                yield _batch(*parts.pop())
    for parts in waiting.values():
        if parts:
            yield _batch(*_added(parts))


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def _batch(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "count"])


def _frequent(counts: DataFrame, least: int) -> DataFrame:
    # Tasks have added up their own keys; another table of them in front of the shuffle would only take memory.
    return (counts.repartition("key").groupBy("key").agg(F.sum("count").alias("count"))
            .where(F.col("count") >= least).select("key"))


def _key_sets(keys: DataFrame) -> Iterator[np.ndarray]:
    """All keys, in sets of about ``PASS_SIZE`` (at least one set)."""
    passes = -(-keys.count() // PASS_SIZE) or 1
    for i in range(passes):
        yield keys.where(F.pmod("key", F.lit(passes)) == i).toArrow().column(0).to_numpy()


def extensions(corpus: DataFrame, beginnings: np.ndarray, min_count: int, border: bool,
               words_too: bool = False) -> DataFrame:
    """Keys of the frequent phrases that extend one of the ``beginnings``.

    With ``border``, those are longer by one word; else they may have any length, so that no
    further pass is needed for them. ``words_too`` adds all frequent words.
    """
    shared = corpus.sparkSession.sparkContext.broadcast(beginnings)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        wanted = KeySet(shared.value)
        for _, portion in _portions(batches):
            begun = None
            for n, (_, keys, on) in enumerate(portion.phrases()):
                if begun is None:
                    if words_too:
                        yield n, keys
                    begun = wanted.holds(keys)
                    continue
                begun = begun[on]
                yield n, keys[begun]
                begun = wanted.holds(keys) if border else begun | wanted.holds(keys)

    return _frequent(corpus.mapInArrow(lambda batches: _tally(chosen(batches)), "key long, count long"), min_count)


def counted_phrases(corpus: DataFrame, keys: np.ndarray, totals: bool) -> DataFrame:
    """Exact counts of the phrases with one of the ``keys``; with ``totals``, the empty phrase counts all words."""
    shared = corpus.sparkSession.sparkContext.broadcast(keys)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        wanted = KeySet(shared.value)
        for lang, portion in _portions(batches):
            names = pa.array(portion.words, pa.binary()).cast(pa.string())
            for n, (at, found, _) in enumerate(portion.phrases(), 1):
                if n == 1 and totals:
                    yield table(lang, pa.array([""]), 0, np.array([len(at)]))
                at = at[wanted.holds(found)]
                columns = [portion.numbers[at + k].astype(np.int64) for k in range(n)]
                code = columns[0]
                for k, column in enumerate(columns[1:]):
                    code = (np.unique(code, return_inverse=True)[1] if k else code) << 32 | column
                _, first, times = np.unique(code, return_index=True, return_counts=True)
                words = [names.take(pa.array(column[first])) for column in columns]
                yield table(lang, pc.binary_join_element_wise(*words, " "), n, times)

    def table(lang: str, phrases: pa.Array, n: int, times: np.ndarray) -> pa.Table:
        return pa.table([pa.array([lang] * len(times), pa.string()), phrases,
                         pa.array(np.full(len(times), n, np.int32)), pa.array(times.astype(np.int64))], names=fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for part in chain(counts(batches), [None]):
            if part is not None:
                waiting.append(part)
                size += len(part)
            if waiting and (part is None or size > _ROWS):
                total = pa.concat_tables(waiting).group_by(fields[:3]).aggregate([("count", "sum")])
                yield from total.rename_columns(fields).to_batches()
                waiting, size = [], 0
    fields = ["lang", "phrase", "words", "count"]
    return (corpus.mapInArrow(run, "lang string, phrase string, words int, count long")
            .groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count")))


def frequent_phrases(docs: DataFrame, min_count: int = 30, sample: float = SAMPLE) -> DataFrame:
    """All phrases of up to four words that occur ``min_count`` times, with their exact counts.

    The empty phrase holds the number of all words of its language.
    """
    prepare(docs.sparkSession)
    # Read back row by row; a Parquet scan would hold thousands of portions at once.
    corpus = materialize(encoded(docs))
    proposed = stored(proposals(corpus, sample, max(2, round(min_count * sample))))
    found = stored(reduce(DataFrame.union, [
        extensions(corpus, keys, min_count, border=True, words_too=i == 0)
        for i, keys in enumerate(_key_sets(proposed))]))
    missed = stored(found.where("key % 2 = 0").join(proposed, "key", "left_anti"))
    if not missed.isEmpty():
        found = found.union(stored(reduce(DataFrame.union, [
            extensions(corpus, keys, min_count, border=False) for keys in _key_sets(missed)])))
    keys = found.distinct()
    parts = [counted_phrases(corpus, part, totals=i == 0) for i, part in enumerate(_key_sets(keys))]
    return stored(reduce(DataFrame.union, parts).where((F.col("count") >= min_count) | (F.col("words") == 0)))


def collocations(docs: DataFrame, min_count: int = 30, covered: int = 80, top: int | None = None,
                 sample: float = SAMPLE) -> DataFrame:
    """Ranked phrases of two to four words per language.

    A phrase's score compares its count ``a`` with the counts ``l`` and ``r`` of both sides of
    its weakest cut: 2,000,000 * a / (l + r), rounded down. Phrases are left out that lie in a
    longer one with at least ``covered`` percent of their count. ``n`` counts the language's words.
    """
    frequent = frequent_phrases(docs, min_count, sample)
    phrases = frequent.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"))

    def counts(name: str, as_name: str) -> DataFrame:
        return frequent.select("lang", F.col("phrase").alias(name), F.col("count").alias(as_name))
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumns({"left": F.expr("substring_index(phrase, ' ', k)"),
                          "right": F.expr("substring_index(phrase, ' ', k - words)")})
            .join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"])
            .withColumn("score", F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r)")))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Every phrase within a longer one, by the start and the number of its words.
    spans = [(start, size) for size in range(2, MAX_WORDS) for start in range(MAX_WORDS - size + 1)]
    inner = F.array(*[F.struct(F.lit(start).alias("start"), F.lit(size).alias("size")) for start, size in spans])
    within = (phrases.select("lang", F.col("a").alias("longer"), "words", F.split("phrase", " ").alias("all"),
                             F.inline(inner))
              .where("size < words AND start + size <= words")
              .select("lang", F.array_join(F.slice("all", F.col("start") + 1, F.col("size")), " ").alias("phrase"), "longer")
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    hidden = F.expr(f"CAST(longer AS DECIMAL(20, 0)) * 100 >= CAST(a AS DECIMAL(20, 0)) * {int(covered)}")
    total = frequent.where("words = 0").select("lang", F.col("count").alias("n"))
    kept = (weakest.join(within, ["lang", "phrase"], "left").where(~F.coalesce(hidden, F.lit(False)))
            .join(total, "lang"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
