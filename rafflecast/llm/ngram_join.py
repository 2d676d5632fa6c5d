"""Exact n-gram Jaccard join by prefixes, reported as linked components.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at
least 0.75. Such sets share a shingle among the first quarter of each, in any order common
to all sets; here rare shingles come first. Documents with equal sets are joined once.

Only components are asked for, so members of a large family of copies are not paired with
each other. In every group of documents that share a prefix shingle, all are first compared
with one pivot: the one with the fewest rare shingles, which is closest to what the family
has in common. Only documents that this leaves outside the pivot's component are then
compared with the rest, which finds every link between components that still exists.

A document without words, or with null text, has no shingles and links with nothing. One
of fewer than five words has its whole word sequence as its only shingle. Repeated texts
link; a repeated or null ``doc_id`` doesn't stop the join, its rows share one component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rafflecast.llm.storage import ValueFilter, combined, prepare, stored
from rafflecast.llm.text_tasks import text_chunks
from rafflecast.session import materialize

WORDS = 5
#: Documents link when 100 * shared shingles >= SIMILARITY * all shingles of both.
SIMILARITY = 75

#: Cells of the table of shingle frequencies, as a power of two. Shingles that share a cell
#: share a rank, which costs time but no link.
FREQUENCY_BITS = 20

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_IN_WORD = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
_FACTOR = np.uint64(0x9FB21C651E98DF25)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers with their bits mixed, one to one."""
    values = (values ^ values >> np.uint64(31)) * _FACTOR
    return values ^ values >> np.uint64(29)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a text that starts and ends with a blank, and where they start."""
    chars = np.frombuffer(data, np.uint8)
    inside = _IN_WORD[chars]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    first = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    powers = np.cumprod(np.full(sizes.max(), _FACTOR))
    letters = (chars[inside].astype(np.uint64) + np.uint64(1)) * powers[place]
    return mixed(np.add.reduceat(letters, first)), starts


def shingle_hashes(texts) -> Iterator[np.ndarray]:
    """64-bit hashes of the shingles of every text, in order of the text."""
    factors = [np.uint64(pow(int(_FACTOR), k + 1, 1 << 64)) for k in range(WORDS)]
    for chunk in text_chunks(texts):
        encoded = [text.encode().translate(_LOWER) for text in chunk]
        words, starts = word_hashes(b" " + b" ".join(encoded) + b" ")
        ends = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in encoded]) + 1)
        at = 0
        for end in ends:
            h, at = words[at:end], end
            span = min(WORDS, len(h))
            if not span:
                yield np.empty(0, np.uint64)
                continue
            total = np.full(len(h) - span + 1, span, np.uint64)
            for k in range(span):
                total += h[k:len(h) - span + 1 + k] * factors[k]
            yield mixed(total)


def shingle_sets(texts) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of every text."""
    return map(np.unique, shingle_hashes(texts))


def _texts(batch: pa.RecordBatch | pa.Array) -> Iterator[str | None]:
    return (value.as_py() for value in batch)


def shingle_frequencies(docs: DataFrame, bits: int = FREQUENCY_BITS) -> np.ndarray:
    """How often the shingles of each cell occur, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << bits, np.int64)
        texts = (text for batch in batches for text in _texts(batch.column(0)))
        pending: list[np.ndarray] = []
        for i, shingles in enumerate(shingle_hashes(texts)):
            pending.append(shingles >> np.uint64(64 - bits))
            if i % 2_000 == 1_999:
                cells += np.bincount(np.concatenate(pending).astype(np.int64), minlength=1 << bits)
                pending = []
        if pending:
            cells += np.bincount(np.concatenate(pending).astype(np.int64), minlength=1 << bits)
        yield pa.record_batch([pa.array([cells.astype(np.float32).tobytes()], pa.binary())], ["n"])
    return combined(docs.select("text").mapInArrow(count, "n binary"), 1 << bits, np.float32)


_PREFIXES = "doc_id long, n_shingles long, set_a long, set_b long, prefix array<long>"


def prefixes(docs: DataFrame) -> DataFrame:
    """Per document: set size, digest of the set and its rare-first prefix."""
    frequency = shingle_frequencies(docs)
    # Logarithmic classes: within one, the order is by hash.
    rank = docs.sparkSession.sparkContext.broadcast(
        np.minimum(np.log2(frequency + 1) * 8, 255).astype(np.uint64) << np.uint64(56))
    shift = np.uint64(64 - FREQUENCY_BITS)

    def describe(sets) -> Iterator[tuple]:
        for shingles in sets:
            keys = rank.value[(shingles >> shift).astype(np.int64)] | shingles >> np.uint64(8)
            n = len(shingles)
            size = n - (SIMILARITY * n + 99) // 100 + 1 if n else 0
            first = shingles[np.argsort(keys)[:size]]
            digest = np.frombuffer(hashlib.md5(shingles.tobytes()).digest(), np.int64)
            yield n, *digest, first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(_texts(batch.column(1)))
            n, a, b, first = zip(*describe(sets), strict=True)
            ends = pa.array(np.cumsum([0, *map(len, first)]).astype(np.int32))
            yield pa.record_batch(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(a, pa.int64()),
                 pa.array(b, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(first).view(np.int64)))],
                ["doc_id", "n_shingles", "set_a", "set_b", "prefix"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _PREFIXES)


def _similar(left: Column, right: Column) -> Column:
    """Whether two texts link. Rows in order of ``right`` hash each of its texts once."""
    @F.arrow_udf("boolean")
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        last, known = None, np.empty(0, np.uint64)
        for one, other in batches:
            out = []
            for mine, text in zip(shingle_sets(_texts(one)), _texts(other), strict=True):
                if text != last:
                    last, known = text, next(shingle_sets([text]))
                shared = len(np.intersect1d(mine, known, assume_unique=True))
                out.append(100 * shared >= SIMILARITY * (len(mine) + len(known) - shared))
            yield pa.array(out, pa.bool_())
    return compare(left, right)


def verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those pairs ``a, b`` of document ids whose texts link."""
    ids = pairs.select("a").union(pairs.select("b")).distinct()
    texts = docs.select("doc_id", "text").where(ValueFilter(ids, 23).column(F.col("doc_id")))
    both = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b"))
    return both.where(_similar(F.col("text_a"), F.col("text_b"))).select("a", "b")


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``: the smallest id in reach."""
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.col("node"), F.min("b")).alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(
            F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        # Follow the new label one step further, which halves the way to the smallest id.
        ahead = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = materialize(lower.join(ahead, "component", "left").select(
            "node", "old", F.least("component", "next").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels


def _shared(rows: DataFrame) -> DataFrame:
    """Rows whose bucket has other rows too. Only the buckets are shuffled to find them."""
    common = materialize(rows.groupBy("bucket").count().where("count > 1").select("bucket"))
    return (rows.where(ValueFilter(common).column(F.col("bucket")))
            .join(common, "bucket", "left_semi"))


def _possible(rest: Column, n: Column, m: Column) -> Column:
    """Whether sets of ``n`` and ``m`` shingles can link that have at most ``rest`` in common."""
    return (100 + SIMILARITY) * rest >= SIMILARITY * (n + m)


def _bucket_members(sets: DataFrame) -> DataFrame:
    """Documents of every bucket that may link with another one there, and the bucket's pivot.

    A bucket holds the documents that have one shingle in their prefix.
    When the first shingle that two sets share has a certain place in the order, all others
    they share come later. So what is left of a set bounds the number of shared ones.
    """
    rows = stored(_shared(sets.select(
        F.col("doc_id").alias("class"), F.col("n_shingles").alias("n"),
        F.posexplode("prefix").alias("place", "bucket"))))
    buckets = rows.groupBy("bucket").agg(
        F.min(F.struct("place", "class", "n")).alias("pivot"), F.min("n").alias("least"))
    return stored(rows.join(buckets, "bucket")
                  .where(_possible(F.col("n") - F.col("place"), F.col("n"), F.col("least")))
                  .select("bucket", "class", "n", "place", F.col("pivot.class").alias("pivot_class"),
                          F.col("pivot.n").alias("pivot_n"), F.col("pivot.place").alias("pivot_place")))


def linked_documents(docs: DataFrame) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links."""
    prepare(docs.sparkSession)
    sets = stored(prefixes(docs))
    same_set = ["n_shingles", "set_a", "set_b"]
    # One class per distinct set, named by its smallest document.
    classes = materialize(sets.where("n_shingles > 0").groupBy(*same_set).agg(
        F.min("doc_id").alias("class")))
    members = _bucket_members(sets.where("n_shingles > 0 and doc_id is not null")
                              .where(ValueFilter(classes.select("class")).column(F.col("doc_id"))))

    def close(n: str, place: str, m: str, other_place: str) -> Column:
        rest = F.least(F.col(n) - F.col(place), F.col(m) - F.col(other_place))
        return _possible(rest, F.col(n), F.col(m))

    stars = materialize(members.where((F.col("class") != F.col("pivot_class"))
                                      & close("n", "place", "pivot_n", "pivot_place"))
                        .groupBy(F.col("class").alias("a"), F.col("pivot_class").alias("b")).count())
    # Copies that differ a little meet many pivots of one family; mostly the one met most is enough.
    first = materialize(stars.groupBy("a").agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("b")))
    links = materialize(verified(first, docs))
    above = links.select(F.col("a").alias("b"), F.col("b").alias("top"))
    tops = materialize(links.join(above, "b", "left").select("a", F.coalesce("top", "b").alias("top")))

    def top(node: str) -> DataFrame:
        return tops.select(F.col("a").alias(node), F.col("top").alias(f"{node}_top"))
    apart = (stars.join(top("a"), "a", "left").join(top("b"), "b", "left")
             .where(F.coalesce("a_top", "a") != F.coalesce("b_top", "b")).select("a", "b")
             .join(first, ["a", "b"], "left_anti"))
    links = links.union(materialize(verified(materialize(apart), docs)))
    found = components(links)

    def component(node: str) -> DataFrame:
        return found.select(F.col("node").alias(node), F.col("component").alias(f"{node}_part"))
    placed = (members.join(component("class"), "class", "left")
              .join(component("pivot_class"), "pivot_class", "left")
              .withColumn("part", F.coalesce("class_part", "class"))
              .withColumn("main", F.coalesce("pivot_class_part", "pivot_class")))
    outside = placed.where("part <> main").select(
        "bucket", F.col("class").alias("a"), F.col("n").alias("m"), F.col("place").alias("a_place"),
        F.col("part").alias("a_part"))
    rest = (outside.join(placed.where("class <> pivot_class"), "bucket")
            .where((F.col("a_part") != F.col("part"))
                   & close("n", "place", "m", "a_place")
                   & ((F.col("part") == F.col("main")) | (F.col("a") < F.col("class"))))
            .select("a", F.col("class").alias("b")).distinct())
    more = materialize(verified(materialize(rest), docs))
    if not more.isEmpty():
        found = components(reduce(DataFrame.union, (links, more)))

    named = classes.join(component("class"), "class", "left").select(
        *same_set, F.coalesce("class_part", "class").alias("component_id"))
    return sets.select("doc_id", *same_set).join(named, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
