"""Quality scores by similarity-weighted votes of labelled neighbours in a latent space.

A document is described by its words and, beside them, by the words' surface forms: the
order of letter cases, digits and symbols in each, and whether a word repeats the one
before. TF-IDF weights, with document frequencies over all documents, are projected on
latent directions of words and of forms; both halves of a vector count alike. Every
document is compared with all labelled vectors, in blocks.

Null and empty texts have no words; they get the share of good labels. Rows with a null
label teach nothing.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rafflecast.llm.latent import latent_directions
from rafflecast.llm.storage import combined, prepare
from rafflecast.llm.text_tasks import WordTable, text_chunks
from rafflecast.session import materialize

#: Surface forms are numbered by hash below this; number 0 means a repeated word.
FORMS = 4096
#: Lower-case words are numbered by hash from there; words that share a number count as one.
TERMS = FORMS + 32_768
_LOWER, _UPPER, _DIGIT = (re.compile(p) for p in (r"[^\W\d_A-ZÀ-ÖØ-Þ]+", "[A-ZÀ-ÖØ-Þ]+", r"\d+"))

#: Tasks that project the bounded sample; each adds up an array of all terms.
_SAMPLE_TASKS = 4


def _word_terms(words: list[str]) -> np.ndarray:
    """The form's and the word's own number of every word."""
    def numbers(word: str) -> tuple[int, int]:
        form = _DIGIT.sub("0", _UPPER.sub("A", _LOWER.sub("a", word)))
        return (1 + zlib.crc32(form.encode()) % (FORMS - 1),
                FORMS + zlib.crc32(word.lower().encode()) % (TERMS - FORMS))
    return np.array([numbers(word) for word in words], np.int32).reshape(-1, 2)


def term_table() -> WordTable:
    """Memo of words' terms, for several calls of what takes one."""
    return WordTable(_word_terms)


def term_counts(texts, table: WordTable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct terms of every text, in order, and their damped counts."""
    for chunk in text_chunks(texts):
        numbers, known = table.lookup([text.split() for text in chunk])
        for words in numbers:
            found = known[words]
            if len(words):
                found[1:, 0][words[1:] == words[:-1]] = 0
            terms, counts = np.unique(found, return_counts=True)
            yield terms, 1 + np.log(counts)


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """The number of documents, and of those that hold each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, total = term_table(), np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            for terms, _ in term_counts((value.as_py() for value in batch.column(0)), table):
                total[terms] += 1
                total[TERMS] += 1
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])
    total = combined(docs.select("text").mapInArrow(count, "total binary"), TERMS + 1, np.int64)
    return int(total[TERMS]), total[:TERMS]


class NeighbourVotes:
    """Labelled latent vectors and the directions that lead to them."""

    def __init__(self, idf: np.ndarray, directions: np.ndarray,
                 sample: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, neighbours: int):
        self._idf, self._directions = idf.astype(np.float32), directions.astype(np.float32)
        self._labels = labels.astype(np.float32)
        self._vectors = np.array([self._vector(*row) for row in sample], np.float32)
        self._neighbours = min(neighbours, len(labels))

    def _vector(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Latent vectors of forms and of words side by side, each of length one."""
        first_word = np.searchsorted(terms, FORMS)
        halves = [weights[part].astype(np.float32) @ self._directions[terms[part]]
                  for part in (slice(None, first_word), slice(first_word, None))]
        return np.concatenate([half / max(float(np.linalg.norm(half)), 1e-12) for half in halves])

    def project(self, texts, table: WordTable) -> Iterator[np.ndarray]:
        for terms, counts in term_counts(texts, table):
            yield self._vector(terms, counts * self._idf[terms])

    def scores(self, texts, table: WordTable, block: int = 500) -> Iterator[float]:
        rows: list[np.ndarray] = []
        for row in self.project(texts, table):
            rows.append(row)
            if len(rows) == block:
                yield from self._vote(np.array(rows))
                rows = []
        if rows:
            yield from self._vote(np.array(rows))

    def _vote(self, rows: np.ndarray) -> list[float]:
        if not len(self._labels):
            return [0.5] * len(rows)
        near = rows @ self._vectors.T / 2
        best = np.argpartition(-near, self._neighbours - 1, axis=1)[:, :self._neighbours]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 0) ** 8 + 1e-9
        score = (weight * self._labels[best]).sum(axis=1) / weight.sum(axis=1)
        score[~rows.any(axis=1)] = self._labels.mean()
        return np.clip(score, 0, 1).tolist()


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 4_000, rank: int = 32,
        neighbours: int = 25) -> NeighbourVotes:
    """Learn from about ``sample_rows`` rows of ``labels`` (doc_id, quality), drawn by a hash."""
    spark = docs.sparkSession
    prepare(spark)
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
    share = min(1.0, sample_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    n, frequency = document_frequencies(docs)
    idf = np.log((n + 1) / (frequency + 1)) + 0.1
    kind = pa.struct([("terms", pa.list_(pa.int32())), ("weights", pa.list_(pa.float64()))])

    @F.arrow_udf("terms array<int>, weights array<double>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = term_table()
        for batch in batches:
            yield pa.array([{"terms": t, "weights": c * idf[t]} for t, c
                            in term_counts((value.as_py() for value in batch), table)], kind)

    # The sample has a bounded number of rows, so the texts need no shuffle.
    rows = materialize(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                       .select("quality", describe("text").alias("d")).select("quality", "d.*"))
    few = rows.coalesce(_SAMPLE_TASKS)
    directions = np.concatenate([latent_directions(_terms_between(few, first, last), last - first, rank)
                                 for first, last in ((0, FORMS), (FORMS, TERMS))])
    found = rows.collect()
    return NeighbourVotes(idf, directions, [(np.array(r.terms, np.int32), np.array(r.weights)) for r in found],
                          np.array([r.quality for r in found]), neighbours)


def _terms_between(rows: DataFrame, first: int, last: int) -> DataFrame:
    """Terms from ``first`` to before ``last``, numbered from 0, with their weights."""
    chosen = F.filter(F.arrays_zip("terms", "weights"), lambda x: x.terms.between(first, last - 1))
    return rows.select(chosen.alias("x")).select(
        F.transform("x", lambda x: x.terms - first).alias("terms"), F.col("x.weights").alias("weights"))


def score_column(model: NeighbourVotes, docs: DataFrame, text: Column) -> Column:
    """Likelihood from 0 to 1 that a text of ``docs`` is of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = term_table()
        for batch in batches:
            found = shared.value.scores((value.as_py() for value in batch), table)
            yield pa.array(list(found), pa.float64())
    return score(text)
