"""Language identification by cross-parsing entropy.

Each language has an automaton of all substrings of the words in its labelled texts. A
word is parsed greedily into the longest phrases that the automaton holds; text of the
same language needs few phrases. The language with the fewest phrases per character,
weighted by the bits that name a place in its automaton, wins.

A null text, or one without letters, gets the language ``und`` and score 0. Equal costs
go to the language that sorts first. Rows with a null label teach nothing.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rafflecast.llm.storage import prepare
from rafflecast.llm.text_tasks import PairTable, WordTable, text_chunks

UNKNOWN = "und"

#: Pieces by which a long text teaches its language.
PIECES = 10

_WORDS = regex.compile(r"\p{L}+").findall


def _suffix_automaton(words: list[str]) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that holds every substring of the words."""
    edges: list[dict[str, int]] = [{}]
    link, length = [-1], [0]
    for word in words:
        last = 0
        for char in word:
            if (known := edges[last].get(char)) is not None and length[known] == length[last] + 1:
                last = known
                continue
            state, new = last, len(edges)
            edges.append({})
            length.append(length[last] + 1)
            link.append(0)
            while state != -1 and char not in edges[state]:
                edges[state][char] = new
                state = link[state]
            if state != -1:
                after = edges[state][char]
                if length[after] == length[state] + 1:
                    link[new] = after
                else:
                    copy = len(edges)
                    edges.append(dict(edges[after]))
                    length.append(length[state] + 1)
                    link.append(link[after])
                    link[after] = link[new] = copy
                    while state != -1 and edges[state].get(char) == after:
                        edges[state][char] = copy
                        state = link[state]
            last = new
    return edges


def _bounded(word: str) -> str:
    """A word between marks, so that phrases tell its start and end."""
    return f"<{word.lower()}>"


class LanguageModel:
    """Phrase counts of words under the automaton of every language."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        self._roots, bits, left, char, right = [], [], [], [], []
        base = 0
        for language in self.languages:
            words = sorted({_bounded(w) for text in texts[language] for w in _WORDS(text)})
            edges = _suffix_automaton(words)
            self._roots.append(base)
            bits.append(np.log2(sum(map(len, words)) + 2))
            for state, out in enumerate(edges):
                left += [base + state] * len(out)
                char += map(ord, out)
                right += [base + to for to in out.values()]
            base += len(edges)
        self._bits = np.array(bits)
        self._next = PairTable(*(np.array(x, np.int64) for x in (left, char, right)))

    def phrases(self, words: list[str]) -> np.ndarray:
        """Number of phrases of every word in each language, and the word's length."""
        out = np.empty((len(words), len(self.languages) + 1), np.float32)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        for width, group in groupby(order, key=lambda i: (len(words[i]) + 3) // 4 * 4):
            rows = list(group)
            step = max(1, 200_000 // (width + 8))
            for at in range(0, len(rows), step):
                part = rows[at:at + step]
                out[part, -1] = [len(words[i]) for i in part]
                text = [_bounded(words[i]) for i in part]
                size = max(map(len, text))
                code = np.frombuffer("".join(t.ljust(size, "\0") for t in text)
                                     .encode("utf-32-le"), np.int32).reshape(len(part), size)
                for k, root in enumerate(self._roots):
                    out[part, k] = self._parse(code, root)
        return out

    def _parse(self, code: np.ndarray, root: int) -> np.ndarray:
        count = np.ones(len(code), np.float32)
        state = np.full(len(code), root)
        for char in code.T:
            on = char > 0
            to = self._next.get(state, char)
            cut = np.flatnonzero((to < 0) & on)
            if len(cut):
                # The phrase ends before this character; a character new to the language
                # forms a phrase of its own.
                count[cut] += state[cut] != root
                to[cut] = self._next.get(np.full(len(cut), root), char[cut])
                new = cut[to[cut] < 0]
                count[new] += 1
                to[new] = root
            state = np.where(on, to, state)
        return count

    def predict(self, texts, table: WordTable | None = None) -> Iterator[tuple]:
        """Language, confidence from 0 to 1 and phrases per character of every text.

        ``table``, a ``WordTable(model.phrases)``, keeps words over several calls.
        """
        table = table or WordTable(self.phrases)
        for chunk in text_chunks(texts):
            numbers, rows = table.lookup([_WORDS(text) for text in chunk])
            for words in numbers:
                if not len(words) or not self.languages:
                    yield UNKNOWN, 0.0, None
                    continue
                total = rows[words].sum(axis=0, dtype=np.float64)
                cost = total[:-1] * self._bits
                best = int(cost.argmin())
                others = np.delete(cost, best)
                score = 1 - cost[best] / others.min() if len(others) else 1.0
                yield self.languages[best], float(score), float(total[best] / total[-1])


def fit(labelled: DataFrame, docs_per_language: int = 150,
        max_chars: int = 20_000) -> LanguageModel:
    """Learn from about ``docs_per_language`` texts of each label in column ``lang``.

    The sample is bounded: texts are drawn evenly by a hash of ``doc_id``, and one of more
    than ``max_chars`` characters teaches by pieces of that length in all, spread evenly over it.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = usable.groupBy("lang").agg((docs_per_language / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    texts: dict[str, list[str]] = {}
    wanted = {row.lang: row.share for row in share.collect()}
    drawn = F.lit(False)
    for language, part in wanted.items():
        drawn = drawn | ((F.col("lang") == language) & (place < part))
    length, piece = F.length("text"), max_chars // PIECES
    pieces = [F.substring("text", F.floor((length - piece) * i / (PIECES - 1)).cast("int") + 1, F.lit(piece))
              for i in range(PIECES)]
    text = F.when(length <= max_chars, F.col("text")).otherwise(F.concat_ws(" ", *pieces))
    for row in usable.where(drawn).select("lang", text.alias("text")).collect():
        texts.setdefault(row.lang, []).append(row.text)
    return LanguageModel(texts)


def language_column(model: LanguageModel, docs: DataFrame, text: Column) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``phrase_rate`` for a text column of ``docs``."""
    spark = docs.sparkSession
    prepare(spark)
    shared = spark.sparkContext.broadcast(model)
    fields = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()),
                        ("phrase_rate", pa.float64())])

    @F.arrow_udf("lang_pred string, score double, phrase_rate double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(shared.value.phrases)
        for batch in batches:
            found = shared.value.predict((value.as_py() for value in batch), table)
            yield pa.array([dict(zip(("lang_pred", "score", "phrase_rate"), x, strict=True))
                            for x in found], fields)
    return predict(text)
