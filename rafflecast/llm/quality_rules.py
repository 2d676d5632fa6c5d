"""Rule-based quality filtering as a short-circuit cascade.

``text_measures`` computes what the rules read. ``plan_cascade`` times every rule and
counts its rejections on a sample, and orders the rules by rejections per second;
``passes`` then stops at the first rule that a document fails. The order never changes a
verdict, only the work.

A null text counts as the empty text, which has no words. A rule whose expression is null
for a document doesn't reject it.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rafflecast.llm.expressions import let
from rafflecast.session import materialize

_SPACE = r"[\x20\x09-\x0D]+"

#: Expected rows of the sample that orders the rules.
SAMPLE_ROWS = 2_000


def _repeated_words(words: Column, window: int = 5) -> Column:
    """Words in windows of ``window`` words that occur twice or more, the first included."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (window - 1)),
                         lambda i: F.xxhash64(F.slice(words, i, window)))

    def covered(found: Column) -> Column:
        in_order = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(in_order, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, k: (x.h == F.get(s, k - 1).h) | (x.h == F.get(s, k + 1).h)),
            lambda x: x.i)))
        steps = let(starts, lambda at: F.transform(at, lambda x, k: F.least(
            F.lit(window), F.coalesce(F.get(at, k + 1) - x, F.lit(window)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return F.when(F.size(words) <= window, F.lit(0)).otherwise(let(
        hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
        .otherwise(covered(h))))


def text_measures(text: Column) -> Column:
    """Struct of the counts that rules read: words, their characters, symbols, repetition."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))


def base_failed(m: Column) -> Column:
    """Too few words, or over a fifth of them in repeated five-word windows."""
    return (m.n_words < 10) | (100 * m.n_repeat_words > 20 * m.n_words)


def default_rules(text: Column, m: Column) -> dict[str, Column]:
    """Conditions that reject a document, by name; ``m`` holds its ``text_measures``."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    capitals = F.length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
    return {
        "symbols": m.n_symbols > 0.2 * m.n_words,
        "word_length": ~m.word_chars.between(2 * m.n_words, 20 * m.n_words),
        "repeated_lines": m.n_dup_lines > 0.3 * F.size(F.split(text, "\n")),
        "few_letters": letters < 0.6 * m.word_chars,
        "capitals": capitals > 0.5 * m.word_chars,
    }


def plan_cascade(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Names of the rules, those with the most rejections per second on the sample first."""
    gain = {}
    for name, rejects in rules.items():
        started = time.perf_counter()
        rejected = sample.select(F.count_if(rejects)).first()[0]
        gain[name] = (rejected + 1) / (time.perf_counter() - started)
    return sorted(gain, key=gain.get, reverse=True)


def passes(rules: dict[str, Column], order: list[str]) -> Column:
    """Whether no rule rejects the row; later rules run only if all earlier ones pass."""
    verdict = F.when(F.lit(False), False)
    for name in order:
        verdict = verdict.when(rules[name], False)
    return verdict.otherwise(True)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Per document: its measures, ``base_failed``, and whether the whole cascade keeps it."""
    def measured(rows: DataFrame) -> DataFrame:
        return rows.select("doc_id", "text", text_measures(F.col("text")).alias("m"))
    rules = default_rules(F.col("text"), F.col("m"))
    share = min(1.0, SAMPLE_ROWS / max(1, docs.count()))
    order = plan_cascade(materialize(measured(docs.sample(share, seed=1))), rules)
    failed = base_failed(F.col("m"))
    return measured(docs).select("doc_id", "m.*", failed.alias("base_failed"),
                           (~failed & passes(rules, order)).alias("kept"))
