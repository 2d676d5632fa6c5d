"""Drop lines that many documents share, except where one document keeps them.

A line counts by its key: without ASCII white space at both ends, and with A-Z in lower
case. Keys of at least ``min_chars`` characters that occur in at least ``min_docs``
documents lose all their lines, except in the document with the largest ``doc_id``.

Null and empty texts have one empty line. Rows that share a ``doc_id`` are one document, as
are all rows without one, which counts as the smallest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rafflecast.llm.expressions import let

_BLANKS = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands for a null doc_id.
_NO_ID = -2**63


def line_key(line: Column) -> Column:
    """What makes lines equal."""
    # Spark's lower() is faster, but right only where all characters are ASCII.
    return let(F.btrim(line, F.lit(_BLANKS)), lambda key: F.when(
        F.length(key) == F.octet_length(key), F.lower(key)).otherwise(F.translate(key, _UPPER, _LOWER)))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Per document: ``text`` without its repeated lines, ``n_lines`` before and ``n_dropped``."""
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id"), F.lit(_NO_ID)).alias("owner"),
                        F.coalesce("text", F.lit("")).alias("text"))
    # Rows with one doc_id are told apart by their text; equal ones lose equal lines.
    by_text = texts.withColumn("text_key", F.xxhash64("text"))
    lines = (by_text.select("owner", "text_key", F.posexplode(F.split("text", "\n")).alias("position", "line"))
             .select("owner", "text_key", "position", line_key(F.col("line")).alias("key"))
             .where(F.length("key") >= min_chars)
             .select("owner", "text_key", "position", F.xxhash64("key").alias("hash"),
                     F.xxhash64(F.lit(1), "key").alias("check")))
    # The first step leaves one row per line and document, so that common lines spread over all tasks.
    repeated = (lines.select("hash", "check", "owner").distinct().groupBy("hash", "check")
                .agg(F.count("*").alias("documents"), F.max("owner").alias("keeper"))
                .where(F.col("documents") >= min_docs).drop("documents"))
    dropped = (lines.join(repeated, ["hash", "check"]).where("owner <> keeper")
               .groupBy("owner", "text_key").agg(F.collect_set("position").alias("gone")))

    def without(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(let(F.split("text", "\n"), without))
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return by_text.join(dropped, ["owner", "text_key"], "left").select(
        "doc_id", n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"), text.alias("text"))
