"""Turn a folder of documents into a clean training corpus, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps; the last one
returns their token ids. ``run`` stores every stage's result, so a later failure never
repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rafflecast.llm import bpe, decontamination, languages, ngram_join, secret_scan
from rafflecast.llm.queries import RANKS_FILE, read_table
from rafflecast.llm.storage import stored

#: Phrases per character from which a text is in none of the known languages.
FOREIGN = 0.6

#: What a found secret is replaced by.
REDACTED = "[secret]"


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a language that labelled documents teach."""
    found = languages.language_column(languages.fit(docs), docs, F.col("text"))
    return docs.where((found["lang_pred"] != languages.UNKNOWN) & (found["phrase_rate"] < FOREIGN))


def one_of_each_family(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate component: the one with the smallest doc_id.

    Rows are told apart by a stored key of their own, since a doc_id may be null or repeated.
    """
    key = "row_key"
    while key in map(str.lower, docs.columns):
        key += "_"
    keyed = stored(docs.withColumn(key, F.monotonically_increasing_id()))
    linked = ngram_join.linked_documents(keyed.select(F.col(key).alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))
    kept = (keyed.select(key, "doc_id")
            .join(linked.select(F.col("doc_id").alias(key), "component_id"), key)
            .groupBy("component_id").agg(first.alias("first")).select(F.col("first")[key].alias(key)))
    return keyed.join(kept, key, "left_semi").select(docs.columns)


def no_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def no_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep every document, with its secrets cut out of the text."""
    text = secret_scan.redacted_column(docs, F.col("text"), REDACTED)
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with their number and that of the bytes they decode to."""
    coded = bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return coded.select("doc_id", "ids", F.size("ids").alias("n_tokens"),
                        F.length("decoded").cast("long").alias("n_bytes"))


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each_family),
    ("benchmark decontamination", no_benchmark),
    ("secret scans", no_secrets),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
