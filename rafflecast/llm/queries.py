"""Corpus jobs over the tables of a folder: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rafflecast.llm import (
    bpe,
    collocations,
    decontamination,
    infill,
    languages,
    line_dedup,
    ngram_join,
    perplexity,
    pseudonyms,
    quality_rules,
    quality_votes,
    secret_scan,
    warc,
)
from rafflecast.llm.storage import ValueFilter, prepare

#: Session setting with the secret key of pseudonyms.
KEY_SETTING = "spark.rafflecast.pseudonyms.key"

#: File of merge ranks in the folder that the environment variable TOKENIZER_DIR names.
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A row's fold, from the checksum of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def pseudonymised_documents(spark: SparkSession, tables_dir: str,
                            key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by keyed pseudonyms of the same format.

    The key is the caller's, else the one that the session's ``KEY_SETTING`` holds. Without
    either a random one is drawn: then values are linked within this result only.
    """
    key = key or spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", pseudonyms.pseudonymise(F.col("text"), key).alias("text"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the plain kinds, their digest, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", secret_scan.secrets_column(docs, F.col("text")).alias("found"))
    plain = ("assign", "access", "hex")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in plain],
        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(*plain))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the four folds that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _fold(5) == 0
    model = languages.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        languages.language_column(model, docs, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_tokens(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text they decode to."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    coded = bpe.encode_and_decode(read_table(spark, tables_dir, "documents"), path)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and the verdict of the cascade of quality rules."""
    return quality_rules.judge_quality(read_table(spark, tables_dir, "documents"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return ngram_join.linked_documents(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as a record of deduplicated web archives, read back from them."""
    return warc.archive_pages(read_table(spark, tables_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the two folds of labels not held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _fold(3) == 1
    model = quality_votes.fit(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"),
        quality_votes.score_column(model, docs, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much closer every document is to those labelled good than to all documents."""
    docs = read_table(spark, tables_dir, "documents")
    good = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id").distinct()
    prepare(spark)
    # The filter keeps most other texts out of the shuffle of the join.
    chosen = docs.where(ValueFilter(good, 24).column(F.col("doc_id"))).join(good, "doc_id", "left_semi")
    return perplexity.score_documents(docs, chosen)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or nearly so."""
    return decontamination.leaks(read_table(spark, tables_dir, "documents"),
                                 read_table(spark, tables_dir, "benchmark"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that every document loses because others hold them too, and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def infill_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with digests of it and of the text restored from it."""
    made = infill.infill_documents(read_table(spark, tables_dir, "documents"))
    restored = infill.restored_column(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                       restored["sha256"].alias("restored_sha256"))


def ranked_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"), top=2_000)
