"""Jobs over the document tables: each applies one operator to a whole table.

``data_dir`` holds the tables as ``<name>.parquet``. The jobs that encode text
find the vocabulary in the folder that the environment variable TOKENIZER_DIR
names, or take its path.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import (
    decontamination, importance_resampling, language_id, licenses, mixing, packing, quality, secrets, simhash, token_files)
from adpulse.llm.tables import read_table

VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def fold(key: str, folds: int) -> Column:
    """Which of ``folds`` parts a row is in, by the checksum of its key as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    profiles = language_id.learn_profiles(documents.where(~held_out))
    guess = language_id.language_of(F.col("text"), profiles)
    return documents.select("doc_id", held_out.alias("held_out"), guess.alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", simhash.fingerprint_text(F.col("fingerprint")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat benchmark passages, and of which items."""
    found = decontamination.with_benchmark_matches(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", *decontamination.match_summary(F.col("matches")))


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's domain probabilities, its rate in the mixture and how often to use it."""
    rated = mixing.with_rates(read_table(spark, data_dir, "documents"))
    return rated.select("document.doc_id", "tokens", "domains", "rate", "copies")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write every document's token ids to seekable files and report what the files hold."""
    manifest = token_files.write_token_files(read_table(spark, data_dir, "documents"), vocabulary or vocabulary_path())
    return token_files.read_token_files(spark, manifest)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = quality.learn_quality(documents, read_table(spark, data_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.quality_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD).cast("int"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the base kinds, a digest of their places, and all places."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select("doc_id", *map(of, secrets.BASE_KINDS), F.sha2(secrets.spans_text(base), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("spans")).alias("spans"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    documents = read_table(spark, data_dir, "documents")
    return licenses.find_notices(documents, licenses.learn_notices(documents))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document is like the benchmark, and which tenth of the longer ones is drawn for that."""
    return importance_resampling.importance_ranks(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The place of every document's tokens in as few training sequences as best fit finds."""
    return packing.packed(read_table(spark, data_dir, "documents"), vocabulary or vocabulary_path())
