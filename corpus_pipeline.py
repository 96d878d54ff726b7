"""From collected documents to token files for training, in five stages.

Each stage takes the documents that the one before it kept, written as a Parquet
table, and returns those it keeps with the same columns. The last one writes the
token files and returns what they hold of each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import decontamination, language_id, mixing, simhash, token_files
from adpulse.llm.queries import vocabulary_path
from adpulse.llm.tables import keep, read_table

#: Documents less like every known language than this are in none of them.
LEAST_LIKENESS = 0.2


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in a language that labelled documents have; others go."""
    guess = language_id.language_of(F.col("text"), language_id.learn_profiles(docs))
    rated = docs.select(F.struct("*").alias("document"), guess.alias("guess"))
    kept = (F.col("guess.lang") != language_id.UNDETERMINED) & (F.col("guess.score") >= LEAST_LIKENESS)
    return rated.where(kept).select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    rows = docs.select(F.struct("*").alias("document"), F.col("text"))
    found = decontamination.with_benchmark_matches(rows, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("matches.spans") == 0).select("document.*")


def balanced_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that scarce languages get a larger share of the tokens."""
    return mixing.mixed(docs)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents, and each document's place in them."""
    return token_files.read_token_files(spark, token_files.write_token_files(docs, vocabulary_path()))


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", free_of_benchmarks),
    ("domain mixing", balanced_domains),
    ("token files", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each to the written result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
