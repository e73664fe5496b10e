"""Cleaning a text corpus for training, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written as Parquet and
read again for the next one. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm.decontamination import contaminated
from starflow.llm.language import UNDETERMINED, language_samples, with_language
from starflow.llm.line_dedup import without_repeated_lines
from starflow.llm.ngram_join import linked_documents
from starflow.llm.queries import packed_texts
from starflow.llm.text import staged


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in a language; a missing label is filled in."""
    found = with_language(docs, language_samples(docs)).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those with nothing else go."""
    left = without_repeated_lines(docs).where((F.col("n_deleted_lines") == 0) | (F.trim("text") != ""))
    changed = F.when(F.col("n_deleted_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the least id, of each group of texts that share 80 % of their five-word shingles."""
    copies = linked_documents(docs, words=5, percent=80).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(staged(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no text of the benchmark."""
    leaks = contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(staged(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents as token pieces in training sequences."""
    return packed_texts(docs)


STAGES = [
    ("language", known_language),
    ("lines", without_shared_passages),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark_texts),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages, applied to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
