"""Jobs over a data folder: each applies one operator to a whole table.

``data_dir`` holds ``documents.parquet``, ``pages.parquet``, ``benchmark.parquet`` and
``labels.parquet``. Tokenizer files are read from ``tokenizers``, by default the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm.collocations import collocations
from starflow.llm.decontamination import contaminated
from starflow.llm.fertility import COUNTS, with_quality
from starflow.llm.html_text import main_text
from starflow.llm.language import language_samples, with_language
from starflow.llm.line_dedup import without_repeated_lines
from starflow.llm.ngram_join import linked_documents
from starflow.llm.packing import packed, token_pieces
from starflow.llm.piece_encoding import encoded_and_decoded
from starflow.llm.ranked_search import ranked_search
from starflow.llm.shards import sharded
from starflow.llm.token_counts import token_counts
from starflow.llm.toxicity import labelled_sample, train, with_toxicity
from starflow.session import scratch_folder

#: Tokens of a training sequence, and the id that ends a document.
SEQUENCE, END_ID = 4096, 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text; a NULL id belongs to none."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", in_fold(F.col("doc_id"), 3, 1))
    samples = language_samples(docs.where("not held_out"))
    return with_language(docs.select("doc_id", "held_out", "text"), samples).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of texts that share 90 % of their three-word shingles."""
    return linked_documents(table(spark, data_dir, "documents"), words=3, percent=90)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    counts = token_counts(table(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model", tokenizers), scratch_folder(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without passages that an earlier document has too."""
    return without_repeated_lines(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as token pieces in training sequences."""
    return packed_texts(table(spark, data_dir, "documents"), tokenizers)


def packed_texts(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``docs`` packed for training on every token, with at most 256 pieces in a sequence."""
    pieces = token_pieces(docs, tokenizer("word_bpe_49k.json", tokenizers), SEQUENCE, END_ID)
    items = pieces.withColumn("segments", F.lit(1)).withColumn("loss_tokens", F.col("length"))
    limits = {"length": SEQUENCE, "segments": 256, "loss_tokens": SEQUENCE}
    return packed(items, limits, length="length").drop("segments", "loss_tokens")


def document_quality(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    rated = with_quality(docs, tokenizer("piece_bpe_32k.model", tokenizers))
    return rated.select("doc_id", *COUNTS, "base_failed", "kept", "letters_per_token", "byte_share", "entropy")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes."""
    placed = sharded(table(spark, data_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), "text")
    labels = table(spark, data_dir, "labels").where(~in_fold(F.col("doc_id"), 5, 0))
    return with_toxicity(docs, train(labelled_sample(docs, labels))).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark text or a lightly edited form of it."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that agree best with each benchmark text."""
    return ranked_search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), top=10)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    model = tokenizer("piece_bpe_32k.model", tokenizers)
    docs = table(spark, data_dir, "documents").select("doc_id", encoded_and_decoded(F.col("text"), model).alias("coded"))
    n_tokens = (F.octet_length("coded.ids") / 4).cast("long")
    return docs.select(
        "doc_id", n_tokens.alias("n_tokens"), F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256")
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(table(spark, data_dir, "documents"), top=2000)
