"""Token counts with a cache keyed by digests of content and tokenizer.

A text's count depends on its bytes and on the tokenizer alone. Counts are therefore stored under
both digests: later runs look them up, and only distinct texts that the cache lacks are encoded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHE_SCHEMA = "content string, n_tokens long, tokenizer string"
#: Words whose counts a Python worker remembers at most.
REMEMBERED_WORDS = 400_000


def token_counts(docs: DataFrame, model_file: str, cache: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs``, by a sentencepiece model.

    ``model_file`` is a path that the executors can read. ``cache`` is a shared folder of counts
    (Parquet, one partition for each tokenizer digest); it is made when missing, new counts are
    appended, and nothing in it is changed, so an interrupted run costs only repeated work. A NULL
    text counts as empty, with 0 tokens. Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(Path(model_file).read_bytes()).hexdigest()
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), body.alias("text")).withColumn("content", F.sha2("text", 256))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy("tokenizer").parquet(cache)

    # One row stands for each distinct text; only ids and digests are grouped.
    slim = rows.select(F.xxhash64("doc_id").alias("at"), "content")
    missing = slim.groupBy("content").agg(F.min("at").alias("at")).join(_stored(spark, cache, version), "content", "left_anti")
    chosen = rows.withColumn("at", F.xxhash64("doc_id")).join(missing, ["content", "at"], "left_semi")
    counted = chosen.select("content", "text").mapInPandas(_encoded(model_file), "content string, n_tokens long")
    counted.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    sizes = rows.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(_stored(spark, cache, version), "content").select("doc_id", "n_bytes", "n_tokens")


def _stored(spark, cache: str, version: str) -> DataFrame:
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    return stored.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def _encoded(model_file: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = word_counter(model_file)
        for batch in batches:
            yield pd.DataFrame({"content": batch["content"], "n_tokens": [counter.count(text) for text in batch["text"]]})

    return run


@lru_cache(maxsize=2)
def word_counter(model_file: str) -> WordCounter:
    """The counter of this Python worker."""
    return WordCounter(model_file)


class WordCounter(dict):
    """Counts a text's tokens as the library does, remembering those of its words.

    No piece of a usual model holds a blank after its first letter, so single blanks divide a
    text into words that are encoded alike anywhere. Other texts are encoded whole.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        self.encode = sentencepiece.SentencePieceProcessor(model_file=model_file).encode
        pieces = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.divided = not any("▁" in pieces.id_to_piece(i).lstrip("▁") for i in range(len(pieces)))

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count = len(self.encode(word))
        return count

    def count(self, text: str) -> int:
        words = text.split(" ")
        if self.divided and "" not in words and "▁" not in text:
            return sum(map(self.__getitem__, words))
        return len(self.encode(text))
