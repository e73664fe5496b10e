"""Quality rules from how a public tokenizer cuts a text.

A subword vocabulary knows ordinary writing: it needs few tokens per letter, falls back to
single bytes rarely, and uses many different tokens. Text that departs from its language in one of these
(symbols strewn in, lists of fragments, capitals throughout, one phrase over and over) shows it.
The bands of what is ordinary are quartiles over all distinct texts of a language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.llm.text import BLANKS, portions, runs_of, staged, words_of

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATES = ("letters_per_token", "byte_share", "entropy")
SCHEMA = ", ".join([f"{c} long" for c in COUNTS] + ["n_tokens long"] + [f"{c} double" for c in RATES])
#: Words whose tokens a Python worker remembers at most.
REMEMBERED_WORDS = 500_000
IN_WORD = ~BLANKS & ~((np.arange(256) >= 128) & (np.arange(256) < 192))
PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def with_quality(docs: DataFrame, model_file: str, text: str = "text", lang: str = "lang", width: float = 5.0) -> DataFrame:
    """``docs`` (without its text) with counts, tokenizer rates, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 10 words, or with over 20 % of their words in
    repeated five-word runs. ``kept`` further asks that each rate lies in the band of its
    language: ``width`` deviations (from the quartiles) around the median, wider for short texts,
    whose rates vary more. Letters per token may miss it on either side, the share of bytes
    only above, the entropy only below. Copies of a text count once in the bands. A NULL language is a
    language of its own; a NULL text is empty; an empty table gives no rows. Columns of ``docs`` with the
    names of new ones are replaced.
    """
    names = [c for c in docs.columns if c not in (text, "base_failed", "kept", "n_tokens", *COUNTS, *RATES)]
    language = F.coalesce(F.col(lang), F.lit("")).alias("language")
    measured = staged(docs.select(F.struct(*names).alias("row"), language, _measured(model_file)(F.col(text)).alias("m")), "fertility")
    quartiles = [F.percentile_approx(f"m.{c}", [0.25, 0.5, 0.75], 1000).alias(c) for c in RATES]
    failed = (F.col("m.n_words") < 10) | (100 * F.col("m.n_repeat_words") > 20 * F.col("m.n_words"))
    # Equal texts have equal measures. The written bands are small enough for Spark to broadcast, unless there are millions.
    bands = staged(measured.where(~failed).select("language", "m").distinct().groupBy("language").agg(*quartiles), "bands")
    bands = bands.select("language", F.struct(*RATES).alias("band"))

    def off(rate: str, least: float) -> Column:
        low, middle, high = (F.col(f"band.{rate}")[i] for i in range(3))
        return (F.col(f"m.{rate}") - middle) / F.greatest((high - low) / 1.35, F.lit(least))

    slack = F.lit(width) * F.sqrt(1 + 300 / F.greatest("m.n_tokens", F.lit(1)))
    ordinary = (F.abs(off("letters_per_token", 0.03)) <= slack) & (off("byte_share", 0.005) <= slack) & (off("entropy", 0.02) >= -slack)
    kept = ~failed & F.coalesce(ordinary, F.lit(True))
    return measured.join(bands, "language", "left").select("row.*", "m.*", failed.alias("base_failed"), kept.alias("kept"))


def _measured(model_file: str):
    @F.pandas_udf(SCHEMA)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            parts = [measures(texts[part], model_file) for part in portions(texts)]
            yield pd.concat(parts, ignore_index=True) if parts else measures([], model_file)

    return measured


def measures(texts: Sequence[str], model_file: str) -> pd.DataFrame:
    """Counts and rates of each text. The entropy is a share of what so many tokens could have, 8 bits at most."""
    words = words_of(texts)
    n_words = np.diff(words.first)
    by_text = lambda marks: np.add.reduceat(marks[words.data], words.begins[:-1], dtype=np.int64) if len(texts) else n_words
    lines = [[line for line in text.split("\n") if line.strip(" \t\v\f\r")] for text in texts]
    rates = np.array(pieces_of(model_file).rates(texts)).reshape(-1, 3)
    return pd.DataFrame({
        "n_words": n_words,
        "word_chars": by_text(IN_WORD),
        "n_symbols": by_text(SYMBOLS),
        "n_dup_lines": [len(x) - len(set(x)) for x in lines],
        "n_repeat_words": repeated_words(words.hashes, words.first),
        "n_tokens": rates[:, 0].astype(np.int64),
        "letters_per_token": by_text(IN_WORD & ~PUNCTUATION) / np.maximum(rates[:, 0], 1),
        "byte_share": rates[:, 1],
        "entropy": rates[:, 2],
    })


def repeated_words(hashes: np.ndarray, first: np.ndarray, size: int = 5) -> np.ndarray:
    """How many words of each text lie in runs of ``size`` words that the text holds twice or more."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    runs = runs_of(hashes, size)
    at = np.flatnonzero(owner[: len(runs)] == owner[size - 1 :]) if len(runs) else np.zeros(0, np.int64)
    keys = runs[at] + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(at) else at
    turns = np.zeros(len(hashes) + size + 1, np.int64)
    np.add.at(turns, found, 1)
    np.add.at(turns, found + size, -1)
    return np.bincount(owner, weights=np.cumsum(turns)[: len(hashes)] > 0, minlength=len(first) - 1).astype(np.int64)


@lru_cache(maxsize=2)
def pieces_of(model_file: str) -> Pieces:
    """The token memory of this Python worker."""
    return Pieces(model_file)


class Pieces(dict):
    """Token ids of words by a sentencepiece model, as bytes."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(len(self.model))])

    def rates(self, texts: Sequence[str]) -> list[tuple[int, float, float]]:
        """Tokens, share of byte tokens and relative entropy of each text's words."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        words = [text.split() for text in texts]
        missing = list({word for found in words for word in found if word not in self})
        for word, ids in zip(missing, self.model.encode(missing, num_threads=1)):
            self[word] = np.array(ids, np.uint32).tobytes()
        out = []
        for found in words:
            ids = np.frombuffer(b"".join(map(self.__getitem__, found)), np.uint32)
            counts = np.bincount(ids)
            shares = counts[counts > 0] / max(len(ids), 1)
            most = min(np.log2(max(len(ids), 2)), 8.0)
            out.append((len(ids), float(self.is_byte[ids].mean()) if len(ids) else 0.0, float(-(shares * np.log2(shares)).sum() / most)))
        return out
