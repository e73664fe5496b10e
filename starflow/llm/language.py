"""Language identification by cross-parsing entropy.

A text is parsed against sample text of each language into the longest phrases that the sample
holds; a suffix automaton of the sample gives them in one pass. The language whose sample needs
the fewest phrases per character is the text's own: its sample predicts the text best.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.llm.text import portions

#: Bytes that one lane of the parse holds; a phrase ends with its lane.
LANE = 256
SPACE = 32
#: The language of texts without letters.
UNDETERMINED = "und"


def language_samples(
    labelled: DataFrame, text: str = "text", lang: str = "lang", texts: int = 60, chars: int = 20_000, total: int = 1_000_000
) -> dict[str, str]:
    """Sample text per language for :func:`with_language`, from rows with a text and a label.

    The model is fitted on a bounded sample: at most ``texts`` texts and ``chars`` characters of
    each label. Every label takes part; where ``total`` characters don't suffice for all, each gets
    an equal share of them. A hash of the text chooses the texts, so the sample doesn't depend on the
    order of rows. Copies of a text count once, however many there are. Empty input gives no languages.
    """
    known = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    chars = min(chars, total // max(1, known.select("lang").distinct().count()))
    short = known.select("lang", F.substring("text", 1, max(1, 4 * chars // texts)).alias("text")).withColumn("at", F.xxhash64("text"))
    # Only hashes are made distinct and ranked; the few chosen ones then fetch their texts.
    order = Window.partitionBy("lang").orderBy("at")
    chosen = short.select("lang", "at").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= texts)
    rows = short.join(F.broadcast(chosen), ["lang", "at"]).groupBy("lang", "n").agg(F.min("text").alias("text")).collect()
    found: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.n)):
        found.setdefault(row.lang, []).append(row.text)
    return {name: "\n".join(parts)[:chars] for name, parts in found.items()}


def with_language(docs: DataFrame, samples: dict[str, str], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, read from each whole text.

    ``score`` (0 to 1) is the share of phrases saved against the second-best language. A NULL
    text or one without letters has language ``und`` and score 0, as has every text when there
    are no samples. Ties go to the first language by name. Columns of ``docs`` that have these
    names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "_language")]
    return docs.select(*kept, _predicted(samples)(F.col(text)).alias("_language")).select(
        *kept, F.col("_language.lang").alias("lang_pred"), F.col("_language.score").alias("score")
    )


def _predicted(samples: dict[str, str]):
    parts = tuple(sorted(samples.items()))

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        counted = [phrase_counts(texts[part], parts) for part in portions(texts)]
        counts = np.concatenate([c for c, _ in counted]) if counted else np.zeros((0, len(parts)))
        letters = np.concatenate([has for _, has in counted]) if counted else np.zeros(0, bool)
        if not parts:
            return pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0})
        best = counts.argmin(1)
        second = np.partition(counts, 1, axis=1)[:, 1] if len(parts) > 1 else counts[:, 0] * 2
        score = np.where(letters, 1 - counts[np.arange(len(best)), best] / np.maximum(second, 1), 0.0)
        names = np.array([name for name, _ in parts], object)[best]
        return pd.DataFrame({"lang": np.where(letters, names, UNDETERMINED), "score": score})

    # Else a filter on the language would have every text parsed twice.
    return predicted.asNondeterministic()


def phrase_counts(texts: list[str], samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that each text (row) needs in each language (column), and whether it has letters.

    A phrase is the longest run of bytes that the sample holds, or one byte that it lacks.
    """
    data, ends = letters_only(texts)
    lengths = np.diff(np.concatenate([[-1], ends])) - 1
    letters = np.add.reduceat(data > SPACE, ends - lengths, dtype=np.int64) > 0 if texts else np.zeros(0, bool)
    lanes = -(-lengths // LANE)
    shift = (np.cumsum(lanes) - lanes) * LANE - (np.cumsum(lengths) - lengths)
    table = np.zeros(int(lanes.sum()) * LANE, np.uint8)
    table[np.arange(lengths.sum()) + np.repeat(shift, lengths)] = data[data > 0]
    steps = np.ascontiguousarray(table.reshape(-1, LANE).T)
    text_of_lane = np.repeat(np.arange(len(texts)), lanes)
    counts = np.empty((len(texts), len(samples)))
    for k, (symbols, moves) in enumerate(_automata(samples)):
        state, phrases = np.zeros(steps.shape[1], np.int32), np.zeros(steps.shape[1], np.int32)
        for step in steps:
            move = moves[state + symbols[step]]
            phrases += move & 1
            state = move >> 1
        counts[:, k] = np.bincount(text_of_lane, weights=phrases + 1, minlength=len(texts))
    return counts, letters


def letters_only(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased letters of all texts as UTF-8, one space for all between two words, and where each text's 0 is."""
    points = np.frombuffer("\0".join([*(text.replace("\0", " ").lower() for text in texts), ""]).encode("utf-32-le"), np.uint32)
    points = np.where(_letters()[points] | (points == 0), points, np.uint32(SPACE))
    points = points[(points != SPACE) | (np.concatenate([[0], points[:-1]]) != SPACE)]
    data = np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8)
    return data, np.flatnonzero(data == 0)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


@lru_cache(maxsize=1)
def _automata(samples: tuple[tuple[str, str], ...]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each language the symbol of every byte, and the moves: ``next state * 2 + phrase ends``."""
    return [_moves(letters_only([sample])[0][:-1]) for _, sample in samples]


def _moves(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all bytes, and the suffix automaton of ``sample`` as a table of moves that restarts where a phrase ends.

    Symbol 0 fills a lane's end, 1 is every byte that the sample lacks.
    """
    own = np.unique(sample)
    symbols = np.ones(256, np.int32)
    symbols[0] = 0
    symbols[own] = np.arange(len(own)) + 2
    width = len(own) + 2
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols[sample].tolist():
        new, at = len(edges), last
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and symbol not in edges[at]:
            edges[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = edges[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(edges)
                edges.append(dict(edges[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and edges[at].get(symbol) == target:
                    edges[at][symbol] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    # After a byte that the sample lacks, whatever follows begins a phrase.
    lost = len(edges)
    start = np.full(width, lost * 2 * width, np.int32)
    start[list(edges[0])] = np.array(list(edges[0].values()), np.int32) * (2 * width)
    table = np.tile(start | 1, (lost + 1, 1))
    table[0] = start
    for state, out in enumerate(edges):
        table[state, list(out)] = np.array(list(out.values()), np.int32) * (2 * width)
    table[:, 0] = np.arange(lost + 1) * (2 * width)
    return symbols, table.ravel()
