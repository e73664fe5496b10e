"""Toxicity scores by a support vector machine with a subsequence string kernel.

Two words are alike if they share subsequences of three letters; a gap between the letters costs
weight but does not break the match, so an insult stays close to its disguises with inserted or
changed characters. A Nyström map over landmark words turns the kernel into few coordinates, in which
a linear SVM is trained on labelled texts. The landmarks' subsequences are then summed into one
table of weights, so scoring a word takes one look-up per subsequence. The worst word
of a text decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.llm.text import portions, words_of

#: Weight of a gap, and the pairs of steps between three letters that lie within six.
DECAY = 0.6
STEPS = [(a, b) for a in range(1, 5) for b in range(a + 1, 6)]
#: Letters as symbols 2 to 27, bytes of other letters as 28 to 59; 1 begins a word, 0 is dropped.
SYMBOLS = np.zeros(256, np.int64)
SYMBOLS[97:123] = np.arange(2, 28)
SYMBOLS[65:91] = np.arange(2, 28)
SYMBOLS[128:] = 28 + np.arange(128) % 32
SIZE = 60
#: Single letters with a blank between each two.
SPELLED = re.compile(r"(?<!\S)[^\W\d_](?: [^\W\d_]){2,}(?!\S)")


class Model(NamedTuple):
    """Weight of each three-letter subsequence, and the logistic curve from margin to score."""

    weights: np.ndarray
    slope: float
    shift: float


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", each: int = 1500, chars: int = 8_000) -> pd.DataFrame:
    """``text`` and ``label`` (0 or 1) of a bounded training sample.

    At most ``each`` documents of either label are taken, by a hash of their id, from those of at most ``chars``
    characters: the label of a very long text says little about its words. Rows with a NULL label, id or text are
    left out; repeated rows count once; empty tables give an empty sample.
    """
    marked = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("id")).agg(F.max(label).alias("label"))
    texts = docs.where(F.length(text) <= chars).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    usable = marked.join(texts.select("id"), "id", "left_semi")
    chosen = [usable.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(each) for k in (0, 1)]
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    return rows.toPandas().sort_values("id", ignore_index=True)


def with_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on), read from each whole text.

    A NULL text is empty; texts without letters get the lowest score that the model gives.
    Columns of ``docs`` that have these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    scored = docs.select(*kept, _scored(docs.sparkSession.sparkContext.broadcast(model))(F.col(text)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _scored(model) -> Column:
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        texts = texts.fillna("").tolist()
        worst = [margins(texts[part], model.value.weights) for part in portions(texts)]
        return pd.Series(probability(np.concatenate(worst), model.value) if worst else [], dtype="float64")

    return scored


def probability(margin: np.ndarray, model: Model) -> np.ndarray:
    """The score of each margin."""
    return 1 / (1 + np.exp(-np.clip(model.slope * margin + model.shift, -30, 30)))


class Letters(NamedTuple):
    """Distinct words as rows of symbols: all in one stream, with the word of each symbol."""

    stream: np.ndarray
    word: np.ndarray
    n: int


def letters_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Letters:
    """The letters of the given words, each after the symbol that begins a word."""
    lengths = ends - starts + 1
    shift = np.repeat(starts - np.cumsum(lengths) + lengths - 1, lengths)
    at = np.arange(lengths.sum()) + shift
    first = np.cumsum(lengths) - lengths
    stream = SYMBOLS[data[np.maximum(at, 0)]]
    stream[first] = 1
    word = np.repeat(np.arange(len(starts)), lengths)
    return Letters(stream[stream > 0], word[stream > 0], len(starts))


def subsequences(letters: Letters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, key and weight of all three-letter subsequences; each word's weights have length 1."""
    words, keys, weights = [], [], []
    stream, word = letters.stream, letters.word
    for a, b in STEPS:
        n = max(0, len(stream) - b)
        inside = np.flatnonzero(word[:n] == word[b : n + b])
        words.append(word[inside])
        keys.append((stream[inside] * SIZE + stream[inside + a]) * SIZE + stream[inside + b])
        weights.append(np.full(len(inside), DECAY ** (b - 2)))
    words, keys, weights = np.concatenate(words), np.concatenate(keys), np.concatenate(weights)
    norm = np.sqrt(np.bincount(words, weights=weights**2, minlength=letters.n))
    return words, keys, weights / norm[words]


def word_margins(letters: Letters, table: np.ndarray) -> np.ndarray:
    """The sum of each word's weights in ``table``."""
    total, norm = np.zeros(letters.n), np.zeros(letters.n)
    stream, word = letters.stream, letters.word
    for a, b in STEPS:
        n = max(0, len(stream) - b)
        inside = np.flatnonzero(word[:n] == word[b : n + b])
        found = table[(stream[inside] * SIZE + stream[inside + a]) * SIZE + stream[inside + b]]
        total += np.bincount(word[inside], weights=found, minlength=letters.n) * DECAY ** (b - 2)
        norm += np.bincount(word[inside], minlength=letters.n) * DECAY ** (2 * b - 4)
    return total / np.sqrt(np.maximum(norm, 1e-12))


def distinct_words(texts: Sequence[str]) -> tuple[Letters, np.ndarray, np.ndarray]:
    """The distinct words of ``texts``, and for each word in turn its number among them and its text.

    Letters that stand alone, three or more in a row, are one more word: so is an insult spelled out.
    """
    words = words_of([" ".join([text, *(run.replace(" ", "") for run in SPELLED.findall(text))]) for text in texts], lower=True)
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    return letters_of(words.data, words.starts[first], words.ends[first]), which, np.repeat(np.arange(len(texts)), np.diff(words.first))


def margins(texts: Sequence[str], table: np.ndarray) -> np.ndarray:
    """The largest margin of any word of each text; -1 for texts without words."""
    letters, which, owner = distinct_words(texts)
    worst = np.full(len(texts), -1.0)
    np.maximum.at(worst, owner, word_margins(letters, table)[which] if letters.n else worst[:0])
    return worst


def train(sample: pd.DataFrame, landmarks: int = 300, rounds: int = 6, ridge: float = 0.05) -> Model:
    """A model from texts with labels 0 and 1.

    Labels hold for texts, not for words. Each round takes the worst word of every toxic text as toxic,
    and the worst words of clean texts as clean, and trains anew. Without texts of both labels every score is 0.
    """
    toxic = sample["label"].to_numpy() == 1
    if not toxic.any() or toxic.all():
        return Model(np.zeros(SIZE**3, np.float32), 0.0, -30.0)
    letters, which, owner = distinct_words(sample["text"].tolist())
    pairs = np.unique(owner.astype(np.int64) * letters.n + which)
    owner, which = pairs // letters.n, pairs % letters.n
    in_toxic = np.bincount(which[toxic[owner]], minlength=letters.n)
    in_clean = np.bincount(which[~toxic[owner]], minlength=letters.n)
    # Before the first round, the odds of a word's subsequences stand in for the machine.
    odds = lambda a, b: np.log((a + 0.5) / toxic.sum()) - np.log((b + 0.5) / (~toxic).sum())
    value = odds(in_toxic, in_clean) + word_margins(letters, odds(_totals(letters, in_toxic), _totals(letters, in_clean)))

    # A quotation or a wrong label may put an insult into a few clean texts.
    insulting = in_toxic + 0.5 >= 3 * (in_clean + 0.5)
    clean_words: Counter[int] = Counter()
    frequent = np.argsort(-in_clean, kind="stable")[: landmarks * 4]
    for _ in range(rounds):
        worst = _worst(value, which, owner, len(toxic))
        toxic_words = Counter(worst[toxic & (worst >= 0)].tolist())
        clean_words.update(set(worst[~toxic & (worst >= 0)].tolist()))
        marks = [w for w, _ in toxic_words.most_common(landmarks // 2)]
        marks += [w for w, _ in clean_words.most_common(landmarks - len(marks))]
        positive = [w for w in toxic_words if insulting[w]]
        negative = [w for w in {*clean_words, *frequent.tolist()} if in_clean[w] and not insulting[w]]
        signs = np.repeat([1.0, -1.0], [len(positive), len(negative)])
        machine, bias = _machine(letters, marks, positive + negative, signs, ridge)
        value = word_margins(letters, machine) + bias
    worst = np.array([value[w] if w >= 0 else -1.0 for w in _worst(value, which, owner, len(toxic))])
    slope, shift = _logistic(worst, toxic)
    return Model(machine.astype(np.float32), slope, shift + slope * bias)


def _worst(value: np.ndarray, which: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The word of highest value of each text, -1 for none."""
    order = np.lexsort([-which, value[which], owner])
    last = np.flatnonzero(np.diff(np.concatenate([owner[order], [n]])))
    out = np.full(n, -1)
    out[owner[order][last]] = which[order][last]
    return out


def _machine(letters: Letters, marks: list[int], points: list[int], signs: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """The table of weights and the bias of an SVM trained on ``points``, with ``marks`` as landmarks."""
    words, keys, weights = subsequences(_chosen(letters, marks))
    known, column = np.unique(keys, return_inverse=True)
    profile = np.zeros((len(known) + 1, len(marks)))
    np.add.at(profile, (column, words), weights)
    place = np.full(SIZE**3, len(known))
    place[known] = np.arange(len(known))

    def kernel(chosen: list[int]) -> np.ndarray:
        words, keys, weights = subsequences(_chosen(letters, chosen))
        order = np.argsort(words, kind="stable")
        ends = np.cumsum(np.bincount(words, minlength=len(chosen)))
        parts = np.split(order, ends[:-1])
        return np.array([weights[part] @ profile[place[keys[part]]] for part in parts])

    values, vectors = np.linalg.eigh(kernel(marks))
    large = values > 1e-6
    root = vectors[:, large] / np.sqrt(values[large])
    solution, bias = _svm(kernel(points) @ root, signs, ridge)
    table = np.zeros(SIZE**3)
    table[known] = profile[:-1] @ (root @ solution)
    return table, bias


def _chosen(letters: Letters, chosen: list[int]) -> Letters:
    number = np.full(letters.n, -1)
    number[chosen] = np.arange(len(chosen))
    word = number[letters.word]
    return Letters(letters.stream[word >= 0], word[word >= 0], len(chosen))


def _totals(letters: Letters, counts: np.ndarray) -> np.ndarray:
    """How often each subsequence occurs if words occur ``counts`` times."""
    out, stream, word = np.zeros(SIZE**3), letters.stream, letters.word
    for a, b in STEPS:
        n = max(0, len(stream) - b)
        inside = np.flatnonzero(word[:n] == word[b : n + b])
        keys = (stream[inside] * SIZE + stream[inside + a]) * SIZE + stream[inside + b]
        out += np.bincount(keys, weights=counts[word[inside]], minlength=SIZE**3) * DECAY ** (b - 2)
    return out


def _svm(x: np.ndarray, y: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """Weights and bias of an SVM with squared hinge loss, by Newton steps over its support vectors."""
    x = np.column_stack([x, np.ones(len(x))])
    cost = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    solution, support = np.zeros(x.shape[1]), np.ones(len(x), bool)
    penalty = np.eye(x.shape[1]) * ridge / 100
    penalty[-1, -1] = 1e-9
    for _ in range(30):
        a = x[support] * cost[support, None]
        solution = np.linalg.solve(penalty + a.T @ x[support], a.T @ y[support])
        before, support = support, y * (x @ solution) < 1
        if (before == support).all() or not support.any():
            break
    return solution[:-1], float(solution[-1])


def _logistic(margin: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the curve that gives the labels their highest likelihood, slightly smoothed."""
    wanted = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    x, solution = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ solution, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-3, x.T @ (wanted - p) - 1e-3 * solution)
        solution = solution + np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return float(max(solution[0], 0.0)), float(solution[1])
