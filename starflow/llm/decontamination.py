"""Benchmark decontamination by edit distance.

A random walk (the CGK embedding) copies a text symbol by symbol and sometimes repeats one, in a
way that the symbols themselves decide. Two texts at a small edit distance then agree in most
coordinates, which locality-sensitive hashing of a few sampled coordinates finds. Every word of
an item starts a window, and so does every word of a document, so an edit spares the windows
beyond it. What meets in a bucket is checked: the item's exact edit distance to the best
matching stretch of the document decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.text import mixed, portions

#: Steps of a walk and coordinates that a repetition samples, for windows of about 24 characters.
STEPS, SAMPLED = 48, 14
#: Samples after which windows that match no item are dropped.
EARLY = 5
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[9:14] = 32


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    max_share: float = 0.15,
    repetitions: int = 4,
    block: int = 10_000,
) -> DataFrame:
    """``(doc_id, item_id, distance)`` for every document and benchmark item found in it.

    ``distance`` is the least edit distance between the item and any stretch of the text, at most
    ``max_share`` of the item's length. Both are counted in UTF-8 bytes, with A-Z as a-z and white
    space as one blank. Items of fewer than 24 bytes prove nothing and are skipped, as are NULL
    texts. Four ``repetitions`` find all exact passages and over 95 % of those that have edits in
    10 % of their words.

    Items are compared in blocks of ``block`` texts, each against all documents, so the executors
    hold one block at a time however large the benchmark is. Repeated rows give repeated results.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    n_blocks = -(-items.count() // block)
    docs = docs.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, distance int"
    found = docs.sparkSession.createDataFrame([], schema)
    for k in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == k).collect()
        found = found.union(docs.mapInPandas(_search([(r.item_id, r.text) for r in part], max_share, repetitions), schema))
    return found


def folded(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one row of bytes in lower case with single blanks, and where each begins."""
    data = FOLDED[np.frombuffer("\0".join([*texts, ""]).encode(), np.uint8)]
    data = data[(data != 32) | (np.concatenate([[32], data[:-1]]) != 32)]
    ends = np.flatnonzero(data == 0)
    return data, np.concatenate([[0], ends + 1])


class Walks:
    """The sampled coordinates of several random walks."""

    def __init__(self, repetitions: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.moves = rng.integers(0, 2, (repetitions, STEPS, 256)).astype(np.int64)
        early = [np.sort(rng.choice(np.arange(10), EARLY, replace=False)) for _ in range(repetitions)]
        late = [np.sort(rng.choice(np.arange(10, STEPS), SAMPLED - EARLY, replace=False)) for _ in range(repetitions)]
        self.samples = [set(a.tolist()) | set(b.tolist()) for a, b in zip(early, late)]

    def keys(self, data: np.ndarray, at: np.ndarray, repetition: int, known: np.ndarray | None = None):
        """Windows and their bucket keys; ``known`` (a table of early keys) lets others go early."""
        begins, at = at, at.copy()
        key, taken = np.zeros(len(at), np.uint64), 0
        for step in range(STEPS):
            symbol = data.take(at)
            if step in self.samples[repetition]:
                key = key * np.uint64(0x9E3779B97F4A7C15) + symbol + np.uint64(1)
                taken += 1
                if taken == EARLY:
                    early = (mixed(key) >> np.uint64(44)).astype(np.int64)
                    if known is None:
                        first = early
                    else:
                        left = known[early]
                        begins, at, key, symbol = begins[left], at[left], key[left], symbol[left]
            at += self.moves[repetition, step].take(symbol)
        return (begins, mixed(key)) if known is not None else (first, mixed(key))


class Items:
    """Benchmark items with the buckets of all their windows."""

    def __init__(self, items: list[tuple[object, str]], repetitions: int):
        data, begins = folded([text.replace("\0", " ").strip() for _, text in items])
        self.ids = [item_id for item_id, _ in items]
        self.texts = [data[a:b - 1].tobytes() for a, b in zip(begins[:-1], begins[1:])]
        self.walks = Walks(repetitions)
        starts = word_starts(data)
        owner = np.searchsorted(begins, starts, "right") - 1
        whole = starts + STEPS // 2 < begins[owner + 1]
        starts, owner = starts[whole], owner[whole]
        padded = np.concatenate([data, np.zeros(STEPS + 1, np.uint8)])
        self.buckets = []
        for r in range(repetitions):
            early, keys = self.walks.keys(padded, starts, r)
            known = np.zeros(1 << 20, bool)
            known[early] = True
            order = np.argsort(keys)
            self.buckets.append((known, keys[order], owner[order], (starts - begins[owner])[order]))


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where a word begins: after a blank or a text's end."""
    gap = (data == 32) | (data == 0)
    return np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))


def found_items(texts: list[str], items: Items, max_share: float) -> Iterator[tuple[int, int, int]]:
    """``(text, item, distance)`` of all items found in ``texts``, at their best place."""
    data, begins = folded([text.replace("\0", " ") for text in texts])
    padded = np.concatenate([data, np.zeros(STEPS + 1, np.uint8)])
    starts = word_starts(data)
    places = set()
    for r, (known, keys, owner, offset) in enumerate(items.buckets):
        at, own = items.walks.keys(padded, starts, r, known)
        low = np.searchsorted(keys, own)
        # Hardly any window meets an item, so all else is looked up for those that do.
        met = np.append(keys, np.uint64(0))[low] == own
        at, own, low = at[met], own[met], low[met]
        high = np.searchsorted(keys, own, "right")
        docs = np.searchsorted(begins, at, "right") - 1
        for i in range(len(at)):
            for k in range(low[i], high[i]):
                # Windows of one passage point to nearly the same beginning.
                places.add((int(owner[k]), int(docs[i]), int(at[i] - offset[k]) // 64))
    best: dict[tuple[int, int], int] = {}
    for item, doc, place in sorted(places):
        pattern = items.texts[item]
        limit = int(max_share * len(pattern))
        low = max(begins[doc], place * 64 - limit - 8)
        high = min(begins[doc + 1] - 1, place * 64 + 64 + len(pattern) + limit + 8)
        distance = edit_distance_within(pattern, data[low:high].tobytes())
        if distance <= limit:
            best[doc, item] = min(best.get((doc, item), distance), distance)
    for (doc, item), distance in best.items():
        yield doc, item, distance


def edit_distance_within(pattern: bytes, text: bytes) -> int:
    """Least edit distance of ``pattern`` to any stretch of ``text``.

    Columns of the alignment are bit vectors, one integer each for rising and falling cells.
    """
    n, places = len(pattern), dict.fromkeys(text, 0)
    for i, symbol in enumerate(pattern):
        places[symbol] = places.get(symbol, 0) | 1 << i
    full, top = (1 << n) - 1, 1 << max(n - 1, 0)
    rising, falling, score = full, 0, n
    best = n
    for symbol in text:
        same = places[symbol]
        level = (((same & rising) + rising) ^ rising) | same | falling
        up, down = falling | ~(level | rising) & full, rising & level
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        rising, falling = down | ~(level | up) & full, up & level
        best = min(best, score)
    return best


def _search(items: list[tuple[object, str]], max_share: float, repetitions: int):
    items = [(item_id, text) for item_id, text in items if len(text.encode()) >= STEPS // 2]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = Items(items, repetitions)
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"]
            for part in portions(texts):
                rows = [(ids.iloc[part.start + d], index.ids[i], distance) for d, i, distance in found_items(texts[part], index, max_share)]
                if rows:
                    yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance"])

    return run
