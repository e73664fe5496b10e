"""Word hashing over Arrow batches, and staged tables, shared by the text operators.

A word is a maximal run of characters other than blank and U+0009 to U+000D. Hashes are 64-bit
sums over a word's bytes, computed for a whole batch at once with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from starflow.session import scratch_folder

BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True
BYTE_VALUES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWERED_VALUES = BYTE_VALUES.copy()
LOWERED_VALUES[65:91] = BYTE_VALUES[97:123]
STEP = 0x9E3779B97F4A7C13
STEP_BACK = pow(STEP, -1, 2**64)
#: Odd factors of the words of a run, by place.
PLACES = np.random.default_rng(8).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of several texts: hashes, byte spans in ``data``, and each text's first word and byte."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    begins: np.ndarray
    data: np.ndarray


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back, which cuts its lineage."""
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def portions(texts: Sequence[str], size: int = 1 << 20) -> Iterator[slice]:
    """Consecutive slices of about ``size`` characters each; a longer text has its own."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield slice(start, i)
            start, held = i, 0
        held += len(text) + 1
    if start < len(texts):
        yield slice(start, len(texts))


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    if len(_powers.get(base, ())) < n:
        factors = np.full(1 << max(20, (n - 1).bit_length()), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def words_of(texts: Sequence[str], lower: bool = False, blanks: np.ndarray = BLANKS) -> Words:
    """The words of each text in order; ``lower`` takes A-Z as a-z. ``blanks`` marks the dividing bytes."""
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    begins = np.zeros(len(encoded) + 1, np.int64)
    np.cumsum([len(x) + 1 for x in encoded], out=begins[1:])
    blank = blanks[data]
    turns = np.flatnonzero(np.diff(np.concatenate([[True], blank]).astype(np.int8)))
    starts, ends = turns[::2], turns[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWERED_VALUES if lower else BYTE_VALUES)[data] * powers(STEP, len(data)), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * powers(STEP_BACK, len(data) + 1)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, begins), begins, data)


def runs_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words that start at each word; runs don't heed where a text ends."""
    n = max(0, len(hashes) - size + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs += hashes[k : n + k] * PLACES[k]
    return mixed(runs)


def shingles_of(texts: Sequence[str], size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of ``size`` consecutive lower-cased words.

    A text with fewer words gives its whole sequence as one shingle, one without words none.
    """
    for part in portions(texts):
        words = words_of(texts[part], lower=True)
        hashes, runs = words.hashes, runs_of(words.hashes, size)
        for begin, end in zip(words.first[:-1], words.first[1:]):
            if end - begin >= size:
                yield np.unique(runs[begin : end - size + 1])
            else:
                own = hashes[begin:end] * PLACES[: end - begin]
                yield mixed(own.sum(keepdims=True) + np.uint64(end - begin)) if end > begin else runs[:0]
