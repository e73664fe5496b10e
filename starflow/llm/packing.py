"""Packing examples into training sequences: vector bin packing by the dot-product heuristic.

An example demands tokens, segments and loss-bearing tokens at once, and a sequence has a limit
for each. A sequence is filled with the example whose demands agree best with the room that is
left (the largest dot product), until nothing fits. Examples are dealt over tasks of bounded size,
each of which packs its own; only the last sequences of a task are less than full.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.text import portions, staged

#: Examples that one task packs, about.
TASK_ITEMS = 8_000
#: Words whose ids a Python worker remembers at most.
REMEMBERED_WORDS = 600_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def packed(items: DataFrame, limits: dict[str, int], length: str) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``, so that no sequence exceeds any of ``limits``.

    ``limits`` maps numeric columns of ``items`` to what a sequence holds of them; offsets follow
    the column ``length`` without gaps. An item above a limit gets a sequence of its own, NULL
    demands count as 0, and repeated rows are placed one by one. The order in a sequence has no meaning. Columns
    of ``items`` named ``sequence_id`` or ``offset`` are replaced.
    """
    names = [c for c in items.columns if c not in ("sequence_id", "offset")]
    rows = staged(items.select(F.struct(*names).alias("item"), F.monotonically_increasing_id().alias("_row")), "items")
    tasks = max(1, round(rows.count() / TASK_ITEMS))
    demands = [F.coalesce(F.col("item")[c], F.lit(0)).cast("long").alias(f"_{i}") for i, c in enumerate([length, *limits])]
    # Row numbers are dense within each file, so they deal rows evenly whatever the rows hold.
    dealt = rows.select("_row", F.pmod(F.xxhash64("_row"), F.lit(tasks)).alias("_task"), *demands)
    placed = dealt.groupBy("_task").applyInPandas(_packing(tuple(limits.values())), "_row long, sequence_id long, offset long")
    return rows.join(placed, "_row").select("item.*", "sequence_id", "offset")


def fill(demands: np.ndarray, limits: Sequence[int]) -> np.ndarray:
    """The sequence (0, 1, ...) of each row of ``demands``.

    Equal rows are one kind with a count, so a choice looks at kinds, not at items.
    """
    kinds, kind_of, left = np.unique(demands, axis=0, return_inverse=True, return_counts=True)
    shares = kinds / np.asarray(limits, float)
    weights = shares.mean(0) if len(shares) else shares
    filled: list[int] = []
    of_kind: list[list[int]] = [[] for _ in kinds]
    sequence = 0
    while len(kinds) and left.any():
        room, empty = np.ones(len(limits)), True
        while True:
            fits = (left > 0) & ((shares <= room + 1e-9).all(1) | empty)
            if not fits.any():
                break
            best = int(np.where(fits, shares @ (weights * np.maximum(room, 0)), -1.0).argmax())
            # As many of this kind as fit before another may agree better with the room.
            of_kind[best].append(sequence)
            left[best] -= 1
            room, empty = room - shares[best], False
        sequence += 1
        filled.append(sequence)
    order = np.argsort(kind_of.ravel(), kind="stable")
    out = np.empty(len(demands), np.int64)
    out[order] = np.concatenate([np.array(x, np.int64) for x in of_kind]) if len(kinds) else []
    return out


def _packing(limits: tuple[int, ...]):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_row")
        sequence = fill(group[[f"_{i + 1}" for i in range(len(limits))]].to_numpy(), limits)
        length = group["_0"]
        offset = length.groupby(sequence).cumsum() - length
        return pd.DataFrame({"_row": group["_row"], "sequence_id": group["_task"] * 2**32 + sequence, "offset": offset})

    return run


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` as pieces of at most ``size`` tokens: ``(doc_id, start, length, ids_crc32, doc_tokens)``.

    ``end_id`` follows each document, so an empty or NULL text is one piece of one token. The
    tokenizer file is one of the tokenizers library whose words are divided by white space; the
    executors read it. ``ids_crc32`` is taken over little-endian unsigned 32-bit ids.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInPandas(_pieces(tokenizer_file, size, end_id), PIECES)


def _pieces(tokenizer_file: str, size: int, end_id: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(tokenizer_file), np.uint32(end_id).tobytes()
        for batch in batches:
            rows, texts = [], batch["text"].tolist()
            coded = (ids for part in portions(texts) for ids in encoder.encode(texts[part]))
            for doc_id, ids in zip(batch["doc_id"].astype("Int64"), coded):
                ids += end
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at : at + 4 * size]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            frame = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield frame.astype({"doc_id": "Int64"})

    return run


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker."""
    return WordEncoder(tokenizer_file)


class WordEncoder(dict):
    """Token ids of texts as little-endian bytes, remembering those of their words.

    White space always ends a token here and is then dropped, so words are encoded alike anywhere.
    Letters are lower-cased, and a full stop or comma after them is a token of its own. Words of
    Latin letters need no more than the vocabulary, so they skip the search for other
    divisions. Unknown words are encoded together, set apart by a control character; texts with such characters, rare as
    they are, are encoded whole.
    """

    MARK = "\x01"
    CONTROLS = re.compile("[\x01\x1c-\x1f]")

    def __init__(self, tokenizer_file: str):
        import tokenizers

        self.tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.mark = self.ids(self.MARK)[0]
        self.ends = {end: self.whole(end) for end in ",."}
        self.latin = tokenizers.Tokenizer.from_str(self.tokenizer.to_str())
        self.latin.normalizer = tokenizers.normalizers.Sequence([])
        by_blanks = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.latin.pre_tokenizer = tokenizers.pre_tokenizers.Sequence([tokenizers.pre_tokenizers.WhitespaceSplit(), by_blanks])

    def ids(self, text: str, latin: bool = False) -> np.ndarray:
        by = self.latin if latin else self.tokenizer
        return np.array(by.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def whole(self, text: str) -> bytes:
        return self.ids(text).tobytes()

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        plain = ["" if self.CONTROLS.search(text) else text for text in texts]
        words = [text.split() for text in plain]
        self.learn({word for word in set(chain.from_iterable(words)) if word not in self})
        return [
            b"".join(map(self.__getitem__, found)) if same == text else self.whole(text)
            for text, same, found in zip(texts, plain, words)
        ]

    def learn(self, words: set[str]) -> None:
        stems, missing = {}, ({}, {})
        for word in words:
            stem = word[:-1] if word[-1] in self.ends else word
            # Up to U+024F all letters are Latin; the dotted capital I alone is lowered to two characters.
            latin = stem.isalpha() and max(stem) < "\u0250" and "\u0130" not in stem
            stems[word] = stem = stem.lower() if latin else word
            if stem not in self:
                missing[latin][stem] = None
        for latin, found in enumerate(map(list, missing)):
            for at in range(0, len(found), 256):
                part = found[at : at + 256]
                ids = self.ids(f" {self.MARK} ".join([*part, ""]), bool(latin))
                coded, begin = ids.tobytes(), 0
                for stem, cut in zip(part, np.flatnonzero(ids == self.mark).tolist()):
                    self[stem] = coded[4 * begin : 4 * cut]
                    begin = cut + 1
        for word, stem in stems.items():
            if len(stem) < len(word):
                self[word] = self[stem] + self.ends[word[-1]]
            elif stem != word:
                self[word] = self[stem]
