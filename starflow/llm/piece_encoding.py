"""Encoding text to the pieces of a sentencepiece BPE model, and back, by vectorised merge rounds.

The characters of many words lie one after another in a flat array of symbols. In each round every
word finds the best pair of neighbours that it holds, all occurrences of that pair are merged at
once from the left, and the array is closed up, until no word has a pair that the model knows.
Words are those stretches of text that no piece reaches across, so each is encoded on its own, and
a Python worker remembers the ids of words it has met.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from starflow.llm.text import portions

#: Words whose ids a Python worker remembers at most.
REMEMBERED_WORDS = 250_000
#: Characters of new words that are merged together.
MERGED_CHARS = 1 << 18
SPACE = "▁"
#: The rank of neighbours that don't merge.
NEVER = np.iinfo(np.int32).max


def encoded(text: Column, model_file: str) -> Column:
    """The token ids of each whole text, begin and end ids included, as little-endian unsigned 32-bit integers.

    The ids are those that the sentencepiece library gives without sampling. ``model_file`` is a
    BPE model with byte fallback whose text isn't normalised; the executors read it. A NULL text
    counts as empty, which has only the begin and end ids.
    """

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        model, found = piece_model(model_file), []
        texts = texts.fillna("").tolist()
        for part in portions(texts):
            found += model.encode(texts[part])
        return pd.Series(found, dtype=object)

    # Else a query that uses the ids twice would encode each text twice.
    return ids.asNondeterministic()(text)


def decoded(ids: Column, model_file: str) -> Column:
    """The text that the library gives for ids in the form of :func:`encoded`; NULL for NULL.

    Begin and end ids have no text, and each byte that isn't part of valid UTF-8 becomes U+FFFD.
    """

    @F.pandas_udf("string")
    def text(coded: pd.Series) -> pd.Series:
        model = piece_model(model_file)
        return pd.Series([None if ids is None else model.decode(ids) for ids in coded], dtype=object)

    return text(ids)


def encoded_and_decoded(text: Column, model_file: str) -> Column:
    """A struct of the ids of :func:`encoded` and their :func:`decoded` text, made by one Python worker."""

    @F.pandas_udf("ids binary, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        model, found = piece_model(model_file), []
        texts = texts.fillna("").tolist()
        for part in portions(texts):
            found += model.encode(texts[part])
        return pd.DataFrame({"ids": found, "decoded": [model.decode(ids) for ids in found]}, dtype=object)

    return both.asNondeterministic()(text)


@lru_cache(maxsize=2)
def piece_model(model_file: str) -> PieceModel:
    """The model of this Python worker."""
    return PieceModel(model_file)


class PieceModel(dict):
    """The pieces of a model and the pairs that make them; as a dict, the coded ids of words met so far.

    A symbol is a piece or a single character. Symbol 0 lies between words and merges with nothing;
    characters that no piece holds have the numbers from ``self.strange`` on.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        kinds = [(model.is_control(i), model.is_unknown(i), model.is_byte(i), model.is_unused(i)) for i in range(len(model))]
        self.bytes = np.array([i for i, kind in enumerate(kinds) if kind[2]], "<u4")
        if len(self.bytes) != 256 or any(kind[3] for kind in kinds) or model.normalize("ﬁ A  b ") != f"{SPACE}ﬁ{SPACE}A{SPACE}{SPACE}b{SPACE}":
            raise ValueError(f"{model_file} isn't a model with byte fallback and text as it is")
        pieces = {model.id_to_piece(i): i for i, kind in enumerate(kinds) if not any(kind)}
        names = ["", *dict.fromkeys(chain(sorted(set("".join(pieces))), pieces))]
        number = {name: i for i, name in enumerate(names)}
        self.strange = len(names)
        self.width = self.strange + 0x110000
        self.piece_of = np.array([pieces.get(name, -1) for name in names])
        scores = np.array([model.get_score(pieces[name]) if name in pieces else np.inf for name in names])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self.rank[0] = NEVER
        self.symbol_of = np.arange(0x110000) + self.strange
        for name in names[1:]:
            if len(name) == 1:
                self.symbol_of[ord(name)] = number[name]
        self.merges = {
            number[name[:cut]] * self.width + number[name[cut:]]: number[name]
            for name in pieces for cut in range(1, len(name)) if name[:cut] in number and name[cut:] in number
        }
        keys = np.array(sorted(self.merges), np.int64)
        self.pairs, self.made = np.append(keys, NEVER * self.width), np.array([*map(self.merges.get, keys.tolist()), 0], np.int32)
        # Most neighbours are no pair: one look into this table says so.
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self._slot(keys)] = True

        self.begin, self.end = (np.uint32(i).tobytes() for i in (model.bos_id(), model.eos_id()))
        # Where a piece goes on after a line break, or after letters with a space, words reach further.
        breaks = not any("\n" in piece and len(piece) > 1 for piece in pieces)
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            self.words = re.compile("(?s).+")
        else:
            self.words = re.compile("\n| +[^ \n]*|[^ \n]+" if breaks else " +[^ ]*|[^ ]+")
        surfaces = [b"" if k[0] else b" \xe2\x81\x87 " if k[1] else model.id_to_piece(i).replace(SPACE, " ").encode() for i, k in enumerate(kinds)]
        for value, i in enumerate(self.bytes.tolist()):
            surfaces[i] = bytes([value])
        self.surfaces, self.silent = surfaces, {i for i, kind in enumerate(kinds) if kind[0]}
        self.spaced = {i for i, surface in enumerate(surfaces) if surface[:1] == b" " and not any(kinds[i])}

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        words = [self.words.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        missing = [word for word in set(chain.from_iterable(words)) if word not in self]
        for part in portions(missing, MERGED_CHARS):
            self.update(zip(missing[part], self.merged(missing[part])))
        return [b"".join([self.begin, *map(self.__getitem__, found), self.end]) for found in words]

    def decode(self, coded: bytes) -> str:
        # Bytes don't make a character across an id without text.
        runs = [[*run] for silent, run in groupby(np.frombuffer(coded, "<u4").tolist(), self.silent.__contains__) if not silent]
        text = "".join(str(b"".join(map(self.surfaces.__getitem__, run)), "utf-8", "each byte") for run in runs)
        return text[1:] if runs and runs[0][0] in self.spaced else text

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol that each pair makes, 0 if none."""
        keys = left * self.width + right
        out = np.zeros(len(keys), np.int32)
        likely = np.flatnonzero(self.maybe[self._slot(keys)])
        keys = keys[likely]
        at = np.searchsorted(self.pairs, keys)
        out[likely] = np.where(self.pairs[at] == keys, self.made[at], 0)
        return out

    def merged(self, words: Sequence[str]) -> list[bytes]:
        """The coded ids of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        symbols = np.zeros(len(chars) + len(words), np.int64)
        symbols[np.arange(len(chars)) + np.repeat(np.arange(len(words)), lengths)] = self.symbol_of[chars]
        makes = self.joined(symbols, np.append(symbols[1:], 0))
        owner, lengths = np.arange(len(words)), lengths + 1
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(owner):
            ranks = self.rank[makes]
            least = np.minimum.reduceat(ranks, np.cumsum(lengths) - lengths)
            ready = least == NEVER
            if ready.any():
                own = np.repeat(ready, lengths)
                done.append((owner[ready], lengths[ready], symbols[own]))
                symbols, makes, ranks = symbols[~own], makes[~own], ranks[~own]
                owner, lengths, least = owner[~ready], lengths[~ready], least[~ready]
                if not len(owner):
                    break
            word = np.repeat(np.arange(len(owner)), lengths)
            hits = np.flatnonzero(ranks == least[word])
            # Of pairs that overlap, every second one from the left merges.
            new_run = np.append(True, np.diff(hits) != 1)
            place = np.arange(len(hits))
            hits = hits[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
            new = makes[hits].astype(np.int64)
            follows = np.append(False, np.diff(hits) == 2)
            left = np.where(follows, np.append(0, new[:-1]), symbols[hits - 1])
            before, after = self.joined(left, new), self.joined(new, symbols[hits + 2])

            # A merge may make a pair that comes before the others of its word: such words go step by step.
            at = word[hits]
            early = np.minimum(self.rank[before], self.rank[after]) <= least[at]
            early &= np.bincount(at, minlength=len(owner))[at] > 1
            for w in np.unique(at[early]).tolist():
                end = int(lengths[: w + 1].sum())
                begin = end - int(lengths[w])
                steps = np.array([*self._in_order(symbols[begin : end - 1].tolist()), 0])
                done.append((owner[w : w + 1], np.array([len(steps)]), steps))
                least[w] = NEVER

            symbols[hits] = new
            makes[hits] = after
            makes[np.where(follows, np.append(0, hits[:-1]), hits - 1)] = before
            kept = np.ones(len(symbols), bool)
            kept[hits + 1] = False
            lengths = lengths - np.bincount(at, minlength=len(owner))
            if early.any():
                kept &= least[word] < NEVER
                owner, lengths = owner[least < NEVER], lengths[least < NEVER]
            symbols, makes = symbols[kept], makes[kept]
        return self._coded(len(words), done)

    def _in_order(self, symbols: list[int]) -> list[int]:
        """One word's symbols after merging its best pair, the leftmost of equals, again and again."""
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        agenda: list[tuple[int, int, int, int, int]] = []

        def add(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and (made := self.merges.get(symbols[i] * self.width + symbols[j])):
                heapq.heappush(agenda, (int(self.rank[made]), i, made, symbols[i], symbols[j]))

        for i in range(len(symbols) - 1):
            add(i, i + 1)
        while agenda:
            _, i, made, left, right = heapq.heappop(agenda)
            j = after[i]
            if symbols[i] == left and j >= 0 and symbols[j] == right:
                symbols[i], symbols[j], after[i] = made, -1, after[j]
                if after[i] >= 0:
                    before[after[i]] = i
                add(before[i], i)
                add(i, after[i])
        return [symbol for symbol in symbols if symbol >= 0]

    def _coded(self, n: int, done: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[bytes]:
        """Symbols as ids, those of no piece as bytes, cut into words."""
        owner, lengths, symbols = (np.concatenate(part) for part in zip(*done))
        ids = np.where(symbols < self.strange, self.piece_of[np.minimum(symbols, self.strange - 1)], -1)
        ids[symbols == 0] = 0
        bare = np.flatnonzero(ids < 0)
        if len(bare):
            names = {number: char for char, number in zip(*self._characters(symbols[bare]))}
            spelled = [self.bytes[np.frombuffer(names[s], np.uint8)] for s in symbols[bare].tolist()]
            width = np.ones(len(ids), np.int64)
            width[bare] = [len(x) for x in spelled]
            lengths = np.add.reduceat(width, np.cumsum(lengths) - lengths)
            inside = np.repeat(ids < 0, width)
            ids = np.repeat(ids, width)
            ids[inside] = np.concatenate(spelled)
        coded, ends = ids.astype("<u4").tobytes(), 4 * np.cumsum(lengths)
        out = [b""] * n
        for w, begin, end in zip(owner.tolist(), (ends - 4 * lengths).tolist(), ends.tolist()):
            out[w] = coded[begin : end - 4]
        return out

    def _characters(self, symbols: np.ndarray) -> tuple[list[bytes], list[int]]:
        """The UTF-8 bytes of single-character symbols, and the symbols."""
        found = np.unique(symbols).tolist()
        known = {int(self.symbol_of[c]): c for c in np.flatnonzero(self.symbol_of < self.strange).tolist()}
        return [chr(known.get(s, s - self.strange)).encode() for s in found], found


codecs.register_error("each byte", lambda error: ("�", error.start + 1))
