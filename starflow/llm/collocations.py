"""Mining phrases whose words belong together, by best-first growth under score bounds.

A phrase of two or three words is as good as its weakest cut: its squared count over the counts of
the two parts. No phrase that starts with the pair ``x y`` scores above ``count(x y) / count(x)``,
nor does the pair itself, so counted pairs form a frontier ordered by that bound. The best of them
are grown by the words around them; once a language has its full list of phrases and no pair left
in the frontier could still enter it, the language is settled and grows no further.

Counting works on 64-bit hashes of words, kept apart for the places of a phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.llm.text import PLACES, mixed, portions, staged, words_of

#: Pairs that one pass over the documents grows at most; more take further passes.
PASS_PAIRS = 2_000_000
#: Characters that are counted together before Spark adds up the counts.
PORTION = 1 << 21
#: Parts of a language that are ranked on their own first.
PARTS = 64
SCALE = 1_000_000
UNDETERMINED = "und"

#: Bytes that divide words, and those of them that also end a piece, which no phrase crosses.
ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
DIVIDERS = ENDS | np.isin(np.arange(256), list(b" \t"))
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32

COUNTED = pa.schema([("lang", pa.string()), ("word", pa.string()), ("w1", pa.int64()), ("w2", pa.int64()), ("n", pa.int64())])
GROWN = pa.schema([("lang", pa.string()), ("w1", pa.int64()), ("w2", pa.int64()), ("w3", pa.int64()), ("a", pa.int64())])


def collocations(
    docs: DataFrame, top: int = 2000, least: int = 10, covered: int = 50, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    Words are runs without blanks within pieces that ``. , ; : ! ?`` and line breaks end, A to Z
    lower-cased. ``a`` counts the phrase, at least ``least`` times, ``l`` and ``r`` the parts of its
    lowest-scoring cut (the first of equals), ``n`` all words of the language. The score is
    ``floor(1000000 a a / (l r))``. A pair goes when a phrase of three words holds it and has at
    least ``covered`` % of its count. Equal scores are ordered by count, then by phrase.

    A NULL language is ``und``, a NULL text has no words, and repeated rows count each time.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit(UNDETERMINED)).alias("lang"), F.col(text).alias("text")).where("text is not null")
    counts = rows.mapInArrow(_counted, "lang string, word string, w1 long, w2 long, n long")
    # Tasks have added up their own counts: to hash them again before the shuffle takes memory and gains little.
    counts = counts.repartition("lang", "word", "w1", "w2").groupBy("lang", "word", "w1", "w2").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("w1").isNull())
    counts = staged(counts, "phrase-counts")
    totals = counts.where("w1 is null").select("lang", "n")
    words = counts.where("word is not null").select("lang", "word", "w1", "n")
    pairs = staged(_scored_pairs(counts.where("w2 is not null"), words), "pairs")

    triples = None
    settled: list[str] = []
    bounds: dict[str, tuple[int, int]] = {}
    first = 2 * top
    while True:
        # How far down the frontier is grown: to where the pairs alone hold enough phrases.
        depth = _nth(pairs, first).where(~F.col("lang").isin(settled)).collect()
        if not depth:
            break
        before, bounds = bounds, bounds | {row.lang: (row.score, row.a) for row in depth}
        grown = pairs.where(_reaches(bounds, "bound", "a"))
        fresh = grown.where(~_reaches(before, "bound", "a")) if before else grown
        triples = _joined(triples, _grown(rows, fresh, least))
        found = _surviving(grown.where(_reaches(bounds, "score", "a")), _scored_triples(triples, pairs), covered)
        reached = {row.lang: (row.score, row.a) for row in _nth(found, top).collect()}
        waiting = pairs.where(~_reaches(bounds, "bound", "a")).groupBy("lang").agg(F.max(F.struct("bound", "a")).alias("next"))
        left = {row.lang: (row.next.bound, row.next.a) for row in waiting.collect()}
        settled = [name for name in bounds if name not in left or left[name] < reached.get(name, (-1, 0))]
        first *= 4
    if triples is None:
        found = pairs.withColumn("w3", F.lit(None).cast("long"))  # Without a pair there is no phrase.
    return _listed(found, words, totals, top)


def _score(a: str, left: str, right: str) -> Column:
    """``floor(SCALE * a * a / (left * right))``, exactly."""
    a, left, right = (f"cast({x} as decimal(15, 0))" for x in (a, left, right))
    return F.expr(f"({a} * {a} * {SCALE}) div ({left} * {right})")


def _scored_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    left = words.select("lang", "w1", F.col("n").alias("l"))
    right = words.select("lang", F.col("w1").alias("w2"), F.col("n").alias("r"))
    both = pairs.select("lang", "w1", "w2", F.col("n").alias("a")).join(left, ["lang", "w1"]).join(right, ["lang", "w2"])
    bound = F.expr(f"(a * {SCALE}) div l")
    return both.select("lang", "w1", "w2", "a", "l", "r", _score("a", "l", "r").alias("score"), bound.alias("bound"))


def _scored_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each phrase of three words with its lower-scoring cut."""
    head = pairs.select("lang", "w1", "w2", F.col("a").alias("head"), F.col("l").alias("start"))
    tail = pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("tail"), F.col("r").alias("end"))
    known = triples.join(head, ["lang", "w1", "w2"]).join(tail, ["lang", "w2", "w3"])
    cuts = known.withColumn("one", _score("a", "start", "tail")).withColumn("two", _score("a", "head", "end"))
    early = F.col("one") <= F.col("two")
    return cuts.select(
        "lang", "w1", "w2", "w3", "a", F.when(early, F.col("start")).otherwise(F.col("head")).alias("l"),
        F.when(early, F.col("tail")).otherwise(F.col("end")).alias("r"), F.least("one", "two").alias("score"),
    )


def _best(phrases: DataFrame, n: int) -> DataFrame:
    """Each language's ``n`` best phrases by score and count, with all that tie with the last.

    Parts of a language are ranked first, so that none goes through one task as a whole.
    """
    best = [F.desc("score"), F.desc("a")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("w1", "w2"), F.lit(PARTS))).orderBy(*best)
    near = phrases.withColumn("place", F.rank().over(part)).where(F.col("place") <= n)
    return near.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("place") <= n)


def _nth(phrases: DataFrame, n: int) -> DataFrame:
    """Score and count of each language's ``n``-th best phrase; below all others if there are fewer."""
    last = _best(phrases, n).groupBy("lang").agg(F.count("a").alias("held"), F.min(F.struct("score", "a")).alias("last"))
    full = F.col("held") >= n
    return last.select("lang", F.when(full, F.col("last.score")).otherwise(-1).alias("score"), F.when(full, F.col("last.a")).otherwise(0).alias("a"))


def _reaches(bounds: dict[str, tuple[int, int]], score: str, count: str) -> Column:
    """Whether a row is as good as its language's entry of ``bounds``, by score and then by count."""
    levels = F.create_map(*[F.lit(x) for name, level in bounds.items() for x in (name, f"{level[0]},{level[1]}")])
    level = F.split(F.coalesce(F.try_element_at(levels, F.col("lang")), F.lit(f"{SCALE + 1},0")), ",")
    at, a = level[0].cast("long"), level[1].cast("long")
    return (F.col(score) > at) | ((F.col(score) == at) & (F.col(count) >= a))


def _joined(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """All counted triples; one that was grown from both of its pairs has the same count twice."""
    return new if old is None else old.unionByName(new).distinct()


def _surviving(pairs: DataFrame, triples: DataFrame, covered: int) -> DataFrame:
    """``triples`` and those of ``pairs`` that no triple covers."""
    inside = triples.select("lang", "w1", "w2", "a").unionByName(triples.select("lang", F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))
    inside = inside.groupBy("lang", "w1", "w2").agg(F.max("a").alias("longer"))
    kept = pairs.join(inside, ["lang", "w1", "w2"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    kept = kept.withColumn("w3", F.lit(None).cast("long"))
    return kept.select(*triples.columns).unionByName(triples)


def _listed(found: DataFrame, words: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """The best phrases in words. Those tied at the end of a list are all spelled out before the last are cut."""
    near = _best(found, top)
    for place in ("w1", "w2", "w3"):
        names = words.select("lang", F.col("w1").alias(place), F.col("word").alias(f"{place}_word"))
        near = near.join(names, ["lang", place], "left")
    named = near.withColumn("phrase", F.concat_ws(" ", "w1_word", "w2_word", "w3_word")).join(totals, "lang")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


# -- counting in tasks ---------------------------------------------------------------------


def _by_language(batches: Iterator[pa.RecordBatch]):
    """The words of each batch's texts, one language after another, and which of them go on to the next."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch.filter(pc.equal(batch["lang"], lang))["text"].to_pylist()
            for part in portions(texts, PORTION):
                words = words_of(texts[part], lower=True, blanks=DIVIDERS)
                ended = np.append(0, np.cumsum(ENDS[words.data], dtype=np.int32))
                joined = ended[words.starts[1:]] == ended[words.ends[:-1]]
                yield lang, words, joined


def _batch(schema: pa.Schema, lang: str, *columns: np.ndarray | pa.Array | None) -> pa.RecordBatch:
    size = len(columns[-1])
    arrays = [pa.nulls(size, field.type) if c is None else pa.array(c, field.type) for field, c in zip([*schema][1:], columns)]
    return pa.record_batch([pa.repeat(pa.scalar(lang), size), *arrays], schema=schema)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (with ``word``), of pairs (with ``w2``) and of all words (neither)."""
    for lang, words, joined in _by_language(batches):
        yield _batch(COUNTED, lang, None, None, None, np.array([len(words.hashes)]))
        hashes, first, times = np.unique(words.hashes, return_index=True, return_counts=True)
        yield _batch(COUNTED, lang, _spelled(words, first), hashes.view(np.int64), None, times)
        at = np.flatnonzero(joined)
        _, first, times = np.unique(pair_keys(words.hashes[at], words.hashes[at + 1]), return_index=True, return_counts=True)
        own = words.hashes.view(np.int64)
        yield _batch(COUNTED, lang, None, own[at[first]], own[at[first] + 1], times)


def _spelled(words, which: np.ndarray) -> pa.Array:
    """The chosen words in lower case, cut from the bytes without a loop."""
    cuts = np.stack([words.starts, words.ends], 1).ravel().astype(np.int32)
    text = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(LOWERED[words.data])) if len(cuts) else pa.array([], pa.string())
    return text.take(pa.array(2 * which))


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each pair of words."""
    return mixed(left * PLACES[0] + right * PLACES[1])


def _grown(rows: DataFrame, pairs: DataFrame, least: int) -> DataFrame:
    """Counts of all phrases of three words that start or end with one of ``pairs``."""
    spark = rows.sparkSession
    pairs = staged(pairs.select("lang", "w1", "w2"), "frontier")
    passes = max(1, -(-pairs.count() // PASS_PAIRS))
    found = None
    for n in range(passes):
        part = pairs.where(F.pmod(F.xxhash64("w1", "w2"), F.lit(passes)) == n).select("w1", "w2").distinct().toPandas()
        keys = np.unique(pair_keys(part["w1"].to_numpy(np.int64).view(np.uint64), part["w2"].to_numpy(np.int64).view(np.uint64)))
        counted = rows.mapInArrow(_growing(spark.sparkContext.broadcast(keys)), "lang string, w1 long, w2 long, w3 long, a long")
        counted = counted.groupBy("lang", "w1", "w2", "w3").agg(F.sum("a").alias("a")).where(F.col("a") >= least)
        found = _joined(found, staged(counted, "grown"))
    return found


def _growing(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = shared.value
        maybe = np.zeros(1 << 24, bool)
        maybe[keys >> np.uint64(40)] = True
        for lang, words, joined in _by_language(batches):
            own = words.hashes
            pairs = pair_keys(own[:-1], own[1:])
            likely = np.flatnonzero(joined & maybe[pairs >> np.uint64(40)])
            hit = np.zeros(len(own), bool)
            if len(keys):
                hit[likely] = keys[np.minimum(np.searchsorted(keys, pairs[likely]), len(keys) - 1)] == pairs[likely]
            at = np.flatnonzero((hit[:-2] | hit[1:-1]) & joined[:-1] & joined[1:]) if len(own) > 2 else np.array([], np.int64)
            _, first, times = np.unique(pair_keys(pairs[at], own[at + 2]), return_index=True, return_counts=True)
            at, own = at[first], own.view(np.int64)
            yield _batch(GROWN, lang, own[at], own[at + 1], own[at + 2], times)

    return run
