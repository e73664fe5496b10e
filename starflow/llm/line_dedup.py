"""Line deduplication by pairwise alignment.

Documents that share a line are found through line hashes, two at a time: a later document and
the earliest holder of one of its lines. The two are aligned by patience diff, and the blocks
that they have in common are deleted from the later one. The earliest holder is one document
however many share the line, so the number of pairs grows with the lines, not with their square.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.text import staged


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 30) -> DataFrame:
    """``docs`` with the blocks of lines deleted that an earlier document holds too.

    Documents are ordered by id. A block is a run of lines, each aligned with an earlier document,
    of ``min_words`` words or more together; shorter ones are common phrases and stay. The
    column ``n_deleted_lines`` is added (a column of that name is replaced). A text whose lines are
    all deleted becomes empty. Rows that share id and text are one document and stay alike; rows
    with a NULL id or text stay as they are and delete nothing.
    """
    at = F.xxhash64(F.col(text))
    lines = F.split(F.col(text), "\n", -1)
    words = lambda x: F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit(""))) + 1
    held = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.struct(F.col(doc_id).alias("doc_id"), at.alias("at")).alias("key"),
        F.transform(lines, lambda x: F.xxhash64(F.rtrim(x))).alias("lines"),
        F.transform(lines, lambda x: F.when(F.trim(x) == "", 0).otherwise(words(x)).cast("int")).alias("words"),
    )
    held = staged(held.dropDuplicates(["key"]), "lines")

    single = held.select("key", F.explode(F.arrays_zip("lines", "words")).alias("x")).where("x.words > 0")
    single = single.groupBy("key", F.col("x.lines").alias("line")).agg(F.sum("x.words").alias("words"))
    first = single.groupBy("line").agg(F.min("key").alias("earlier"), F.count(F.lit(1)).alias("holders")).where("holders > 1")
    shared = single.join(first, "line").where("earlier < key")
    enough = shared.groupBy("key").agg(F.sum("words").alias("words"), F.collect_set("earlier").alias("earlier"))
    pairs = enough.where(F.col("words") >= min_words).select("key", F.explode("earlier").alias("earlier"))
    both = pairs.join(held, "key").join(held.select(F.col("key").alias("earlier"), F.col("lines").alias("earlier_lines")), "earlier")
    aligned = both.select("key.doc_id", "key.at", "lines", "earlier_lines").mapInPandas(_aligned, "doc_id long, at long, lines array<int>")
    marked = aligned.groupBy("doc_id", "at").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("marked"))
    marked = marked.select(F.struct("doc_id", "at").alias("key"), "marked").join(held.select("key", "words"), "key")
    deleted = marked.select("key.doc_id", "key.at", "marked", "words").mapInPandas(_long_blocks(min_words), "doc_id long, at long, deleted array<int>")

    kept = [c for c in docs.columns if c != "n_deleted_lines"]
    key = F.struct(F.col(doc_id).alias("doc_id"), at.alias("at"))
    rows = docs.select(F.struct(*kept).alias("row"), key.alias("key"), lines.alias("lines"))
    deleted = deleted.where(F.size("deleted") > 0).select(F.struct("doc_id", "at").alias("key"), "deleted")
    rest = F.array_join(F.filter("lines", lambda x, i: ~F.array_contains("deleted", i)), "\n")
    changed = {text: F.when(F.col("deleted").isNull(), F.col("row")[text]).otherwise(rest)}
    return rows.join(deleted, "key", "left").select(
        *[changed.get(c, F.col("row")[c]).alias(c) for c in kept], F.coalesce(F.size("deleted"), F.lit(0)).alias("n_deleted_lines")
    )


def aligned_lines(lines: Sequence[int], earlier: Sequence[int]) -> list[int]:
    """Positions in ``lines`` of all blocks that ``earlier`` has too, in any order of blocks.

    A patience diff keeps the order. Blocks that were moved are what it leaves on both sides.
    """
    pairs = _patience(lines, earlier)
    found, used = {i for i, _ in pairs}, {j for _, j in pairs}
    moved = Counter(x for j, x in enumerate(earlier) if j not in used)
    for i, line in enumerate(lines):
        if i not in found and moved[line] > 0:
            moved[line] -= 1
            found.add(i)
    return sorted(found)


def _patience(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned positions of ``a`` and ``b``, both rising."""
    pairs, ranges = [], [(0, len(a), 0, len(b))]
    while ranges:
        a0, a1, b0, b1 = ranges.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        anchors = _anchors(a, b, a0, a1, b0, b1)
        for (i, j), (k, m) in zip([(a0 - 1, b0 - 1), *anchors], [*anchors, (a1, b1)]) if anchors else ():
            ranges.append((i + 1, k, j + 1, m))
        pairs += anchors
    return pairs


def _anchors(a: list[int], b: list[int], a0: int, a1: int, b0: int, b1: int) -> list[tuple[int, int]]:
    """The longest rising chain of the rarest lines: those found once on either side, or else the first finds."""
    in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
    common = in_a.keys() & in_b.keys()
    once = {x for x in common if in_a[x] == in_b[x] == 1} or common
    place: dict[int, int] = {}
    for j in range(b1 - 1, b0 - 1, -1) if once else ():
        place[b[j]] = j
    tops: list[int] = []
    ends: list[tuple[int, int, int]] = []
    at: list[int] = []
    seen = set()
    for i in range(a0, a1) if once else ():
        if a[i] in once and a[i] not in seen:
            seen.add(a[i])
            j = place[a[i]]
            k = bisect_left(tops, j)
            tops[k:k + 1], at[k:k + 1] = [j], [len(ends)]
            ends.append((i, j, at[k - 1] if k else -1))
    chain, k = [], at[-1] if at else -1
    while k >= 0:
        i, j, k = ends[k]
        chain.append((i, j))
    return chain[::-1]


def _aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [aligned_lines(a.tolist(), b.tolist()) for a, b in zip(batch["lines"], batch["earlier_lines"])]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "at": batch["at"], "lines": found})


def _long_blocks(min_words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [long_blocks(m.tolist(), w.tolist(), min_words) for m, w in zip(batch["marked"], batch["words"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "at": batch["at"], "deleted": found})

    return run


def long_blocks(marked: Sequence[int], words: Sequence[int], min_words: int) -> list[int]:
    """The marked lines that lie in runs of at least ``min_words`` words; blank lines don't end a run."""
    chosen, run, total, marks = [], [], 0, set(marked)
    for i, n in enumerate([*words, 1]):
        if i in marks or n == 0:
            run.append(i)
            total += n
        else:
            chosen += run if total >= min_words else []
            run, total = [], 0
    return chosen
