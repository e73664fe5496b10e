"""N-gram Jaccard join: linked documents found through an R-tree of count vectors.

A document's word shingles are hashed into groups, so that its group counts are a point. Two
documents share at most the summed minima of their coordinates, which rules most pairs out;
the rest are compared exactly.

One tree over all points would not narrow the search: long unrelated texts have similar
counts. Its upper level is therefore a lookup. If two sets of about n shingles are linked, they
differ in at most d shingles (a fixed share of n), so of d + 1 slices of the hash range at
least one holds the same shingles in both. Documents that agree in a slice meet in a cluster,
and each cluster is searched with its own packed tree. No link is lost, and no pair is formed
outside a cluster. Equal sets are one point from the start, so exact copies cost nothing.

Below 90 % a slice holds so few shingles that unrelated sets agree in some. There documents meet by
their rarest shingles instead: in any fixed order, linked sets of n shingles have one in common
among the first d + 1, and with the rarest first, few others do.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.llm.text import mixed, shingles_of, staged
from starflow.operators.graph import star_components

GROUP_BITS = 5
LEAF = 64
#: Shingles that one comparing task holds, before a cluster is divided.
TASK_SHINGLES = 1_000_000
#: The least percentage at which slices tell unrelated sets apart.
SLICED_FROM = 90
#: Shingles are counted in ranges of about this size, at least 2 ** RANGE_BITS of them.
RANGE_SHINGLES, RANGE_BITS = 1_000_000, 9


def linked_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, percent: int = 90
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Documents link when their sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more; ``component_id`` is the least id reachable over links, a
    document's own if it has none. Case of A-Z is ignored. A text of fewer words is one shingle;
    an empty or NULL text has none and links with nothing. Repeated rows stay repeated; a NULL
    id gets a component only from others. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    points = staged(docs.mapInPandas(_signatures(words, percent), "doc_id long, n long, point long, slices array<long>"), "points")

    first = points.where("n > 0").groupBy("point").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    if percent >= SLICED_FROM:
        met = points.join(first.select("point", "doc_id"), ["point", "doc_id"], "left_semi").select("point", F.explode("slices").alias("slice"))
    else:
        total = points.agg(F.sum("n")).first()[0] or 0
        met = rarest_shared(docs, words, percent, max(RANGE_BITS, (total // RANGE_SHINGLES).bit_length())).distinct()
    met = met.withColumn("hub", F.min("point").over(Window.partitionBy("slice")))
    clusters = staged(star_components(met, "point", "hub"), "clusters")
    members = clusters.union(clusters.select("component", "component").distinct()).toDF("point", "cluster")
    sizes = members.join(first, "point")
    parts = sizes.groupBy("cluster").agg(F.ceil(F.sum("n") / TASK_SHINGLES).cast("int").alias("parts"))
    divided = not parts.where("parts > 1").isEmpty()
    sizes = sizes.join(parts, "cluster").withColumn("part", F.expr("cast(pmod(hash(point), parts) as int)"))
    # Every two parts of a divided cluster meet in one task, named by both.
    meetings = F.expr("transform(sequence(0, parts - 1), p -> struct(least(p, part) as a, greatest(p, part) as b))")
    compared = (
        docs.join(sizes.select("doc_id", "point", "cluster", F.explode(meetings).alias("at")), "doc_id")
        .groupBy("cluster", "at.a", "at.b")
        .applyInPandas(_comparison(words, percent), "point long, root long")
    )
    if divided:
        linked = star_components(compared, "point", "root").toDF("point", "root")
    else:
        linked = compared.where("point <> root")
    roots = points.select("doc_id", "n", "point").join(linked, "point", "left").withColumn("root", F.coalesce("root", "point"))
    roots = staged(roots, "roots")
    least = roots.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("n_members"))
    least = least.where("n_members > 1").drop("n_members")
    return roots.join(least, (roots.root == least.root) & (roots.n > 0), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def rarest_shared(docs: DataFrame, words: int, percent: int, range_bits: int) -> DataFrame:
    """``(point, slice)``: shingles by which linked sets meet, each as the upper bits of its hash.

    Shingles are counted in 2 ** ``range_bits`` ranges. A range gives the first bits of a hash and 32 more
    follow, so more ranges also tell more shingles apart. Those of one set alone link nothing but are its rarest, so
    only what they leave of the first places goes to shared ones.
    """
    ranges = docs.select("text").mapInPandas(_ranges(words, range_bits), "range int, batch long, owners binary, keys binary, sets binary")
    shared = ranges.groupBy("range").applyInPandas(_shared, "range int, batch long, owners binary, keys binary, counts binary, sets binary")
    return shared.groupBy("batch").applyInPandas(_first_shared(percent), "point long, slice long")


def size_classes(percent: int, largest: int) -> np.ndarray:
    """Least size of each class, such that linked sizes lie in the same or in adjacent classes."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, -(-bounds[-1] * 100 // percent)))
    return np.array(bounds)


def point_of(shingles: np.ndarray) -> int:
    """The 64-bit name of a set, the same for equal sets."""
    return int(mixed(shingles).sum().astype(np.int64))


def slice_keys(shingles: np.ndarray, percent: int, bounds: np.ndarray) -> np.ndarray:
    """Keys of the slices of one sorted set; linked sets have at least one key in common.

    Of two linked sets, the smaller, of size a, shares all but at most a * (100 - percent) /
    percent of the shingles in either. A class has one slice more than that; a set is cut as its
    own class and the one below want it. One slice alone would be the whole set, which equal
    sets share already.
    """
    own = int(np.searchsorted(bounds, len(shingles), "right")) - 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles + np.uint64(1)))])
    keys = []
    for size_class in (own, own - 1):
        slices = (int(bounds[size_class + 1]) - 1) * (100 - percent) // percent + 1 if size_class >= 0 else 1
        if slices > 1:
            cuts = (np.arange(1, slices, dtype=np.float64) * (2.0**64 / slices)).astype(np.uint64)
            at = np.concatenate([[0], np.searchsorted(shingles, cuts), [len(shingles)]])
            label = np.arange(slices, dtype=np.uint64) + np.uint64(size_class << 32)
            keys.append(mixed((sums[at[1:]] - sums[at[:-1]]) ^ mixed(label + np.uint64(1))))
    return np.concatenate(keys) if keys else shingles[:0]


def link_roots(sets: Sequence[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of one set of its component, found with a packed R-tree."""
    sizes = np.array([len(s) for s in sets])
    points = np.array([np.bincount((s >> np.uint64(64 - GROUP_BITS)).astype(np.int64), minlength=1 << GROUP_BITS) for s in sets], np.int32)
    order = np.lexsort([*points.T[:2], sizes])
    points, sizes = points[order], sizes[order]
    _, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    here = np.zeros(codes.max() + 1, bool)
    leaves = np.arange(0, len(sets), LEAF)
    highest, smallest = np.maximum.reduceat(points, leaves), np.minimum.reduceat(sizes, leaves)
    enough = lambda shared, a, b: (100 + percent) * shared >= percent * (a + b)
    root = np.arange(len(sets))
    for i in range(len(sets) - 1):
        if i % LEAF == 0:
            box = np.minimum(highest, highest[i // LEAF]).sum(1)
            open_leaves = np.flatnonzero(enough(box, smallest, smallest[i // LEAF]) & (leaves >= i))
            near = (leaves[open_leaves][:, None] + np.arange(LEAF)).ravel()
            near = near[near < len(sets)]
        left = near[(near > i) & (root[near] != root[i])]
        left = left[enough(np.minimum(points[left], points[i]).sum(1), sizes[left], sizes[i])]
        if len(left):
            lengths = sizes[left]
            ends = np.cumsum(lengths)
            flat = np.arange(ends[-1]) + np.repeat(begins[left] - ends + lengths, lengths)
            own = codes[begins[i] : begins[i + 1]]
            here[own] = True
            shared = np.add.reduceat(here[codes[flat]], ends - lengths, dtype=np.int64)
            here[own] = False
            linked = left[enough(shared, lengths, sizes[i])]
            root[np.isin(root, root[linked])] = root[i]
    out = np.empty(len(sets), np.int64)
    out[order] = order[root]
    return out


def _signatures(words: int, percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bounds = size_classes(percent, 1 << 20)
        for batch in batches:
            sizes, points, slices = [], [], []
            for shingles in shingles_of(batch["text"].tolist(), words):
                if len(shingles) >= bounds[-2]:
                    bounds = size_classes(percent, 2 * len(shingles))
                sizes.append(len(shingles))
                points.append(point_of(shingles))
                slices.append(slice_keys(shingles, percent, bounds).astype(np.int64) if len(shingles) and percent >= SLICED_FROM else [])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": sizes, "point": points, "slices": slices})

    return run


def _ranges(words: int, bits: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = {point_of(s): s for s in shingles_of(batch["text"].tolist(), words) if len(s)}
            if not sets:
                continue
            sizes = np.array([len(s) for s in sets.values()])
            hashes = np.concatenate(list(sets.values()))
            order = np.argsort(hashes, kind="stable")
            hashes, owners = hashes[order], np.repeat(np.arange(len(sets), dtype=np.uint32), sizes)[order]
            cuts = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
            keys = (hashes >> np.uint64(32 - bits)).astype(np.uint32)
            held = np.array([list(sets), sizes], np.int64).tobytes()
            # Named by its content, so a repeated task gives the same name.
            name = int.from_bytes(blake2b(held, digest_size=8).digest(), "little", signed=True)
            spans = list(zip(cuts[:-1], cuts[1:]))
            yield pd.DataFrame({
                "range": np.arange(len(spans)),
                "batch": name,
                "owners": [owners[a:b].tobytes() for a, b in spans],
                "keys": [keys[a:b].tobytes() for a, b in spans],
                "sets": [held if k == name % len(spans) else b"" for k in range(len(spans))],
            })

    return run


def _shared(group: pd.DataFrame) -> pd.DataFrame:
    """The shingles of one range that several sets hold, with their counts."""
    keys, owners = (np.frombuffer(b"".join(group[c]), np.uint32) for c in ("keys", "owners"))
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    counts = counts[which].astype(np.uint32)
    ends = np.cumsum([len(x) // 4 for x in group["keys"]])
    columns = {"owners": [], "keys": [], "counts": []}
    for a, b in zip([0, *ends[:-1]], ends):
        several = np.flatnonzero(counts[a:b] > 1) + a
        for name, values in (("owners", owners), ("keys", keys), ("counts", counts)):
            columns[name].append(values[several].tobytes())
    return group[["range", "batch"]].assign(**columns, sets=group["sets"])


def _first_shared(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("range")  # equal batches have one name
        points, sizes = np.frombuffer(b"".join(group["sets"]), np.int64).reshape(2, -1)
        owners, keys, counts = (np.frombuffer(b"".join(group[c]), np.uint32) for c in ("owners", "keys", "counts"))
        keys = keys + (np.repeat(group["range"].to_numpy(np.int64), [len(x) // 4 for x in group["keys"]]) << 32)
        order = np.lexsort([keys, counts, owners])
        owners, keys = owners[order], keys[order]
        shared = np.bincount(owners, minlength=len(points))
        place = np.arange(len(owners)) + (sizes - shared - np.cumsum(shared) + shared)[owners]
        first = place <= (sizes * (100 - percent) // 100)[owners]
        return pd.DataFrame({"point": points[owners[first]], "slice": keys[first]})

    return run


def _comparison(words: int, percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        # Rows that share an id bring each other's texts; only a point's own set counts.
        sets = {point_of(s): s for s in shingles_of(group["text"].tolist(), words) if len(s)}
        points = [p for p in dict.fromkeys(group["point"]) if p in sets]
        if not points:
            return pd.DataFrame({"point": [], "root": []}, dtype=np.int64)
        found = link_roots([sets[p] for p in points], percent)
        return pd.DataFrame({"point": points, "root": np.array(points)[found]})

    return run
