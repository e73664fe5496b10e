"""Ranked lexical search for many queries at once, by shared partial sums.

Queries of one collection share terms. The pairs of terms that most queries have in common are
made one node, pairs of nodes again, and so on, which gives a graph of sums: each node adds two
others, and each query is the sum of a few nodes. For every document the weights of its terms are
put into the leaves once, every node is added up once, and all queries that share it read it.

Nodes are rows of an array with one column for each document of a block, so a sum is one vector
addition. A task keeps only the best documents of each query.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.llm.text import portions, words_of

#: Characters of query text that one pass over the documents answers, about.
PASS_CHARS = 20_000_000
#: Queries whose sums share one graph.
GRAPH_QUERIES = 500
#: Nodes of one query among which pairs are sought at once; further ones form pairs among themselves.
PAIR_WINDOW = 32
#: Bytes that the sums of one block of documents take, about.
BLOCK_BYTES = 48_000_000

#: Terms are runs of ASCII letters and digits and of characters beyond ASCII.
DIVIDERS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


class Graph(NamedTuple):
    """Sums over terms: leaf i is term ``terms[i]`` of the collection; node k adds the two of ``sums[k]``.

    Nodes are numbered after the leaves. ``queries`` holds the nodes that each query adds up.
    """

    terms: np.ndarray
    sums: list[tuple[int, int]]
    queries: list[list[int]]


def ranked_search(
    docs: DataFrame, items: DataFrame, top: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", query: str = "text"
) -> DataFrame:
    """The ``top`` documents for each item: ``(item_id, rank, doc_id, score)``.

    Terms are lower-cased (A to Z only). With N documents that hold a term, L terms in them and n in
    one, a term weighs ``floor(1000 ln((2N+2) / (2 df + 1)))`` and a document's score sums
    ``weight * ((1000000000 tf) div (1000 tf + 8 m))`` over the item's terms, repeats included, where
    ``m = 25 + (75 n N) div L``. Only scores above 0 count, and equal ones go by ascending ``doc_id``.

    Items or documents with no term, a NULL text or a NULL ``doc_id`` find or give nothing. Repeated
    items count once; repeated documents are ranked one by one. Each ``PASS_CHARS`` of query text
    take one pass, so what is broadcast is bounded.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null and text is not null")
    wanted = items.select(F.col(item_id).alias("item_id"), F.col(query).alias("query")).where("query is not null").distinct()
    passes = -(-(wanted.agg(F.sum(F.length("query"))).first()[0] or 0) // PASS_CHARS)
    found = None
    for n in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == n).collect()
        best = _searched(rows, [row.query for row in part], top)
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(part)], f"item long, item_id {wanted.schema['item_id'].dataType.simpleString()}")
        best = best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = wanted.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return found


def _searched(rows: DataFrame, queries: Sequence[str], top: int) -> DataFrame:
    spark = rows.sparkSession
    words = words_of(queries, lower=True, blanks=DIVIDERS)
    held = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    terms = np.unique(words.hashes)
    counts = rows.select("text").mapInPandas(_term_counts(terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    known = {row.term: row.n for row in counts.collect()}
    documents, total = known.pop(-1, 0), known.pop(-2, 0)
    frequency = np.array([known.get(i, 0) for i in range(len(terms))], float)
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * frequency + 1))).astype(np.int64)
    graphs = [shared_sums([np.searchsorted(terms, q).tolist() for q in held[at : at + GRAPH_QUERIES]]) for at in range(0, len(held), GRAPH_QUERIES)]
    shared = spark.sparkContext.broadcast((terms, weights, graphs))
    best = rows.mapInPandas(_best(shared, documents, total, top), "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def shared_sums(queries: Sequence[Sequence[int]]) -> Graph:
    """A graph of sums for ``queries``, each a list of terms that may repeat.

    The pair of nodes that most queries hold becomes a node of its own in all of them, as long as
    two queries share a pair.
    """
    terms = sorted({term for query in queries for term in query})
    leaf = {term: i for i, term in enumerate(terms)}
    held = [Counter(leaf[term] for term in query) for query in queries]
    where: dict[tuple[int, int], set[int]] = defaultdict(set)
    uses = Counter(chain.from_iterable(held))

    def pairs(nodes: Counter) -> Iterator[tuple[int, int]]:
        ordered = sorted(node for node in nodes if uses[node] > 1)
        for at in range(0, len(ordered), PAIR_WINDOW):
            yield from combinations(ordered[at : at + PAIR_WINDOW], 2)

    for i, nodes in enumerate(held):
        for pair in pairs(nodes):
            where[pair].add(i)
    by_use: dict[int, set[tuple[int, int]]] = defaultdict(set)
    for pair, users in where.items():
        by_use[len(users)].add(pair)
    sums: list[tuple[int, int]] = []
    for use in range(max(by_use, default=0), 1, -1):
        for pair in sorted(by_use.pop(use, ())):
            users = [i for i in sorted(where[pair]) if held[i][pair[0]] and held[i][pair[1]]]
            if len(users) < use:
                # Other nodes took some of its terms: it waits for its turn.
                where[pair] = set(users)
                by_use[len(users)].add(pair)
                continue
            node = len(terms) + len(sums)
            sums.append(pair)
            fresh: dict[tuple[int, int], set[int]] = defaultdict(set)
            for i in users:
                times = min(held[i][pair[0]], held[i][pair[1]])
                held[i] -= Counter({pair[0]: times, pair[1]: times})
                for other in list(held[i])[:PAIR_WINDOW]:
                    fresh[other, node].add(i)
                held[i][node] = times
            for new, users in fresh.items():
                where[new] = users
                by_use[min(len(users), use - 1)].add(new)
    return Graph(np.array(terms, np.int64), sums, [list(nodes.elements()) for nodes in held])


def _matches(texts: Sequence[str], terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms in each text, and how often (last) which text (first) holds which of ``terms`` (second)."""
    words = words_of(texts, lower=True, blanks=DIVIDERS)
    lengths = np.diff(words.first)
    at = np.minimum(np.searchsorted(terms, words.hashes), max(len(terms) - 1, 0))
    hits = np.flatnonzero(terms[at] == words.hashes) if len(terms) else at[:0]
    owner = np.repeat(np.arange(len(texts)), lengths)[hits]
    keys, times = np.unique(owner * max(len(terms), 1) + at[hits], return_counts=True)
    return lengths, keys // max(len(terms), 1), keys % max(len(terms), 1), times


def _term_counts(terms: np.ndarray):
    """The documents that hold each term; under -1 those with any term at all, under -2 all their terms."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, documents, total = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            texts = batch["text"].tolist()
            for part in portions(texts):
                lengths, _, term, _ = _matches(texts[part], terms)
                counts += np.bincount(term, minlength=len(terms))
                documents, total = documents + int((lengths > 0).sum()), total + int(lengths.sum())
        held = np.flatnonzero(counts)
        yield pd.DataFrame({"term": np.append(held, [-1, -2]), "n": np.append(counts[held], [documents, total])})

    return run


def scores(graph: Graph, leaves: np.ndarray) -> np.ndarray:
    """Each query's sum (rows) for each document, given what each leaf adds to it."""
    nodes = np.empty((len(leaves) + len(graph.sums), leaves.shape[1]), np.int64)
    nodes[: len(leaves)] = leaves
    for k, (a, b) in enumerate(graph.sums, len(leaves)):
        np.add(nodes[a], nodes[b], out=nodes[k])
    out = np.zeros((len(graph.queries), leaves.shape[1]), np.int64)
    for row, query in zip(out, graph.queries):
        for node in query:
            row += nodes[node]
    return out


def _best(shared, documents: int, total: int, top: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, weights, graphs = shared.value
        firsts = np.cumsum([0, *(len(graph.queries) for graph in graphs)])
        width = max((len(graph.terms) + len(graph.sums) + len(graph.queries) for graph in graphs), default=1)
        block = max(1, BLOCK_BYTES // (8 * width))
        # The best so far of each query; the least of them is what a document must reach.
        best = {i: [] for i in range(firsts[-1])}
        least = np.ones(firsts[-1], np.int64)
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy(np.int64)
            for part in portions(texts):
                lengths, owner, term, times = _matches(texts[part], terms)
                own = ids[part]
                # As Python's integers, since the product may pass 64 bits.
                damping = np.array([25 + 75 * n * documents // max(total, 1) for n in lengths.tolist()], np.int64)
                adds = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * damping[owner]))
                for begin in range(0, len(own), block):
                    some = slice(*np.searchsorted(owner, [begin, begin + block]))
                    found = np.zeros((len(terms), min(block, len(own) - begin)), np.int64)
                    found[term[some], owner[some] - begin] = adds[some]
                    for graph, first in zip(graphs, firsts):
                        reached = scores(graph, found[graph.terms])
                        rows, columns = np.nonzero(reached >= least[first : first + len(reached), None])
                        for q, at in zip(*(np.split(x, np.flatnonzero(np.diff(rows)) + 1) for x in (rows, columns))):
                            if len(q):
                                i = first + q[0]
                                new = zip((-reached[q[0], at]).tolist(), own[begin + at].tolist())
                                best[i] = sorted([*best[i], *new])[:top]
                                if len(best[i]) == top:
                                    least[i] = max(1, -best[i][-1][0])
        rows = [(i, doc, -score) for i, found in best.items() for score, doc in found]
        yield pd.DataFrame(rows, columns=["item", "doc_id", "score"]).astype("int64")

    return run
