"""Schema-free operators against brute force on small frames the tests build."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from starflow.operators.graph import connected_components
from starflow.operators.relational import latest, running_count


def test_components_follow_chains_of_shared_names(spark):
    rows = [("A1", "x"), ("A2", "x"), ("A2", "y"), ("A3", "y"), ("A4", "z"), ("A5", None), ("A3", "w")]
    df = spark.createDataFrame(rows, "id string, name string")
    got = {r.id: (r.component, r.size) for r in connected_components(df, "id", "name").collect()}
    assert got == {"A1": ("A1", 3), "A2": ("A1", 3), "A3": ("A1", 3), "A4": ("A4", 1), "A5": ("A5", 1)}


def test_latest_keeps_ties_and_never_lets_nulls_win(spark):
    rows = [("a", 2, 1.0, "x"), ("a", 2, 1.0, "y"), ("a", 1, 9.0, "z"), ("b", 3, None, "p"), ("b", 1, 5.0, "q"),
            (None, 9, 9.0, "n")]
    df = spark.createDataFrame(rows, "k string, y int, d double, v string")
    got = sorted(r.v for r in latest(df, ["k"], ["y", "d"]).collect())
    assert got == ["x", "y"]


def test_two_level_running_count_matches_a_plain_running_sum(spark):
    rng = random.Random(3)
    rows = [("hot", t, 1) for t in range(0, 5000, 7)] + [(f"u{rng.randrange(5)}", rng.randrange(5000), 1) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, t int, n int").groupBy("k", "t").agg(F.sum("n").alias("n"))
    got = {(r.k, r.t): r.running for r in running_count(df, ["k"], "t", (F.col("t") / 100).cast("int"), "n").collect()}
    totals = {}
    want = {}
    for k, t, n in sorted((r.k, r.t, r.n) for r in df.collect()):
        totals[k] = totals.get(k, 0) + n
        want[(k, t)] = totals[k]
    assert got == want


def test_components_follow_a_chain_of_hundreds_of_names(spark):
    rows = [(f"A{i:04}", f"name{j}") for i in range(400) for j in (i, i + 1)]
    df = spark.createDataFrame(rows, "id string, name string")
    got = {tuple(r) for r in connected_components(df, "id", "name").select("component", "size").distinct().collect()}
    assert got == {("A0000", 400)}
