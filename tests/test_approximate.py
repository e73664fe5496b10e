"""Approximate reports stay within their stated errors of a brute-force exact answer."""

from __future__ import annotations

from pyspark.sql import functions as F

from starflow.plans import activity, approximate
from starflow.plans.inputs import StarInputs


def test_daily_listeners_within_five_percent(spark, odd_dir):
    estimate = {r.play_date: r.listeners_estimate for r in approximate.approx_daily_listeners(spark, odd_dir).collect()}
    plays = activity.known_events(StarInputs(spark, odd_dir).log_records).where(F.col("page") == "NextSong")
    exact = {
        r.d: r.n
        for r in plays.groupBy(F.to_date("event_time").alias("d")).agg(F.countDistinct("listener").alias("n")).collect()
    }
    assert set(estimate) == set(exact)
    assert all(abs(estimate[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_distinct_songs_per_artist_within_five_percent(spark, odd_dir):
    estimate = {r.artist_id: r.songs_estimate for r in approximate.approx_distinct_songs_per_artist(spark, odd_dir).collect()}
    fact = StarInputs(spark, odd_dir).songplays
    exact = {r.artist_id: r.n for r in fact.groupBy("artist_id").agg(F.countDistinct("song_id").alias("n")).collect()}
    assert set(estimate) == set(exact)
    assert all(abs(estimate[a] - exact[a]) <= 0.05 * exact[a] for a in exact)


def test_session_length_quantiles_within_rank_error(spark, odd_dir):
    seconds = sorted(r.seconds for r in activity.session_summary(spark, odd_dir).collect())
    for row in approximate.approx_session_length_quantiles(spark, odd_dir).collect():
        rank = sum(1 for s in seconds if s <= row.seconds) / len(seconds)
        assert abs(rank - row.q) <= 0.01
        assert row.seconds in seconds


def test_top_songs_complete_and_accurate(spark, odd_dir):
    top = {r.song_id: r.plays_estimate for r in approximate.approx_top_songs(spark, odd_dir).collect()}
    counts = {r.song_id: r["count"] for r in StarInputs(spark, odd_dir).songplays.groupBy("song_id").count().collect()}
    total = sum(counts.values())
    assert {s for s, n in counts.items() if n >= 0.005 * total} <= set(top)
    assert not {s for s, n in counts.items() if n < 0.0025 * total} & set(top)
    assert all(abs(top[s] - counts[s]) <= 0.02 * counts[s] for s in top)


def test_small_capacity_summary_keeps_its_bound(spark):
    from starflow.operators.sketches import frequent_items

    rows = [("hot",)] * 500 + [(f"v{i % 300}",) for i in range(1500)]
    df = spark.createDataFrame(rows, "v string").repartition(4)
    items, n = frequent_items(df, "v", capacity=50)
    got = {r.value: r.count_lower_bound for r in items.collect()}
    assert n == 2000
    assert 500 - n / 51 <= got["hot"] <= 500
