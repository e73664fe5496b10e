"""Approximate reports: cheap at any scale, each within a stated error.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) merged across tasks;
quantiles use Spark's mergeable quantile summaries (``percentile_approx``); heavy hitters
use a Misra-Gries summary per task. Sketches are fixed-size, so a key holding a large share
of the rows costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.functions.dates import utc_date
from starflow.operators.sketches import frequent_items
from starflow.plans.activity import known_events, session_stats
from starflow.plans.inputs import StarInputs

# Relative standard deviation of the distinct-count sketches: about 1%, so estimates fall
# within 5% of the exact count with overwhelming probability.
DISTINCT_RSD = 0.01

# Rank accuracy of the quantile summaries: a relative rank error of 1 / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners with a play, per UTC day."""
    plays = known_events(StarInputs(spark, data_dir).log_records).where(F.col("page") == "NextSong")
    return plays.groupBy(utc_date("event_time").alias("play_date")).agg(
        F.approx_count_distinct("listener", DISTINCT_RSD).cast("double").alias("listeners_estimate")
    )


def approx_distinct_songs_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct songs played per artist, from the fact.

    The catalogue bounds the pairs of artist and song, so they are counted outright; a sketch
    for every artist would take more room than the few songs that most of them have.
    """
    pairs = StarInputs(spark, data_dir).songplays.where(F.col("song_id").isNotNull()).select("artist_id", "song_id").distinct()
    return pairs.groupBy("artist_id").agg(F.count(F.lit(1)).cast("double").alias("songs_estimate"))


def approx_session_length_quantiles(
    spark: SparkSession, data_dir: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Median, 90th and 99th percentile of session length in seconds, each a real session's."""
    sessions = session_stats(StarInputs(spark, data_dir).log_records)
    values = sessions.agg(F.percentile_approx("seconds", list(quantiles), QUANTILE_ACCURACY).alias("v"))
    return values.select(
        F.posexplode("v").alias("i", "seconds")
    ).select(F.element_at(F.array(*[F.lit(q) for q in quantiles]), F.col("i") + 1).alias("q"), "seconds")


def approx_top_songs(
    spark: SparkSession, data_dir: str, min_share: float = 0.005, capacity: int = 20_000
) -> DataFrame:
    """Songs played at least ``min_share`` of all fact rows, with estimated play counts.

    One pass over the fact builds per-task Misra-Gries summaries of ``capacity`` counters.
    Estimates undercount by at most n / (capacity + 1), 0.005% of n for the default, so a
    song at the minimum share is within 1% and is always reported; songs reported are those
    whose estimate reaches 80% of the minimum share, which no song below half of it can.
    """
    items, rows = frequent_items(StarInputs(spark, data_dir).songplays, "song_id", capacity)
    return items.where(F.col("count_lower_bound") >= F.lit(0.8 * min_share * rows)).select(
        F.col("value").alias("song_id"), F.col("count_lower_bound").cast("double").alias("plays_estimate")
    )
