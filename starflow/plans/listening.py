"""Listening reports over the songplays fact.

Counts are aggregated before any join, so joins see one row per group rather than one per
play; top-k lists use rank filters that Spark applies per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.functions.dates import calendar_parts, hour_start, utc_date
from starflow.operators.relational import ranked, running_count
from starflow.plans import star
from starflow.plans.inputs import StarInputs


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarInputs(spark, data_dir).songplays


def plays_per_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per weekday (0 = Sunday) and hour of day.

    The calendar dimension holds exactly one row per play instant, derived from the same
    instant, so joining the fact to it adds no rows; the parts are taken from the fact's
    own timestamp instead of shuffling both tables for the join.
    """
    parts = calendar_parts("songplay_timestamp")
    return (
        _fact(spark, data_dir)
        .groupBy(parts["weekday"].alias("weekday"), parts["hour"].alias("hour"))
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: listeners with a matched play, and the fact rows."""
    return (
        _fact(spark, data_dir)
        .groupBy(utc_date("songplay_timestamp").alias("play_date"))
        .agg(F.countDistinct("user_id").alias("listeners"), F.count(F.lit(1)).alias("plays"))
    )


def plays_per_level_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and subscription level at play time: plays and listeners."""
    return (
        _fact(spark, data_dir)
        .groupBy(utc_date("songplay_timestamp").alias("play_date"), "user_level")
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )


def top_songs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most played songs, ties at the boundary included."""
    counts = _fact(spark, data_dir).groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    return ranked(counts, [], [F.desc("plays")], max_rank=k)


def top_artists_per_month(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most played artists of each calendar month, ties included."""
    ts = F.col("songplay_timestamp")
    counts = (
        _fact(spark, data_dir)
        .groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"), "artist_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return ranked(counts, ["year", "month"], [F.desc("plays")], max_rank=k)


def top_songs_per_user(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each listener's k most played songs, ties included."""
    counts = _fact(spark, data_dir).groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("plays"))
    return ranked(counts, ["user_id"], [F.desc("plays")], max_rank=k)


def artist_rank_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every played artist ranked within each day by plays, ties sharing a rank."""
    counts = (
        _fact(spark, data_dir)
        .groupBy(utc_date("songplay_timestamp").alias("play_date"), "artist_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    # A day has few distinct play counts however many artists it has, so only those are ranked.
    levels = ranked(counts.select("play_date", "plays").distinct(), ["play_date"], [F.desc("plays")], name="dense_rank", dense=True)
    return counts.join(levels, ["play_date", "plays"]).select("play_date", "artist_id", "plays", "dense_rank")


def listening_time_per_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds of music per listener and day, from the durations of the matched songs rows.

    Fact rows are first counted per (listener, day, song); each count then meets one row
    per song_id carrying the sum of its songs rows' durations, so a song_id with two rows
    counts both, as a row-by-row join would.
    """
    inputs = StarInputs(spark, data_dir)
    per_song = inputs.songplays.groupBy(
        "user_id", utc_date("songplay_timestamp").alias("play_date"), "song_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    song_seconds = inputs.songs.groupBy("song_id").agg(F.sum("duration").alias("song_seconds"))
    return (
        per_song.join(song_seconds, "song_id")
        .groupBy("user_id", "play_date")
        .agg(
            F.sum(F.col("n") * F.col("song_seconds")).alias("seconds"),
            F.sum("n").cast("bigint").alias("plays"),
        )
    )


def plays_by_listener_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per listener home location, as logged."""
    return (
        _fact(spark, data_dir)
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )


def plays_by_artist_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and artists per artist home location and coordinates.

    Fact rows are counted per artist first; an artist with two dimension rows counts its
    plays under both.
    """
    inputs = StarInputs(spark, data_dir)
    per_artist = inputs.songplays.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_artist.join(inputs.artists, "artist_id")
        .groupBy("location", "latitude", "longitude")
        .agg(F.sum("n").cast("bigint").alias("plays"), F.countDistinct("artist_id").alias("artists"))
    )


def repeat_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs each listener played more than once, with the number of fact rows."""
    return (
        _fact(spark, data_dir)
        .groupBy("user_id", "song_id")
        .agg(F.count(F.lit(1)).alias("plays"))
        .where(F.col("plays") >= 2)
    )


def running_plays_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's running count of fact rows at every instant they played."""
    counts = _fact(spark, data_dir).groupBy("user_id", "songplay_timestamp").agg(F.count(F.lit(1)).alias("n"))
    running = running_count(
        counts, ["user_id"], "songplay_timestamp", hour_start("songplay_timestamp"), count="n"
    )
    return running.select("user_id", "songplay_timestamp", F.col("running").cast("bigint").alias("running_plays"))


def match_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: staged plays by known listeners, how many the fact captures, and the share.

    Plays are counted per (day, artist, song, length) first; each such group is matched
    or not as a whole, since matching depends on those three values only.
    """
    inputs = StarInputs(spark, data_dir)
    play_rows = star.identified_plays(inputs.staging_events)
    matched_keys = (
        star.song_matches(play_rows, inputs.artists, inputs.songs)
        .select("artist", "song", "length")
        .distinct()
        .withColumn("matched", F.lit(True))
    )
    grouped = play_rows.groupBy(utc_date("ts").alias("play_date"), "artist", "song", "length").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        grouped.join(matched_keys, ["artist", "song", "length"], "left")
        .groupBy("play_date")
        .agg(
            F.sum("n").cast("bigint").alias("plays"),
            F.sum(F.when(F.col("matched"), F.col("n")).otherwise(0)).cast("bigint").alias("matched"),
        )
        .withColumn("match_rate", F.col("matched") / F.col("plays"))
    )


# Reference SQL (DuckDB, after the star-schema prefix of starflow.plans.star_sql).

PLAYS_PER_HOUR_WEEKDAY_SQL = """
SELECT t.weekday, t.hour, count(*) AS plays, count(DISTINCT f.user_id) AS listeners
FROM songplays f JOIN times t ON f.songplay_timestamp = t.start_time
GROUP BY t.weekday, t.hour
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(songplay_timestamp AS DATE) AS play_date, count(DISTINCT user_id) AS listeners,
       count(*) AS plays
FROM songplays GROUP BY 1
"""

PLAYS_PER_LEVEL_DAY_SQL = """
SELECT CAST(songplay_timestamp AS DATE) AS play_date, user_level, count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM songplays GROUP BY 1, 2
"""

TOP_SONGS_SQL = """
SELECT song_id, plays, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT song_id, plays, 1 + (SELECT count(*) FROM (SELECT song_id, count(*) AS p FROM songplays
                                                    GROUP BY song_id) o WHERE o.p > c.plays) AS rnk
  FROM (SELECT song_id, count(*) AS plays FROM songplays GROUP BY song_id) c)
WHERE rnk <= 10
"""

TOP_ARTISTS_PER_MONTH_SQL = """
WITH c AS (SELECT CAST(year(songplay_timestamp) AS INTEGER) AS year,
                  CAST(month(songplay_timestamp) AS INTEGER) AS month, artist_id, count(*) AS plays
           FROM songplays GROUP BY 1, 2, 3)
SELECT year, month, artist_id, plays, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT c.*, 1 + (SELECT count(*) FROM c o WHERE o.year = c.year AND o.month = c.month
                   AND o.plays > c.plays) AS rnk FROM c)
WHERE rnk <= 5
"""

TOP_SONGS_PER_USER_SQL = """
WITH c AS (SELECT user_id, song_id, count(*) AS plays FROM songplays GROUP BY 1, 2)
SELECT user_id, song_id, plays, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT c.*, 1 + (SELECT count(*) FROM c o WHERE o.user_id = c.user_id AND o.plays > c.plays) AS rnk
  FROM c)
WHERE rnk <= 3
"""

ARTIST_RANK_DAILY_SQL = """
WITH c AS (SELECT CAST(songplay_timestamp AS DATE) AS play_date, artist_id, count(*) AS plays
           FROM songplays GROUP BY 1, 2)
SELECT play_date, artist_id, plays,
       CAST(1 + (SELECT count(DISTINCT o.plays) FROM c o
                 WHERE o.play_date = c.play_date AND o.plays > c.plays) AS INTEGER) AS dense_rank
FROM c
"""

LISTENING_TIME_PER_USER_DAY_SQL = """
WITH j AS (SELECT f.user_id, CAST(f.songplay_timestamp AS DATE) AS play_date, sum(s.duration) AS seconds
           FROM songplays f JOIN songs s ON f.song_id = s.song_id GROUP BY 1, 2),
     p AS (SELECT user_id, CAST(songplay_timestamp AS DATE) AS play_date, count(*) AS plays
           FROM songplays GROUP BY 1, 2)
SELECT j.user_id, j.play_date, j.seconds, p.plays
FROM j JOIN p ON j.user_id = p.user_id AND j.play_date = p.play_date
"""

PLAYS_BY_LISTENER_LOCATION_SQL = """
SELECT location, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM songplays GROUP BY location
"""

PLAYS_BY_ARTIST_LOCATION_SQL = """
SELECT a.location, a.latitude, a.longitude, count(*) AS plays, count(DISTINCT a.artist_id) AS artists
FROM songplays f JOIN artists a ON f.artist_id = a.artist_id
GROUP BY a.location, a.latitude, a.longitude
"""

REPEAT_LISTENS_SQL = """
SELECT user_id, song_id, count(*) AS plays FROM songplays GROUP BY 1, 2 HAVING count(*) >= 2
"""

RUNNING_PLAYS_PER_USER_SQL = """
SELECT DISTINCT f.user_id, f.songplay_timestamp,
       (SELECT count(*) FROM songplays o WHERE o.user_id = f.user_id
        AND o.songplay_timestamp <= f.songplay_timestamp) AS running_plays
FROM songplays f
"""

MATCH_RATE_DAILY_SQL = """
WITH p AS (SELECT CAST(ts AS DATE) AS play_date,
                  EXISTS (SELECT 1 FROM artists a WHERE a.name = e.artist)
                  AND EXISTS (SELECT 1 FROM songs s WHERE s.title = e.song AND s.duration = e.length) AS hit
           FROM staged_plays e WHERE userId IS NOT NULL)
SELECT play_date, count(*) AS plays, CAST(sum(CASE WHEN hit THEN 1 ELSE 0 END) AS BIGINT) AS matched,
       sum(CASE WHEN hit THEN 1 ELSE 0 END) / count(*) AS match_rate
FROM p GROUP BY play_date
"""
