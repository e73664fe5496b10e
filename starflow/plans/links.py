"""Linking what the player logged to the catalogue where the exact match of the fact fails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.plans import star
from starflow.plans.inputs import StarInputs


def agreeing(text: str) -> Column:
    """Texts agree if this form of them is equal: no spaces at the ends, all letters upper case."""
    return F.upper(F.trim(text))


def song_links(plays: DataFrame, staged_songs: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Each (artist, song, length) of ``plays`` with its number of plays and the catalogue song nearest in length.

    A song fits if its title agrees, any name that its artist ever had agrees, and its duration
    differs by at most ``tolerance`` seconds; ties go to the least song id, then artist id. Names
    without a fitting song have NULL ids.

    Songs meet plays by title, name and range of length, so the many recordings and lengths of a
    common title are spread over tasks and only near ones are compared.
    """
    logged = plays.groupBy("artist", "song", "length").agg(F.count(F.lit(1)).alias("plays"))
    names = staged_songs.select("artist_id", agreeing("artist_name").alias("_name")).distinct()
    songs = staged_songs.select(agreeing("title").alias("_title"), "duration", "song_id", "artist_id").distinct()
    # Wider than the tolerance, so a fitting song lies in the same range or in one beside it.
    width = tolerance + 0.001
    near = F.explode(F.array(*[F.floor(F.col("duration") / width) + i for i in (-1, 0, 1)]))
    catalogue = songs.join(names, "artist_id").withColumn("_range", near)
    keys = logged.withColumns({"_name": agreeing("artist"), "_title": agreeing("song"), "_range": F.floor(F.col("length") / width)})
    gap = F.round(F.abs(F.col("duration") - F.col("length")), 5)
    fitting = F.when(gap <= tolerance, F.struct(gap.alias("gap"), "song_id", "artist_id"))
    best = keys.join(catalogue, ["_title", "_name", "_range"], "left").groupBy("artist", "song", "length", "plays").agg(F.min(fitting).alias("best"))
    return best.select("artist", "song", "length", "plays", "best.song_id", "best.artist_id")


def play_song_links(spark: SparkSession, data_dir: str, tolerance: float = 1.0) -> DataFrame:
    """What known listeners played, as logged, with the catalogue song that it most likely is."""
    inputs = StarInputs(spark, data_dir)
    return song_links(star.identified_plays(inputs.staging_events), inputs.staging_songs, tolerance)


# Reference SQL (DuckDB, after the star-schema prefix of starflow.plans.star_sql).

PLAY_SONG_LINKS_SQL = """
WITH logged AS (
  SELECT artist, song, length, count(*) AS plays FROM staged_plays WHERE userId IS NOT NULL GROUP BY ALL
), fitting AS (
  SELECT l.artist, l.song, l.length, s.song_id, s.artist_id,
         row_number() OVER (PARTITION BY l.artist, l.song, l.length
                            ORDER BY round(abs(s.duration - l.length), 5), s.song_id, s.artist_id) AS place
  FROM logged l
  JOIN staging_songs s ON upper(trim(s.title, ' ')) = upper(trim(l.song, ' '))
                      AND round(abs(s.duration - l.length), 5) <= 1
  JOIN staging_songs n ON n.artist_id = s.artist_id AND upper(trim(n.artist_name, ' ')) = upper(trim(l.artist, ' '))
)
SELECT l.*, f.song_id, f.artist_id
FROM logged l LEFT JOIN fitting f
  ON f.artist = l.artist AND f.song = l.song AND f.length = l.length AND f.place = 1
"""
