"""Reports over the song catalogue and the dimensions built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.operators.graph import connected_components
from starflow.plans.inputs import StarInputs


def catalog_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs rows and distinct song ids per release year, unknown (0) and null included."""
    return (
        StarInputs(spark, data_dir)
        .songs.groupBy("year")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("song_id").alias("songs"))
    )


def artist_catalog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist: distinct songs, songs rows, total running time and latest release year."""
    return (
        StarInputs(spark, data_dir)
        .songs.groupBy("artist_id")
        .agg(
            F.countDistinct("song_id").alias("songs"),
            F.count(F.lit(1)).alias("rows"),
            F.sum("duration").alias("total_duration"),
            F.max("year").alias("latest_year"),
        )
    )


def artist_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of artist ids the logs cannot tell apart, because they share names.

    Two ids are linked when catalogue records of each carry the same name; groups are the
    chains of such links. Each id gets its group's least id and the group's size.
    """
    staged = StarInputs(spark, data_dir).staging_songs
    links = staged.select("artist_id", "artist_name")
    components = connected_components(links, "artist_id", "artist_name")
    return components.select("artist_id", "component", F.col("size").cast("bigint").alias("size"))


# Reference SQL (DuckDB, after the star-schema prefix of starflow.plans.star_sql).

CATALOG_YEAR_HISTOGRAM_SQL = """
SELECT year, count(*) AS rows, count(DISTINCT song_id) AS songs FROM songs GROUP BY year
"""

ARTIST_CATALOG_STATS_SQL = """
SELECT artist_id, count(DISTINCT song_id) AS songs, count(*) AS rows, sum(duration) AS total_duration,
       max(year) AS latest_year
FROM songs GROUP BY artist_id
"""

ARTIST_IDENTITY_COMPONENTS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT a.artist_id AS src, b.artist_id AS dst
  FROM staging_songs a JOIN staging_songs b ON a.artist_name = b.artist_name
  WHERE a.artist_id IS NOT NULL AND b.artist_id IS NOT NULL
), reach(src, dst) AS (
  SELECT artist_id, artist_id FROM staging_songs WHERE artist_id IS NOT NULL
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
), comp AS (
  SELECT src AS artist_id, min(dst) AS component FROM reach GROUP BY src
)
SELECT artist_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
