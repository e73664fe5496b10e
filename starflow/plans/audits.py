"""Key audits and data-quality reports over the star schema and its inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.functions.text import utf8_bytes
from starflow.operators.quality import foreign_key_orphans, key_violations, null_counts
from starflow.operators.relational import key_counts
from starflow.plans import star
from starflow.plans.inputs import StarInputs
from starflow.schema import ARTISTS, SONGPLAYS, SONGS, STAGING_EVENTS, TIMES, USERS


def audit_song_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every song_id of the songs dimension with the rows carrying it, most first."""
    return key_counts(StarInputs(spark, data_dir).songs, "song_id", "num_song_ids")


def audit_artist_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every artist_id of the artists dimension with the rows carrying it, most first."""
    return key_counts(StarInputs(spark, data_dir).artists, "artist_id", "num_artist_ids")


def audit_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every start_time of the calendar dimension with the rows carrying it, most first."""
    return key_counts(StarInputs(spark, data_dir).times, "start_time", "num_start_times")


def audit_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user_id of the users dimension with the rows carrying it, most first."""
    return key_counts(StarInputs(spark, data_dir).users, "user_id", "num_user_ids")


def _star_tables(inputs: StarInputs, guarded_fact: bool = False) -> dict[str, DataFrame]:
    fact = star.build_songplays(inputs.staging_events, inputs.artists, inputs.songs, guard=guarded_fact)
    return {
        SONGPLAYS.name: fact,
        USERS.name: inputs.users,
        SONGS.name: inputs.songs,
        ARTISTS.name: inputs.artists,
        TIMES.name: inputs.times,
    }


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in every required column of the star tables; a nonzero count fails that write."""
    tables = _star_tables(StarInputs(spark, data_dir))
    specs = (SONGPLAYS, USERS, SONGS, ARTISTS, TIMES)
    reports = [null_counts(tables[spec.name], spec.name, spec.required) for spec in specs]
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension keys held by more than one row, and the count of null keys per table."""
    tables = _star_tables(StarInputs(spark, data_dir))
    reports = [key_violations(tables[spec.name], spec.name, spec.key[0]) for spec in (USERS, SONGS, ARTISTS, TIMES)]
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact key values that no row of the referenced dimension holds (normally none)."""
    tables = _star_tables(StarInputs(spark, data_dir))
    return foreign_key_orphans(tables[SONGPLAYS.name], SONGPLAYS.foreign_keys, tables)


def check_event_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log strings over the 256-byte staging limit, per column, and the longest value.

    ``registration`` is measured as the decimal text the load writes.
    """
    records = StarInputs(spark, data_dir).log_records
    columns = [c for c in STAGING_EVENTS.string_columns]
    limit = STAGING_EVENTS.string_limit("artist")

    def text(c: str):
        value = F.col(f"`{c}`")
        if c == "registration" and dict(records.dtypes).get(c) != "string":
            return F.when(value.isNotNull(), F.format_string("%.1f", value.cast("double")))
        return value

    aggs = []
    for c in columns:
        aggs.append(F.count_if(utf8_bytes(text(c)) > limit).alias(f"{c}__over"))
        aggs.append(F.max(utf8_bytes(text(c))).alias(f"{c}__max"))
    wide = records.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}__over`, `{c}__max`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {stacked}) AS (column_name, over_limit, max_bytes)")


def _play_keys(inputs: StarInputs) -> DataFrame:
    """Known-listener plays counted per (artist, song, length, listener)."""
    return (
        star.identified_plays(inputs.staging_events)
        .groupBy("artist", "song", "length", "userId")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-listener plays that produce no fact row, by which lookup failed."""
    inputs = StarInputs(spark, data_dir)
    names = inputs.artists.select(F.col("name").alias("artist")).where(F.col("artist").isNotNull()).distinct()
    titles = (
        inputs.songs.select(F.col("title").alias("song"), F.col("duration").alias("length"))
        .where(F.col("song").isNotNull() & F.col("length").isNotNull())
        .distinct()
    )
    flagged = (
        _play_keys(inputs)
        .join(names.withColumn("has_artist", F.lit(True)), "artist", "left")
        .join(titles.withColumn("has_song", F.lit(True)), ["song", "length"], "left")
    )
    has_artist = F.coalesce(F.col("has_artist"), F.lit(False))
    has_song = F.coalesce(F.col("has_song"), F.lit(False))
    reason = (
        F.when(has_artist & ~has_song, F.lit("no_song"))
        .when(~has_artist & has_song, F.lit("no_artist"))
        .when(~has_artist & ~has_song, F.lit("neither"))
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.sum("n").cast("bigint").alias("plays"), F.countDistinct("userId").alias("listeners"))
    )


def songs_never_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song ids of the songs dimension that no fact row refers to."""
    inputs = StarInputs(spark, data_dir)
    ids = inputs.songs.select("song_id").where(F.col("song_id").isNotNull()).distinct()
    return ids.join(inputs.songplays.select("song_id").distinct(), "song_id", "left_anti")


def artists_without_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids of the artists dimension that no fact row refers to, with their songs."""
    inputs = StarInputs(spark, data_dir)
    ids = inputs.artists.select("artist_id").where(F.col("artist_id").isNotNull()).distinct()
    unplayed = ids.join(inputs.songplays.select("artist_id").distinct(), "artist_id", "left_anti")
    songs = inputs.songs.groupBy("artist_id").agg(F.countDistinct("song_id").alias("songs"))
    return unplayed.join(songs, "artist_id", "left").select(
        "artist_id", F.coalesce(F.col("songs"), F.lit(0)).cast("bigint").alias("songs")
    )


def song_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song ids whose songs rows disagree, with how many versions and distinct values."""
    return (
        StarInputs(spark, data_dir)
        .songs.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.countDistinct("title").alias("titles"),
            F.countDistinct("year").alias("years"),
            F.countDistinct("duration").alias("durations"),
        )
        .where(F.col("versions") > 1)
    )


def artist_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist names held by more than one artist id in the artists dimension."""
    return (
        StarInputs(spark, data_dir)
        .artists.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.countDistinct("artist_id").alias("artist_ids"))
        .where(F.col("artist_ids") > 1)
    )


def superseded_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue names of an artist that the artists dimension dropped, and plays lost to them."""
    inputs = StarInputs(spark, data_dir)
    pairs = (
        inputs.staging_songs.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
        .groupBy("artist_id", "artist_name")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    kept_ids = inputs.artists.select("artist_id").distinct()
    kept_pairs = inputs.artists.select("artist_id", F.col("name").alias("artist_name")).distinct()
    dropped = pairs.join(kept_ids, "artist_id", "left_semi").join(
        kept_pairs, ["artist_id", "artist_name"], "left_anti"
    )
    plays = (
        star.identified_plays(inputs.staging_events)
        .groupBy(F.col("artist").alias("artist_name"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return dropped.join(plays, "artist_name", "left").select(
        "artist_id", "artist_name", "records", F.coalesce(F.col("plays"), F.lit(0)).cast("bigint").alias("plays")
    )


def near_miss_lengths(spark: SparkSession, data_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Plays lost because their length misses a same-title song's duration by a hair.

    Work is done per distinct (song, length) of the plays: each meets only durations of its title
    in its own or a neighbouring range of lengths, and the few near misses are joined back to the plays.
    """
    length_range = 2 * tolerance
    inputs = StarInputs(spark, data_dir)
    play_rows = star.identified_plays(inputs.staging_events).where(
        F.col("song").isNotNull() & F.col("length").isNotNull()
    )
    keys = play_rows.select("song", "length").distinct().withColumn("range", F.floor(F.col("length") / length_range))
    own = F.floor(F.col("duration") / length_range)
    durations = (
        inputs.songs.select(F.col("title").alias("song"), "duration")
        .where(F.col("duration").isNotNull())
        .distinct()
        .withColumn("range", F.explode(F.array(own - 1, own, own + 1)))
    )
    gap = F.abs(F.col("length") - F.col("duration"))
    near = (
        keys.join(durations, ["song", "range"])
        .groupBy("song", "length")
        .agg(
            F.max(F.col("length") == F.col("duration")).alias("exact"),
            F.min_by("duration", F.when(gap <= tolerance, F.struct(gap, F.col("duration")))).alias("nearest"),
            F.count_if(gap <= tolerance).alias("n_near"),
        )
        .where(~F.col("exact") & (F.col("n_near") > 0))
    )
    return play_rows.join(near, ["song", "length"]).select(
        F.col("userId").cast("string").alias("user_id"),
        "ts",
        "song",
        "length",
        F.col("nearest").alias("nearest_duration"),
        (F.col("length") - F.col("nearest")).alias("diff"),
    )


# Reference SQL (DuckDB, after the star-schema prefix of starflow.plans.star_sql).

AUDIT_SONG_IDS_SQL = "SELECT song_id, count(song_id) AS num_song_ids FROM songs GROUP BY song_id"
AUDIT_ARTIST_IDS_SQL = "SELECT artist_id, count(artist_id) AS num_artist_ids FROM artists GROUP BY artist_id"
AUDIT_START_TIMES_SQL = "SELECT start_time, count(start_time) AS num_start_times FROM times GROUP BY start_time"
AUDIT_USER_IDS_SQL = "SELECT user_id, count(user_id) AS num_user_ids FROM users GROUP BY user_id"

CHECK_NOT_NULL_SQL = "\n UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS null_count FROM {t}"
    for t, cols in (
        ("songplays", ("songplay_timestamp", "user_id", "song_id", "artist_id")),
        ("users", ("user_id",)),
        ("songs", ("song_id",)),
        ("artists", ("artist_id",)),
        ("times", ("start_time",)),
    )
    for c in cols
) + "\n UNION ALL SELECT 'songplays', 'songplay_id', 0 FROM (SELECT 1)"

_KEY_TEXT = {"start_time": "strftime(start_time, '%Y-%m-%d %H:%M:%S.%g')"}
CHECK_PRIMARY_KEYS_SQL = "\n UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {_KEY_TEXT.get(k, k)} AS key_value, count(*) AS rows FROM {t} "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1 "
    f"UNION ALL SELECT '{t}', NULL, count(*) FROM {t} WHERE {k} IS NULL HAVING count(*) > 0"
    for t, k in (("users", "user_id"), ("songs", "song_id"), ("artists", "artist_id"), ("times", "start_time"))
)

CHECK_FOREIGN_KEYS_SQL = "\n UNION ALL ".join(
    f"SELECT '{fk}' AS fk_column, {text} AS missing_value, count(*) AS fact_rows FROM songplays f "
    f"WHERE {fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = f.{fk}) GROUP BY {fk}"
    for fk, dim, key, text in (
        ("user_id", "users", "user_id", "user_id"),
        ("song_id", "songs", "song_id", "song_id"),
        ("artist_id", "artists", "artist_id", "artist_id"),
        ("songplay_timestamp", "times", "start_time", "strftime(songplay_timestamp, '%Y-%m-%d %H:%M:%S.%g')"),
    )
)

CHECK_EVENT_LENGTHS_SQL = "\n UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE strlen({v}) > 256) AS over_limit, "
    f"CAST(max(strlen({v})) AS INTEGER) AS max_bytes FROM listen_events"
    for c, v in [
        (c, "printf('%.1f', registration)" if c == "registration" else c)
        for c in STAGING_EVENTS.string_columns
    ]
)

UNMATCHED_PLAYS_SQL = """
WITH f AS (SELECT e.userId,
                  EXISTS (SELECT 1 FROM artists a WHERE a.name = e.artist) AS has_artist,
                  EXISTS (SELECT 1 FROM songs s WHERE s.title = e.song AND s.duration = e.length) AS has_song
           FROM staged_plays e WHERE e.userId IS NOT NULL)
SELECT CASE WHEN has_artist THEN 'no_song' WHEN has_song THEN 'no_artist' ELSE 'neither' END AS reason,
       count(*) AS plays, count(DISTINCT userId) AS listeners
FROM f WHERE NOT (has_artist AND has_song) GROUP BY 1
"""

SONGS_NEVER_PLAYED_SQL = """
SELECT DISTINCT song_id FROM songs s
WHERE song_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM songplays f WHERE f.song_id = s.song_id)
"""

ARTISTS_WITHOUT_PLAYS_SQL = """
SELECT a.artist_id, (SELECT count(DISTINCT s.song_id) FROM songs s WHERE s.artist_id = a.artist_id) AS songs
FROM (SELECT DISTINCT artist_id FROM artists WHERE artist_id IS NOT NULL) a
WHERE NOT EXISTS (SELECT 1 FROM songplays f WHERE f.artist_id = a.artist_id)
"""

SONG_ID_CONFLICTS_SQL = """
SELECT song_id, count(*) AS versions, count(DISTINCT title) AS titles, count(DISTINCT year) AS years,
       count(DISTINCT duration) AS durations
FROM songs WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(*) > 1
"""

ARTIST_NAME_COLLISIONS_SQL = """
SELECT name, count(DISTINCT artist_id) AS artist_ids FROM artists WHERE name IS NOT NULL
GROUP BY name HAVING count(DISTINCT artist_id) > 1
"""

SUPERSEDED_ARTIST_NAMES_SQL = """
SELECT p.artist_id, p.artist_name, p.records,
       (SELECT count(*) FROM staged_plays e WHERE e.userId IS NOT NULL AND e.artist = p.artist_name) AS plays
FROM (SELECT artist_id, artist_name, count(*) AS records FROM staging_songs
      WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL GROUP BY 1, 2) p
WHERE EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = p.artist_id)
  AND NOT EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = p.artist_id AND a.name = p.artist_name)
"""

NEAR_MISS_LENGTHS_SQL = """
SELECT CAST(e.userId AS VARCHAR) AS user_id, e.ts, e.song, e.length,
       (SELECT s.duration FROM songs s WHERE s.title = e.song AND abs(e.length - s.duration) <= 0.01
        ORDER BY abs(e.length - s.duration), s.duration LIMIT 1) AS nearest_duration,
       e.length - (SELECT s.duration FROM songs s WHERE s.title = e.song AND abs(e.length - s.duration) <= 0.01
        ORDER BY abs(e.length - s.duration), s.duration LIMIT 1) AS diff
FROM staged_plays e
WHERE e.userId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM songs s WHERE s.title = e.song AND s.duration = e.length)
  AND EXISTS (SELECT 1 FROM songs s WHERE s.title = e.song AND abs(e.length - s.duration) <= 0.01)
"""
