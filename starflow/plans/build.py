"""Jobs that load the staging tables and build the star schema from a data folder.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame; writing it is left to
the caller or to :mod:`starflow.plans.refresh`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.plans import star
from starflow.plans.inputs import StarInputs, read_input
from starflow.schema import STAGING_EVENTS, STAGING_SONGS
from starflow.sources.ingest import event_violations, song_truncations as truncations_of
from starflow.sources.paths import path_mapping_report, read_path_mapping

# The day the sample title query looks at when no range is given.
DEFAULT_DAY_START = datetime(2026, 11, 26)
DEFAULT_DAY_END = datetime(2026, 11, 27)


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed 18-column staging_events table, columns filled through the path mapping."""
    return StarInputs(spark, data_dir).staging_events


def stage_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed 10-column staging_songs table, long strings cut to whole characters."""
    return StarInputs(spark, data_dir).staging_songs


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users dimension: each listener's profile and level at their latest play."""
    return StarInputs(spark, data_dir).users


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs dimension: distinct song rows of the staged catalogue."""
    return StarInputs(spark, data_dir).songs


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists dimension: each artist's longest song of their latest release year."""
    return StarInputs(spark, data_dir).artists


def dim_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension: every distinct play instant with its calendar parts."""
    return StarInputs(spark, data_dir).times


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays fact: plays by known listeners matched to artists and songs."""
    return StarInputs(spark, data_dir).songplays


def dim_users_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users dimension with exactly one row per user_id."""
    return star.unique_users(StarInputs(spark, data_dir).users)


def dim_artists_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists dimension with exactly one row per artist_id."""
    return star.unique_artists(StarInputs(spark, data_dir).artists)


def dim_songs_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs dimension with exactly one row per song_id."""
    return star.unique_songs(StarInputs(spark, data_dir).songs)


def songplays_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact built against one-row-per-key artists and songs, so ties no longer multiply plays."""
    inputs = StarInputs(spark, data_dir)
    return star.build_songplays(
        inputs.staging_events, star.unique_artists(inputs.artists), star.unique_songs(inputs.songs)
    )


def songplays_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact joined to all four dimensions, with a flat choice of their columns."""
    inputs = StarInputs(spark, data_dir)
    users = inputs.users.select("user_id", "first_name", "last_name", "level")
    songs = inputs.songs.select("song_id", "title", F.col("year").alias("song_year"), "duration")
    artists = inputs.artists.select(
        "artist_id", F.col("name").alias("artist_name"), F.col("location").alias("artist_location")
    )
    times = inputs.times.select("start_time", "hour", "weekday", "month")
    wide = star.star_join(inputs.songplays, users=users, songs=songs, artists=artists, times=times)
    return wide.select(
        "songplay_id", "songplay_timestamp", "user_id", "user_level", "first_name", "last_name",
        "level", "song_id", "title", "song_year", "duration", "artist_id", "artist_name",
        "artist_location", "hour", "weekday", "month",
    )


def titles_played_on_day(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DEFAULT_DAY_START,
    end: datetime = DEFAULT_DAY_END,
) -> DataFrame:
    """The title of every song played with ``start <= time < end``, one row per play.

    The range is also applied to the raw epoch-millisecond column, where the Parquet scan
    can use it to skip row groups; the fact is then built from that day's events only,
    which gives the same rows because dimensions do not depend on the log.
    """
    epoch = datetime(1970, 1, 1)
    lo = int((start - epoch).total_seconds() * 1000)
    hi = int((end - epoch).total_seconds() * 1000)
    records = read_input(spark, data_dir, "listen_events").where((F.col("ts") >= lo) & (F.col("ts") < hi))
    inputs = StarInputs(spark, data_dir, log_records=records)
    return star.titles_played(inputs.songplays, inputs.songs, start, end)


def path_mapping_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staging_events position with its mapped path and whether it is the expected one."""
    mapping = read_input(spark, data_dir, "json_paths")
    return path_mapping_report(spark, mapping, STAGING_EVENTS.columns)


def event_load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw log row the typed load would reject, once per reason."""
    inputs = StarInputs(spark, data_dir)
    paths = read_path_mapping(inputs.path_mapping, len(STAGING_EVENTS.columns))
    return event_violations(inputs.log_records, paths).select(
        "log_file", F.col("ts").cast("bigint").alias("ts"), "userId", "reason"
    )


def song_truncations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue string the song load shortens, with its byte length before and after."""
    return truncations_of(StarInputs(spark, data_dir).song_records)


def staging_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of both staging tables after loading, with each table's row count."""
    inputs = StarInputs(spark, data_dir)
    return null_profile(inputs.staging_events, STAGING_EVENTS.name).unionByName(
        null_profile(inputs.staging_songs, STAGING_SONGS.name)
    )


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column: nulls in it and the table's rows, from a single aggregation."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns],
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return counts.selectExpr(
        f"'{table}' AS table_name", f"stack({len(df.columns)}, {pairs}) AS (column_name, null_count)", "_rows AS rows"
    )


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events with exact repeats collapsed, keeping how many copies each had.

    Most rows have no copy, so they are dealt before they are grouped: no task holds all rows of its input.
    """
    staged = StarInputs(spark, data_dir).staging_events
    return staged.repartition(*staged.columns).groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("copies"))


# Reference SQL (DuckDB, after the star-schema prefix of starflow.plans.star_sql) stating
# what each job above returns. Jobs whose generated ids are open have none.

STAGE_EVENTS_SQL = "SELECT * FROM staging_events"
STAGE_SONGS_SQL = "SELECT * FROM staging_songs"
DIM_USERS_SQL = "SELECT * FROM users"
DIM_SONGS_SQL = "SELECT * FROM songs"
DIM_ARTISTS_SQL = "SELECT * FROM artists"
DIM_TIMES_SQL = "SELECT * FROM times"

DIM_USERS_UNIQUE_SQL = """
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_name NULLS LAST,
         last_name NULLS LAST, gender NULLS LAST, level NULLS LAST) AS n FROM users)
WHERE n = 1
"""

DIM_ARTISTS_UNIQUE_SQL = """
SELECT artist_id, name, location, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY name NULLS LAST,
         location NULLS LAST, latitude NULLS LAST, longitude NULLS LAST) AS n FROM artists)
WHERE n = 1
"""

DIM_SONGS_UNIQUE_SQL = """
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title NULLS LAST,
         artist_id NULLS LAST, year NULLS LAST, duration NULLS LAST) AS n FROM songs)
WHERE n = 1
"""

TITLES_PLAYED_ON_DAY_SQL = """
SELECT s.title AS song_title
FROM songplays f JOIN songs s ON f.song_id = s.song_id
WHERE f.songplay_timestamp >= TIMESTAMP '2026-11-26 00:00:00'
  AND f.songplay_timestamp < TIMESTAMP '2026-11-27 00:00:00'
"""

_POSITIONS = ", ".join(f"({i + 1}, '{c}')" for i, c in enumerate(STAGING_EVENTS.columns))
PATH_MAPPING_CHECK_SQL = f"""
SELECT c.position, c.staging_column, p.path,
       coalesce(p.n = 1 AND p.path = '$[''' || c.staging_column || ''']', false)
       AND NOT EXISTS (SELECT 1 FROM json_paths
                       WHERE position IS NULL OR position NOT BETWEEN 1 AND 18) AS ok
FROM (VALUES {_POSITIONS}) AS c(position, staging_column)
LEFT JOIN (SELECT position, count(*) AS n, min(path) AS path FROM json_paths GROUP BY position) p
  ON p.position = c.position
"""

_EVENT_STRINGS = [
    "artist", "auth", "firstName", "gender", "lastName", "level", "location", "method",
    "page", "song", "userAgent",
]
EVENT_LOAD_VIOLATIONS_SQL = "\n UNION ALL ".join(
    [
        "SELECT log_file, ts, userId, 'user_id' AS reason FROM listen_events "
        "WHERE userId <> '' AND NOT coalesce(regexp_full_match(userId, '[0-9]+') "
        "AND TRY_CAST(userId AS DECIMAL(38,0)) <= 2147483647, false)",
        *[
            f"SELECT log_file, ts, userId, 'too_long:{c}' FROM listen_events WHERE strlen({c}) > 256"
            for c in _EVENT_STRINGS
        ],
        "SELECT log_file, ts, userId, 'too_long:registration' FROM listen_events "
        "WHERE strlen(printf('%.1f', registration)) > 256",
        "SELECT log_file, ts, userId, 'range:itemInSession' FROM listen_events "
        "WHERE itemInSession NOT BETWEEN -32768 AND 32767",
        "SELECT log_file, ts, userId, 'range:status' FROM listen_events "
        "WHERE status NOT BETWEEN -32768 AND 32767",
        "SELECT log_file, ts, userId, 'range:sessionId' FROM listen_events "
        "WHERE sessionId NOT BETWEEN -2147483648 AND 2147483647",
    ]
)

_SONG_LIMITS = {"artist_id": 256, "artist_location": 256, "artist_name": 1000, "song_id": 256, "title": 1000}


def _cut_sql(column: str, limit: int) -> str:
    cuts = ", ".join(f"try(decode(encode({column})[1:{limit - k}]))" for k in range(4))
    return f"coalesce({cuts})"


SONG_TRUNCATIONS_SQL = "\n UNION ALL ".join(
    f"SELECT song_file, '{c}' AS column_name, CAST(strlen({c}) AS INTEGER) AS original_bytes, "
    f"CAST(strlen({_cut_sql(c, n)}) AS INTEGER) AS kept_bytes FROM song_records WHERE strlen({c}) > {n}"
    for c, n in _SONG_LIMITS.items()
)

STAGING_NULL_PROFILE_SQL = "\n UNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS null_count, "
        f"count(*) AS rows FROM {t}"
        for t, spec in (("staging_events", STAGING_EVENTS), ("staging_songs", STAGING_SONGS))
        for c in spec.columns
    ]
)

DISTINCT_EVENTS_SQL = "SELECT *, count(*) AS copies FROM staging_events GROUP BY ALL"
