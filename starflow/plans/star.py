"""Builders of the star schema: four dimensions and the songplays fact.

Each builder is a DataFrame-to-DataFrame function over the typed staging tables, so it can
be composed, tested on small frames and written by :mod:`starflow.sources.tables`.

Results follow the load rules of the warehouse job this library replaces, surprising ones
included:

* "latest" means latest *play*; later non-play events are ignored;
* ties survive: tied rows that differ give several dimension rows for one key, and those
  rows multiply fact rows;
* NULLs never win: an artist whose latest year has only NULL durations vanishes;
* songs are deduplicated on all five columns, not on ``song_id``;
* the calendar covers all plays, anonymous and unmatched ones included;
* the artist and song lookups of the fact are independent, and exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.functions.dates import calendar_parts
from starflow.operators.relational import (
    distinct_rows,
    first_per_key,
    in_range,
    latest,
    require_not_null,
    with_row_ids,
)
from starflow.schema import SONGPLAYS

PLAY_PAGE = "NextSong"


def is_play() -> Column:
    """A log event is a song play when its page is exactly ``NextSong``."""
    return F.col("page") == F.lit(PLAY_PAGE)


def plays(staged_events: DataFrame) -> DataFrame:
    """Song-play events, any listener."""
    return staged_events.where(is_play())


def identified_plays(staged_events: DataFrame) -> DataFrame:
    """Song-play events of a known listener."""
    return staged_events.where(is_play() & F.col("userId").isNotNull())


def build_users(staged_events: DataFrame) -> DataFrame:
    """Each listener's profile and level at their latest play; tied plays give several rows."""
    candidates = identified_plays(staged_events).select(
        "userId", "ts", "firstName", "lastName", "gender", "level"
    )
    kept = latest(candidates, key=["userId"], by=["ts"])
    return distinct_rows(
        kept.select(
            F.col("userId").cast("string").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
    )


def build_users_with_last_play(staged_events: DataFrame) -> DataFrame:
    """:func:`build_users` plus ``last_play``, the time of the latest play, for merging."""
    candidates = identified_plays(staged_events).select(
        "userId", "ts", "firstName", "lastName", "gender", "level"
    )
    kept = latest(candidates, key=["userId"], by=["ts"])
    return distinct_rows(
        kept.select(
            F.col("userId").cast("string").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
            F.col("ts").alias("last_play"),
        )
    )


def build_songs(staged_songs: DataFrame) -> DataFrame:
    """Distinct song rows of the catalogue, compared on all five columns."""
    return distinct_rows(staged_songs, ["song_id", "title", "artist_id", "year", "duration"])


def build_artists(staged_songs: DataFrame) -> DataFrame:
    """Each artist from their longest song of their latest release year; ties survive."""
    candidates = staged_songs.select(
        "artist_id", "year", "duration", "artist_name", "artist_location",
        "artist_latitude", "artist_longitude",
    )
    kept = latest(candidates, key=["artist_id"], by=["year", "duration"])
    return distinct_rows(
        kept.select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
    )


def times_of(instants: DataFrame, column: str = "ts") -> DataFrame:
    """Calendar rows for the distinct instants of ``column``.

    Instants are deduplicated before their parts are derived, so the aggregation moves one
    timestamp per row rather than seven columns.
    """
    distinct = instants.select(F.col(column).alias("start_time")).where(F.col("start_time").isNotNull()).distinct()
    parts = calendar_parts("start_time")
    return distinct.select("start_time", *[value.alias(name) for name, value in parts.items()])


def build_times(staged_events: DataFrame) -> DataFrame:
    """Every distinct play instant with its calendar parts, read as UTC."""
    return times_of(plays(staged_events), "ts")


MATCH_KEYS = ["artist", "song", "length"]


def matched_keys(play_rows: DataFrame, artists: DataFrame, songs: DataFrame) -> DataFrame:
    """Each distinct (artist, song, length) of the plays that matches, with its ``songs`` and ``artists``.

    Plays repeat the same few keys many times, so the keys are deduplicated first (with a
    map-side partial aggregation) and only the distinct keys meet the dimensions. The two
    lookups are independent: every artist row with the name pairs with every song row with
    the title and exact duration. The arrays hold one entry per dimension row, in order of
    id, so tied rows multiply matches as they do in the fact.
    """
    return looked_up(play_rows, artists_by_name(artists), songs_by_title(songs))


def looked_up(play_rows: DataFrame, by_name: DataFrame, by_title: DataFrame) -> DataFrame:
    """:func:`matched_keys` for a catalogue that is already grouped by name and by title."""
    keys = (
        play_rows.select(*MATCH_KEYS)
        .where(F.col("artist").isNotNull() & F.col("song").isNotNull() & F.col("length").isNotNull())
        .distinct()
    )
    return keys.join(by_title, ["song", "length"]).join(by_name, ["artist"])


def artists_by_name(artists: DataFrame) -> DataFrame:
    """The ``artists`` that each name stands for, as plays look them up."""
    named = artists.select(F.col("name").alias("artist"), "artist_id").where(F.col("artist").isNotNull())
    return named.groupBy("artist").agg(F.array_sort(F.collect_list(F.struct("artist_id"))).alias("artists"))


def songs_by_title(songs: DataFrame) -> DataFrame:
    """The ``songs`` that each title and duration stand for, as plays look them up."""
    titled = songs.select(
        F.col("title").alias("song"), F.col("duration").alias("length"), "song_id"
    ).where(F.col("song").isNotNull() & F.col("length").isNotNull())
    return titled.groupBy("song", "length").agg(F.array_sort(F.collect_list(F.struct("song_id"))).alias("songs"))


def with_each_match(matched: DataFrame) -> DataFrame:
    """One row per pair of ``songs`` and ``artists``, as ``song_id`` and ``artist_id``, in that order."""
    each = matched.select("*", F.inline("songs")).drop("songs")
    return each.select("*", F.inline("artists")).drop("artists")


def song_matches(play_rows: DataFrame, artists: DataFrame, songs: DataFrame) -> DataFrame:
    """Resolve each distinct (artist, song, length) of the plays to (artist_id, song_id) pairs."""
    return with_each_match(matched_keys(play_rows, artists, songs))


def fact_columns() -> list[Column]:
    """The columns that a fact row takes from its play."""
    return [
        F.col("ts").alias("songplay_timestamp"),
        F.col("userId").cast("string").alias("user_id"),
        F.col("level").alias("user_level"),
        F.col("sessionId").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    ]


def matched_plays(
    staged_events: DataFrame, artists: DataFrame, songs: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Plays by known listeners that match, one row each, with the ``songs`` and ``artists`` they match.

    Names shared by many artists multiply the fact, so whatever moves rows does so before
    :func:`with_each_match` writes the pairs out. Event columns of ``keep`` are added as they are.
    """
    play_rows = identified_plays(staged_events).select(
        "ts", "userId", "level", "sessionId", "location", "userAgent", *MATCH_KEYS, *keep
    )
    matched = play_rows.join(matched_keys(play_rows, artists, songs), MATCH_KEYS)
    return matched.select(*fact_columns(), "songs", "artists", *keep)


def build_songplays(
    staged_events: DataFrame,
    artists: DataFrame,
    songs: DataFrame,
    id_offset: int = 0,
    guard: bool = True,
) -> DataFrame:
    """Plays by known listeners matched to artists by name and to songs by title and length.

    One fact row per (play, matching artist row, matching song row); unmatched plays give
    none, repeated plays give repeated rows. ``songplay_id`` is unique and starts at
    ``id_offset``. With ``guard`` a NULL in a required column fails the job.
    """
    fact = with_each_match(matched_plays(staged_events, artists, songs))
    fact = with_row_ids(fact, "songplay_id", id_offset).select(*SONGPLAYS.columns)
    return require_not_null(fact, SONGPLAYS.required, SONGPLAYS.name) if guard else fact


def _first_by(columns: Sequence[str]) -> list[Column]:
    # Strings order by their UTF-8 bytes, which is Spark's default string order.
    return [F.asc_nulls_last(c) for c in columns]


def unique_users(users: DataFrame) -> DataFrame:
    """One row per user_id: the first by first name, last name, gender and level."""
    return first_per_key(users, ["user_id"], _first_by(["first_name", "last_name", "gender", "level"]))


def unique_artists(artists: DataFrame) -> DataFrame:
    """One row per artist_id: the first by name, location, latitude and longitude."""
    return first_per_key(artists, ["artist_id"], _first_by(["name", "location", "latitude", "longitude"]))


def unique_songs(songs: DataFrame) -> DataFrame:
    """One row per song_id (NULL counting as one key): first by title, artist, year, duration."""
    return first_per_key(songs, ["song_id"], _first_by(["title", "artist_id", "year", "duration"]))


def star_join(
    fact: DataFrame,
    users: DataFrame | None = None,
    songs: DataFrame | None = None,
    artists: DataFrame | None = None,
    times: DataFrame | None = None,
) -> DataFrame:
    """Inner-join the fact to any of its dimensions along its foreign keys.

    Dimension columns that clash with fact columns or with each other get the dimension's
    name as a prefix (``songs_year``, ``artists_location``...). Every matching dimension row
    yields a row, so a key held twice doubles the fact row.
    """
    out = fact
    if users is not None:
        out = out.join(_prefixed(users, "users", out.columns, "user_id"), "user_id")
    if songs is not None:
        out = out.join(_prefixed(songs, "songs", out.columns, "song_id"), "song_id")
    if artists is not None:
        out = out.join(_prefixed(artists, "artists", out.columns, "artist_id"), "artist_id")
    if times is not None:
        renamed = _prefixed(times, "times", out.columns, "start_time")
        out = out.join(renamed, out["songplay_timestamp"] == renamed["start_time"]).drop("start_time")
    return out


def _prefixed(dim: DataFrame, prefix: str, taken: Sequence[str], key: str) -> DataFrame:
    return dim.select(
        *[
            F.col(c) if c == key or c not in taken else F.col(c).alias(f"{prefix}_{c}")
            for c in dim.columns
        ]
    )


def titles_played(fact: DataFrame, songs: DataFrame, start: datetime | str, end: datetime | str) -> DataFrame:
    """The title of every song played with ``start <= time < end``, one row per play and song row."""
    window = in_range(fact, "songplay_timestamp", start, end).select("song_id")
    return window.join(songs.select("song_id", "title"), "song_id").select(F.col("title").alias("song_title"))
