"""Table specifications of the song-play star schema.

A :class:`TableSpec` holds everything the loaders, writers, checks and star joins need to
know about one table: its Spark schema, the UTF-8 byte limit of each string column, the
columns that must never be NULL, its (informational, not enforced) key, the foreign keys it
declares and how its files are laid out.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# A string column declared without a length holds this many UTF-8 bytes.
DEFAULT_STRING_BYTES = 256


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    limits: dict[str, int] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)
    layout: tuple[str, ...] = ()
    spread_evenly: bool = False
    # Rows come in the order they are to be stored in.
    in_order: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType

    def string_limit(self, column: str) -> int:
        return self.limits.get(column, DEFAULT_STRING_BYTES)

    @property
    def string_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, T.StringType)]


_TYPES = {
    "string": T.StringType(),
    "smallint": T.ShortType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _struct(columns: str) -> T.StructType:
    """A schema from ``"name type, name type, ..."`` with the few column types used here."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# The 18 log fields in staging order; the path-mapping file fills them by position.
STAGING_EVENTS = TableSpec(
    name="staging_events",
    schema=_struct(
        "artist string, auth string, firstName string, gender string, itemInSession smallint, "
        "lastName string, length double, level string, location string, method string, "
        "page string, registration string, sessionId int, song string, status smallint, "
        "ts timestamp_ntz, userAgent string, userId int"
    ),
)

# Catalogue records, loaded by field name. Long names and titles are cut, not rejected.
STAGING_SONGS = TableSpec(
    name="staging_songs",
    schema=_struct(
        "artist_id string, artist_latitude double, artist_location string, "
        "artist_longitude double, artist_name string, duration double, num_songs smallint, "
        "song_id string, title string, year smallint"
    ),
    limits={"artist_name": 1000, "title": 1000},
    spread_evenly=True,
)

USERS = TableSpec(
    name="users",
    schema=_struct(
        "user_id string, first_name string, last_name string, gender string, level string"
    ),
    required=("user_id",),
    key=("user_id",),
    layout=("user_id",),
)

SONGS = TableSpec(
    name="songs",
    schema=_struct(
        "song_id string, title string, artist_id string, year smallint, duration double"
    ),
    limits={"title": 1000},
    required=("song_id",),
    key=("song_id",),
    layout=("song_id",),
)

ARTISTS = TableSpec(
    name="artists",
    schema=_struct(
        "artist_id string, name string, location string, latitude double, longitude double"
    ),
    limits={"name": 1000, "location": 1000},
    required=("artist_id",),
    key=("artist_id",),
    layout=("artist_id",),
)

TIMES = TableSpec(
    name="times",
    schema=_struct(
        "start_time timestamp_ntz, hour smallint, day smallint, week smallint, "
        "month smallint, year smallint, weekday smallint"
    ),
    required=("start_time",),
    key=("start_time",),
    layout=("start_time",),
)

SONGPLAYS = TableSpec(
    name="songplays",
    schema=_struct(
        "songplay_id bigint, songplay_timestamp timestamp_ntz, user_id string, "
        "user_level string, song_id string, artist_id string, session_id int, "
        "location string, user_agent string"
    ),
    required=("songplay_id", "songplay_timestamp", "user_id", "song_id", "artist_id"),
    foreign_keys={
        "user_id": ("users", "user_id"),
        "song_id": ("songs", "song_id"),
        "artist_id": ("artists", "artist_id"),
        "songplay_timestamp": ("times", "start_time"),
    },
)

# Users keep the time of their latest play next to their profile, so a batch of new logs
# can be merged without rereading old ones.
USERS_WITH_LAST_PLAY = TableSpec(
    name="users",
    schema=_struct(
        "user_id string, first_name string, last_name string, gender string, level string, "
        "last_play timestamp_ntz"
    ),
    required=("user_id",),
    key=("user_id",),
    layout=("user_id",),
)

DIMENSIONS = (USERS, SONGS, ARTISTS, TIMES)
STAR_TABLES = (USERS, SONGS, ARTISTS, TIMES, SONGPLAYS)
ALL_TABLES = (STAGING_EVENTS, STAGING_SONGS, USERS, SONGS, ARTISTS, TIMES, SONGPLAYS)
SPECS = {spec.name: spec for spec in ALL_TABLES}

# Creation order puts the fact last; dropping goes the other way round.
CREATE_ORDER = ("staging_events", "staging_songs", "users", "songs", "artists", "times", "songplays")
DROP_ORDER = ("staging_events", "songplays", "users", "songs", "artists", "times", "staging_songs")
