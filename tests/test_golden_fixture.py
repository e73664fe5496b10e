"""A small hand-worked catalogue and log, loaded from JSON, with every result worked out.

The records are made up for the test. They pin the rules the star schema follows: latest
play wins, ties survive, NULLs never win, lookups are exact and independent, and repeated
plays stay repeated.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from starflow.plans import star
from starflow.operators.relational import key_counts
from starflow.schema import STAGING_EVENTS
from starflow.sources.json_files import load_log_json, load_song_json

SONGS = [
    {"song_id": "S1", "title": "Alpha", "artist_id": "A1", "artist_name": "Nova", "artist_location": "Oslo", "year": 2001, "duration": 200.5},
    {"song_id": "S1", "title": "Alpha", "artist_id": "A1", "artist_name": "Nova", "artist_location": "Oslo", "year": 2001, "duration": 200.5},
    {"song_id": "S2", "title": "Beta", "artist_id": "A1", "artist_name": "Nova Band", "artist_location": "Bergen", "artist_latitude": 60.39, "artist_longitude": 5.32, "year": 2005, "duration": 180.25, "num_songs": 1},
    {"song_id": "S3", "title": "Gamma", "artist_id": "A1", "artist_name": "Nova Trio", "artist_location": "Bergen", "year": 2005, "duration": 150.0},
    {"song_id": "S4", "title": "Delta", "artist_id": "A2", "artist_name": "Echo", "artist_location": "Lima", "year": 0, "duration": 99.5},
    {"song_id": "S5", "title": "Epsilon", "artist_id": "A2", "artist_name": "Echo", "artist_location": "Cusco", "year": 0, "duration": 99.5},
    {"song_id": "S6", "title": "Beta", "artist_id": "A3", "artist_name": "Kite", "year": 1999, "duration": 180.25},
    {"song_id": "S7", "title": "Zeta", "artist_id": "A4", "artist_name": "Mute", "year": None, "duration": 120.0},
    {"song_id": "S8", "title": "Eta", "artist_id": "A5", "artist_name": "Kite", "year": 2010, "duration": 60.0},
    {"song_id": "S9", "title": "Theta", "artist_id": "A6", "artist_name": "Gap", "year": 2012, "duration": None},
    {"song_id": "S10", "title": "Iota", "artist_id": "A6", "artist_name": "Gap", "year": 2000, "duration": 70.0},
]

EVENTS = [
    {"userId": "1", "firstName": "Ada", "lastName": "Rook", "gender": "F", "level": "free", "page": "NextSong", "artist": "Nova Band", "song": "Alpha", "length": 200.5, "ts": 1542844799999, "sessionId": 10, "itemInSession": 0, "auth": "Logged In", "method": "PUT", "status": 200, "registration": 1540000000000.0, "location": "Oslo", "userAgent": "agent/1"},
    {"userId": "1", "firstName": "Ada", "lastName": "Rook", "gender": "F", "level": "paid", "page": "NextSong", "artist": "Nova Band", "song": "Beta", "length": 180.25, "ts": 1542844800000, "sessionId": 10},
    {"userId": "1", "firstName": "Ada", "lastName": "Rook", "gender": "F", "level": "free", "page": "Home", "ts": 1542931100000, "sessionId": 11},
    {"userId": "2", "firstName": "Bo", "level": "free", "page": "NextSong", "artist": "Echo", "song": "Delta", "length": 99.5, "ts": 1542931200000, "sessionId": 20},
    {"userId": "2", "firstName": "Bo", "level": "paid", "page": "NextSong", "artist": "Nova", "song": "Alpha", "length": 200.5, "ts": 1542931200000, "sessionId": 20},
    {"userId": "", "level": "free", "page": "NextSong", "artist": "Kite", "song": "Eta", "length": 60.0, "ts": 1543104000000, "sessionId": 30},
    {"userId": 3, "firstName": "Cy", "level": "free", "page": "NextSong", "artist": "Kite", "song": "Eta", "length": 60.0, "ts": 1546214400000, "sessionId": 40},
    {"userId": 3, "firstName": "Cy", "level": "free", "page": "NextSong", "artist": "Kite", "song": "Eta", "length": 60.0, "ts": 1546214400000, "sessionId": 40},
    {"userId": 3, "firstName": "Cy", "level": "free", "page": "NextSong", "artist": "Nova Band", "song": "Alpha", "length": 200.50001, "ts": 1542888000000, "sessionId": 41},
    {"userId": "4", "firstName": "Di", "level": "free", "page": "Home", "ts": 1542888000001, "sessionId": 50},
]

STANDARD_PATHS = [f"$['{c}']" for c in STAGING_EVENTS.columns]


def _write_lines(folder: str, rows: list[dict]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part.json"), "w", encoding="utf-8") as out:
        for row in rows:
            out.write(json.dumps(row) + "\n")


@pytest.fixture(scope="module")
def star_tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    _write_lines(os.path.join(root, "song-data", "A", "B", "C"), SONGS)
    _write_lines(os.path.join(root, "log-data", "2018", "11"), EVENTS)
    events = load_log_json(spark, os.path.join(root, "log-data"), STANDARD_PATHS)
    catalog = load_song_json(spark, os.path.join(root, "song-data"))
    artists = star.build_artists(catalog)
    songs = star.build_songs(catalog)
    return {
        "events": events,
        "users": star.build_users(events),
        "songs": songs,
        "artists": artists,
        "times": star.build_times(events),
        "songplays": star.build_songplays(events, artists, songs),
    }


def test_songs_collapse_exact_copies(star_tables):
    ids = sorted(r.song_id for r in star_tables["songs"].collect())
    assert ids == sorted(f"S{i}" for i in range(1, 11))


def test_artists_latest_year_then_longest_with_ties(star_tables):
    rows = sorted((r.artist_id, r.name, r.location) for r in star_tables["artists"].collect())
    assert rows == [
        ("A1", "Nova Band", "Bergen"),
        ("A2", "Echo", "Cusco"),
        ("A2", "Echo", "Lima"),
        ("A3", "Kite", None),
        ("A5", "Kite", None),
    ]


def test_users_at_latest_play_with_ties(star_tables):
    rows = sorted((r.user_id, r.level) for r in star_tables["users"].collect())
    assert rows == [("1", "paid"), ("2", "free"), ("2", "paid"), ("3", "free")]


def test_times_cover_all_plays(star_tables):
    rows = sorted(tuple(r) for r in star_tables["times"].collect())
    assert rows == [
        (dt.datetime(2018, 11, 21, 23, 59, 59, 999000), 23, 21, 47, 11, 2018, 3),
        (dt.datetime(2018, 11, 22, 0, 0), 0, 22, 47, 11, 2018, 4),
        (dt.datetime(2018, 11, 22, 12, 0), 12, 22, 47, 11, 2018, 4),
        (dt.datetime(2018, 11, 23, 0, 0), 0, 23, 47, 11, 2018, 5),
        (dt.datetime(2018, 11, 25, 0, 0), 0, 25, 47, 11, 2018, 0),
        (dt.datetime(2018, 12, 31, 0, 0), 0, 31, 1, 12, 2018, 1),
    ]


def test_songplays_independent_exact_lookups(star_tables):
    fact = star_tables["songplays"]
    rows = sorted((r.user_id, r.song_id, r.artist_id) for r in fact.collect())
    assert rows == sorted(
        [
            ("1", "S1", "A1"),
            ("1", "S2", "A1"),
            ("1", "S6", "A1"),
            ("2", "S4", "A2"),
            ("2", "S4", "A2"),
            ("3", "S8", "A3"),
            ("3", "S8", "A5"),
            ("3", "S8", "A3"),
            ("3", "S8", "A5"),
        ]
    )
    assert fact.select("songplay_id").distinct().count() == 9


def test_titles_played_half_open_day(star_tables):
    titles = star.titles_played(
        star_tables["songplays"], star_tables["songs"], "2018-11-22 00:00:00", "2018-11-23 00:00:00"
    )
    assert sorted(r.song_title for r in titles.collect()) == ["Beta", "Beta"]


def test_key_counts(star_tables):
    artists = {r.artist_id: r.num_artist_ids for r in key_counts(star_tables["artists"], "artist_id", "num_artist_ids").collect()}
    users = {r.user_id: r.num_user_ids for r in key_counts(star_tables["users"], "user_id", "num_user_ids").collect()}
    assert artists == {"A1": 1, "A2": 2, "A3": 1, "A5": 1}
    assert users == {"1": 1, "2": 2, "3": 1}


def test_unique_key_variants(star_tables):
    users = star.unique_users(star_tables["users"])
    artists = star.unique_artists(star_tables["artists"])
    songs = star.unique_songs(star_tables["songs"])
    fact = star.build_songplays(star_tables["events"], artists, songs)
    assert (users.count(), artists.count(), songs.count(), fact.count()) == (3, 4, 10, 8)
    assert [r.level for r in users.where("user_id = '2'").collect()] == ["free"]
