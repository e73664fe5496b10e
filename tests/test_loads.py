"""Typed loads: conversions, byte limits, path mappings and failure on bad values.

Log and catalogue records here are made up for the test.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starflow.functions.text import utf8_prefix
from starflow.schema import STAGING_EVENTS
from starflow.sources.json_files import load_log_json, load_song_json, read_json_paths
from starflow.sources.paths import PathMappingError, parse_json_path, read_path_mapping

STANDARD_PATHS = [f"$['{c}']" for c in STAGING_EVENTS.columns]


def _write(folder, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "x.json"), "w", encoding="utf-8") as out:
        for row in rows:
            out.write((row if isinstance(row, str) else json.dumps(row)) + "\n")
    return folder


def test_user_ids_parse_with_leading_zeros_and_blank_is_null(spark, scratch_dir):
    rows = [{"userId": "39", "ts": 1}, {"userId": 39, "ts": 2}, {"userId": "039", "ts": 3}, {"userId": "", "ts": 4}, {"ts": 5}]
    staged = load_log_json(spark, _write(os.path.join(scratch_dir, "logs"), rows), STANDARD_PATHS)
    assert [r.userId for r in staged.orderBy("ts").collect()] == [39, 39, 39, None, None]


@pytest.mark.parametrize("bad", [{"userId": "x"}, {"userId": " 39"}, {"status": 40000}, "{\"userId\": \"1\""])
def test_bad_log_value_fails_the_load(spark, scratch_dir, bad):
    folder = _write(os.path.join(scratch_dir, "logs"), [{"userId": "1", "ts": 1}, bad])
    with pytest.raises(Exception):
        load_log_json(spark, folder, STANDARD_PATHS).collect()


def test_over_long_log_string_fails_but_song_string_is_cut(spark, scratch_dir):
    long_agent = {"userId": "1", "ts": 1, "userAgent": "a" * 300}
    with pytest.raises(PySparkException):
        load_log_json(spark, _write(os.path.join(scratch_dir, "logs"), [long_agent]), STANDARD_PATHS).collect()
    song = {"song_id": "S1", "title": "t", "artist_location": "é" * 150, "year": 0}
    staged = load_song_json(spark, _write(os.path.join(scratch_dir, "songs", "A", "B"), [song]))
    row = staged.select(F.octet_length("artist_location").alias("n"), "year", "artist_name").first()
    assert (row.n, row.year, row.artist_name) == (256, 0, None)


def test_registration_keeps_its_decimal_text(spark, scratch_dir):
    staged = load_log_json(
        spark, _write(os.path.join(scratch_dir, "logs"), ['{"userId": "1", "ts": 1, "registration": 1540919166796.0}']),
        STANDARD_PATHS,
    )
    assert staged.first().registration == "1540919166796.0"


def test_whole_character_prefixes(spark):
    df = spark.createDataFrame([("aé€😀",)], "s string")
    got = df.select(*[utf8_prefix("s", n).alias(f"c{n}") for n in (2, 5, 9, 10)]).first()
    assert tuple(got) == ("a", "aé", "aé€", "aé€😀")


def test_nested_paths_and_case_sensitive_names(spark, scratch_dir):
    folder = _write(os.path.join(scratch_dir, "nested"), [{"a": [1, 2], "b": "x", "Title": "y"}])
    records, paths = read_json_paths(spark, folder, ["$['b']", "$.a[1]", "$['title']"])
    row = records.first()
    assert (row[0], row[1], row[2]) == ("x", "2", None)
    assert parse_json_path("$['a'].b[1]") == ["a", "b", 1]


def test_mapping_must_fill_every_column_before_reading(spark):
    short = spark.createDataFrame([(1, "$['artist']")], "position int, path string")
    with pytest.raises(PathMappingError):
        read_path_mapping(short, len(STAGING_EVENTS.columns))
    with pytest.raises(ValueError):
        load_log_json(spark, "/nonexistent/never-read", STANDARD_PATHS[:-1])


def test_epoch_millis_ignore_session_zone(spark, scratch_dir):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        staged = load_log_json(
            spark, _write(os.path.join(scratch_dir, "logs"), [{"userId": "1", "ts": 1542844800123}]), STANDARD_PATHS
        )
        assert str(staged.first().ts) == "2018-11-22 00:00:00.123000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
