"""Reference SQL of the star schema, for checking the DataFrame jobs against another engine.

``STAR_SCHEMA_SQL`` is a ``WITH`` prefix, written for DuckDB over the raw input tables
(``listen_events``, ``song_records``, ``json_paths`` as views), that defines the staging
tables, the four dimensions and the fact without its generated id (``songplays``). It
assumes the standard path mapping, where position n names staging column n.

It states the rules with grouped maxima and plain joins, not with the window formulation
the jobs use, so the two agree only if both read the rules the same way.
"""

from __future__ import annotations


def cut(column: str, limit: int) -> str:
    """SQL for the longest whole-character prefix of ``column`` within ``limit`` UTF-8 bytes."""
    cuts = ", ".join(f"try(decode(encode({column})[1:{limit - k}]))" for k in range(4))
    return f"CASE WHEN strlen({column}) <= {limit} THEN {column} ELSE coalesce({cuts}) END"


STAR_SCHEMA_SQL = f"""
WITH RECURSIVE staging_events AS (
  SELECT artist, auth, firstName, gender, CAST(itemInSession AS SMALLINT) AS itemInSession,
         lastName, length, level, location, method, page,
         CASE WHEN registration IS NOT NULL THEN printf('%.1f', registration) END AS registration,
         CAST(sessionId AS INTEGER) AS sessionId, song, CAST(status AS SMALLINT) AS status,
         epoch_ms(ts) AS ts, userAgent, CAST(NULLIF(userId, '') AS INTEGER) AS userId
  FROM listen_events
), staging_songs AS (
  SELECT {cut('artist_id', 256)} AS artist_id, artist_latitude,
         {cut('artist_location', 256)} AS artist_location, artist_longitude,
         {cut('artist_name', 1000)} AS artist_name, duration,
         CAST(num_songs AS SMALLINT) AS num_songs, {cut('song_id', 256)} AS song_id,
         {cut('title', 1000)} AS title, CAST(year AS SMALLINT) AS year
  FROM song_records
), staged_plays AS (
  SELECT * FROM staging_events WHERE page = 'NextSong'
), users AS (
  SELECT DISTINCT CAST(e.userId AS VARCHAR) AS user_id, e.firstName AS first_name,
         e.lastName AS last_name, e.gender, e.level
  FROM staged_plays e
  JOIN (SELECT userId, max(ts) AS last_ts FROM staged_plays WHERE userId IS NOT NULL GROUP BY userId) m
    ON e.userId = m.userId AND e.ts = m.last_ts
), songs AS (
  SELECT DISTINCT song_id, title, artist_id, year, duration FROM staging_songs
), artists AS (
  SELECT DISTINCT s.artist_id, s.artist_name AS name, s.artist_location AS location,
         s.artist_latitude AS latitude, s.artist_longitude AS longitude
  FROM staging_songs s
  JOIN (SELECT artist_id, max(year) AS top_year FROM staging_songs
        WHERE artist_id IS NOT NULL GROUP BY artist_id) y
    ON s.artist_id = y.artist_id AND s.year = y.top_year
  JOIN (SELECT artist_id, year, max(duration) AS top_duration FROM staging_songs
        GROUP BY artist_id, year) d
    ON s.artist_id = d.artist_id AND s.year = d.year AND s.duration = d.top_duration
), times AS (
  SELECT DISTINCT ts AS start_time, CAST(hour(ts) AS SMALLINT) AS hour,
         CAST(day(ts) AS SMALLINT) AS day, CAST(week(ts) AS SMALLINT) AS week,
         CAST(month(ts) AS SMALLINT) AS month, CAST(year(ts) AS SMALLINT) AS year,
         CAST(dayofweek(ts) AS SMALLINT) AS weekday
  FROM staged_plays WHERE ts IS NOT NULL
), songplays AS (
  SELECT e.ts AS songplay_timestamp, CAST(e.userId AS VARCHAR) AS user_id, e.level AS user_level,
         s.song_id, a.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM staged_plays e
  JOIN artists a ON a.name = e.artist
  JOIN songs s ON s.title = e.song AND s.duration = e.length
  WHERE e.userId IS NOT NULL
), raw_plays AS (
  SELECT *, CAST(CAST(userId AS DECIMAL(38,0)) AS BIGINT) AS listener, epoch_ms(ts) AS event_time
  FROM listen_events WHERE page = 'NextSong' AND userId <> ''
), raw_known AS (
  SELECT *, CAST(CAST(userId AS DECIMAL(38,0)) AS BIGINT) AS listener, epoch_ms(ts) AS event_time
  FROM listen_events WHERE userId <> ''
)
"""


def with_star_schema(body: str) -> str:
    """A complete query: the star-schema prefix followed by ``body``.

    A body that starts with its own ``WITH`` list continues the prefix's list, which is
    declared ``RECURSIVE`` so that such a body may define recursive relations.
    """
    text = body.strip()
    for opener in ("WITH RECURSIVE", "WITH"):
        if text[: len(opener)].upper() == opener:
            return STAR_SCHEMA_SQL + ", " + text[len(opener):]
    return STAR_SCHEMA_SQL + text
