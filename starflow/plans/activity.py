"""Reports over the raw play log: sessions, navigation, funnels, retention and deliveries.

These read ``listen_events`` as delivered, before the typed load. A listener is the
``userId`` text read as an integer (leading zeros ignored); ``''`` marks an anonymous event.
Per-listener facts (first view, cancellation time, cohort week) are aggregated to one row
per listener before they are joined back to events, so each join meets a small side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starflow.functions.dates import from_epoch_millis, utc_date, week_monday
from starflow.functions.text import client_platform, file_date, listener_number
from starflow.plans.inputs import StarInputs

PLAY = "NextSong"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarInputs(spark, data_dir).log_records


def known_events(records: DataFrame) -> DataFrame:
    """Events of identified listeners, with ``listener`` (number) and ``event_time``."""
    return records.where(F.col("userId") != "").select(
        "*", listener_number("userId").alias("listener"), from_epoch_millis("ts").alias("event_time")
    )


def _user_text() -> Column:
    return F.col("listener").cast("string").alias("user_id")


def session_stats(records: DataFrame) -> DataFrame:
    """One row per (listener, session): events, plays, first and last time, length in seconds."""
    stats = (
        known_events(records)
        .groupBy("listener", F.col("sessionId").alias("session_id"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("page") == PLAY).alias("plays"),
            F.min("ts").alias("first_ms"),
            F.max("ts").alias("last_ms"),
        )
    )
    return stats.select(
        _user_text(),
        F.col("session_id").cast("bigint").alias("session_id"),
        "events",
        "plays",
        from_epoch_millis("first_ms").alias("first_ts"),
        from_epoch_millis("last_ms").alias("last_ts"),
        ((F.col("last_ms") - F.col("first_ms")) / F.lit(1000.0)).alias("seconds"),
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app session of a known listener: events, plays, start, end and length."""
    return session_stats(_events(spark, data_dir))


def plays_per_session_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sessions by how many songs they played (0 included)."""
    return session_stats(_events(spark, data_dir)).groupBy("plays").agg(F.count(F.lit(1)).alias("sessions"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often listeners go from one page to the next within a session.

    Works on the staged log with exact repeats collapsed; rows of a session are ordered by
    position in session, time and page, and each consecutive pair is one transition. Rows are dealt by
    session once, for both steps.
    """
    staged = StarInputs(spark, data_dir).staging_events
    rows = staged.where(F.col("userId").isNotNull()).repartition("userId", "sessionId").distinct()
    order = Window.partitionBy("userId", "sessionId").orderBy("itemInSession", "ts", "page")
    pairs = rows.select(F.col("page").alias("from_page"), F.lead("page").over(order).alias("to_page"),
                        F.lead(F.lit(1)).over(order).alias("_has_next"))
    return (
        pairs.where(F.col("_has_next").isNotNull())
        .groupBy("from_page", "to_page")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners who viewed the upgrade page, then submitted an upgrade, then played as paid."""
    events = known_events(_events(spark, data_dir)).select("listener", "page", "level", "ts")
    first_view = events.where(F.col("page") == "Upgrade").groupBy("listener").agg(F.min("ts").alias("viewed_at"))
    later = events.where((F.col("page") == "Submit Upgrade") | ((F.col("page") == PLAY) & (F.col("level") == "paid")))
    per_listener = (
        later.join(first_view, "listener")
        .groupBy("listener")
        .agg(
            F.min(F.when((F.col("page") == "Submit Upgrade") & (F.col("ts") >= F.col("viewed_at")), F.col("ts")))
            .alias("submitted_at"),
            F.max(F.when(F.col("page") == PLAY, F.col("ts"))).alias("last_paid_play"),
        )
    )
    funnel = first_view.join(per_listener, "listener", "left").agg(
        F.count(F.lit(1)).alias("viewed"),
        F.count("submitted_at").alias("submitted"),
        F.count_if(F.col("last_paid_play") > F.col("submitted_at")).alias("played_paid"),
    )
    return funnel.selectExpr(
        "stack(3, 'viewed', viewed, 'submitted', submitted, 'played_paid', played_paid) AS (stage, listeners)"
    )


def user_level_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener and level: first and last time seen and the number of events."""
    spans = (
        known_events(_events(spark, data_dir))
        .groupBy("listener", "level")
        .agg(F.min("ts").alias("first_ms"), F.max("ts").alias("last_ms"), F.count(F.lit(1)).alias("events"))
    )
    return spans.select(
        _user_text(), "level", from_epoch_millis("first_ms").alias("first_seen"),
        from_epoch_millis("last_ms").alias("last_seen"), "events",
    )


def cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners who confirmed a cancellation, when, and how many plays came before it."""
    events = known_events(_events(spark, data_dir)).select("listener", "page", "ts")
    cancelled = (
        events.where(F.col("page") == "Cancel Confirmed").groupBy("listener").agg(F.min("ts").alias("cancel_ms"))
    )
    before = (
        events.where(F.col("page") == PLAY)
        .join(cancelled, "listener")
        .where(F.col("ts") < F.col("cancel_ms"))
        .groupBy("listener")
        .agg(F.count(F.lit(1)).alias("plays_before"))
    )
    return cancelled.join(before, "listener", "left").select(
        _user_text(),
        from_epoch_millis("cancel_ms").alias("cancelled_at"),
        F.coalesce(F.col("plays_before"), F.lit(0)).cast("bigint").alias("plays_before"),
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of listeners first playing in a week, how many play in each following week."""
    plays = known_events(_events(spark, data_dir)).where(F.col("page") == PLAY)
    active = plays.select("listener", week_monday("event_time").alias("week")).distinct()
    cohorts = active.groupBy("listener").agg(F.min("week").alias("cohort_week"))
    return (
        active.join(cohorts, "listener")
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .agg(F.count(F.lit(1)).alias("listeners"))
    )


def first_last_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's first and last play, plays, and distinct (artist, song) pairs named."""
    plays = known_events(_events(spark, data_dir)).where(F.col("page") == PLAY)
    named = F.when(F.col("artist").isNotNull() & F.col("song").isNotNull(), F.struct("artist", "song"))
    stats = plays.groupBy("listener").agg(
        F.min("ts").alias("first_ms"), F.max("ts").alias("last_ms"),
        F.count(F.lit(1)).alias("plays"), F.countDistinct(named).alias("songs"),
    )
    return stats.select(
        _user_text(), from_epoch_millis("first_ms").alias("first_play"),
        from_epoch_millis("last_ms").alias("last_play"), "plays", "songs",
    )


def user_agent_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and listeners per client platform named in the user agent."""
    return (
        known_events(_events(spark, data_dir))
        .groupBy(client_platform("userAgent").alias("platform"))
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("listener").alias("listeners"))
    )


def load_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered log file: rows, plays, listeners, late rows and the time range covered."""
    records = _events(spark, data_dir)
    listener = F.when(F.col("userId") != "", listener_number("userId"))
    late = utc_date(from_epoch_millis("ts")) < file_date("log_file")
    stats = records.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("page") == PLAY).alias("plays"),
        F.countDistinct(listener).alias("listeners"),
        F.count_if(late).alias("late_rows"),
        F.min("ts").alias("min_ms"),
        F.max("ts").alias("max_ms"),
    )
    return stats.select(
        "log_file", file_date("log_file").alias("file_date"), "rows", "plays", "listeners", "late_rows",
        from_epoch_millis("min_ms").alias("min_ts"), from_epoch_millis("max_ms").alias("max_ts"),
    )


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows delivered in a file dated after the event's own day, with the days late."""
    records = _events(spark, data_dir)
    event_time = from_epoch_millis("ts")
    days_late = F.datediff(file_date("log_file"), utc_date(event_time))
    return records.where(days_late > 0).select(
        "log_file", "userId", "sessionId", "page", event_time.alias("ts"), days_late.cast("int").alias("days_late")
    )


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log events occurring more than once, in one file or delivered again in another.

    Rows are grouped on every column but the file name, NULLs equal. Most rows have no copy, so they are
    dealt once before any is grouped: no task then holds all rows of its input.
    """
    records = _events(spark, data_dir)
    columns = [c for c in records.columns if c != "log_file"]
    groups = records.repartition(*columns).groupBy(*columns).agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("log_file").alias("files")
    )
    return groups.where(F.col("copies") > 1).select(
        "userId", "sessionId", from_epoch_millis("ts").alias("ts"), "page", "copies", "files"
    )


# Reference SQL (DuckDB, after the star-schema prefix of starflow.plans.star_sql).

SESSION_SUMMARY_SQL = """
SELECT CAST(listener AS VARCHAR) AS user_id, sessionId AS session_id, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays, min(event_time) AS first_ts,
       max(event_time) AS last_ts, (max(ts) - min(ts)) / 1000.0 AS seconds
FROM raw_known GROUP BY listener, sessionId
"""

PLAYS_PER_SESSION_HISTOGRAM_SQL = """
SELECT plays, count(*) AS sessions FROM (
  SELECT listener, sessionId, count(*) FILTER (WHERE page = 'NextSong') AS plays
  FROM raw_known GROUP BY listener, sessionId)
GROUP BY plays
"""

PAGE_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM staging_events WHERE userId IS NOT NULL),
     n AS (SELECT page AS from_page, lead(page) OVER w AS to_page, lead(1) OVER w AS has_next
           FROM d WINDOW w AS (PARTITION BY userId, sessionId ORDER BY itemInSession, ts, page))
SELECT from_page, to_page, count(*) AS transitions FROM n WHERE has_next IS NOT NULL GROUP BY 1, 2
"""

UPGRADE_FUNNEL_SQL = """
WITH v AS (SELECT listener, min(ts) AS viewed_at FROM raw_known WHERE page = 'Upgrade' GROUP BY listener),
     s AS (SELECT v.listener, min(k.ts) AS submitted_at FROM v JOIN raw_known k
             ON k.listener = v.listener AND k.page = 'Submit Upgrade' AND k.ts >= v.viewed_at
           GROUP BY v.listener),
     p AS (SELECT DISTINCT s.listener FROM s JOIN raw_known k
             ON k.listener = s.listener AND k.page = 'NextSong' AND k.level = 'paid' AND k.ts > s.submitted_at)
SELECT 'viewed' AS stage, (SELECT count(*) FROM v) AS listeners
UNION ALL SELECT 'submitted', (SELECT count(*) FROM s)
UNION ALL SELECT 'played_paid', (SELECT count(*) FROM p)
"""

USER_LEVEL_SPANS_SQL = """
SELECT CAST(listener AS VARCHAR) AS user_id, level, min(event_time) AS first_seen,
       max(event_time) AS last_seen, count(*) AS events
FROM raw_known GROUP BY listener, level
"""

CANCELLATIONS_SQL = """
WITH c AS (SELECT listener, min(ts) AS cancel_ms FROM raw_known WHERE page = 'Cancel Confirmed' GROUP BY 1)
SELECT CAST(c.listener AS VARCHAR) AS user_id, epoch_ms(c.cancel_ms) AS cancelled_at,
       (SELECT count(*) FROM raw_known k WHERE k.listener = c.listener AND k.page = 'NextSong'
        AND k.ts < c.cancel_ms) AS plays_before
FROM c
"""

RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT listener, CAST(date_trunc('week', event_time) AS DATE) AS week FROM raw_plays),
     c AS (SELECT listener, min(week) AS cohort_week FROM a GROUP BY listener)
SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, a.week) / 7 AS INTEGER) AS week_offset,
       count(DISTINCT a.listener) AS listeners
FROM a JOIN c ON a.listener = c.listener GROUP BY 1, 2
"""

FIRST_LAST_PLAY_SQL = """
SELECT CAST(listener AS VARCHAR) AS user_id, min(event_time) AS first_play, max(event_time) AS last_play,
       count(*) AS plays,
       count(DISTINCT CASE WHEN artist IS NOT NULL AND song IS NOT NULL THEN (artist, song) END) AS songs
FROM raw_plays GROUP BY listener
"""

USER_AGENT_BREAKDOWN_SQL = r"""
SELECT CASE WHEN regexp_matches(userAgent, '^[^(]*\([^;]*;')
            THEN trim(regexp_extract(userAgent, '^[^(]*\(([^;]*);', 1), ' ') END AS platform,
       count(*) AS events, count(DISTINCT listener) AS listeners
FROM raw_known GROUP BY 1
"""

LOAD_FILE_AUDIT_SQL = r"""
SELECT log_file, CAST(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date,
       count(*) AS rows, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN CAST(CAST(userId AS DECIMAL(38,0)) AS BIGINT) END) AS listeners,
       count(*) FILTER (WHERE CAST(epoch_ms(ts) AS DATE)
                        < CAST(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE)) AS late_rows,
       min(epoch_ms(ts)) AS min_ts, max(epoch_ms(ts)) AS max_ts
FROM listen_events GROUP BY log_file
"""

LATE_EVENTS_SQL = r"""
SELECT log_file, userId, sessionId, page, epoch_ms(ts) AS ts,
       CAST(datediff('day', CAST(epoch_ms(ts) AS DATE),
                     CAST(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE)) AS INTEGER) AS days_late
FROM listen_events
WHERE CAST(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) > CAST(epoch_ms(ts) AS DATE)
"""

DUPLICATE_EVENTS_SQL = """
SELECT userId, sessionId, epoch_ms(ts) AS ts, page, count(*) AS copies, count(DISTINCT log_file) AS files
FROM listen_events
GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
         page, registration, sessionId, song, status, ts, userAgent, userId
HAVING count(*) > 1
"""
