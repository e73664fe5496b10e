"""Profile periods: hand-worked plays, and the current ones against the users dimension."""

from __future__ import annotations

import datetime as dt

from starflow.plans import build, history


def test_periods_follow_changes_across_days(spark):
    def day(d, hour=0):
        return dt.datetime(2026, 1, d, hour)

    # Plays made up for the test: a tie at one instant, a repeat, a null, and a profile that returns.
    plays = [("free", day(1)), ("paid", day(1)), ("free", day(1, 5)), ("free", day(2)), ("paid", day(2, 3)), ("paid", day(2, 3)),
             (None, day(4)), (None, day(5)), ("free", day(5, 1))]
    rows = [("NextSong", 7, ts, "A", None, "F", level) for level, ts in plays]
    schema = "page string, userId int, ts timestamp_ntz, firstName string, lastName string, gender string, level string"
    got = history.profile_periods(spark.createDataFrame(rows, schema)).orderBy("valid_from").collect()
    assert [(r.level, r.valid_from, r.valid_to) for r in got] == [
        ("free", day(1), day(2, 3)), ("paid", day(2, 3), day(4)), (None, day(4), day(5, 1)), ("free", day(5, 1), None)]


def test_open_periods_are_the_users_dimension(spark, odd_dir):
    current = history.users_history(spark, odd_dir).where("valid_to IS NULL").drop("valid_from", "valid_to")
    users = build.dim_users_unique(spark, odd_dir)
    assert current.exceptAll(users).isEmpty() and users.exceptAll(current).isEmpty()
