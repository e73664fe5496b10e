"""Churn scores: one per listener known at the cut-off, blind to what follows, better than chance."""

from __future__ import annotations

import datetime as dt
import os

from starflow.plans import churn
from starflow.plans.inputs import read_input
from tests.conftest import data_root

CUTOFF = dt.datetime(2026, 8, 1)


def test_known_listeners_are_labelled_by_later_cancellations_only(spark):
    end = int(dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    # Actions made up for the test: 1 stays, 2 cancels later, 3 cancelled before, 4 comes later.
    rows = [(1, end - 5, "NextSong", "free"), (2, end - 5, "Error", "paid"), (2, end, churn.CANCELLED, "paid"),
            (3, end - 9, "NextSong", "free"), (3, end - 1, churn.CANCELLED, "free"), (4, end, "NextSong", None), (None, 1, None, None)]
    known = churn.known_listeners(spark.createDataFrame(rows, "user_id long, ts long, page string, level string"), CUTOFF)
    assert sorted((r.user_id, r.cancelled) for r in known.collect()) == [(1, False), (2, True)]


def test_held_out_ranking_beats_chance(spark):
    actions = read_input(spark, os.path.join(data_root(), "sf0.1"), "account_actions")
    scores = churn.with_churn_score(churn.known_listeners(actions, CUTOFF))
    assert scores.where("score < 0 OR score > 1 OR score IS NULL").isEmpty()
    auc = churn.held_out_auc(scores)
    print("AUC", auc)
    assert auc >= 0.6
