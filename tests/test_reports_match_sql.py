"""Every report with reference SQL returns the same rows as that SQL on the odd-rows data.

The odd-rows folder holds nulls, repeated rows, repeated keys and a shuffled path mapping,
so it exercises the result rules that a clean sample would not.
"""

from __future__ import annotations

import pytest

from starflow.plans import  build
from starflow.plans.star_sql import with_star_schema
from tests.compare import assert_same_rows


def test_fact_matches_reference_sql_except_ids(spark, odd_dir):
    fact = build.fact_songplays(spark, odd_dir)
    assert fact.select("songplay_id").distinct().count() == fact.count()
    assert_same_rows(fact, odd_dir, with_star_schema("SELECT * FROM songplays"), drop=("songplay_id",))
