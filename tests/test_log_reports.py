"""Reports that group whole log rows, which hardly ever repeat. The log row is made up for the test."""

from __future__ import annotations

import pytest

from starflow.plans import activity, build
from starflow.schema import STAGING_EVENTS


@pytest.mark.parametrize("report", [activity.duplicate_events, activity.page_transitions, build.distinct_events])
def test_log_rows_are_dealt_before_they_are_grouped(spark, scratch_dir, report):
    columns = STAGING_EVENTS.columns
    log = ", ".join(f"{c} {'bigint' if c == 'ts' else 'string'}" for c in ["log_file", *columns])
    row = ["f", *[{"ts": 5, "page": "Home"}.get(c, "1") for c in columns]]
    spark.createDataFrame([row, row], log).write.parquet(f"{scratch_dir}/listen_events.parquet")
    paths = [(f"$['{c}']", i) for i, c in enumerate(columns, 1)]
    spark.createDataFrame(paths, "path string, position int").write.parquet(f"{scratch_dir}/json_paths.parquet")
    plan = report(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    # The tree is printed from its end to its start.
    assert plan.rindex("Aggregate") < plan.rindex("Exchange")
