"""The physical plans keep the properties that matter on a large feed."""

from __future__ import annotations

import os

import pytest

from rowtide.plans import JOBS
from tests.conftest import data_dir


def _plan(spark, name):
    df = JOBS[name](spark, os.path.join(data_dir(), "sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(spark, "latest_version")
    assert "ReadSchema: struct<_commit_version:bigint>" in plan


def test_samples_are_limited_on_the_map_side(spark):
    plan = _plan(spark, "ledger_summary")
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize(
    "name", ["consumer_lag", "consumer_expiry_risk", "consumer_freshness", "pending_changes_by_type", "delete_propagation"]
)
def test_feed_never_meets_consumers_in_a_nested_loop(spark, name):
    # Only totals of one row are joined without a key; a nested loop over versions has a condition.
    loops = [line for line in _plan(spark, name).splitlines() if "BroadcastNestedLoopJoin" in line]
    assert all(line.rstrip().endswith("Cross") for line in loops)
    assert len(loops) <= 1
