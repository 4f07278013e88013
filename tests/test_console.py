"""Console jobs that have no fixed SQL answer, checked by other means."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rowtide.functions.times import utc_day
from rowtide.plans import console, history
from rowtide.sources.tables import Tables
from tests.conftest import data_dir


def _tables(name="sf0.001"):
    return os.path.join(data_dir(), name)


def test_daily_estimate_is_within_bounds(spark):
    d = _tables()
    est = {r["commit_day"]: r["approx_orders"] for r in history.daily_changed_keys_estimate(spark, d).collect()}
    feed = Tables(spark, d).feed
    exact = {
        r["d"]: r["n"]
        for r in feed.groupBy(utc_day("_commit_timestamp").alias("d"))
        .agg(F.count_distinct("order_id").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert abs(est[day] - n) <= 5
        else:
            assert abs(est[day] - n) <= 0.05 * n


def test_state_report_round_trip(spark):
    d = _tables()
    report = console.state_report(spark, d).cache()
    assert {r["section"] for r in report.select("section").distinct().collect()} == {
        "metrics", "records", "ledger_a", "ledger_b",
    }
    metrics = console.unpack_section(
        report,
        "metrics",
        "source_rows bigint, a_rows bigint, b_rows bigint, a_total_events bigint, "
        "b_total_events bigint, source_round_events bigint, a_round_events bigint, b_round_events bigint",
    ).first()
    counts = console.table_counts(spark, d).first()
    for c in counts.asDict():
        assert metrics[c] == counts[c]
    records = console.unpack_section(
        report, "records", "order_id bigint, customer string, region string, amount decimal(12,2), "
        "source_present boolean, a_present boolean, b_lines bigint"
    )
    assert sorted(tuple(r) for r in records.collect()) == sorted(
        tuple(r) for r in console.trace_keys(spark, d).collect()
    )
