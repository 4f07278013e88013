"""Jobs on tables without the rows that they look for, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowtide.operators.sequence import number_within_keys
from rowtide.plans import console, consumers, delivery, feed, history, requests, targets
from rowtide.sources.tables import SCHEMAS, table_path
from rowtide.streaming.consumer import ENRICHED_ORDERS, Consumer


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour)


def event(order_id: int, change: str, version: int, when: dt.datetime) -> tuple:
    return (order_id, "Ann", "EU", None, None, change, version, when)


@pytest.fixture
def tables(spark, tmp_path):
    """Writes the named rows; every other table is empty."""

    def write(**rows) -> str:
        for name, schema in SCHEMAS.items():
            spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(table_path(str(tmp_path), name))
        return str(tmp_path)

    return write


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_hot_key_is_numbered_in_order(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(60_000).select(
            F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id")).alias("key"),
            F.xxhash64("id").alias("place"),
            F.concat(F.lit("extra"), "id").alias("other"),
        )
        got = number_within_keys(rows, ["key"], [F.col("place")], partitions=16).toPandas()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert len(got) == 60_000
    assert (got.groupby("key").place.rank() == got.seq).all()


def test_restore_with_nothing_missing_marks_the_newest_version(spark, tables, tmp_path):
    folder = tables(order_changes=[event(1, "insert", 7, at(1))])
    assert consumers.restore_and_catch_up(spark, folder, str(tmp_path / "work")).count() == 0
    found = list((tmp_path / "work").rglob("demo_baseline*"))
    baseline = spark.read.option("recursiveFileLookup", "true").parquet(str(found[0])).collect()
    assert [r.baseline_version for r in baseline] == [7]


def test_run_log_keeps_its_types(spark, tables):
    folder = tables(
        order_changes=[event(1, "insert", 2, at(1)), event(1, "delete", 3, at(1))],
        consumer_batches=[("77", 0, 0, 3, at(2)), ("78", 0, 0, None, None)],
    )
    assert [tuple(r) for r in console.consumer_run_log(spark, folder).collect()] == [("77", 0, 2, 1, 1, 3)]


def test_run_log_without_committed_batches(spark, tables):
    assert console.consumer_run_log(spark, tables()).count() == 0


def test_empty_feed_has_nothing_to_quarantine(spark, tables):
    assert feed.validate_change_feed(spark, tables()).count() == 0


def test_consumer_that_never_committed(spark, tables):
    folder = tables(order_changes=[event(1, "insert", 2, at(1))], consumer_batches=[("new", 0, 0, None, None)])
    fresh = console.consumer_freshness(spark, folder).first()
    assert (fresh.position, fresh.versions_behind, fresh.running) == (None, None, True)
    pending = console.pending_changes_by_type(spark, folder).collect()
    assert [tuple(r) for r in pending] == [("new", "insert", 1, 2)]


def test_version_is_found_by_the_time_of_its_rows(spark, tables):
    folder = tables(
        order_changes=[
            event(1, "insert", 4, at(1)),
            event(1, "delete", 5, at(3, 6)),
            event(2, "delete", 5, at(3, 12)),  # after the reset, in the same version
        ],
        round_markers=[(1, 4, 9, at(3, 8)), (2, 4, 9, at(2)), (3, 0, 9, at(1) - dt.timedelta(1))],
    )
    got = {r.marker_id: (r.version, r.commit_timestamp) for r in history.version_as_of_time(spark, folder).collect()}
    assert {k: v[0] for k, v in got.items()} == {1: 5, 2: 4, 3: None}
    assert got[1][1] == at(3, 12)


def test_damaged_line_target_is_repaired(spark, tables, tmp_path):
    def line(order_id: int, number: int, amount: str, region: str | None = "EU") -> tuple:
        return (order_id, number, "Ann", region, Decimal(amount))

    folder = tables(
        source_orders=[(i, "Ann", None if i == 4 else "EU", Decimal("3.01"), None) for i in (1, 2, 3, 4)],
        order_changes=[event(3, "delete", 5, at(1)), event(2, "delete", 9, at(2))],
        consumer_batches=[("order_lines", 0, 0, 8, at(1))],
        order_lines_target=[
            line(1, 1, "1.51"), line(1, 1, "1.51"), line(1, 2, "9.99"),  # stored twice; another amount
            line(2, 1, "1.51"),  # the second line is lost; the delete at 9 is still pending
            line(3, 2, "1.51"), line(4, 1, "1.51", None), line(4, 2, "1.51", None),
        ],
    )
    work = str(tmp_path / "work")
    issues = {(r.order_id, r.line_number): r.issue for r in targets.repair_line_target(spark, folder, work).collect()}
    assert issues == {(1, 1): "repeated", (1, 2): "altered", (2, 2): "missing", (3, 2): "extra"}
    orphans = targets.orphan_lines(spark, folder).collect()
    assert [tuple(sorted(r.asDict().items())) for r in orphans] == [
        (("deleted_version", 5), ("line_number", 2), ("order_id", 3), ("stored_rows", 1))
    ]
    repaired = spark.read.parquet(os.path.join(work, "order_lines_target.parquet"))
    again = targets.line_issues(repaired, spark.createDataFrame(repaired.collect(), repaired.schema))
    assert repaired.count() == 6 and again.where("issue IS NOT NULL").count() == 0
    assert {r.line_amount for r in repaired.collect()} == {Decimal("1.51")}


def test_overdue_events_follow_what_arrives(spark, tables, tmp_path):
    unkeyed = event(None, "update_preimage", 6, at(1, 2))
    folder = tables(
        order_changes=[
            event(1, "delete", 3, at(1)), event(2, "insert", 5, at(1)), unkeyed, unkeyed,
            event(3, "insert", 9, at(1, 9)), event(4, "insert", 10, at(1, 11)),
        ],
        consumer_batches=[("a", 1, 0, 5, at(1, 1)), ("a", 2, 7, None, None), ("b", 1, 4, 9, at(1, 10)), ("b", 1, 4, 9, at(1, 10))],
    )

    def alerts():
        found = delivery.overdue_events(spark, folder, str(tmp_path / "work"))
        return sorted((r.consumer, r._commit_version, r.order_id) for r in found.collect())

    first = [("a", 6, None), ("a", 9, 3), ("b", 5, 2), ("b", 6, None)]
    assert alerts() == first and alerts() == first
    # A batch that arrives late clears an alert; a newer commit lets version 10 be judged.
    for name, row in (("consumer_batches", ("a", 3, 5, 7, at(1, 3))), ("order_changes", event(5, "insert", 11, at(2)))):
        spark.createDataFrame([row], SCHEMAS[name]).coalesce(1).write.mode("append").parquet(table_path(folder, name))
    assert alerts() == [("a", 9, 3), ("a", 10, 4), ("b", 5, 2), ("b", 6, None), ("b", 10, 4)]


def test_rebuilt_target_goes_on_with_later_events(spark, tables, tmp_path):
    changes = [event(1, "delete", 3, at(1)), event(2, "insert", 5, at(1)), event(3, "insert", 8, at(2)), event(2, "delete", 9, at(2))]
    folder = tables(
        source_orders=[(1, "Ann", "EU", Decimal("10.00"), None), (7, "Bo", "EU", Decimal("20.00"), None)],
        order_changes=changes,
        consumer_batches=[("enriched_orders", 1, 0, 5, at(1, 1)), ("enriched_orders", 2, 5, None, None)],
    )
    work = str(tmp_path / "work")
    for _ in range(2):
        rebuilt = consumers.rebuild_target_from_ledger(spark, folder, work)
        assert {r.order_id: r.amount_with_tax for r in rebuilt.collect()} == {2: None, 7: Decimal("22.00")}
    consumer = Consumer(spark, str(tmp_path / "work" / "enriched_orders"), ENRICHED_ORDERS)
    assert consumer.catch_up([table_path(folder, "order_changes")]) == 2
    assert {r.order_id for r in consumer.target().collect()} == {3, 7}
    # Lost once more, it is rebuilt from all that the ledger holds by now.
    assert {r.order_id for r in consumers.rebuild_target_from_ledger(spark, folder, work).collect()} == {3, 7}


def test_requested_changes_are_applied_in_order_and_once(spark, tables, tmp_path):
    def adjust(number: int, order_id: int, delta: int, when: dt.datetime) -> tuple:
        return (number, order_id, Decimal(delta), "made up", when, "ops")

    def remove(number: int, ids: str, when: dt.datetime) -> tuple:
        return (number, "delete", ids, when, "ops")

    folder = tables(
        source_orders=[(i, "Ann", "EU", Decimal(100) if i < 3 else None, None) for i in (1, 2, 3)],
        order_changes=[event(9, "delete", 7, at(1))],
        amount_adjustments=[
            adjust(4, 1, 5, at(2)), adjust(4, 1, 5, at(2)), adjust(5, 1, -50, at(3)), adjust(6, 1, 1, at(4)),
            adjust(7, 3, 1, at(2)), adjust(8, 9, 1, at(2)),
        ],
        key_requests=[remove(1, "1", at(3)), remove(2, "1, 1", at(5)), remove(3, "x", at(1)), remove(4, "9", at(1))],
    )
    work = str(tmp_path / "work")

    def written():
        rows = requests.apply_requested_changes(spark, folder, work).collect()
        return sorted((r._commit_version, r._change_type[-9:], r.order_id, r.request_id, r.amount and int(r.amount)) for r in rows)

    first = [
        (8, "_preimage", 1, 4, 100), (8, "postimage", 1, 4, 105), (9, "_preimage", 3, 7, None), (9, "postimage", 3, 7, None),
        (10, "_preimage", 1, 5, 105), (10, "postimage", 1, 5, 55), (11, "delete", 1, 1, 55),
    ]
    assert written() == first and written() == first
    later = spark.createDataFrame([adjust(9, 2, 7, at(1))], SCHEMAS["amount_adjustments"]).coalesce(1)
    later.write.mode("append").parquet(table_path(folder, "amount_adjustments"))
    assert written() == sorted([*first, (12, "_preimage", 2, 9, 100), (12, "postimage", 2, 9, 107)])
