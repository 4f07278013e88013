"""Compacted feeds, recovered and inspected consumers, and lines that fall away, with results worked out by hand."""

from __future__ import annotations

import glob
import os
import shutil
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowtide.operators import audit
from rowtide.operators.compaction import safe_horizon
from rowtide.plans import consumers, retention, targets
from rowtide.sources.tables import CONSUMER_BATCHES_SCHEMA, FEED_SCHEMA, LINES_TARGET_SCHEMA, ORDERS_SCHEMA, Tables
from rowtide.streaming import consumer as streaming
from rowtide.streaming.consumer import ENRICHED_ORDERS, Consumer


def _feed(spark, *rows):
    """``(order, amount, change, version)`` as change rows; a version is committed a day after the one before."""
    rows = [(i, "Ann", "NSW", None if a is None else Decimal(a), None, kind, v, None) for i, a, kind, v in rows]
    time = F.timestamp_seconds(F.lit(1_767_225_600) + F.col("_commit_version") * 86_400)
    return spark.createDataFrame(rows, FEED_SCHEMA).withColumn("_commit_timestamp", time).coalesce(1)


def _tables(spark, folder, source, feed, batches=(), lines=()):
    source = [(i, "Ann", "NSW", Decimal(a), None) for i, a in source]
    spark.createDataFrame(source, ORDERS_SCHEMA).write.parquet(f"{folder}/source_orders.parquet")
    _feed(spark, *feed).write.parquet(f"{folder}/order_changes.parquet")
    batches = [(name, n, start, end, None) for n, (name, start, end) in enumerate(batches)]
    spark.createDataFrame(batches, CONSUMER_BATCHES_SCHEMA).write.parquet(f"{folder}/consumer_batches.parquet")
    lines = [(i, n, "Ann", "NSW", Decimal(a)) for i, n, a in lines]
    spark.createDataFrame(lines, LINES_TARGET_SCHEMA).write.parquet(f"{folder}/order_lines_target.parquet")


CHANGES = (
    (1, 10, "update_preimage", 1), (1, 11, "update_postimage", 1), (1, 11, "update_preimage", 2), (1, 12, "update_postimage", 2),
    (2, 20, "delete", 2), (3, 30, "insert", 3), (3, 30, "insert", 3), (None, 1, "insert", 1), (4, 1, "upsert", 1),
    (3, 31, "update_postimage", 5), (3, 31, "update_postimage", 5),
)


def test_horizon_is_the_slowest_consumer(spark):
    batches = [("a", 1, 0, 9, None), ("a", 2, 9, None, None), ("b", 1, 4, None, None), ("b", 2, 6, None, None)]
    frame = spark.createDataFrame(batches, CONSUMER_BATCHES_SCHEMA)
    assert safe_horizon(frame) == 4
    assert safe_horizon(frame.where("consumer = 'a'")) == 9
    assert safe_horizon(frame.where("false")) is None


def test_expired_consumers_are_corrected_once(spark, work):
    tables, out = os.path.join(work, "tables"), os.path.join(work, "out")
    changes = [(1, 11, "update_postimage", 10), (2, 20, "delete", 20), (3, 30, "insert", 30), (4, 1, "insert", 40), (4, 1, "delete", 50)]
    _tables(spark, tables, [(1, 10), (2, 20)], changes, [("late", 0, 5), ("middle", 5, 40), ("new", 5, 50), ("idle", 5, None)])

    def run():
        rows = retention.recover_expired_consumers(spark, tables, as_of="2026-03-24 00:00:00", days=30, work_dir=out)
        return sorted((r.consumer, r.order_id, r.correction, int(r.amount)) for r in rows.collect())

    # Events before 22 February, of version 51 and older, have expired.
    assert run() == [
        ("late", 1, "update", 11), ("late", 2, "delete", 20), ("late", 3, "insert", 30), ("middle", 4, "delete", 1),
    ]
    assert run() == []


def test_lines_fall_away_after_updates_and_late_events(spark, work):
    tables, root = os.path.join(work, "tables"), os.path.join(work, "consumer")
    _tables(spark, tables, [(1, 2000), (2, 50), (3, 500)], [(1, 600, "update_postimage", 5)])

    def lines():
        return sorted((r.order_id, r.line_number, str(r.line_amount)) for r in consumers.sync_varying_lines(spark, tables, root).collect())

    assert lines() == [(1, 1, "300.00"), (1, 2, "300.00"), (2, 1, "50.00"), (3, 1, "250.00"), (3, 2, "250.00")]
    late = _feed(spark, (1, 5000, "update_postimage", 4), (2, 1000.01, "update_postimage", 6), (3, 500, "delete", 7))
    late.write.mode("append").parquet(f"{tables}/order_changes.parquet")
    assert lines() == [(1, 1, "300.00"), (1, 2, "300.00"), (2, 1, "333.34"), (2, 2, "333.34"), (2, 3, "333.34")]
    assert len(lines()) == 5


@pytest.mark.parametrize("width", [64, 1])
def test_damaged_lines_are_found_by_sketches_or_by_the_whole_tables(spark, work, width):
    lines = [(1, 1, 5), (1, 2, 6), (2, 1, 10), (2, 1, 10), (2, 2, 10), (3, 1, 15), (9, 1, 1)]
    _tables(spark, work, [(1, 10), (2, 20), (3, 30), (4, 40)], [(4, 40, "delete", 1)], [("order_lines", 0, 3)], lines)
    rows = targets.find_line_damage(spark, work, width).collect()
    assert sorted((r.order_id, r.line_number, r.issue) for r in rows) == [
        (1, 2, "altered"), (2, 1, "repeated"), (3, 2, "missing"), (9, 1, "extra"),
    ]


def test_inspection_sees_a_damaged_target(spark, work):
    tables, root = os.path.join(work, "tables"), os.path.join(work, "consumers")
    _tables(spark, tables, [(1, 10), (2, 20)], CHANGES)
    report = [tuple(r) for r in consumers.inspect_consumer_state(spark, tables, root).collect()]
    assert sorted(report) == [("enriched_orders", 5, 2, 1, 13, 2, 2, 0), ("order_lines", 5, 4, 2, 13, 2, 4, 0)]
    (run,) = glob.glob(os.path.join(root, "enriched_orders", "state-000000", "target", "0*"))
    stored = spark.read.parquet(run)
    broken = stored.where("order_id <> 3").withColumn("region", F.lit("WA")).collect()
    shutil.rmtree(run)
    spark.createDataFrame(broken, stored.schema).write.parquet(run)
    row = next(r for r in consumers.inspect_consumer_state(spark, tables, root).collect() if r.consumer == "enriched_orders")
    assert (row.live_keys, row.target_rows, row.differing_keys) == (2, 1, 2)


def test_state_is_dealt_by_the_events_that_are_read(spark, work, monkeypatch):
    monkeypatch.setattr(streaming, "ROWS_PER_PARTITION", 3)
    tables, root = os.path.join(work, "tables"), os.path.join(work, "lines")
    _tables(spark, tables, [(i, 5) for i in range(10)], [(i, 6, "update_postimage", 1) for i in range(30)])
    assert consumers.sync_order_lines(spark, tables, root).count() == 60
    state = spark.read.format("state-metadata").load(os.path.join(root, "state-000000", "checkpoint"))
    assert state.first()["numPartitions"] == 13


def test_state_and_target_are_compared_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(consumers, "ROWS_PER_PARTITION", 3)
    one, other = (consumers.in_parts(spark.range(60).toDF("order_id"), ["order_id"], 60) for _ in range(2))
    joined = one.join(other.hint("merge"), "order_id", "full")
    assert joined.count() == 60 and joined.rdd.getNumPartitions() == 20


def test_ledger_is_written_in_small_row_groups(spark, work):
    tables, root = os.path.join(work, "tables"), os.path.join(work, "orders")
    _tables(spark, tables, [(1, 10)], [])
    number = F.xxhash64("id")
    values = {"order_id": number, "customer": F.sha2(number.cast("string"), 256), "_change_type": F.lit("insert"), "_commit_version": F.lit(1)}
    columns = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA]
    spark.range(0, 400_000, 1, 1).select(*columns).write.mode("append").parquet(f"{tables}/order_changes.parquet")
    consumer = Consumer(spark, root, ENRICHED_ORDERS)
    consumer.stage_snapshot(consumers.first_snapshot(Tables(spark, tables).source), 0)
    consumer.ingest([f"{tables}/order_changes.parquet"])
    files = [pq.ParquetFile(f).metadata for f in glob.glob(os.path.join(consumer.ledger_path, "*.parquet"))]
    groups = [m.row_group(i) for m in files for i in range(m.num_row_groups)]
    assert sum(g.num_rows for g in groups) == 400_001 and max(g.total_byte_size for g in groups) < 8 << 20


def test_a_consumer_goes_on_without_replaying_its_changes(spark, work):
    tables, root = os.path.join(work, "tables"), os.path.join(work, "orders")
    _tables(spark, tables, [(1, 10), (2, 20)], CHANGES)
    consumers.sync_orders_enriched(spark, tables, root)
    _feed(spark, (2, 25, "insert", 7)).write.mode("append").parquet(f"{tables}/order_changes.parquet")
    assert sorted((r.order_id, r.amount) for r in consumers.sync_orders_enriched(spark, tables, root).collect()) == [(1, 12), (2, 25), (3, 31)]
    stored = glob.glob(os.path.join(root, "state-000000", "checkpoint", "state", "0", "*", "*"))
    assert any(f.endswith(".zip") for f in stored) and not any(f.endswith(".changelog") for f in stored)


def test_large_feeds_are_counted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(audit, "ROWS_PER_TASK", 4)
    log = audit.commit_log(_feed(spark, *[(i // 2 or None, 1, "insert", 1 + i // 30) for i in range(60)]))
    assert [tuple(r)[2:] for r in log.orderBy("version").collect()] == [(30, 30, 0, 0, 0, 14), (30, 30, 0, 0, 0, 15)]
    assert log.rdd.getNumPartitions() == 15
