"""Consumers end to end with real streaming queries and checkpoints.

The feed is a folder that grows between runs, as a live change feed does.
Orders come from the deterministic seed; all rows are built by the tests.
"""

from __future__ import annotations

import glob
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rowtide.functions.changes import COMMIT_TIMESTAMP, COMMIT_VERSION
from rowtide.functions.money import with_tax
from rowtide.functions.times import utc_instant
from rowtide.operators.apply import apply_changes, order_events
from rowtide.sources.feed import snapshot_as_inserts
from rowtide.sources.seed import seed_orders
from rowtide.sources.tables import FEED_COLUMNS, FEED_SCHEMA, ORDER_COLUMNS
from rowtide.streaming.consumer import ENRICHED_ORDERS, ORDER_LINES, Consumer


def _append(feed_dir, events, version):
    ts = F.timestamp_seconds(F.lit(1767225600 + version * 864000))
    out = events.withColumn(COMMIT_VERSION, F.lit(version).cast("bigint")).withColumn(COMMIT_TIMESTAMP, ts)
    out.select(*FEED_COLUMNS).coalesce(1).write.mode("append").parquet(feed_dir)


def _snapshot(table):
    return snapshot_as_inserts(table, 0, utc_instant("2026-01-01 00:00:00")).select(*FEED_COLUMNS)


def _expected_enriched(spark, table, feed_dir):
    feed = spark.read.schema(FEED_SCHEMA).parquet(feed_dir)
    live = apply_changes(order_events(table, feed)).select(*ORDER_COLUMNS)
    return sorted(tuple(r) for r in live.withColumn("amount_with_tax", with_tax("amount")).collect())


def _dirty_changes(spark, version):
    """Made-up change rows for one commit: updates with pre-images, a delete,
    a late insert for a deleted key, a NULL key and an unknown change type."""
    rows = [
        (version % 7 + 1, "Cust", "NSW", Decimal("1.00") * version, None, "update_preimage"),
        (version % 7 + 1, "Cust", "NSW", Decimal("2.00") * version, None, "update_postimage"),
        (version % 5 + 10, "Gone", "VIC", Decimal("3.00"), None, "delete"),
        (None, "NoKey", "WA", Decimal("4.00"), None, "insert"),
        (3, "Odd", "QLD", Decimal("5.00"), None, "UPSERT"),
    ]
    schema = "order_id long, customer string, region string, amount decimal(12,2), order_date date, _change_type string"
    return spark.createDataFrame(rows, schema)


class _FailOnce(Consumer):
    """A consumer whose batch function fails once, after it wrote its outputs."""

    failed = False

    def apply_batch(self, batch, batch_id):
        super().apply_batch(batch, batch_id)
        if batch_id == 1 and not _FailOnce.failed:
            _FailOnce.failed = True
            raise RuntimeError("injected failure after the batch was written")


def test_restart_after_failure_inside_batch(spark, work):
    table = seed_orders(spark, 20)
    feed_dir = os.path.join(work, "feed")
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(feed_dir)
    root = os.path.join(work, "lines")
    first = _FailOnce(spark, root, ORDER_LINES)
    first.sync([feed_dir], _snapshot(table), 0)
    _append(feed_dir, _dirty_changes(spark, 4), 4)
    failed = False
    try:
        first.catch_up([feed_dir])
    except Exception:
        failed = True
    assert failed
    again = Consumer(spark, root, ORDER_LINES)
    assert again.catch_up([feed_dir]) == 5
    assert again.catch_up([feed_dir]) == 0

    feed = spark.read.schema(FEED_SCHEMA).parquet(feed_dir)
    live = apply_changes(order_events(table, feed)).collect()
    got = again.target().collect()
    assert len(got) == 2 * len(live)
    assert {(r["order_id"], r["line_number"]) for r in got} == {
        (r["order_id"], n) for r in live for n in (1, 2)
    }
    stored = spark.read.format("statestore").load(os.path.join(again.state_root, "checkpoint")).where("key.order_id IS NOT NULL")
    assert stored.count() == again.state().select("order_id").distinct().count()  # an order is kept once, not once a line
    columns = again.state().columns
    assert sorted(map(str, again.stored_state().where("order_id IS NOT NULL").select(columns).collect())) == sorted(
        map(str, again.state().collect())
    )


def _bytes_by_file(root):
    paths = (os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names)
    return {path: os.path.getsize(path) for path in paths}


def test_a_small_batch_writes_as_much_on_a_large_table(spark, work):
    written, files = {}, {}
    for rows in (1_000, 100_000):
        feed_dir, root = os.path.join(work, f"feed{rows}"), os.path.join(work, f"a{rows}")
        spark.createDataFrame([], FEED_SCHEMA).write.parquet(feed_dir)
        table = seed_orders(spark, rows)
        a = Consumer(spark, root, ENRICHED_ORDERS, partitions=4)
        a.sync([feed_dir], _snapshot(table), 0)
        before = _bytes_by_file(root)
        spread = table.where(F.col("order_id") % (rows // 100) == 0).withColumn("_change_type", F.lit("delete"))
        _append(feed_dir, spread, 5)
        assert a.catch_up([feed_dir]) == 100
        new = {path: size for path, size in _bytes_by_file(root).items() if path not in before}
        written[rows], files[rows] = sum(new.values()), sum(before.values())
        assert a.target().count() == rows - 100
    assert files[100_000] > 20 * files[1_000] or files[100_000] > 2_000_000
    assert written[100_000] < 1.5 * written[1_000]


def test_runs_stay_few_and_old_ones_go(spark, work):
    feed_dir, root = os.path.join(work, "feed"), os.path.join(work, "a")
    table = seed_orders(spark, 64)
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(feed_dir)
    for version in range(1, 9):
        changed = table.where(F.col("order_id") % 8 == version % 8).withColumn("_change_type", F.lit("update_postimage"))
        _append(feed_dir, changed.withColumn("amount", F.lit(version).cast("decimal(12,2)")), version)
    a = Consumer(spark, root, ENRICHED_ORDERS, partitions=2, max_files_per_trigger=1)
    a.sync([feed_dir], _snapshot(table), 0)
    assert a.committed() > 7
    live = a._target.live(a.committed())
    assert len(live) <= 4 and all(older > newer for (_, older), (_, newer) in zip(live, live[1:]))
    runs = [name for name in os.listdir(a._target.root) if name != "lists"]
    assert len(runs) <= len(live) + 4
    assert sorted(tuple(r) for r in a.target().collect()) == _expected_enriched(spark, table, feed_dir)


class _Stopped(Consumer):
    """A consumer that stops ``when`` a batch's state is being written."""

    when = ""

    def apply_batch(self, changed, batch_id):
        if self.when == "before":
            raise RuntimeError("stopped before the write")
        super().apply_batch(changed, batch_id)
        if self.when == "during":  # the run is in place, and the list that names it is not
            shutil.rmtree(os.path.join(self.state_root, "target", "lists", f"batch={batch_id:012d}"))
        raise RuntimeError("stopped after the write")


@pytest.mark.parametrize("when", ["before", "during", "after"])
def test_state_survives_a_stop_during_its_write(spark, work, when):
    table = seed_orders(spark, 20)
    feed_dir, root = os.path.join(work, "feed"), os.path.join(work, "a")
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(feed_dir)
    Consumer(spark, root, ENRICHED_ORDERS, partitions=3).sync([feed_dir], _snapshot(table), 0)
    _append(feed_dir, _dirty_changes(spark, 4), 4)
    stopped = _Stopped(spark, root, ENRICHED_ORDERS)
    stopped.when = when
    with pytest.raises(Exception):
        stopped.catch_up([feed_dir])
    assert Consumer(spark, root, ENRICHED_ORDERS).target().count() == 20
    again = Consumer(spark, root, ENRICHED_ORDERS)
    assert again.catch_up([feed_dir]) == 5
    assert sorted(tuple(r) for r in again.target().collect()) == _expected_enriched(spark, table, feed_dir)


def test_lost_state_is_noticed_and_rebuilt_from_the_ledger(spark, work):
    table = seed_orders(spark, 20)
    feed_dir, root = os.path.join(work, "feed"), os.path.join(work, "a")
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(feed_dir)
    a = Consumer(spark, root, ENRICHED_ORDERS, partitions=3)
    a.sync([feed_dir], _snapshot(table), 0)
    _append(feed_dir, _dirty_changes(spark, 4), 4)
    a.catch_up([feed_dir])
    lost = glob.glob(os.path.join(a.state_root, "target", "0*"))[0]
    shutil.rmtree(lost)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        a.target()

    a.rebuild_state()
    assert sorted(tuple(r) for r in a.target().collect()) == _expected_enriched(spark, table, feed_dir)
    # Order 14 is deleted at version 4; an insert of version 3 that arrives late doesn't revive it.
    late = table.where("order_id = 14").withColumn("_change_type", F.lit("insert"))
    _append(feed_dir, late, 3)
    _append(feed_dir, _dirty_changes(spark, 6), 6)
    assert Consumer(spark, root, ENRICHED_ORDERS).catch_up([feed_dir]) == 6
    assert a.target().where("order_id = 14").count() == 0
    assert sorted(tuple(r) for r in a.target().collect()) == _expected_enriched(spark, table, feed_dir)
