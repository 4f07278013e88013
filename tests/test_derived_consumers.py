"""Consumers that keep histories and totals, and the relayed target, over several runs.

Orders and changes are made up for the tests.
"""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from rowtide.operators import periods
from rowtide.operators.apply import order_events
from rowtide.operators.periods import valid_periods
from rowtide.plans.consumers import first_snapshot
from rowtide.plans.targets import target_changes
from rowtide.sources.tables import FEED_SCHEMA, ORDERS_SCHEMA
from rowtide.streaming.consumer import ORDER_HISTORY, Consumer
from rowtide.streaming.region_totals import RegionTotals


def _orders(spark, *rows):
    return spark.createDataFrame([(i, "Ann", region, Decimal(amount), None) for i, region, amount in rows], ORDERS_SCHEMA)


def _changes(spark, *rows):
    rows = [(i, "Ann", region, None if amount is None else Decimal(amount), None, kind, v, None) for i, region, amount, kind, v in rows]
    return spark.createDataFrame(rows, FEED_SCHEMA).withColumn("_commit_timestamp", F.timestamp_seconds("_commit_version"))


def test_region_totals_follow_moves_deletes_and_replays(spark, work):
    feed = os.path.join(work, "feed")
    source = _orders(spark, (1, "north", "10"), (2, "north", "5"), (3, None, "7"))
    consumer = RegionTotals(spark, os.path.join(work, "totals"), partitions=2)

    def totals():
        consumer.sync([feed], first_snapshot(source), 0)
        return {tuple(r) for r in consumer.totals().collect()}

    _changes(spark, (1, "south", "12", "update_postimage", 5)).write.parquet(feed)
    assert totals() == {("north", 1, Decimal(5)), ("south", 1, Decimal(12)), (None, 1, Decimal(7))}
    late = _changes(spark, (2, "north", "5", "delete", 8), (1, "north", "1", "insert", 3), (4, "south", None, "insert", 9))
    late.write.mode("append").parquet(feed)
    expected = {("south", 2, Decimal(12)), (None, 1, Decimal(7))}
    assert totals() == expected
    last = consumer.committed()
    changed = consumer._target.written(last)
    winner = F.struct(*(c for c in changed.columns if c != "order_id")).alias("winner")
    again = changed.select("order_id", winner).collect()  # as the batch's own files are written anew
    consumer.apply_batch(spark.createDataFrame(again, changed.select("order_id", winner).schema), last)  # the last batch once more
    assert {tuple(r) for r in consumer.totals().collect()} == expected
    consumer.rebuild_state()
    assert {tuple(r) for r in consumer.totals().collect()} == expected


def test_late_event_splits_the_period_it_falls_in(spark, work):
    feed = os.path.join(work, "feed")
    source = _orders(spark, (1, "north", "10"))
    consumer = Consumer(spark, os.path.join(work, "history"), ORDER_HISTORY, partitions=2)

    def drawn():
        consumer.sync([feed], first_snapshot(source), 0)
        rows = valid_periods(consumer.state()).select("amount", "valid_from", "valid_to").collect()
        return sorted((int(a), start, stop) for a, start, stop in rows)

    _changes(spark, (1, "north", "20", "update_postimage", 200_000), (1, "north", "20", "delete", 300_000)).write.parquet(feed)
    assert drawn() == [(10, 0, 200_000), (20, 200_000, 300_000)]
    late = _changes(spark, (1, "north", "15", "update_postimage", 100), (1, "north", "20", "insert", 300_001))
    late.write.mode("append").parquet(feed)
    assert drawn() == [(10, 0, 100), (15, 100, 200_000), (20, 200_000, 300_000), (20, 300_001, None)]
    assert consumer.committed() == 1
    assert not os.path.exists(os.path.join(consumer.state_root, "checkpoint", "state"))  # versions are kept once, in the target


def test_periods_of_hot_orders_are_drawn_piece_by_piece(spark, monkeypatch):
    monkeypatch.setattr(periods, "VERSIONS_AT_A_TIME", 3)
    versions = [(1, v) for v in (0, 2, 3, 4, 11, 12)] + [(2, v) for v in (1, 5, 9)]
    rows = [(k, "c", "north", Decimal(v), None, v, v != 4) for k, v in versions]
    schema = "order_id long, customer string, region string, amount decimal(12,2), order_date date, valid_from long, _live boolean"
    drawn = valid_periods(spark.createDataFrame(rows, schema), 5)
    assert sorted((r.order_id, r.valid_from, r.valid_to) for r in drawn.collect()) == [
        (1, 0, 2), (1, 2, 3), (1, 3, 4), (1, 11, 12), (1, 12, None), (2, 1, 5), (2, 5, 9), (2, 9, None)
    ]


def test_relayed_changes_are_the_net_effect_of_each_batch(spark):
    source = _orders(spark, (1, "north", "10"), (2, "north", "5"))
    feed = _changes(
        spark,
        (1, "north", "11", "update_postimage", 3),
        (1, "north", "12", "update_postimage", 12),
        (1, "north", "11", "update_postimage", 13),  # back to what it was: no change
        (2, "north", "5", "delete", 14),
        (3, "north", "1", "insert", 15),
        (3, "north", "1", "delete", 16),  # gone before the batch ends
    )
    batches = spark.createDataFrame([("a", 0, 10), ("a", 1, 20), ("a", 2, 15)], "consumer string, batch_id long, end_version long")
    rows = target_changes(order_events(source, feed), batches).select("batch_id", "order_id", "change", "amount_with_tax").collect()
    assert sorted(map(tuple, rows)) == [
        (0, 1, "insert", Decimal("12.10")),
        (0, 2, "insert", Decimal("5.50")),
        (1, 2, "delete", Decimal("5.50")),
    ]
