"""The one-pass fold along committed batches equals folding them one by one."""

from __future__ import annotations

import datetime
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from rowtide.functions.changes import is_applicable
from rowtide.operators.apply import ORDER_KEY, latest_per_key, merge_changes, source_events
from rowtide.plans.consumers import merge_changes_along_batches
from rowtide.sources.tables import CONSUMER_BATCHES_SCHEMA, FEED_SCHEMA, ORDERS_SCHEMA, PAYLOAD_COLUMNS

DAY = datetime.date(2026, 1, 1)
TS = datetime.datetime(2026, 1, 2, tzinfo=datetime.timezone.utc)


def _tables(spark, folder):
    # Made-up orders, changes and consumer batches for the test.
    rnd = random.Random(7)
    source = [(k, f"c{k}", "NSW", Decimal(k), DAY) for k in range(1, 9)]
    changes = []
    for v in range(1, 60):
        k = rnd.randint(1, 10)
        kind = rnd.choice(["insert", "update_postimage", "delete", "update_preimage"])
        changes.append((k, f"c{k}", rnd.choice(["VIC", None]), Decimal(rnd.randint(1, 9)), DAY, kind, v, TS))
    changes.append((None, "x", "WA", Decimal(1), DAY, "insert", 30, TS))
    changes.append((3, "x", "WA", Decimal(1), DAY, "upsert", 31, TS))
    batches = [
        ("fold", 1, 0, 10, TS), ("fold", 2, 10, 25, TS), ("fold", 2, 10, 25, TS),
        ("fold", 3, 30, 45, TS), ("fold", 4, 40, 50, TS), ("fold", 5, 50, None, None),
        ("other", 1, 0, 59, TS),
    ]
    spark.createDataFrame(source, ORDERS_SCHEMA).write.parquet(os.path.join(folder, "source_orders.parquet"))
    spark.createDataFrame(changes, FEED_SCHEMA).write.parquet(os.path.join(folder, "order_changes.parquet"))
    spark.createDataFrame(batches, CONSUMER_BATCHES_SCHEMA).write.parquet(
        os.path.join(folder, "consumer_batches.parquet")
    )
    return source, changes, batches


def test_one_pass_fold_matches_sequential_fold(spark, work):
    folder = os.path.join(work, "tables")
    _tables(spark, folder)
    got = sorted(tuple(r) for r in merge_changes_along_batches(spark, folder, "fold", os.path.join(work, "run")).collect())

    source = spark.read.parquet(os.path.join(folder, "source_orders.parquet"))
    feed = spark.read.parquet(os.path.join(folder, "order_changes.parquet"))
    events = feed.where(is_applicable(ORDER_KEY)).select("order_id", *PAYLOAD_COLUMNS, "_change_type", "_commit_version")
    state = latest_per_key(source_events(source))
    for lo, hi in [(0, 10), (10, 25), (10, 25), (30, 45), (40, 50)]:
        batch = events.where((F.col("_commit_version") > lo) & (F.col("_commit_version") <= hi))
        state = merge_changes(state, batch.select(*[c for c in state.columns if c != "_live"]))
    want = sorted(
        tuple(r) for r in state.where("_live").select("order_id", *PAYLOAD_COLUMNS).collect()
    )
    assert got == want
    assert len(want) > 0
