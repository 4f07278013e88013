"""Sources: fixed-schema tables, feed reads by version and time, the seed."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from rowtide.functions.times import utc_instant
from rowtide.sources.feed import changes_since, ensure_table, expire_changes, latest_version, write_feed
from rowtide.sources.seed import seed_orders
from rowtide.sources.tables import FEED_SCHEMA, ORDERS_SCHEMA


def test_ensure_table_creates_once_and_never_replaces(spark, work):
    path = os.path.join(work, "orders")
    assert ensure_table(spark, path, ORDERS_SCHEMA).count() == 0
    seed_orders(spark, 5).write.mode("append").parquet(path)
    again = ensure_table(spark, path, ORDERS_SCHEMA)
    assert again.count() == 5
    assert again.schema == ORDERS_SCHEMA


def test_seed_values(spark):
    rows = {r["order_id"]: r for r in seed_orders(spark, 1000).collect()}
    assert len(rows) == 1000
    r42 = rows[42]
    assert (r42["customer"], r42["region"], r42["amount"], str(r42["order_date"])) == (
        "Customer 042", "VIC", Decimal("35.17"), "2026-01-12"
    )
    r1000 = rows[1000]
    assert (r1000["customer"], r1000["region"], r1000["amount"]) == ("Customer 100", "WA", Decimal("95.63"))


def test_version_and_time_reads(spark, work):
    path = os.path.join(work, "feed")
    rows = [
        (1, "a", "r", Decimal("1.00"), None, "insert", v, None) for v in (3, 1, 7, 5)
    ]
    df = spark.createDataFrame(rows, FEED_SCHEMA).withColumn(
        "_commit_timestamp", F.timestamp_seconds(F.lit(1767225600) + F.col("_commit_version") * 86400)
    )
    write_feed(df, path, files=2)
    feed = spark.read.schema(FEED_SCHEMA).parquet(path)
    assert latest_version(feed).first()[0] == 7
    assert sorted(r["_commit_version"] for r in changes_since(feed, 3).collect()) == [5, 7]
    kept = expire_changes(feed, utc_instant("2026-01-10 00:00:00"), days=5)
    assert sorted(r["_commit_version"] for r in kept.collect()) == [5, 7]
