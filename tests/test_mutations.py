"""Mutations: applying the emitted change rows to the old table gives the new table."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import types as T

from rowtide.functions.changes import COMMIT_VERSION
from rowtide.operators.apply import apply_changes, order_events
from rowtide.sources.tables import ORDER_COLUMNS


def _replay(spark, table, events):
    feed = events.select(*ORDER_COLUMNS, "_change_type", COMMIT_VERSION)
    return apply_changes(order_events(table, feed)).select(*ORDER_COLUMNS)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_split_feed_partitions_every_row(spark):
    from rowtide.operators.audit import split_feed
    from rowtide.sources.tables import FEED_SCHEMA

    # Made-up feed rows: a replayed insert, a post-image without pre-image,
    # a delete for an unknown key, a NULL key and an unknown change type.
    rows = [
        (1, "a", "r", Decimal("1.00"), None, "insert", 1, None),
        (1, "a", "r", Decimal("1.00"), None, "insert", 1, None),
        (1, "a", "r", Decimal("2.00"), None, "update_postimage", 2, None),
        (9, "z", "r", None, None, "delete", 3, None),
        (None, "n", "r", None, None, "insert", 4, None),
        (2, "b", "r", None, None, "merge", 5, None),
        (3, "c", "r", Decimal("3.00"), None, "update_preimage", 6, None),
        (3, "c", "r", Decimal("4.00"), None, "update_postimage", 6, None),
    ]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    source = spark.createDataFrame([(3, "c", "r", Decimal("3.00"), None)], "order_id long, customer string, region string, amount decimal(12,2), order_date date")
    passed, quarantined = split_feed(feed, source)
    reasons = sorted(((r["order_id"], r["_change_type"], r["reason"]) for r in quarantined.collect()), key=repr)
    assert reasons == sorted(
        [
            (1, "insert", "repeat"),
            (1, "update_postimage", "missing_preimage"),
            (2, "merge", "bad_change_type"),
            (9, "delete", "unknown_key_delete"),
            (None, "insert", "null_key"),
        ],
        key=repr,
    )
    kept = sorted((r["order_id"], r["_change_type"], r["_commit_version"]) for r in passed.collect())
    assert kept == [(1, "insert", 1), (3, "update_postimage", 6), (3, "update_preimage", 6)]
