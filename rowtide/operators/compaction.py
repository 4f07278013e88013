"""Compaction of a change feed below a version that every consumer has passed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.changes import CHANGE_TYPE, COMMIT_VERSION, INSERT, KNOWN_CHANGE_TYPES, is_applicable
from rowtide.operators.apply import ORDER_KEY, ORDER_TIE_BREAK, latest_per_key


def compact_changes(feed: DataFrame, horizon: int | None) -> DataFrame:
    """One event per order up to ``horizon``, tombstones included, and every event above it.

    The event kept is the one that decides the order's state, so the state at any
    version from the horizon on stays as it was.  A delete stays even where the
    feed has no insert, as the first snapshot may still hold the order.  Events
    with a NULL key or an unknown change type all stay, for consumers to set
    aside.  Without a horizon nothing is removed.
    """
    if horizon is None:
        return feed
    v = F.col(COMMIT_VERSION)
    known = F.coalesce(F.col(CHANGE_TYPE).isin(*KNOWN_CHANGE_TYPES), F.lit(False))
    kept = feed.where((v > horizon) | F.col("order_id").isNull() | ~known)
    old = feed.where((v <= horizon) & is_applicable(ORDER_KEY)).withColumn("_insert", F.col(CHANGE_TYPE) == INSERT)
    newest = latest_per_key(old, ORDER_KEY, COMMIT_VERSION, (*ORDER_TIE_BREAK, "_insert"))
    return kept.unionByName(newest.select(*feed.columns))


def safe_horizon(batches: DataFrame) -> int | None:
    """The smallest version up to which every consumer in ``batches`` has read (None without consumers).

    A consumer that has committed nothing stands where its first batch starts.
    """
    position = F.coalesce(F.max("end_version"), F.min("start_version")).alias("position")
    return batches.groupBy("consumer").agg(position).agg(F.min("position")).first()[0]
