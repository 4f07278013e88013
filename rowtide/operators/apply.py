"""Applying change events to keyed state: slowly changing dimension type 1.

``apply_changes`` is the batch answer (latest live row per key);
``merge_changes`` is the same fold done incrementally, one batch at a time,
over a state that keeps each key's last version and a tombstone for deleted
keys so that an older insert arriving late never revives a deleted key.

Both rank first and filter deletes second: dropping deletes before ranking
would bring back the row the delete removed.

Plan shape: one ``groupBy(keys).agg(max(struct))``.  Spark runs it as a
partial aggregate on every map task, a shuffle on the keys, and a final
aggregate, so a hot key (one order updated every second all year) is reduced
to one row per map task before it is shuffled.  No window, no sort of the
whole feed, no collect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.changes import (
    CHANGE_COLUMNS,
    CHANGE_TYPE,
    COMMIT_VERSION,
    INSERT,
    is_applicable,
    winner_struct,
)
from rowtide.sources.tables import PAYLOAD_COLUMNS

ORDER_KEY = ("order_id",)
# Version marker for "the newest state", as opposed to None: "no state yet".
LATEST = "latest"
# Tie-break columns after version and the delete rule, greatest first.
ORDER_TIE_BREAK = ("amount", "customer", "region", "order_date")

_W = "_winner"


def latest_per_key(
    events: DataFrame,
    keys: Sequence[str] = ORDER_KEY,
    sequence_by: str = COMMIT_VERSION,
    tie_break: Sequence[str] = ORDER_TIE_BREAK,
    delete_when: Column | None = None,
) -> DataFrame:
    """The winning event per key, deletes included (tombstones).

    Returns the keys, every other input column of the winner, and ``_live``
    (False when the winner is a delete).
    """
    carry = [c for c in events.columns if c not in keys]
    w = winner_struct(sequence_by, tie_break, carry, delete_when)
    agg = events.groupBy(*keys).agg(F.max(w).alias(_W))
    return agg.select(*keys, f"{_W}.*")


def _check_keys(events: DataFrame, keys: Sequence[str], sequence_by: str) -> DataFrame:
    """Fail the job on a NULL key or sequence among applicable events."""
    bad = F.lit(False)
    for c in (*keys, sequence_by):
        bad = bad | F.col(c).isNull()
    # A filter, not a projected column: Catalyst never prunes a predicate.
    return events.where(
        F.when(bad, F.raise_error(F.lit("NULL key or sequence in change events"))).otherwise(
            F.lit(True)
        )
    )


def apply_changes(
    changes: DataFrame,
    keys: Sequence[str] = ORDER_KEY,
    sequence_by: str = COMMIT_VERSION,
    tie_break: Sequence[str] = ORDER_TIE_BREAK,
    delete_when: Column | None = None,
    except_columns: Sequence[str] = CHANGE_COLUMNS,
    strict: bool = False,
) -> DataFrame:
    """Latest live row per key from a set of change events (SCD type 1).

    ``changes`` must already hold only applicable events (no pre-images).
    With ``strict`` a NULL key or sequence raises instead of being grouped.
    """
    if strict:
        changes = _check_keys(changes, keys, sequence_by)
    won = latest_per_key(changes, keys, sequence_by, tie_break, delete_when)
    keep = [c for c in won.columns if c != "_live" and c not in except_columns]
    return won.where(F.col("_live")).select(*keep)


def source_events(source: DataFrame) -> DataFrame:
    """The version-0 keyed table as applicable insert events (NULL keys dropped)."""
    snap = source.select(
        "order_id",
        *PAYLOAD_COLUMNS,
        F.lit(INSERT).alias(CHANGE_TYPE),
        F.lit(0).cast("bigint").alias(COMMIT_VERSION),
    )
    return snap.where(is_applicable(ORDER_KEY))


def order_events(source: DataFrame, feed: DataFrame, through: int | Column | None = None) -> DataFrame:
    """Applicable order events: the version-0 table as inserts plus the feed.

    Drops NULL keys, unknown change types and pre-images.  ``through`` keeps
    only feed events at or below a version.
    """
    snap = source_events(source)
    ev = feed.select("order_id", *PAYLOAD_COLUMNS, CHANGE_TYPE, COMMIT_VERSION)
    if through is not None:
        bound = through if isinstance(through, Column) else F.lit(through)
        ev = ev.where(F.col(COMMIT_VERSION) <= bound)
    return snap.unionByName(ev).where(is_applicable(ORDER_KEY))


def orders_state(source: DataFrame, feed: DataFrame, through: int | Column | None = None) -> DataFrame:
    """Winner per order with tombstones: ``order_id``, payload, version, ``_live``."""
    return latest_per_key(order_events(source, feed, through))


def orders_as_of(source: DataFrame, feed: DataFrame, through: int | Column | None = None) -> DataFrame:
    """Live orders as they stood at a version (all of the feed when ``through`` is None)."""
    st = orders_state(source, feed, through)
    return st.where(F.col("_live")).select("order_id", *PAYLOAD_COLUMNS)


def orders_states_at(
    source: DataFrame, feed: DataFrame, versions: dict[str, int | Column | str | None]
) -> DataFrame:
    """Live-or-absent state of every order at several versions in one pass.

    For each ``name -> version`` the result has a struct column ``name`` with
    the winner at that version (NULL when the order had no event yet) and its
    ``_live`` flag.  ``LATEST`` asks for the newest state; ``None`` (a
    consumer that has committed nothing) gives no state at all.  One
    aggregate computes all of them: one scan and one shuffle of the feed
    however many versions are asked for.
    """
    events = order_events(source, feed)
    carry = [c for c in events.columns if c != "order_id"]
    w = winner_struct(COMMIT_VERSION, ORDER_TIE_BREAK, carry)
    aggs = []
    for name, v in versions.items():
        if isinstance(v, str) and v == LATEST:
            aggs.append(F.max(w).alias(name))
        elif v is None:
            aggs.append(F.max(F.when(F.lit(False), w)).alias(name))
        else:
            bound = v if isinstance(v, Column) else F.lit(v)
            aggs.append(F.max(F.when(F.col(COMMIT_VERSION) <= bound, w)).alias(name))
    return events.groupBy("order_id").agg(*aggs)


def is_live(state_col: str) -> Column:
    """True when a state struct column holds a live (non-delete) winner."""
    return F.coalesce(F.col(f"{state_col}._live"), F.lit(False))


def merge_changes(
    state: DataFrame,
    batch: DataFrame,
    keys: Sequence[str] = ORDER_KEY,
    sequence_by: str = COMMIT_VERSION,
    tie_break: Sequence[str] = ORDER_TIE_BREAK,
    delete_when: Column | None = None,
) -> DataFrame:
    """Fold one batch of applicable events into tombstone state.

    ``state`` has the columns of ``latest_per_key`` (keys, payload, change
    columns, ``_live``); ``batch`` holds events with the same columns but no
    ``_live``.  Keys the batch does not touch pass through without being
    re-ranked; touched keys are re-ranked over their old state row and the
    batch.  Folding any batching, order or replay of a feed gives the same
    state, because the winner rule is a total order and ``max`` is
    associative, commutative and idempotent.

    The touched-key semi and anti joins are shuffle joins that adaptive query
    execution turns into broadcast joins at runtime when the batch's key set
    is measured to be small, which is the common case for a change batch.
    """
    touched = batch.select(*keys).distinct()
    untouched = state.join(touched, list(keys), "left_anti")
    old = state.join(touched, list(keys), "left_semi").drop("_live")
    reranked = latest_per_key(
        old.unionByName(batch.select(*old.columns)), keys, sequence_by, tie_break, delete_when
    )
    return untouched.unionByName(reranked.select(*untouched.columns))


def empty_state_like(events: DataFrame) -> DataFrame:
    """An empty tombstone state with the columns ``merge_changes`` expects."""
    return events.limit(0).withColumn("_live", F.lit(True))
