"""Type 1 apply: the batch answer, the incremental fold and their agreement.

Events are small rows built here; the brute-force check sorts each key's
events in Python.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.operators.apply import apply_changes, empty_state_like, merge_changes

SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("order_date", T.DateType()),
        T.StructField("_change_type", T.StringType()),
        T.StructField("_commit_version", T.LongType()),
    ]
)
DAY = datetime.date(2026, 1, 1)


def ev(key, change, version, amount="1.00", customer="c", region="r"):
    amt = None if amount is None else Decimal(amount)
    return (key, customer, region, amt, DAY, change, version)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def live(spark, rows):
    df = apply_changes(frame(spark, rows), except_columns=("_change_type",))
    return {r["order_id"]: r for r in df.collect()}


def fold(spark, batches):
    state = empty_state_like(frame(spark, []))
    for b in batches:
        state = merge_changes(state, frame(spark, b))
    return {r["order_id"]: r for r in state.where(F.col("_live")).collect()}


def brute_force(rows):
    """Winner per key by version, non-delete over delete, then values (NULL lowest)."""

    def low(v):
        return (0,) if v is None else (1, v)

    best = {}
    for r in rows:
        key = (r[6], r[5] != "delete", low(r[3]), low(r[1]), low(r[2]), low(r[4]))
        if r[0] not in best or key > best[r[0]][0]:
            best[r[0]] = (key, r)
    return {k: v[1] for k, v in best.items() if v[1][5] != "delete"}


# Each case is a list of batches of events for key 1, and the expected live
# version (None when absent).
EDGE_CASES = [
    ([[ev(1, "insert", 1), ev(1, "delete", 2)]], None),
    ([[ev(1, "insert", 1)], [ev(1, "delete", 2)], [ev(1, "insert", 3)]], 3),
    ([[ev(1, "delete", 2)], [ev(1, "insert", 1)]], None),
    ([[ev(1, "insert", 3)], [ev(1, "delete", 2)]], 3),
    ([[ev(1, "delete", 2), ev(1, "insert", 2, "5.00")]], 2),
    ([[ev(1, "insert", 1)], [ev(1, "update_postimage", 2, "9.00")]], 2),
]


@pytest.mark.parametrize("batches,version", EDGE_CASES)
def test_edge_cases_batch_and_fold(spark, batches, version):
    flat = [e for b in batches for e in b]
    for result in (live(spark, flat), fold(spark, batches)):
        if version is None:
            assert 1 not in result
        else:
            assert result[1]["_commit_version"] == version


def test_replay_and_empty_batch_change_nothing(spark):
    b1 = [ev(1, "insert", 1), ev(2, "insert", 1, "2.00")]
    b2 = [ev(1, "delete", 3), ev(2, "update_postimage", 2, "3.00")]
    once = fold(spark, [b1, b2])
    again = fold(spark, [b1, b2, b2, [], b1])
    assert {k: tuple(v) for k, v in once.items()} == {k: tuple(v) for k, v in again.items()}


def test_null_amount_row_is_kept(spark):
    result = live(spark, [ev(1, "insert", 1, None)])
    assert result[1]["amount"] is None


def test_null_key_or_sequence_raises_in_strict_mode(spark):
    rows = [ev(None, "insert", 1), ev(1, "insert", None)]
    for bad in rows:
        with pytest.raises(Exception):
            apply_changes(frame(spark, [bad]), strict=True).collect()


def test_delete_for_unseen_key_leaves_nothing(spark):
    assert live(spark, [ev(7, "delete", 4)]) == {}


event = st.tuples(
    st.integers(1, 4),
    st.sampled_from(["insert", "update_postimage", "delete"]),
    st.integers(1, 5),
    st.sampled_from([None, "1.00", "2.50", "-0.05"]),
    st.sampled_from([None, "a", "b"]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    events=st.lists(event, min_size=1, max_size=12),
    cuts=st.lists(st.integers(0, 12), max_size=3),
    replay=st.booleans(),
)
def test_fold_equals_batch_equals_brute_force(spark, events, cuts, replay):
    rows = [ev(k, c, v, a, cust) for k, c, v, a, cust in events]
    bounds = sorted({min(c, len(rows)) for c in cuts} | {0, len(rows)})
    batches = [rows[a:b] for a, b in zip(bounds, bounds[1:])]
    batches = list(reversed(batches))
    if replay and batches:
        batches.append(batches[0])
    want = {k: tuple(v) for k, v in brute_force(rows).items()}
    got_batch = {k: (r["order_id"], r["customer"], r["region"], r["amount"], r["order_date"])
                 for k, r in live(spark, rows).items()}
    assert got_batch == {k: v[:5] for k, v in want.items()}
    got_fold = {k: (r["order_id"], r["customer"], r["region"], r["amount"], r["order_date"],
                    r["_change_type"], r["_commit_version"]) for k, r in fold(spark, batches).items()}
    assert {k: v[:5] + (v[6],) for k, v in got_fold.items()} == {k: v[:5] + (v[6],) for k, v in want.items()}


def test_states_at_several_versions_in_one_pass(spark):
    from rowtide.operators.apply import LATEST, is_live, orders_states_at

    source = spark.createDataFrame(
        [(1, "c", "r", Decimal("1.00"), DAY), (2, "c", "r", Decimal("2.00"), DAY)],
        "order_id long, customer string, region string, amount decimal(12,2), order_date date",
    )
    feed = frame(spark, [ev(1, "delete", 5), ev(3, "insert", 7)])
    st = orders_states_at(source, feed, {"now": LATEST, "at6": 6, "none": None})
    got = {
        r["order_id"]: (r["now_live"], r["at6_live"], r["none_live"])
        for r in st.select(
            "order_id",
            is_live("now").alias("now_live"),
            is_live("at6").alias("at6_live"),
            is_live("none").alias("none_live"),
        ).collect()
    }
    assert got == {1: (False, False, False), 2: (True, True, False), 3: (True, False, False)}
