"""Differences of two tables from their sketches, on small tables that the test damages."""

from __future__ import annotations

from collections import Counter

from rowtide.operators import sketch as sk

KEYS, VALUES = ("order_id", "line"), ("name", "amount")
SCHEMA = "order_id long, line long, name string, amount double"


def _found(spark, a, b, width):
    sides = [sk.sketch(spark.createDataFrame(rows, SCHEMA), KEYS, VALUES, width) for rows in (a, b)]
    return sk.differences(*sides, KEYS, width)


def test_lists_removed_added_altered_and_repeated_rows(spark):
    table = [(4_000_000_000_000 + i // 2, i % 2, f"n{i}", None if i % 5 else i / 4) for i in range(4000)] + [(-7, -1, None, None)]
    damaged = table[100:]  # 100 rows lost
    damaged[0] = (*damaged[0][:2], None, damaged[0][3])
    damaged[1] = (*damaged[1][:3], 99.5)
    damaged += [table[500]] * 3 + [(1, 1, "new", 0.0), table[-1]]
    expected = Counter()
    for rows, sign in ((table, 1), (damaged, -1)):
        for row in rows:
            expected[row] += sign
    got = _found(spark, table, damaged, 128)
    assert Counter(got) == Counter((*row[:2], n) for row, n in expected.items() if n)
    assert _found(spark, table, table[::-1], 8) == []
    assert _found(spark, [], [], 8) == []


def test_says_so_when_there_are_too_many(spark):
    assert _found(spark, [(i, 1, "x", 1.0) for i in range(500)], [], 16) is None


def test_rows_that_mix_to_the_same_value_are_told_apart(spark):
    low = 1_000_000_007
    twin = (1 << 31) + (low - pow(48271, -1, sk.PRIME)) % sk.PRIME
    others = [(i, 1, "x", 1.0) for i in range(12)]
    got = _found(spark, [(low, 1, "x", 1.0), *others], [(twin, 1, "x", 1.0)], 16)
    assert Counter(got) == Counter([(low, 1, 1), (twin, 1, -1), *((i, 1, 1) for i in range(12))])
