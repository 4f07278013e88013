"""Hot-key safe numbering and binned range matching against brute force."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.operators.ranges import tag_with_ranges
from rowtide.operators.sequence import number_within_keys


def test_numbering_with_a_hot_key(spark):
    # One key holds most rows, so it spans several range partitions.
    rows = [(1, i) for i in range(500)] + [(k, i) for k in range(2, 40) for i in range(3)]
    df = spark.createDataFrame(rows, "k long, v long")
    out = number_within_keys(df, ["k"], [F.col("v").asc()], "seq", partitions=7).collect()
    got = sorted((r["k"], r["v"], r["seq"]) for r in out)
    want = sorted((k, v, v + 1) for k, v in rows)
    assert got == want


def test_numbering_without_keys_is_global(spark):
    rows = [(i * 7 % 101,) for i in range(101)]
    df = spark.createDataFrame(rows, "v long")
    out = number_within_keys(df, [], [F.col("v").desc()], "pos", partitions=5).collect()
    assert sorted((r["v"], r["pos"]) for r in out) == [(v, 101 - v) for v in range(101)]


def test_range_tagging_matches_nested_loop(spark):
    points = spark.createDataFrame([(v,) for v in range(0, 300, 3)], "version long")
    ranges_rows = [("a", 1, 0, 10), ("a", 2, 10, 100), ("b", 1, 5, 6), ("b", 2, 50, 260), ("c", 1, 200, None)]
    schema = T.StructType(
        [
            T.StructField("who", T.StringType()),
            T.StructField("n", T.LongType()),
            T.StructField("lo", T.LongType()),
            T.StructField("hi", T.LongType()),
        ]
    )
    ranges = spark.createDataFrame(ranges_rows, schema)
    got = sorted(
        (r["version"], r["who"], r["n"])
        for r in tag_with_ranges(points, ranges, "version", "lo", "hi", ["who", "n"], bin_width=16).collect()
    )
    top = 297
    want = sorted(
        (v, w, n)
        for v in range(0, 300, 3)
        for w, n, lo, hi in ranges_rows
        if lo < v <= (hi if hi is not None else top)
    )
    assert got == want


def test_expand_counts_spreads_a_large_count(spark):
    from rowtide.operators.audit import expand_counts

    df = spark.createDataFrame([("a", 2500), ("b", 1), ("c", 7)], "k string, n long")
    out = expand_counts(df, "n", chunk=1000)
    assert out.columns == ["k"]
    got = {}
    for r in out.collect():
        got[r["k"]] = got.get(r["k"], 0) + 1
    assert got == {"a": 2500, "b": 1, "c": 7}
