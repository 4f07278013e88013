"""Records dealt into shards of equal size by sampled splitters."""

from __future__ import annotations

from heapq import heapreplace
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.staging import stage

#: Ranges for each shard, and key samples drawn for each range.
RANGES, SAMPLES = 8, 16
#: Rows above this part of a shard are dealt singly; a shard has room for fewer than its inverse.
LARGE = 1 / 64


def _deal(sizes: list[int], shards: int, total: int) -> tuple[list[int], list[int]]:
    """Shard of each large row, the largest first into the emptiest, and where each shard's other rows begin."""
    filled, out = [(0, i) for i in range(shards)], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        held, out[i] = filled[0]
        heapreplace(filled, (held + sizes[i], out[i]))
    held = [x for x, _ in sorted(filled, key=lambda x: x[1])]
    # The level to which the other rows fill the shards.
    level, rest, order = 0, total - sum(sizes), sorted(held)
    for i in range(shards):
        level = (sum(order[: i + 1]) + rest) / (i + 1)
        if i + 1 == shards or level <= order[i + 1]:
            break
    return out, [int(x) for x in accumulate((max(0, level - h) for h in held), initial=0)][:-1]


def _last_at_most(sorted_values: str, value: F.Column, n: int) -> F.Column:
    """How many of ``n`` sorted array elements are at most ``value``, by binary search."""
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(max(n, 1).bit_length()))))
    return F.reduce(
        steps,
        F.lit(0),
        lambda at, step: F.when(F.get(sorted_values, at + step - 1) <= value, at + step).otherwise(at),
    )


def shard_by_size(rows: DataFrame, key: str, size: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    ``key`` names the column whose order the shards follow and ``size`` one with
    each row's size (NULL or negative: 0).  Sizes of shards differ by a few
    hundredths unless single rows are larger than a shard.  A shard holds
    neighbouring keys, except for rows above ``LARGE`` of a shard, and where a
    range of keys is too large for one shard: that is subdivided, between rows of
    one key if need be.  Other columns pass through; columns named ``shard`` and
    ``slot`` are replaced.

    Large rows are dealt first, of which there are at most ``shards / LARGE``.
    For the others, keys are sampled in proportion to size.  Their quantiles
    split the rows into ranges, whose total sizes place them on one line, of
    which each shard gets the part that it has room for.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = stage(
        rows.select(
            F.struct(*names).alias("record"),
            F.struct(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row")).alias("place"),
            F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0)).alias("bytes"),
        ),
        "records",
    )
    # Rows without size still need room on the line.
    rows = rows.withColumn("bytes", F.col("bytes") + 1).withColumn("task", F.shiftright("place.row", 33))
    total = rows.agg(F.sum("bytes")).first()[0] or 1

    is_large = F.col("bytes") > max(total * LARGE / shards, 1)
    large = rows.where(is_large).select("place.row", "bytes").orderBy("row").collect()
    dealt, begins = _deal([r.bytes for r in large], shards, total)
    inner = rows.where(~is_large)

    n = RANGES * shards
    draw = (F.pmod(F.xxhash64("place.row"), F.lit(1 << 40)) + 0.5) / (1 << 40)
    sample = inner.where(draw * total < F.col("bytes") * n * SAMPLES).select("place")
    splitters = sample.agg(F.sort_array(F.collect_list("place")).alias("keys")).selectExpr(
        f"transform(filter(sequence(1, {n - 1}), i -> size(keys) > 0), i -> keys[int(i * size(keys) DIV {n})]) AS splitters"
    )
    ranged = inner.crossJoin(F.broadcast(splitters))
    ranged = ranged.withColumn("range", _last_at_most("splitters", F.col("place"), n)).drop("splitters")

    parts = ranged.groupBy("range", "task").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
    in_range = Window.partitionBy("range").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranges = parts.groupBy("range").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
    on_line = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # RANGES * shards rows

    def before(column: str, window) -> F.Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    ranges = ranges.select("range", before("bytes", on_line).alias("range_bytes"), before("n", on_line).alias("range_n"))
    parts = parts.select("range", "task", before("bytes", in_range).alias("b"), before("n", in_range).alias("c")).join(
        ranges, "range"
    )
    parts = parts.select("range", "task", F.expr("b + range_bytes").alias("b"), F.expr("c + range_n").alias("c"))
    own = Window.partitionBy("range", "task").orderBy("place.row").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.select("*", before("bytes", own).alias("own_b"), F.count("*").over(own).alias("own_n")).join(
        parts, ["range", "task"]
    )
    placed = placed.withColumn("begins", F.array(*map(F.lit, begins)).cast("array<long>")).select(
        "record",
        (_last_at_most("begins", F.expr("b + own_b"), shards) - 1).alias("shard"),
        F.expr("c + own_n").alias("at"),
    )
    placed = stage(placed, "shards")
    counts = placed.groupBy("shard").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    order = [dealt[:i].count(s) for i, s in enumerate(dealt)]
    singles = rows.sparkSession.createDataFrame(
        [(r.row, s, i) for r, s, i in zip(large, dealt, order)], "row long, shard int, at long"
    )
    singles = rows.where(is_large).select("record", "place.row").join(F.broadcast(singles), "row")
    return (
        placed.join(F.broadcast(counts), "shard")
        .select("record.*", "shard", F.expr("at - first").alias("slot"))
        .union(
            singles.join(F.broadcast(counts), "shard", "left").select(
                "record.*", "shard", F.expr("at + coalesce(n, 0)").alias("slot")
            )
        )
    )
