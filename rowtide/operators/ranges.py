"""Matching versions to version ranges such as ``(start_version, end_version]``.

A consumer's batches, or the rounds between resets, are ranges of commit
versions.  Tagging every feed row with the ranges that contain it is a range
join, which Spark would run as a nested loop.  Here it is an equi-join on a
version bin: each range is exploded into the bins of width ``bin_width`` it
overlaps, each version falls in exactly one bin, and the exact bounds are
checked after the join.  A second key deals the rows of a busy bin over several
tasks; each of them gets the bin's ranges.  Adaptive execution broadcasts the
ranges where it measures them to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BIN_WIDTH = 1 << 16
# Tasks that share the rows of one bin.
BIN_PARTS = 8

_BIN = "_version_bin"
_PART = "_bin_part"


def tag_with_ranges(
    points: DataFrame,
    ranges: DataFrame,
    version_col: str,
    lo_col: str,
    hi_col: str,
    keep: Sequence[str],
    bin_width: int = DEFAULT_BIN_WIDTH,
) -> DataFrame:
    """Rows of ``points`` joined to every range with ``lo < version <= hi``.

    ``hi`` may be NULL for an open-ended range; it is then bounded by the
    largest version among ``points``.  ``keep`` names the range columns to
    carry into the result.
    """
    if ranges.where(F.col(hi_col).isNull()).limit(1).count() > 0:
        # Only an open-ended range needs the largest version among the points.
        top = points.agg(F.max(version_col)).first()[0]
        bounded = ranges.withColumn("_hi", F.coalesce(F.col(hi_col), F.lit(top).cast("bigint")))
    else:
        bounded = ranges.withColumn("_hi", F.col(hi_col))
    lo_bin = F.floor((F.col(lo_col) + 1) / bin_width)
    hi_bin = F.floor(F.col("_hi") / bin_width)
    exploded = (
        bounded.where(F.col("_hi") > F.col(lo_col))
        .select(
            *keep,
            F.col(lo_col).alias("_lo"),
            "_hi",
            F.explode(F.sequence(lo_bin, hi_bin)).alias(_BIN),
        )
        .withColumn(_PART, F.explode(F.sequence(F.lit(0), F.lit(BIN_PARTS - 1)).cast("array<bigint>")))
    )
    tagged = points.withColumn(_BIN, F.floor(F.col(version_col) / bin_width)).withColumn(
        _PART, F.pmod(F.xxhash64(*points.columns), F.lit(BIN_PARTS).cast("bigint"))
    )
    return (
        tagged.join(exploded, [_BIN, _PART])
        .where((F.col(version_col) > F.col("_lo")) & (F.col(version_col) <= F.col("_hi")))
        .drop(_BIN, _PART, "_lo", "_hi")
    )
