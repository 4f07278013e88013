"""Consecutive numbering of rows within keys, safe for hot keys.

``row_number().over(Window.partitionBy(keys).orderBy(...))`` sends every row
of a key to one task; a key holding a third of the data then runs in one task
and may not fit in it.  ``number_within_keys`` gives the same numbers without
that bottleneck:

1. range-partition the rows on ``keys + order`` so a hot key is spread over
   many partitions, each holding a contiguous run of its rows, and write them
   once with their partition: range bounds are sampled, so a second evaluation
   could split the rows elsewhere;
2. number rows inside each (partition, key) piece with a window partitioned
   by both, whose pieces are no larger than one range partition;
3. count each piece and, for the few keys that span several partitions (at
   most one per partition boundary), add the counts of the earlier pieces.
   That offset table is bounded by the number of partitions, so broadcasting
   it is safe however large the data grows.

Running totals of columns are made the same way.  With no keys it numbers the whole DataFrame consecutively in order, again
without moving all rows into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.session import shuffle_partitions, written_once

_PID = "_piece_partition"
_LOCAL = "_piece_row"


def number_within_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    name: str = "seq",
    partitions: int | None = None,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Adds ``name``: 1, 2, ... per key in ``order_by`` order.

    ``totals`` names columns to add that hold another column's sum up to and
    including the row; NULL counts as nothing.

    ``order_by`` should break every tie for the numbers to be reproducible,
    and key values must not be NULL (offsets are joined on the keys).
    """
    keys, totals = list(keys), dict(totals or {})
    n = partitions or shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(n, *[F.col(k) for k in keys], *order_by)
    tagged = written_once(ranged.withColumn(_PID, F.spark_partition_id()), "numbered_rows")
    piece = Window.partitionBy(_PID, *keys).orderBy(*order_by)
    local = tagged.withColumn(_LOCAL, F.row_number().over(piece))
    upto = piece.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = local.withColumns({t: F.sum(c).over(upto) for t, c in totals.items()})

    counts = tagged.groupBy(_PID, *keys).agg(
        F.count("*").alias("_piece_rows"), *(F.sum(c).alias(f"_piece_{t}") for t, c in totals.items())
    )
    if keys:
        spread = counts.groupBy(*keys).agg(F.count("*").alias("_pieces")).where(
            F.col("_pieces") > 1
        )
        counts = counts.join(spread.select(*keys), keys, "left_semi")
        before = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(
            Window.unboundedPreceding, -1
        )
    else:
        before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    earlier = {t: f"_offset_{t}" for t in totals}
    offsets = counts.select(
        _PID,
        *keys,
        F.coalesce(F.sum("_piece_rows").over(before), F.lit(0)).alias("_offset"),
        *(F.sum(f"_piece_{t}").over(before).alias(o) for t, o in earlier.items()),
    )

    joined = local.join(F.broadcast(offsets), [_PID, *keys], "left")
    return joined.withColumns(
        {name: (F.col(_LOCAL) + F.coalesce(F.col("_offset"), F.lit(0))).cast("bigint")}
        | {t: F.coalesce(t, F.lit(0)) + F.coalesce(o, F.lit(0)) for t, o in earlier.items()}
    ).drop(_PID, _LOCAL, "_offset", *earlier.values())
