"""Periods in which each state of a key held: slowly changing dimension type 2."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.sources.tables import PAYLOAD_COLUMNS

#: Versions of a hot order that one task puts in order.
VERSIONS_AT_A_TIME = 1 << 16


def valid_periods(states: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per live state of an order, open until the order's next version.

    ``states`` has one row per ``order_id`` and ``valid_from``, deletes included
    (``_live`` false); those close a period and open none.  They are dealt into
    ``parts`` (by default as many as the session has).  A hot order is put in
    order piece by piece, and a piece's last period ends where the next begins.
    """
    hot = states.groupBy("order_id").count().where(F.col("count") > VERSIONS_AT_A_TIME)
    states = states.join(F.broadcast(hot.select("order_id", F.lit(True).alias("_hot"))), "order_id", "left")
    piece = F.when(F.col("_hot"), F.floor(F.col("valid_from") / VERSIONS_AT_A_TIME)).otherwise(0)
    states = states.withColumn("_piece", piece)
    later = Window.partitionBy("order_id").orderBy("_piece")
    pieces = states.where("_hot").groupBy("order_id", "_piece").agg(F.min("valid_from").alias("_first"))
    pieces = pieces.select("order_id", "_piece", F.lead("_first").over(later).alias("_next"))
    if parts:
        states = states.repartition(parts, "order_id", "_piece")
    within = Window.partitionBy("order_id", "_piece").orderBy("valid_from")
    states = states.withColumn("_end", F.lead("valid_from").over(within)).where("_live")
    return states.join(pieces, ["order_id", "_piece"], "left").select(
        "order_id", *PAYLOAD_COLUMNS, "valid_from", F.coalesce("_end", "_next").alias("valid_to")
    )
