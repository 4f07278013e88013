"""Jobs that keep the change feed small, and that help consumers whose events are gone."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions.changes import COMMIT_TIMESTAMP, COMMIT_VERSION
from rowtide.functions.times import minus_days, utc_instant
from rowtide.operators.apply import LATEST, is_live, orders_states_at
from rowtide.operators.compaction import compact_changes, safe_horizon
from rowtide.plans.feed import RETENTION_AS_OF, RETENTION_DAYS
from rowtide.plans.mutations import publish_table
from rowtide.session import new_run_folder
from rowtide.sources.feed import write_feed
from rowtide.sources.tables import FEED_SCHEMA, ORDER_COLUMNS, PAYLOAD_COLUMNS, Tables
from rowtide.streaming import folders


def compact_change_feed(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The feed with one event per order below the version that every consumer has passed.

    It is written to ``compacted_changes`` in the work folder, in files by version,
    and is complete once that folder has its ``_SUCCESS`` file.  A consumer goes
    on from it with ``catch_up([path], after=position)``.
    """
    t = Tables(spark, tables_dir)
    path = os.path.join(work_dir or new_run_folder(spark, "compact_change_feed"), "compacted_changes")
    write_feed(compact_changes(t.feed, safe_horizon(t.batches)), path, mode="overwrite")
    return spark.read.schema(FEED_SCHEMA).parquet(path)


POSITIONS = T.StructType([T.StructField("consumer", T.StringType()), T.StructField("position", T.LongType())])


def recover_expired_consumers(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = RETENTION_AS_OF,
    days: int = RETENTION_DAYS,
    work_dir: str | None = None,
) -> DataFrame:
    """Corrections that bring consumers with expired unread events to the current state.

    What such a consumer holds is compared with the current table; each order
    that differs gives an insert, an update or a delete.  The corrections of all
    consumers come from one pass.  They are published in ``corrections`` of the
    work folder, for the consumers' ledgers, and then the new positions in
    ``positions``, from which a further run starts.
    """
    t = Tables(spark, tables_dir)
    work = work_dir or new_run_folder(spark, "recover_expired_consumers")
    expired = F.col(COMMIT_TIMESTAMP) < minus_days(utc_instant(as_of), days)
    lost, newest = t.feed.agg(F.max(F.when(expired, F.col(COMMIT_VERSION))), F.max(COMMIT_VERSION)).first()
    positions = folders.read_newest(spark, os.path.join(work, "positions"), POSITIONS)
    if positions is None:
        positions = t.batches.groupBy("consumer").agg(F.max("end_version").alias("position"))
    at = dict(positions.where("consumer IS NOT NULL AND position IS NOT NULL").collect())
    behind = {f"_{i}": (name, v) for i, (name, v) in enumerate(sorted(at.items())) if lost is not None and v < lost}

    states = orders_states_at(t.source, t.feed, {"_now": LATEST} | {column: v for column, (_, v) in behind.items()})

    def values(state: str) -> F.Column:
        return F.when(is_live(state), F.struct(*(F.col(f"{state}.{c}").alias(c) for c in PAYLOAD_COLUMNS)))

    held = [F.struct(F.lit(name).alias("consumer"), values(column).alias("held")) for column, (name, _) in behind.items()]
    none = F.array().cast("array<struct<consumer: string, held: struct<customer: string, region: string, amount: decimal(12,2), order_date: date>>>")
    rows = states.select("order_id", values("_now").alias("now"), F.explode(F.array(*held) if held else none).alias("_"))
    kind = F.when(F.col("now").isNull(), "delete").when(F.col("_.held").isNull(), "insert").otherwise("update")
    corrections = (
        rows.where(~F.col("now").eqNullSafe(F.col("_.held")))
        .select("_.consumer", "order_id", kind.alias("correction"), F.coalesce("now", "_.held").alias("row"))
        .select("consumer", "order_id", "correction", *(f"row.{c}" for c in ORDER_COLUMNS[1:]))
    )
    path = publish_table(corrections, work, "corrections")
    recovered = [(name, newest if f"_{i}" in behind else v) for i, (name, v) in enumerate(sorted(at.items()))]
    publish_table(spark.createDataFrame(recovered, POSITIONS), work, "positions")
    return spark.read.parquet(path)
