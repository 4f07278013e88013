"""Erasing the values of deleted orders wherever they are still stored."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.changes import COMMIT_VERSION
from rowtide.operators.apply import orders_state
from rowtide.operators.positions import ENRICHED_ORDERS, ORDER_LINES, positions_of
from rowtide.plans.consumers import first_snapshot
from rowtide.plans.mutations import publish_table
from rowtide.session import new_run_folder
from rowtide.sources.tables import FEED_COLUMNS, PAYLOAD_COLUMNS, SCHEMAS, Tables
from rowtide.streaming import folders

ERASED_TABLES = ("order_changes", "source_orders", "order_archive")


def erase_values(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """``rows`` with NULL in every payload column of the orders in ``erased`` (distinct ``order_id``)."""
    marked = rows.join(erased.select("order_id", F.lit(True).alias("_erased")), "order_id", "left")
    kept = [F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in PAYLOAD_COLUMNS else F.col(c) for c in rows.columns]
    return marked.select(*kept)


def erase_deleted_orders(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The feed, the first snapshot and the archive without the values of deleted orders.

    Feed and snapshot keep every row, so counts and replays stay right; the
    archive loses the rows, so no restore brings an order back.  The tables are
    written anew to the work folder, with the ledgers that the consumers have at
    their positions; run again with it, the job starts from those.
    """
    t = Tables(spark, tables_dir)
    work = work_dir or new_run_folder(spark, "erase_deleted_orders")

    def newest(name: str) -> DataFrame:
        published = folders.read_newest(spark, os.path.join(work, name), SCHEMAS[name])
        return t.read(name) if published is None else published

    feed, source, archive = map(newest, ERASED_TABLES)
    deleted = orders_state(source, feed).where("NOT _live").select("order_id")
    deleted = spark.read.schema("order_id bigint").parquet(publish_table(deleted, work, "erased_keys"))

    clean = {
        "order_changes": erase_values(feed, deleted),
        "source_orders": erase_values(source, deleted),
        "order_archive": archive.join(deleted, "order_id", "left_anti"),
    }
    written = {
        name: spark.read.schema(SCHEMAS[name]).parquet(publish_table(rows.select(*SCHEMAS[name].names), work, name))
        for name, rows in clean.items()
    }
    snapshot = first_snapshot(written["source_orders"])
    for consumer, position in positions_of(t.batches, (ENRICHED_ORDERS, ORDER_LINES)).items():
        read = written["order_changes"].where(F.col(COMMIT_VERSION) <= F.lit(position).cast("bigint"))
        publish_table(snapshot.unionByName(read.select(*FEED_COLUMNS)), work, f"{consumer}_ledger")

    tables = [rows.select(F.lit(name).alias("stored_in"), "*") for name, rows in written.items()]
    feed, source, archive = tables
    return feed.unionByName(source, allowMissingColumns=True).unionByName(archive, allowMissingColumns=True)
