"""Alerts on changes that did not reach a consumer in time."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rowtide.functions.changes import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION
from rowtide.operators.delivery import not_received
from rowtide.plans.mutations import publish_table
from rowtide.session import new_run_folder
from rowtide.sources.tables import CONSUMER_BATCHES_SCHEMA, FEED_SCHEMA, Tables
from rowtide.streaming.feed_stream import append_ledger, read_change_stream, read_ledger

EVENT_SCHEMA = T.StructType([FEED_SCHEMA[c] for c in ("order_id", COMMIT_VERSION, CHANGE_TYPE, COMMIT_TIMESTAMP)])


def overdue_events(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every change that a consumer had not received within an hour of its commit.

    Feed and batch log are streamed into the work folder, each with its own
    checkpoint, so a run reads only what is new and a stopped one goes on where
    it was.  The alerts are then drawn from all that has arrived and published as
    the table's next version: a batch that arrives late clears its alerts, and no
    order of arrival changes them.
    """
    t = Tables(spark, tables_dir)
    work = root or new_run_folder(spark, "overdue_events")
    schemas = {"order_changes": EVENT_SCHEMA, "consumer_batches": CONSUMER_BATCHES_SCHEMA}
    arrivals = [
        append_ledger(
            read_change_stream(spark, t.path(name), schema=schema),
            os.path.join(work, name),
            os.path.join(work, "_checkpoints", name),
        )
        for name, schema in schemas.items()
    ]
    for query in arrivals:
        query.awaitTermination()
    events, batches = (read_ledger(spark, os.path.join(work, name), schema) for name, schema in schemas.items())
    return spark.read.parquet(publish_table(not_received(events, batches), work, "alerts"))
