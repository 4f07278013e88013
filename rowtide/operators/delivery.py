"""Which change events a consumer did not receive in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.changes import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION
from rowtide.operators.ranges import tag_with_ranges

COMMIT = [COMMIT_VERSION, COMMIT_TIMESTAMP]


def not_received(events: DataFrame, batches: DataFrame, within: str = "1 hour") -> DataFrame:
    """One row per consumer and distinct event that no batch delivered ``within`` the time after its commit.

    An event concerns the consumers that started below its version.  It is judged
    once the newest commit in ``events`` is more than ``within`` later.  Batches
    that have not ended deliver nothing.

    Delivery depends on the commit alone, so consumers and batches meet the
    distinct commits, and only overdue commits meet the events.
    """
    late = F.expr(f"INTERVAL {within}")
    newest = events.agg(F.max(COMMIT_TIMESTAMP).alias("_newest"))
    commits = events.select(*COMMIT).distinct().crossJoin(newest)
    commits = commits.where(F.col(COMMIT_TIMESTAMP) + late < F.col("_newest")).select(*COMMIT)

    # One row, with an entry for each consumer.
    starts = batches.groupBy("consumer").agg(F.min("start_version").alias("start"))
    starts = starts.agg(F.collect_list(F.struct("consumer", "start")).alias("_starts"))
    concerned = commits.crossJoin(starts).select(
        *COMMIT, F.explode(F.filter("_starts", lambda s: s.start < F.col(COMMIT_VERSION))).alias("_s")
    )
    ended = batches.where("end_version IS NOT NULL AND committed_at IS NOT NULL").drop("batch_id").distinct()
    received = tag_with_ranges(
        commits, ended, COMMIT_VERSION, "start_version", "end_version", ["consumer", "committed_at"]
    ).where(F.col("committed_at") <= F.col(COMMIT_TIMESTAMP) + late)
    overdue = (
        concerned.select(*COMMIT, "_s.consumer")
        .join(received, [*COMMIT, "consumer"], "left_anti")
        .groupBy(*COMMIT)
        .agg(F.collect_set("consumer").alias("_consumers"))
    )
    distinct = events.groupBy("order_id", COMMIT_VERSION, CHANGE_TYPE).agg(F.min(COMMIT_TIMESTAMP).alias(COMMIT_TIMESTAMP))
    return distinct.join(overdue, COMMIT).select(
        F.explode("_consumers").alias("consumer"), "order_id", COMMIT_VERSION, CHANGE_TYPE, COMMIT_TIMESTAMP
    )
