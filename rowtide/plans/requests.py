"""Operators' delete requests and amount adjustments, worked through in order."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.changes import CHANGE_TYPE, COMMIT_VERSION, DELETE, UPDATE_POSTIMAGE, UPDATE_PREIMAGE
from rowtide.functions.money import add_money
from rowtide.operators.requests import normalize_key_lists
from rowtide.operators.sequence import number_within_keys
from rowtide.plans.mutations import commit, current_table, living_feed, publish_table
from rowtide.session import new_run_folder
from rowtide.sources.tables import ORDER_COLUMNS, Tables
from rowtide.streaming import folders

JOB = "apply_requested_changes"
#: Kinds of request, in the order in which those of one moment are applied.
ADJUST, REMOVE = 0, 1
WRITTEN = (COMMIT_VERSION, "order_id", CHANGE_TYPE, "request_id", "customer", "region", "amount", "order_date")


def _open_requests(t: Tables, work: str) -> tuple[DataFrame, DataFrame]:
    """Adjustments and delete requests that no earlier commit in the work folder has dealt with."""
    adjustments = (
        t.adjustments.where("order_id IS NOT NULL AND delta IS NOT NULL")
        .dropDuplicates(["adjustment_id"])
        .select(F.col("adjustment_id").alias("request_id"), "requested_at", "order_id", "delta")
    )
    deletes = t.key_requests.where("request_kind = 'delete'")
    done = folders.matching(t.spark, os.path.join(work, "commits", f"*-{JOB}", "requests"))
    if done:
        handled = t.spark.read.parquet(*done)
        adjustments, deletes = (
            rows.join(handled.where(F.col("kind") == kind), "request_id", "left_anti")
            for rows, kind in ((adjustments, ADJUST), (deletes, REMOVE))
        )
    return adjustments, deletes


def _events(live: DataFrame, adjustments: DataFrame, claims: DataFrame, top: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Feed rows of all requests, and the table after the last one.

    A live order takes the adjustments made before the first request that names
    it for removal, each on top of the sum of those before.
    """
    first = claims.groupBy("order_id").agg(F.min(F.struct("requested_at", "request_id")).alias("_by"))
    orders = live.join(first, "order_id", "left")
    applied = adjustments.join(orders, "order_id").where("_by IS NULL OR requested_at <= _by.requested_at").drop("_by")
    order = [F.col("requested_at"), F.col("request_id")]
    applied = number_within_keys(applied, ["order_id"], order, "_nth", totals={"_sum": "delta"}).drop("_nth")

    removing = orders.where("_by IS NOT NULL").select("_by.*").distinct()
    acting = applied.withColumn("kind", F.lit(ADJUST)).unionByName(
        removing.withColumn("kind", F.lit(REMOVE)), allowMissingColumns=True
    )
    order.insert(1, F.col("kind"))
    numbered = number_within_keys(acting, [], order, "_n").crossJoin(top)
    numbered = numbered.withColumn(COMMIT_VERSION, F.coalesce("_top", F.lit(0)) + F.col("_n"))

    def image(change: str, total: F.Column) -> F.Column:
        return F.struct(F.lit(change).alias(CHANGE_TYPE), add_money("amount", total).alias("amount"))

    images = F.inline(F.array(image(UPDATE_PREIMAGE, F.col("_sum") - F.col("delta")), image(UPDATE_POSTIMAGE, F.col("_sum"))))
    kept = [c for c in WRITTEN if c not in (CHANGE_TYPE, "amount")]
    updates = numbered.where(F.col("kind") == ADJUST).select(*kept, images)

    sums = applied.groupBy("order_id").agg(F.sum("delta").alias("_sum"))
    last = orders.join(sums, "order_id", "left").withColumn("amount", add_money("amount", F.coalesce("_sum", F.lit(0))))
    versions = numbered.where(F.col("kind") == REMOVE).select("request_id", COMMIT_VERSION)
    removed = last.where("_by IS NOT NULL").withColumns({"request_id": F.col("_by.request_id"), CHANGE_TYPE: F.lit(DELETE)})
    events = updates.select(*WRITTEN).unionByName(removed.join(versions, "request_id").select(*WRITTEN))
    return events, last.where("_by IS NULL").select(*ORDER_COLUMNS)


def apply_requested_changes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply delete requests and amount adjustments one after another; the feed rows that they wrote.

    Requests count in the order in which they were made, adjustments before
    deletes of the same moment, then by id.  Each that finds a live order takes
    the feed's next version.  The outcome of that sequence is worked out for all
    orders at once: an order's amount is a running total, cut at its removal.

    Rejected delete requests are first written with their reason.  Table, feed
    rows and the list of requests dealt with are then published together, so a
    job that is stopped has changed nothing, and one that runs again in the same
    work folder takes up only new requests.
    """
    t = Tables(spark, tables_dir)
    work = work_dir or new_run_folder(spark, JOB)
    adjustments, deletes = _open_requests(t, work)
    checked = normalize_key_lists(deletes).join(deletes.select("request_id", "requested_at"), "request_id")
    publish_table(checked.where("reason IS NOT NULL").select("request_id", "reason"), work, "rejected_requests")
    requests = adjustments.select("request_id", F.lit(ADJUST).alias("kind")).union(
        deletes.select("request_id", F.lit(REMOVE))
    )
    requests = spark.read.parquet(publish_table(requests, work, "open_requests"))
    written = os.path.join(work, "commits", f"*-{JOB}", "applied")
    if not requests.isEmpty() or not folders.matching(spark, written):
        live = current_table(spark, t, work)
        claims = checked.where("reason IS NULL").select("request_id", "requested_at", F.explode("keys").alias("order_id"))
        top = living_feed(t, work).agg(F.max(COMMIT_VERSION).alias("_top"))
        events, table = _events(live, adjustments, claims, top)
        events = spark.read.parquet(publish_table(events, work, "requested_changes"))
        commit(table, events, work, JOB, {"applied": events, "requests": requests})
    return spark.read.parquet(*folders.matching(spark, written))
