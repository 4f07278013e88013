"""Jobs that describe the feed's history: commits, rounds, days, hot keys,
per-key histories and update audits.

Each job takes the session and the folder holding the tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    UPDATE_POSTIMAGE,
    UPDATE_PREIMAGE,
)
from rowtide.functions.times import utc_day
from rowtide.operators import audit
from rowtide.operators.apply import orders_state
from rowtide.operators.positions import baseline_version_of
from rowtide.operators.ranges import tag_with_ranges
from rowtide.operators.requests import requested_keys
from rowtide.session import new_run_folder
from rowtide.sources.tables import Tables

TOP_CHANGED = 20
# Relative standard deviation of the per-day distinct-order estimate.
DISTINCT_ESTIMATE_RSD = 0.01


def commit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table history: one row per commit version with its time and change counts."""
    return audit.commit_log(Tables(spark, tables_dir).feed)


def update_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and new amount and region side by side for every update in the feed."""
    return audit.update_diffs(Tables(spark, tables_dir).feed)


def key_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full change history of the orders named in accepted trace requests."""
    t = Tables(spark, tables_dir)
    return audit.key_history(t.feed, requested_keys(t.key_requests, "trace"))


def daily_change_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC day and change type, with the number of orders touched."""
    feed = Tables(spark, tables_dir).feed
    return feed.groupBy(
        utc_day(COMMIT_TIMESTAMP).alias("commit_day"), F.col(CHANGE_TYPE).alias("change")
    ).agg(F.count("*").alias("events"), F.count_distinct("order_id").alias("orders"))


def daily_changed_keys_estimate(
    spark: SparkSession, tables_dir: str, rsd: float = DISTINCT_ESTIMATE_RSD
) -> DataFrame:
    """Approximate distinct orders changed per UTC day (HyperLogLog++).

    Sketches merge on the map side, so the shuffle carries one fixed-size
    sketch per day and task, however many rows a day holds.
    """
    feed = Tables(spark, tables_dir).feed
    return feed.groupBy(utc_day(COMMIT_TIMESTAMP).alias("commit_day")).agg(
        F.approx_count_distinct("order_id", rsd).alias("approx_orders")
    )


def most_changed_orders(spark: SparkSession, tables_dir: str, top: int = TOP_CHANGED) -> DataFrame:
    """The orders with the most distinct change events (pre-images excluded).

    Per-order counts are a partial aggregate; the top ``top`` are taken with
    a bounded top-k (``TakeOrderedAndProject``), and only those rows are ranked.
    """
    feed = Tables(spark, tables_dir).feed
    counted = (
        feed.where(F.col("order_id").isNotNull())
        .where(F.col(CHANGE_TYPE) != UPDATE_PREIMAGE)
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("changes"),
            F.min(COMMIT_VERSION).alias("first_version"),
            F.max(COMMIT_VERSION).alias("last_version"),
        )
    )
    best = counted.orderBy(F.desc("changes"), F.asc("order_id")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("changes"), F.asc("order_id")))
    return best.select(
        rank.cast("int").alias("rank"), "order_id", "changes", "first_version", "last_version"
    )


def round_changed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders changed since the last reset: round events, latest change, live now."""
    t = Tables(spark, tables_dir)
    base = baseline_version_of(t.markers)
    round_rows = t.feed.where(F.col("order_id").isNotNull()).where(
        F.col(COMMIT_VERSION) > F.lit(base)
    )
    last = F.max(
        F.struct(
            F.col(COMMIT_VERSION),
            (F.col(CHANGE_TYPE) != UPDATE_PREIMAGE).alias("_not_pre"),
            (F.col(CHANGE_TYPE) != DELETE).alias("_not_delete"),
            F.col(CHANGE_TYPE),
        )
    )
    per_key = round_rows.groupBy("order_id").agg(
        F.count("*").alias("round_events"), last.alias("_last")
    )
    live = orders_state(t.source, t.feed).select("order_id", F.col("_live").alias("live_now"))
    return per_key.join(live, "order_id", "left").select(
        "order_id",
        "round_events",
        F.col(f"_last.{COMMIT_VERSION}").alias("last_version"),
        F.col(f"_last.{CHANGE_TYPE}").alias("last_change"),
        F.coalesce(F.col("live_now"), F.lit(False)).alias("live_now"),
    )


def round_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change activity of every round between consecutive resets, by change type.

    Markers are ordered by baseline version (ties by id); a round runs from
    its baseline (exclusive) to the next baseline (inclusive).  Feed rows are
    tagged with their round by a binned equi-join, not a nested loop.
    """
    t = Tables(spark, tables_dir)
    markers = t.markers.distinct()
    nxt = Window.orderBy("baseline_version", "marker_id")
    rounds = markers.select(
        "marker_id",
        "baseline_version",
        F.lead("baseline_version").over(nxt).alias("_next"),
    )
    rows = t.feed.select("order_id", CHANGE_TYPE, COMMIT_VERSION)
    tagged = tag_with_ranges(
        rows, rounds, COMMIT_VERSION, "baseline_version", "_next", ["marker_id"]
    )

    def count_of(kind: str) -> F.Column:
        return F.count_if(F.col(CHANGE_TYPE) == kind).cast("bigint")

    activity = tagged.groupBy("marker_id").agg(
        F.count("*").alias("events"),
        count_of(INSERT).alias("inserts"),
        count_of(UPDATE_POSTIMAGE).alias("updates"),
        count_of(UPDATE_PREIMAGE).alias("preimages"),
        count_of(DELETE).alias("deletes"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )
    out = rounds.join(activity, "marker_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "marker_id",
        "baseline_version",
        *[
            F.coalesce(F.col(c), zero).alias(c)
            for c in ("events", "inserts", "updates", "preimages", "deletes", "distinct_orders")
        ],
    )


def changed_orders_by_round_span(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct orders changed over every run of consecutive rounds.

    The orders that each round changed are stored once, in ``changed_orders`` of
    the work folder, each with the round that changed it before.  An order counts
    in a span at the first of the span's rounds that changed it: where the round
    before lies outside.  So a few numbers for each pair of rounds answer every
    span, and the feed is read once.
    """
    t = Tables(spark, tables_dir)
    work = work_dir or new_run_folder(spark, "changed_orders_by_round_span")
    in_order = Window.orderBy("baseline_version", "marker_id")
    rounds = t.markers.distinct().select(
        "marker_id",
        "baseline_version",
        F.lead("baseline_version").over(in_order).alias("_next"),
        F.row_number().over(in_order).alias("round"),
    )
    rows = t.feed.where("order_id IS NOT NULL").select("order_id", COMMIT_VERSION)
    changed = tag_with_ranges(rows, rounds, COMMIT_VERSION, "baseline_version", "_next", ["round"])
    earlier = Window.partitionBy("order_id").orderBy("round")
    path = os.path.join(work, "changed_orders")
    (
        changed.select("round", "order_id")
        .distinct()
        .withColumn("previous", F.coalesce(F.lag("round").over(earlier), F.lit(0)))
        .write.mode("overwrite")
        .parquet(path)
    )
    pairs = spark.read.parquet(path).groupBy("previous", "round").agg(F.count("*").alias("orders"))
    firsts = (
        pairs.withColumn("first", F.explode(F.expr("sequence(previous + 1, round)")))
        .groupBy("first", F.col("round").alias("last"))
        .agg(F.sum("orders").alias("orders"))
    )
    last = rounds.agg(F.max("round")).first()[0] or 0
    spans = rounds.select(F.col("round").alias("first"), F.explode(F.expr(f"sequence(round, {max(last, 1)})")).alias("last"))
    ids = {side: rounds.select(F.col("round").alias(side), F.col("marker_id").alias(f"{side}_marker_id")) for side in ("first", "last")}
    so_far = Window.partitionBy("first").orderBy("last")
    return (
        spans.join(firsts, ["first", "last"], "left")
        .withColumn("changed_orders", F.coalesce(F.sum("orders").over(so_far), F.lit(0)))
        .join(ids["first"], "first")
        .join(ids["last"], "last")
        .select("first_marker_id", "last_marker_id", "changed_orders")
    )


def version_as_of_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reset marker: the newest commit version at or before its reset time.

    An as-of lookup by day: the newest version of every earlier day comes from
    a running maximum over days, in which the markers' own days take part; that
    of the marker's day comes from its rows up to the reset time.
    """
    t = Tables(spark, tables_dir)
    markers = t.markers.select("marker_id", "reset_at", "baseline_version").distinct()
    probes = markers.select("marker_id", "reset_at", utc_day("reset_at").alias("_day"))
    rows = t.feed.select(COMMIT_VERSION, COMMIT_TIMESTAMP, utc_day(COMMIT_TIMESTAMP).alias("_day"))

    days = rows.groupBy("_day").agg(F.max(COMMIT_VERSION).alias("_v"))
    days = days.union(probes.select("_day", F.lit(None).cast("bigint"))).groupBy("_day").agg(F.max("_v").alias("_v"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)  # one row for each day
    days = days.select("_day", F.max("_v").over(before).alias("_before"))
    same_day = (
        rows.join(probes, "_day")
        .where(F.col(COMMIT_TIMESTAMP) <= F.col("reset_at"))
        .groupBy("marker_id", "reset_at")
        .agg(F.max(COMMIT_VERSION).alias("_same"))
    )
    newest = (
        probes.join(days, "_day")
        .join(same_day, ["marker_id", "reset_at"], "left")
        .select("marker_id", "reset_at", F.greatest("_before", "_same").alias("version"))
    )
    times = (
        t.feed.join(newest.select(F.col("version").alias(COMMIT_VERSION)).distinct(), COMMIT_VERSION, "left_semi")
        .groupBy(F.col(COMMIT_VERSION).alias("version"))
        .agg(F.max(COMMIT_TIMESTAMP).alias("commit_timestamp"))
    )
    return (
        markers.join(newest, ["marker_id", "reset_at"], "left")
        .join(times, "version", "left")
        .select("marker_id", "reset_at", "baseline_version", "version", "commit_timestamp")
    )


def adjustment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net requested amount change per order, with counts of requests."""
    adj = Tables(spark, tables_dir).adjustments
    once = adj.where(F.col("order_id").isNotNull()).dropDuplicates(["adjustment_id"])
    return once.groupBy("order_id").agg(
        F.count_distinct("adjustment_id").alias("adjustments"),
        F.sum("delta").cast("decimal(22,2)").alias("total_delta"),
        F.count_if(F.col("delta").isNull()).cast("bigint").alias("null_deltas"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )
