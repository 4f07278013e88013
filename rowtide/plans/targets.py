"""Jobs on targets as consumers really stored them, and on how targets grew.

The line table of ``order_lines`` is compared with the lines that its committed
position implies, so damage shows that no position or row count reveals.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.changes import CHANGE_TYPE, COMMIT_VERSION, DELETE
from rowtide.functions.money import split_amount
from rowtide.operators.apply import latest_per_key, order_events, orders_state
from rowtide.operators.positions import ENRICHED_ORDERS, ORDER_LINES, position_of
from rowtide.operators.ranges import tag_with_ranges
from rowtide.operators.views import enrich_with_tax
from rowtide.operators.sketch import WIDTH, differences, sketch
from rowtide.session import new_run_folder
from rowtide.sources.tables import LINES_TARGET_SCHEMA, PAYLOAD_COLUMNS, Tables
from rowtide.streaming import folders

LINES_PER_ORDER = 2
LINE_KEY = ("order_id", "line_number")
LINE_VALUES = ("customer", "region", "line_amount")
#: Versions of a hot order, or of the whole feed, that one task puts in order.
VERSIONS_AT_A_TIME = 1 << 16


def _state_of_lines(t: Tables, orders: DataFrame | None = None) -> DataFrame:
    """Winner of every order (or of some ``orders``) at the position of ``order_lines``, deletes included."""
    position = F.lit(position_of(t.batches, ORDER_LINES)).cast("bigint")
    source, feed = t.source, t.feed
    if orders is not None:
        source, feed = (table.join(orders, "order_id", "left_semi") for table in (source, feed))
    return orders_state(source, feed, position)


def _implied_lines(t: Tables, orders: DataFrame | None = None) -> DataFrame:
    """The lines that the position of ``order_lines`` implies."""
    return (
        _state_of_lines(t, orders)
        .where("_live")
        .select(
            "order_id",
            F.explode(F.sequence(F.lit(1), F.lit(LINES_PER_ORDER)).cast("array<bigint>")).alias("line_number"),
            "customer",
            "region",
            split_amount("amount", LINES_PER_ORDER).alias("line_amount"),
        )
    )


def orphan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lines whose order is not live at the consumer's position, and the delete they missed."""
    t = Tables(spark, tables_dir)
    stored = t.lines_target.groupBy(*LINE_KEY).agg(F.count("*").alias("stored_rows"))
    state = _state_of_lines(t).select("order_id", "_live", F.col(COMMIT_VERSION).alias("deleted_version"))
    return stored.join(state, "order_id", "left").where("NOT coalesce(_live, false)").drop("_live")


def line_issues(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Every line with its ``issue``, NULL where the stored line is right.

    Both tables have ``LINE_KEY`` and ``LINE_VALUES``.  A line is ``extra`` if it
    is only stored, ``missing`` if only expected, ``altered`` if a stored row has
    another value, and ``repeated`` if right rows are stored more than once.
    Values are the expected ones.
    """
    row = F.struct(*LINE_VALUES)
    stored = stored.groupBy(*LINE_KEY).agg(F.count("*").alias("_n"), F.min(row).alias("_low"), F.max(row).alias("_high"))
    both = stored.join(expected.select(*LINE_KEY, row.alias("_row")), list(LINE_KEY), "full")
    issue = (
        F.when(F.col("_row").isNull(), "extra")
        .when(F.col("_n").isNull(), "missing")
        .when(~(F.col("_low").eqNullSafe(F.col("_row")) & F.col("_high").eqNullSafe(F.col("_row"))), "altered")
        .when(F.col("_n") > 1, "repeated")
    )
    return both.select(*LINE_KEY, issue.alias("issue"), "_row.*")


def repair_line_target(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Wrong lines of the stored line table; a repaired table is written beside it.

    The repaired table, ``order_lines_target.parquet`` in the work folder, has
    one row for each line that the consumer's position implies.
    """
    t = Tables(spark, tables_dir)
    work = work_dir or new_run_folder(spark, "repair_line_target")
    checked = os.path.join(work, "checked_lines")
    line_issues(t.lines_target, _implied_lines(t)).write.mode("overwrite").parquet(checked)
    lines = spark.read.parquet(checked)
    repaired = lines.where("issue IS NULL OR issue <> 'extra'").select(*LINES_TARGET_SCHEMA.names)
    repaired.write.mode("overwrite").parquet(os.path.join(work, "order_lines_target.parquet"))
    return lines.where("issue IS NOT NULL")


def find_line_damage(spark: SparkSession, tables_dir: str, width: int = WIDTH) -> DataFrame:
    """Wrong lines of the stored line table, found without joining it to the lines it should have.

    Both sides are sketched, and the difference of the sketches names the orders
    with wrong lines.  Only those are read again and compared.  If there are more
    than ``width`` lets the sketches tell, the whole tables are compared.
    """
    t = Tables(spark, tables_dir)
    sides = [sketch(lines, LINE_KEY, LINE_VALUES, width) for lines in (t.lines_target, _implied_lines(t))]
    found = differences(*sides, LINE_KEY, width)
    if found is None:
        return line_issues(t.lines_target, _implied_lines(t)).where("issue IS NOT NULL")
    orders = spark.createDataFrame([(order,) for order in {row[0] for row in found}], "order_id bigint")
    stored = t.lines_target.join(orders, "order_id", "left_semi")
    return line_issues(stored, _implied_lines(t, orders)).where("issue IS NOT NULL")


def target_changes(events: DataFrame, batches: DataFrame) -> DataFrame:
    """What each committed batch changed in a one-row-per-order target.

    ``events`` are applicable order events; ``batches`` has ``consumer``,
    ``batch_id`` and ``end_version`` of one consumer.  A batch that ends below an
    earlier one reads nothing new.  Each order has at most one row per batch, so
    a hot order stays small by the time its rows meet.
    """
    earlier = Window.partitionBy("consumer").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    ranges = batches.groupBy("consumer", "batch_id").agg(F.max("end_version").alias("end_version"))
    ranges = ranges.withColumn("after", F.coalesce(F.max("end_version").over(earlier), F.lit(-1).cast("bigint")))
    read = tag_with_ranges(events, ranges, COMMIT_VERSION, "after", "end_version", ["batch_id"])
    row = F.struct(*PAYLOAD_COLUMNS)
    states = latest_per_key(read, ("order_id", "batch_id")).select("order_id", "batch_id", "_live", row.alias("new"))
    previous = Window.partitionBy("order_id").orderBy("batch_id")
    states = states.withColumn("old", F.lag(F.when(F.col("_live"), F.col("new"))).over(previous))
    change = (
        F.when(F.col("_live") & F.col("old").isNull(), "insert")
        .when(~F.col("_live") & F.col("old").isNotNull(), "delete")
        .when(F.col("_live") & ~F.col("new").eqNullSafe(F.col("old")), "update")
    )
    changed = states.withColumn("change", change).where("change IS NOT NULL")
    value = F.when(F.col("change") == "delete", F.col("old")).otherwise(F.col("new"))
    return enrich_with_tax(changed.withColumn("row", value).select("batch_id", "order_id", "change", "row.*"))


def relay_target_changes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The target of ``enriched_orders`` as a change feed of its own, batch by batch.

    Run again with the same ``work_dir``, only batches that are not relayed yet
    are appended.
    """
    t = Tables(spark, tables_dir)
    relayed = os.path.join(work_dir or new_run_folder(spark, "relay_target_changes"), "relayed_changes")
    batches = t.batches.where((F.col("consumer") == ENRICHED_ORDERS) & F.col("end_version").isNotNull())
    changes = target_changes(order_events(t.source, t.feed), batches)
    last, done = batches.agg(F.max("batch_id")).first()[0], folders.newest_below(spark, relayed)
    if last is not None and (done is None or last > done):
        folders.write_batch(changes if done is None else changes.where(F.col("batch_id") > done), relayed, last)
    written = [folders.batch_folder(relayed, b) for b in folders.complete_batches(spark, relayed)]
    return spark.read.schema(changes.schema).parquet(*written) if written else changes.limit(0)


def live_order_steps(events: DataFrame) -> DataFrame:
    """How much the number of live orders changes at each version of applicable ``events``.

    A hot order's versions are put in order piece by piece; its earlier piece's
    last state is then taken off at the next one's first version.
    """
    live = events.groupBy("order_id", COMMIT_VERSION).agg(F.max(F.col(CHANGE_TYPE) != DELETE).cast("int").alias("live"))
    live = live.withColumn("piece", F.floor(F.col(COMMIT_VERSION) / VERSIONS_AT_A_TIME))
    within = Window.partitionBy("order_id", "piece").orderBy(COMMIT_VERSION)
    steps = live.select(COMMIT_VERSION, (F.col("live") - F.lag("live", 1, 0).over(within)).alias("step"))
    pieces = live.groupBy("order_id", "piece").agg(
        F.min(COMMIT_VERSION).alias(COMMIT_VERSION), F.max_by("live", COMMIT_VERSION).alias("last")
    )
    earlier = Window.partitionBy("order_id").orderBy("piece")
    carried = pieces.select(COMMIT_VERSION, (-F.lag("last", 1, 0).over(earlier)).alias("step"))
    return steps.union(carried).where("step <> 0").groupBy(COMMIT_VERSION).agg(F.sum("step").alias("step"))


def target_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each consumer's target after each of its committed batches."""
    t = Tables(spark, tables_dir)
    so_far = Window.partitionBy("consumer").orderBy("batch_id")
    batches = (
        t.batches.where("end_version IS NOT NULL").distinct().withColumn("position", F.max("end_version").over(so_far))
    )
    steps = live_order_steps(order_events(t.source, t.feed)).select(F.col(COMMIT_VERSION).alias("position"), "step")
    points = steps.union(batches.select("position", F.lit(None).cast("bigint")).distinct())
    points = points.withColumn("piece", F.floor(F.col("position") / VERSIONS_AT_A_TIME))
    before = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)  # one row for each piece of the feed
    pieces = points.groupBy("piece").agg(F.sum("step").alias("step"))
    pieces = pieces.select("piece", F.coalesce(F.sum("step").over(before), F.lit(0)).alias("before"))
    upto = Window.partitionBy("piece").orderBy("position")
    totals = points.select("position", "piece", "step", F.coalesce(F.sum("step").over(upto), F.lit(0)).alias("within"))
    totals = totals.where("step IS NULL").join(pieces, "piece").selectExpr("position", "before + within AS orders")
    lines = F.when(F.col("consumer") == ORDER_LINES, LINES_PER_ORDER).otherwise(1)
    return batches.join(totals, "position").select(
        "consumer", "batch_id", "end_version", "committed_at", (F.col("orders") * lines).cast("bigint").alias("target_rows")
    )
