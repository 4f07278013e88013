"""Consumer jobs: keep derived tables current from the change feed with
Structured Streaming, catch consumers up, restore and reset, backfill a new
consumer, and recover a lost target.

Every job runs real streaming queries with checkpoints in a work folder under
the session's shared checkpoint folder (``spark.checkpoint.dir``) and returns
a batch DataFrame over what the queries published.  The input tables are
only read.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions.changes import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, INSERT, is_applicable
from rowtide.functions.times import utc_instant
from rowtide.functions.changes import winner_struct
from rowtide.operators.apply import (
    ORDER_KEY,
    ORDER_TIE_BREAK,
    is_live,
    orders_as_of,
    orders_states_at,
    source_events,
)
from rowtide.operators.periods import valid_periods
from rowtide.operators.positions import position_of, positions_of
from rowtide.operators.ranges import tag_with_ranges
from rowtide.plans.mutations import (
    commit,
    committed_changes,
    current_table,
    living_feed,
    living_source,
    publish_table,
    restore_rows,
)
from rowtide.session import new_run_folder, shuffle_partitions
from rowtide.sources.feed import snapshot_as_inserts
from rowtide.sources.tables import FEED_COLUMNS, FEED_SCHEMA, ORDER_COLUMNS, PAYLOAD_COLUMNS, Tables
from rowtide.streaming import folders
from rowtide.streaming.consumer import (
    CONSUMERS,
    ENRICHED_ORDERS,
    ORDER_HISTORY,
    ORDER_LINES,
    ROWS_PER_PARTITION,
    VARYING_LINES,
    Consumer,
)
from rowtide.streaming.feed_stream import (
    append_ledger as start_ledger,
    read_change_stream as change_stream,
    read_ledger,
    read_ledger_stream,
)
from rowtide.streaming.region_totals import RegionTotals

SNAPSHOT_TIME = "2026-01-01 00:00:00"
STREAM_AFTER_VERSION = 16777216
BACKFILL_VERSION = 16777216
FOLD_CONSUMER = "search_sync"
CATCH_UP_CONSUMERS = ("enriched_orders", "order_lines")


def _root(spark: SparkSession, job: str, root: str | None) -> str:
    return root or new_run_folder(spark, job)


def first_snapshot(source: DataFrame) -> DataFrame:
    """What a consumer reads first: the version-0 table as inserts."""
    return snapshot_as_inserts(source, 0, utc_instant(SNAPSHOT_TIME)).select(*FEED_COLUMNS)


def _sync(spark: SparkSession, tables_dir: str, spec, root: str | None, job: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    consumer = Consumer(spark, _root(spark, job, root), spec)
    consumer.sync([t.path("order_changes")], first_snapshot(t.source), 0)
    return consumer.target()


def sync_orders_enriched(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Consumer A end to end: one row per live order with its taxed amount."""
    return _sync(spark, tables_dir, ENRICHED_ORDERS, root, "sync_orders_enriched")


def sync_order_lines(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Consumer B end to end: two line rows per live order; a delete removes both."""
    return _sync(spark, tables_dir, ORDER_LINES, root, "sync_order_lines")


def sync_varying_lines(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One to three lines for every live order, by its amount; lines that an order loses are gone."""
    orders = _sync(spark, tables_dir, VARYING_LINES, root, "sync_varying_lines")
    return orders.select("order_id", F.explode("lines").alias("line"), "customer", "region").select(
        "order_id", "line.line_number", "customer", "region", "line.line_amount"
    )


def inspect_consumer_state(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """What the two consumers have really stored, read from their checkpoints and files.

    Both first read all there is.  A key differs if it is live on one side only,
    or has another value there, in the state of the checkpoint and in the target.
    """
    t = Tables(spark, tables_dir)
    work = _root(spark, "inspect_consumer_state", root)
    reports = []
    for name, spec in CONSUMERS.items():
        consumer = Consumer(spark, os.path.join(work, name), spec)
        consumer.sync([t.path("order_changes")], first_snapshot(t.source), 0)
        reports.append((name, *consumer_report(consumer)))
    return spark.createDataFrame(reports, REPORT_SCHEMA)


REPORT_SCHEMA = (
    "consumer string, position bigint, live_keys bigint, deleted_keys bigint, ledger_events bigint, "
    "quarantined_events bigint, target_rows bigint, differing_keys bigint"
)


def parts_for(spark: SparkSession, rows: int) -> int:
    """As many parts as a number of rows needs, at least the session's."""
    return max(shuffle_partitions(spark), rows // ROWS_PER_PARTITION)


def in_parts(table: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """A table dealt by its keys into as many parts as its number of ``rows`` needs, at least the session's."""
    return table.repartition(parts_for(table.sparkSession, rows), *keys)


def consumer_report(consumer: Consumer) -> tuple[int | None, ...]:
    """Position, live and deleted keys, events, quarantined events, target rows and differing keys.

    State and target are compared in as many parts as their rows need, however
    few partitions the session has.
    """
    target, state, keys = consumer.target(), consumer.stored_state(), list(consumer.spec.keys)
    ledger, bad = read_ledger(consumer.spark, consumer.ledger_path).count(), consumer.quarantine().count()
    if state is None:
        return None, 0, 0, ledger, bad, target.count(), target.select(*keys).distinct().count()
    known = F.col("order_id").isNotNull()
    position, live, deleted = state.agg(
        F.max(COMMIT_VERSION), F.count_if(known & F.col("_live")), F.count_if(known & ~F.col("_live"))
    ).first()
    stored = target.count()
    sides = [
        in_parts(rows.select(*keys, F.struct(*target.columns).alias(name)), keys, max(live, stored))
        for name, rows in (("state", state.where(known & F.col("_live"))), ("target", target))
    ]
    wrong = sides[0].join(sides[1], keys, "full").where("NOT state <=> target").select(*keys).distinct().count()
    return position, live, deleted, ledger, bad, stored, wrong


def sync_order_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every state that an order has had, with the versions between which it held.

    The consumer keeps one row per order and version, so a late event only adds
    a row; the periods are then drawn anew from the orders' versions.
    """
    t = Tables(spark, tables_dir)
    work = _root(spark, "sync_order_history", root)
    consumer = Consumer(spark, work, ORDER_HISTORY)
    consumer.sync([t.path("order_changes")], first_snapshot(t.source), 0)
    states = consumer.state()
    if states is None:
        states = consumer.target().withColumn("_live", F.lit(True))
    parts = parts_for(spark, states.count())
    return spark.read.parquet(publish_table(valid_periods(states, parts), work, "order_history"))


def sync_region_totals(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Live orders and their amount per region, corrected by each batch's changed orders."""
    t = Tables(spark, tables_dir)
    consumer = RegionTotals(spark, _root(spark, "sync_region_totals", root))
    consumer.sync([t.path("order_changes")], first_snapshot(t.source), 0)
    return consumer.totals()


def read_change_stream(
    spark: SparkSession, tables_dir: str, after_version: int = STREAM_AFTER_VERSION, root: str | None = None
) -> DataFrame:
    """Stream the feed events after a committed version into a sink; return the sink."""
    t = Tables(spark, tables_dir)
    work = _root(spark, "read_change_stream", root)
    stream = change_stream(spark, t.path("order_changes"), after_version)
    q = start_ledger(stream, os.path.join(work, "events"), os.path.join(work, "_checkpoint"))
    q.awaitTermination()
    return read_ledger(spark, os.path.join(work, "events"))


def append_ledger(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Copy every feed event into an append-only ledger, then read the ledger as a stream.

    The ledger is streamed on into a second sink to show it is itself a
    streaming source; the result is the ledger's content.
    """
    t = Tables(spark, tables_dir)
    work = _root(spark, "append_ledger", root)
    ledger = os.path.join(work, "ledger")
    stream = change_stream(spark, t.path("order_changes"))
    start_ledger(stream, ledger, os.path.join(work, "_checkpoints", "ledger")).awaitTermination()
    downstream = read_ledger_stream(spark, ledger)
    start_ledger(
        downstream, os.path.join(work, "downstream"), os.path.join(work, "_checkpoints", "downstream")
    ).awaitTermination()
    return read_ledger(spark, ledger)


TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("change", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("max_version", T.LongType()),
    ]
)


def stream_change_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Running totals per change type, kept by a stateful streaming aggregation.

    The aggregate state lives in the query's checkpoint; after each
    micro-batch the complete totals replace the totals table.
    """
    t = Tables(spark, tables_dir)
    work = _root(spark, "stream_change_counts", root)
    totals = os.path.join(work, "totals")
    counts = (
        change_stream(spark, t.path("order_changes"))
        .groupBy(F.col(CHANGE_TYPE).alias("change"))
        .agg(F.count("*").alias("events"), F.max(COMMIT_VERSION).alias("max_version"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        folders.write_batch(batch.select("change", "events", "max_version"), totals, batch_id)

    q = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", os.path.join(work, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    df = folders.read_newest(spark, totals, TOTALS_SCHEMA)
    return df if df is not None else spark.createDataFrame([], TOTALS_SCHEMA)


def _snapshot_at(t: Tables, version: int) -> DataFrame:
    """Live rows at ``version`` as inserts stamped with that version and its commit time."""
    live = orders_as_of(t.source, t.feed, version)
    ts = t.feed.where(F.col(COMMIT_VERSION) <= version).agg(F.max(COMMIT_TIMESTAMP).alias("_ts"))
    return live.crossJoin(ts).select(
        *ORDER_COLUMNS,
        F.lit(INSERT).alias(CHANGE_TYPE),
        F.lit(version).cast("bigint").alias(COMMIT_VERSION),
        F.col("_ts").alias(COMMIT_TIMESTAMP),
    )


def backfill_new_consumer(
    spark: SparkSession, tables_dir: str, start_version: int = BACKFILL_VERSION, root: str | None = None
) -> DataFrame:
    """A new consumer joining at a version: its ledger holds the live snapshot
    there as inserts, then only later feed events."""
    t = Tables(spark, tables_dir)
    consumer = Consumer(spark, _root(spark, "backfill_new_consumer", root), ENRICHED_ORDERS)
    consumer.stage_snapshot(_snapshot_at(t, start_version), start_version)
    consumer.ingest([t.path("order_changes")])
    return read_ledger(spark, consumer.ledger_path)


CATCH_UP_SCHEMA = T.StructType(
    [
        T.StructField("consumer", T.StringType()),
        T.StructField("from_version", T.LongType()),
        T.StructField("events_read", T.LongType()),
        T.StructField("to_version", T.LongType()),
    ]
)


def _stage_at_positions(spark: SparkSession, t: Tables, root: str, consumers: dict[str, Consumer]) -> None:
    """Stage each new consumer's snapshot at its committed position.

    All positions' states come from one aggregate over the feed (one
    conditional winner per consumer), written once and then split, instead
    of one full aggregation per consumer.
    """
    fresh = [name for name, c in consumers.items() if not c.has_snapshot()]
    if not fresh:
        return
    found = positions_of(t.batches, tuple(fresh))
    starts = {name: found[name] or 0 for name in fresh}
    states = orders_states_at(t.source, t.feed, dict(starts))
    v = F.col(COMMIT_VERSION)
    times = t.feed.agg(
        *[F.max(F.when(v <= F.lit(p), F.col(COMMIT_TIMESTAMP))).alias(n) for n, p in starts.items()]
    ).first()
    path = os.path.join(root, "_states_at_positions")
    states.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    for name, start in starts.items():
        snapshot = written.where(is_live(name)).select(
            "order_id",
            *[F.col(f"{name}.{c}").alias(c) for c in PAYLOAD_COLUMNS],
            F.lit(INSERT).alias(CHANGE_TYPE),
            F.lit(start).cast("bigint").alias(COMMIT_VERSION),
            F.lit(times[name]).cast("timestamp").alias(COMMIT_TIMESTAMP),
        )
        consumers[name].stage_snapshot(snapshot, start)


def catch_up(
    spark: SparkSession,
    t: Tables,
    root: str,
    consumers: Sequence[str],
    feed_paths: Sequence[str],
) -> DataFrame:
    """Advance only the chosen consumers from their committed positions.

    A consumer without a folder yet starts from its position in the batch
    log: its state there is staged as a snapshot and only later events are
    read.  Other consumers' folders are not touched.  The chosen consumers
    share nothing but the feed, so they run concurrently.
    """
    chosen = {name: Consumer(spark, os.path.join(root, name), CONSUMERS[name]) for name in consumers}
    _stage_at_positions(spark, t, root, chosen)

    def advance(name: str) -> tuple[str, int, int, int]:
        consumer = chosen[name]
        begin = consumer.snapshot_version()
        before = _position(consumer, begin)
        read = consumer.catch_up(feed_paths)
        return name, before, read, _position(consumer, begin)

    with ThreadPoolExecutor(max_workers=max(1, len(consumers))) as pool:
        rows = list(pool.map(advance, consumers))
    return spark.createDataFrame(rows, CATCH_UP_SCHEMA)


def _position(consumer: Consumer, snapshot_version: int) -> int:
    top = consumer.run_log().agg(F.max("highest_version").alias("v")).first()["v"]
    return max(int(top), snapshot_version) if top is not None else snapshot_version


def catch_up_consumers(
    spark: SparkSession,
    tables_dir: str,
    consumers: Sequence[str] = CATCH_UP_CONSUMERS,
    root: str | None = None,
) -> DataFrame:
    """Advance the chosen consumers to the newest feed version; one row per consumer."""
    t = Tables(spark, tables_dir)
    work = _root(spark, "catch_up_consumers", root)
    return catch_up(spark, t, work, consumers, [t.path("order_changes")])


RESTORE_COLUMNS = (*ORDER_COLUMNS, CHANGE_TYPE, COMMIT_VERSION)


def restore(spark: SparkSession, t: Tables, work: str) -> tuple[DataFrame, str]:
    """Re-insert archived orders that are not live, and mark a baseline.

    The insert events, at the next version, and the restored table are one commit;
    then the single baseline row is replaced.  Returns the inserts and where the
    feed of the work folder goes on.
    """
    top = living_feed(t, work).agg(F.max(COMMIT_VERSION).alias("_top"))
    live = current_table(spark, t, work)
    inserts = (
        restore_rows(t, live)
        .crossJoin(top)
        .select(
            *ORDER_COLUMNS,
            F.lit(INSERT).alias(CHANGE_TYPE),
            (F.coalesce(F.col("_top"), F.lit(0)) + 1).cast("bigint").alias(COMMIT_VERSION),
        )
    )
    written = spark.read.parquet(publish_table(inserts, work, "restored_orders"))
    commit(live.unionByName(written.select(*ORDER_COLUMNS)), written, work, "restore")
    # With nothing to restore, the baseline is the newest version there is.
    version = written.select(COMMIT_VERSION).union(top).agg(F.max(COMMIT_VERSION).alias("v")).first()["v"]
    baseline = living_source(t, work).agg(F.count("*").alias("seed_rows")).select(
        F.lit(version).cast("bigint").alias("baseline_version"),
        "seed_rows",
        F.current_timestamp().alias("reset_at"),
    )
    publish_table(baseline, work, "demo_baseline")
    return written, committed_changes(work)


def restore_and_catch_up(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Reset without a full refresh: restore missing orders, mark a baseline, catch up.

    Both consumers catch up over the extended feed.  Ledgers, history and
    checkpoints survive.  Run again with the same ``root``, the job goes on from
    what it left there.
    """
    t = Tables(spark, tables_dir)
    work = _root(spark, "restore_and_catch_up", root)
    written, feed_ext = restore(spark, t, work)
    catch_up(spark, t, os.path.join(work, "consumers"), CATCH_UP_CONSUMERS, [t.path("order_changes"), feed_ext])
    return written.select(*RESTORE_COLUMNS)


def merge_changes_along_batches(
    spark: SparkSession,
    tables_dir: str,
    consumer: str = FOLD_CONSUMER,
    root: str | None = None,
) -> DataFrame:
    """Fold the feed into keyed state along one consumer's committed batches.

    Batch ``b`` holds the feed events with ``start_version < version <=
    end_version`` of the consumer's ``b``-th committed batch (events in gaps
    between batches are never read); the initial state is the version-0
    table.  Folding is a running ``max`` of the winner struct, which is
    associative, so the state of a key after batch ``b`` is the running max
    over that key's per-batch winners up to ``b``: all batches are folded in
    one distributed pass instead of one job per batch.  Each key's window
    holds at most one row per batch, so a hot key stays bounded.

    The state after each batch is persisted as that batch's changed keys
    with their last version and tombstone (``state_by_batch``); the final
    state is the newest row per key.  Replaying a batch or an empty batch
    changes nothing, because ``max`` is idempotent.
    """
    t = Tables(spark, tables_dir)
    work = _root(spark, "merge_changes", root)
    committed = (
        t.batches.where((F.col("consumer") == consumer) & F.col("end_version").isNotNull())
        .select("batch_id", "start_version", "end_version")
        .distinct()
    )
    events = t.feed.where(is_applicable(ORDER_KEY)).select(
        "order_id", *PAYLOAD_COLUMNS, CHANGE_TYPE, COMMIT_VERSION
    )
    tagged = tag_with_ranges(
        events, committed, COMMIT_VERSION, "start_version", "end_version", ["batch_id"]
    )
    initial = source_events(t.source).withColumn("batch_id", F.lit(None).cast("bigint"))
    carry = [c for c in tagged.columns if c not in ("order_id", "batch_id")]
    w = winner_struct(COMMIT_VERSION, ORDER_TIE_BREAK, carry)
    per_batch = (
        initial.unionByName(tagged)
        .groupBy("order_id", "batch_id")
        .agg(F.max(w).alias("_w"))
    )
    upto = (
        Window.partitionBy("order_id")
        .orderBy(F.col("batch_id").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    states = per_batch.select(
        "batch_id", "order_id", F.max("_w").over(upto).alias("_w")
    ).select("batch_id", "order_id", "_w.*")
    path = os.path.join(work, "state_by_batch")
    states.write.mode("overwrite").parquet(path)
    # A running max only grows, so a key's newest state is its largest one.
    written = spark.read.parquet(path)
    fields = [c for c in written.columns if c not in ("order_id", "batch_id")]
    newest = written.groupBy("order_id").agg(F.max(F.struct(*fields)).alias("_s"))
    return newest.select("order_id", "_s.*").where(F.col("_live")).select(*ORDER_COLUMNS)


def rebuild_target_from_ledger(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Put consumer A's lost target back in place from its own ledger, without the source.

    In a new work folder, A's ledger up to its committed position is first written
    from the tables: the version-0 table as inserts and the feed up to that
    position.  Target and state are then derived from the ledger alone and take
    the place of the lost ones.  Ledger and read position stay as they are, so
    the consumer goes on with the events above its position.
    """
    t = Tables(spark, tables_dir)
    work = _root(spark, "rebuild_target_from_ledger", root)
    consumer = Consumer(spark, os.path.join(work, ENRICHED_ORDERS.name), ENRICHED_ORDERS)
    if not consumer.has_snapshot():
        position = position_of(t.batches, ENRICHED_ORDERS.name) or 0
        read = t.feed.where(F.col(COMMIT_VERSION) <= F.lit(position)).select(*FEED_COLUMNS)
        consumer.stage_snapshot(first_snapshot(t.source).unionByName(read), position)
    unread = os.path.join(work, "no_events")
    spark.createDataFrame([], FEED_SCHEMA).write.mode("ignore").parquet(unread)
    consumer.ingest([unread])  # completes the ledger after a stop, and else does nothing
    consumer.rebuild_state()
    return consumer.target()
