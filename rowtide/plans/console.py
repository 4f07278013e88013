"""Console jobs: how far each consumer has caught up, what it holds for the
inspected keys, and whether its target really matches the source.

Consumer A (``enriched_orders``) keeps one row per live order; consumer B
(``order_lines``) keeps two line rows per live order.  A consumer's target at
its committed position is the keyed state at that version, so every check
here is computed from the version-0 table, the feed and the positions.
States at several versions come from one aggregate over the feed.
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
)
from rowtide.functions.money import split_amount
from rowtide.functions.times import minus_days, utc_instant
from rowtide.operators import observe
from rowtide.operators.apply import LATEST, is_live, orders_states_at
from rowtide.operators.positions import (
    ENRICHED_ORDERS,
    NOTHING_READ,
    ORDER_LINES,
    baseline_version_of,
    measured_at,
    position_of,
    positions,
    positions_of,
)
from rowtide.operators.ranges import tag_with_ranges
from rowtide.operators.requests import requested_keys
from rowtide.operators.sequence import number_within_keys
from rowtide.session import new_run_folder
from rowtide.sources.tables import PAYLOAD_COLUMNS, Tables

LINES_PER_ORDER = 2
RETENTION_AS_OF = "2026-12-31 00:00:00"
RETENTION_DAYS = 30
RECENT_GROUPS = 12


def _positions(t: Tables) -> tuple[int | None, int | None]:
    found = positions_of(t.batches, (ENRICHED_ORDERS, ORDER_LINES))
    return found[ENRICHED_ORDERS], found[ORDER_LINES]


def _committed(pos: DataFrame) -> list[int]:
    """Distinct positions of a table with one row per consumer."""
    return [r.position for r in pos.where("position IS NOT NULL").select("position").distinct().collect()]


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in the source and both targets, and events in both consumer ledgers."""
    t = Tables(spark, tables_dir)
    pa, pb = _positions(t)
    st = orders_states_at(t.source, t.feed, {"s": LATEST, "a": pa, "b": pb})
    rows = st.agg(
        F.count_if(is_live("s")).alias("source_rows"),
        F.count_if(is_live("a")).alias("a_rows"),
        (F.count_if(is_live("b")) * LINES_PER_ORDER).alias("b_rows"),
    )
    src_rows = t.source.agg(F.count("*").alias("_src"))
    v = F.col(COMMIT_VERSION)
    ledger = t.feed.agg(
        F.count_if(v <= F.lit(pa)).alias("_fa"), F.count_if(v <= F.lit(pb)).alias("_fb")
    )
    zero = F.lit(0).cast("bigint")

    def ledger_events(feed_rows: str, position: int | None) -> F.Column:
        # A consumer with no committed batch has an empty ledger.
        if position is None:
            return zero
        return (F.col("_src") + F.coalesce(F.col(feed_rows), zero)).cast("bigint")

    return rows.crossJoin(src_rows).crossJoin(ledger).select(
        F.col("source_rows").cast("bigint"),
        F.col("a_rows").cast("bigint"),
        F.col("b_rows").cast("bigint"),
        ledger_events("_fa", pa).alias("a_total_events"),
        ledger_events("_fb", pb).alias("b_total_events"),
    )


def round_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of the current round in the feed and in each consumer's ledger."""
    t = Tables(spark, tables_dir)
    base = baseline_version_of(t.markers)
    pa, pb = _positions(t)
    v = F.col(COMMIT_VERSION)
    after = v > F.lit(base)
    return t.feed.agg(
        F.count_if(after).alias("source_round_events"),
        F.count_if(after & (v <= F.lit(pa))).alias("a_round_events"),
        F.count_if(after & (v <= F.lit(pb))).alias("b_round_events"),
    ).select(
        F.lit(base).cast("bigint").alias("baseline_version"),
        *[F.col(c).cast("bigint").alias(c) for c in ("source_round_events", "a_round_events", "b_round_events")],
    )


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer: events of the current round still to read, and a status.

    ``pending = max(0, source round events - consumer round events)``; the
    clamp hides a consumer whose first snapshot came after the baseline.
    """
    t = Tables(spark, tables_dir)
    base = baseline_version_of(t.markers)
    current = t.feed.where(F.col(COMMIT_VERSION) > F.lit(base))
    total = current.agg(F.count("*").alias("_source"))
    pos = positions(t.batches)
    per = measured_at(current, _committed(pos), True, {"_read": (F.count("*"), F.sum)})
    read = pos.join(per, "position", "left").select(
        "consumer",
        "position",
        F.coalesce(F.col("_read"), F.lit(0)).cast("bigint").alias("round_events"),
    )
    pending = F.greatest(F.lit(0), F.col("_source") - F.col("round_events")).cast("bigint")
    out = read.crossJoin(total).withColumn("pending", pending)
    status = (
        F.when(F.col("_source") == 0, F.lit("no changes"))
        .when(F.col("pending") == 0, F.lit("caught up"))
        .otherwise(F.lit("pending"))
    )
    return out.select("consumer", "position", "round_events", "pending", status.alias("status"))


def consumer_expiry_risk(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = RETENTION_AS_OF,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Per consumer: unread events, and how many of them retention would expire."""
    t = Tables(spark, tables_dir)
    cutoff = minus_days(utc_instant(as_of), days)
    pos = positions(t.batches)
    per = measured_at(
        t.feed,
        _committed(pos),
        False,
        {"_n": (F.count("*"), F.sum), "_old": (F.count_if(F.col(COMMIT_TIMESTAMP) < cutoff), F.sum)},
    )
    out = pos.join(per, "position", "left").select(
        "consumer",
        "position",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("unread_events"),
        F.coalesce(F.col("_old"), F.lit(0)).cast("bigint").alias("expiring_unread"),
    )
    return out.withColumn("at_risk", F.col("expiring_unread") > 0)


def consumer_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer: versions and seconds behind the feed, commit time, running flag."""
    t = Tables(spark, tables_dir)
    top = t.feed.agg(F.max(COMMIT_VERSION).alias("_vmax"), F.max(COMMIT_TIMESTAMP).alias("_tmax"))
    b = t.batches
    per_consumer = b.groupBy("consumer").agg(
        F.max("end_version").alias("position"),
        F.max(F.col("end_version").isNull()).alias("running"),
    )
    committed = (
        b.join(per_consumer.select("consumer", "position"), "consumer")
        .where(F.col("end_version") == F.col("position"))
        .groupBy("consumer")
        .agg(F.max("committed_at").alias("committed_at"))
    )
    data_time = measured_at(
        t.feed, _committed(per_consumer), True, {"data_time": (F.max(COMMIT_TIMESTAMP), F.max)}
    )
    out = per_consumer.join(committed, "consumer", "left").join(data_time, "position", "left").crossJoin(top)
    return out.select(
        "consumer",
        "position",
        "committed_at",
        "data_time",
        F.when(F.col("position").isNotNull(), F.greatest(F.lit(0), F.col("_vmax") - F.col("position")))
        .cast("bigint")
        .alias("versions_behind"),
        F.floor(
            (F.unix_micros(F.col("_tmax")) - F.unix_micros(F.col("data_time"))) / F.lit(1_000_000)
        ).cast("bigint").alias("seconds_behind"),
        F.coalesce(F.col("running"), F.lit(False)).alias("running"),
    )


def batch_range_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer: gaps, overlaps and repeated commits among its batches."""
    t = Tables(spark, tables_dir)
    b = t.batches
    stored = b.groupBy("consumer").agg(
        F.count("*").alias("_stored"),
        F.count_if(F.col("end_version").isNull()).cast("bigint").alias("running"),
    )
    distinct_all = b.distinct().groupBy("consumer").agg(F.count("*").alias("_distinct"))
    done = b.where(F.col("end_version").isNotNull()).distinct()
    w = Window.partitionBy("consumer").orderBy("batch_id", "start_version", "end_version")
    prev = done.withColumn("_prev_end", F.lag("end_version").over(w))
    per = prev.groupBy("consumer").agg(
        F.count_distinct("batch_id").alias("batches"),
        F.count_if(F.col("start_version") > F.col("_prev_end")).cast("bigint").alias("gaps"),
        F.count_if(F.col("start_version") < F.col("_prev_end")).cast("bigint").alias("overlaps"),
        F.min(F.struct("batch_id", "start_version")).alias("_first"),
        F.max("end_version").alias("position"),
    )
    out = stored.join(distinct_all, "consumer").join(per, "consumer", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "consumer",
        F.coalesce(F.col("batches"), zero).alias("batches"),
        (F.col("_stored") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.col("gaps"), zero).alias("gaps"),
        F.coalesce(F.col("overlaps"), zero).alias("overlaps"),
        F.col("_first.start_version").alias("first_version"),
        "position",
        "running",
    )


def consumer_run_log(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per committed consumer batch: events read, upserts, deletes, highest version.

    The feed is reduced to one row per version first; versions are matched to
    batch ranges with a binned equi-join.  The log is written as a table
    keyed by consumer and batch id, partitioned by consumer and replaced
    partition by partition, so running it again (or replaying a batch)
    overwrites rows instead of adding them.
    """
    t = Tables(spark, tables_dir)
    ct = F.col(CHANGE_TYPE)
    counts = observe.per_version(
        t.feed,
        n=F.count("*"),
        ups=F.count_if(ct.isin(INSERT, UPDATE_POSTIMAGE)),
        dels=F.count_if(ct == DELETE),
    )
    batches = (
        t.batches.where(F.col("end_version").isNotNull())
        .select("consumer", "batch_id", "start_version", "end_version")
        .distinct()
    )
    tagged = tag_with_ranges(
        counts, batches, COMMIT_VERSION, "start_version", "end_version", ["consumer", "batch_id"]
    )
    per = tagged.groupBy("consumer", "batch_id").agg(
        F.sum("n").alias("events"),
        F.sum("ups").alias("upserts"),
        F.sum("dels").alias("deletes"),
        F.max(COMMIT_VERSION).alias("highest_version"),
    )
    zero = F.lit(0).cast("bigint")
    log = batches.join(per, ["consumer", "batch_id"], "left").select(
        "consumer",
        "batch_id",
        F.coalesce(F.col("events"), zero).cast("bigint").alias("events"),
        F.coalesce(F.col("upserts"), zero).cast("bigint").alias("upserts"),
        F.coalesce(F.col("deletes"), zero).cast("bigint").alias("deletes"),
        "highest_version",
    )
    path = os.path.join(work_dir or new_run_folder(spark, "consumer_run_log"), "run_log")
    (
        log.repartitionByRange("consumer", "batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("consumer")
        .parquet(path)
    )
    return spark.read.schema(log.schema).parquet(path).select(
        "consumer", "batch_id", "events", "upserts", "deletes", "highest_version"
    )


def _ledger_a(t: Tables) -> DataFrame:
    return observe.ledger_rows(t.source, t.feed, position_of(t.batches, ENRICHED_ORDERS))


def ledger_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version and change type in consumer A's ledger: events and ten smallest ids."""
    return observe.ledger_summary(_ledger_a(Tables(spark, tables_dir)))


def recent_commits(spark: SparkSession, tables_dir: str, n: int = RECENT_GROUPS) -> DataFrame:
    """The newest ``n`` (version, change) groups of consumer A's ledger summary.

    The newest groups are found first on the group keys alone (a bounded
    top-``n``); their keys become literal predicates, so the version filter
    reaches the Parquet scan and only those groups' rows are summarised.
    """
    return _newest_groups(_ledger_a(Tables(spark, tables_dir)), n)


def _newest_groups(ledger: DataFrame, n: int) -> DataFrame:
    """Summaries of a ledger's newest ``n`` (version, change) groups."""
    top = observe.recent_groups(ledger, n).collect()
    group = F.lit(False)
    for r in top:
        group = group | ((F.col("version") == r["version"]) & F.col("change").eqNullSafe(r["change"]))
    keep = F.col("version").isin(sorted({r["version"] for r in top})) & group
    summary = observe.ledger_summary(ledger.where(keep))
    rank = F.row_number().over(Window.orderBy(F.desc("version"), F.asc("change")))
    return summary.select(rank.cast("int").alias("rank"), "version", "change", "events", "sample_ids")


def focus_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys the console inspects: traced keys plus the 15 smallest source keys."""
    t = Tables(spark, tables_dir)
    return observe.focus_keys(t.key_requests, t.source)


def _trace(t: Tables, keys: DataFrame) -> DataFrame:
    pa, pb = _positions(t)
    src = t.source.join(keys.select("order_id"), "order_id", "left_semi")
    feed = t.feed.join(keys.select("order_id"), "order_id", "left_semi")
    st = orders_states_at(src, feed, {"s": LATEST, "a": pa, "b": pb})
    s_live, a_live, b_live = is_live("s"), is_live("a"), is_live("b")
    j = keys.join(st, "order_id", "left")

    def attr(c: str) -> F.Column:
        return F.coalesce(F.when(s_live, F.col(f"s.{c}")), F.when(a_live, F.col(f"a.{c}")))

    return j.select(
        "order_id",
        attr("customer").alias("customer"),
        attr("region").alias("region"),
        attr("amount").alias("amount"),
        s_live.alias("source_present"),
        a_live.alias("a_present"),
        F.when(b_live, F.lit(LINES_PER_ORDER)).otherwise(F.lit(0)).cast("bigint").alias("b_lines"),
        *([F.col("focused")] if "focused" in keys.columns else []),
    )


def trace_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inspected key: attributes and presence in the source and both targets."""
    t = Tables(spark, tables_dir)
    return _trace(t, observe.focus_keys(t.key_requests, t.source)).drop("focused")


def presence_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status labels per inspected key from presence alone."""
    return observe.presence_labels(trace_keys(spark, tables_dir))


def order_focused_first(spark: SparkSession, tables_dir: str, show_samples: bool = True) -> DataFrame:
    """Display order: selected keys first, then by key; sample keys unless hidden."""
    t = Tables(spark, tables_dir)
    keys = observe.focus_keys(t.key_requests, t.source)
    if not show_samples:
        keys = keys.where(F.col("focused"))
    numbered = number_within_keys(
        keys, [], [F.col("focused").desc(), F.col("order_id").asc()], "position"
    )
    return numbered.select(F.col("position").cast("int"), "order_id", "focused")


def child_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line rows per traced order in consumer B's target (orders with lines only).

    B's target at its position is the live orders there fanned out to their
    lines; only the traced orders' events are read.
    """
    t = Tables(spark, tables_dir)
    pb = position_of(t.batches, ORDER_LINES)
    keys = requested_keys(t.key_requests, "trace")
    src = t.source.join(keys, "order_id", "left_semi")
    feed = t.feed.join(keys, "order_id", "left_semi")
    live = orders_states_at(src, feed, {"b": pb}).where(is_live("b")).select("order_id")
    lines = live.select("order_id", F.explode(F.sequence(F.lit(1), F.lit(LINES_PER_ORDER))).alias("line_number"))
    return observe.child_counts(lines, ("order_id",), keys)


def _differs(left: str, right: str, cols) -> F.Column:
    d = F.lit(False)
    for c in cols:
        d = d | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return d


def reconcile_target_with_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-level differences between consumer A's target and the current source."""
    t = Tables(spark, tables_dir)
    pa = position_of(t.batches, ENRICHED_ORDERS)
    st = orders_states_at(t.source, t.feed, {"s": LATEST, "a": pa})
    s, a = is_live("s"), is_live("a")
    issue = (
        F.when(a & ~s, F.lit("orphan"))
        .when(s & ~a, F.lit("missing"))
        .when(s & a & _differs("s", "a", PAYLOAD_COLUMNS), F.lit("differs"))
    )
    return st.select(
        "order_id",
        issue.alias("issue"),
        F.when(s, F.col("s.amount")).alias("source_amount"),
        F.when(a, F.col("a.amount")).alias("target_amount"),
    ).where(F.col("issue").isNotNull())


def reconcile_lines_with_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-level differences between consumer B's target and the lines the source implies.

    Both lines of an order always match or differ together, so orders are
    compared once and the differing ones fanned out.
    """
    t = Tables(spark, tables_dir)
    pb = position_of(t.batches, ORDER_LINES)
    st = orders_states_at(t.source, t.feed, {"s": LATEST, "b": pb})
    s, b = is_live("s"), is_live("b")
    line_s = split_amount(F.col("s.amount"), LINES_PER_ORDER)
    line_b = split_amount(F.col("b.amount"), LINES_PER_ORDER)
    differs = (
        ~F.col("s.customer").eqNullSafe(F.col("b.customer"))
        | ~F.col("s.region").eqNullSafe(F.col("b.region"))
        | ~line_s.eqNullSafe(line_b)
    )
    issue = (
        F.when(b & ~s, F.lit("stale"))
        .when(s & ~b, F.lit("missing"))
        .when(s & b & differs, F.lit("differs"))
    )
    out = st.select("order_id", issue.alias("issue")).where(F.col("issue").isNotNull())
    return out.select(
        "order_id",
        F.explode(F.sequence(F.lit(1), F.lit(LINES_PER_ORDER))).alias("line_number"),
        "issue",
    )


def check_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer and check: does its target match the source at its position?

    Checks: ``rows`` (count), ``orphan`` (target keys not live in the
    source), ``missing`` (live source keys absent from the target) and
    ``differs`` (amount differs, NULL-safe; line amount for B).  Counts for B
    are in lines.  A consumer can pass ``rows`` while failing the others.
    """
    t = Tables(spark, tables_dir)
    pa, pb = _positions(t)
    st = orders_states_at(t.source, t.feed, {"s": LATEST, "a": pa, "b": pb})
    s, a, b = is_live("s"), is_live("a"), is_live("b")
    n = LINES_PER_ORDER

    def line(side: str) -> F.Column:
        return split_amount(F.col(f"{side}.amount"), n)

    m = st.agg(
        F.count_if(s).alias("src"),
        F.count_if(a).alias("a_rows"),
        F.count_if(a & ~s).alias("a_orphan"),
        F.count_if(s & ~a).alias("a_missing"),
        F.count_if(s & a & ~F.col("s.amount").eqNullSafe(F.col("a.amount"))).alias("a_differs"),
        F.count_if(b).alias("b_orders"),
        F.count_if(b & ~s).alias("b_orphan"),
        F.count_if(s & ~b).alias("b_missing"),
        F.count_if(s & b & ~line("s").eqNullSafe(line("b"))).alias("b_differs"),
    )

    def row(consumer: str, check: str, expected: F.Column, actual: F.Column) -> F.Column:
        return F.struct(
            F.lit(consumer).alias("consumer"),
            F.lit(check).alias("check_name"),
            expected.cast("bigint").alias("expected"),
            actual.cast("bigint").alias("actual"),
        )

    zero = F.lit(0)
    rows = F.array(
        row(ENRICHED_ORDERS, "rows", F.col("src"), F.col("a_rows")),
        row(ENRICHED_ORDERS, "orphan", zero, F.col("a_orphan")),
        row(ENRICHED_ORDERS, "missing", zero, F.col("a_missing")),
        row(ENRICHED_ORDERS, "differs", zero, F.col("a_differs")),
        row(ORDER_LINES, "rows", F.col("src") * n, F.col("b_orders") * n),
        row(ORDER_LINES, "orphan", zero, F.col("b_orphan") * n),
        row(ORDER_LINES, "missing", zero, F.col("b_missing") * n),
        row(ORDER_LINES, "differs", zero, F.col("b_differs") * n),
    )
    return m.select(F.inline(rows)).withColumn("passed", F.col("expected") == F.col("actual"))


def state_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Console state in one result: ``(section, payload)`` rows with JSON payloads.

    Sections: ``metrics`` (table counts and round events), ``records`` (one
    per inspected key), ``ledger_a`` and ``ledger_b`` (the newest ledger
    groups of both consumers).  ``unpack_section`` decodes a section again.
    """
    t = Tables(spark, tables_dir)
    metrics = table_counts(spark, tables_dir).crossJoin(round_events(spark, tables_dir).drop("baseline_version"))
    records = trace_keys(spark, tables_dir)
    pa, pb = _positions(t)
    ledger_a = _newest_groups(observe.ledger_rows(t.source, t.feed, pa), RECENT_GROUPS)
    ledger_b = _newest_groups(observe.ledger_rows(t.source, t.feed, pb), RECENT_GROUPS)

    def pack(name: str, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("payload")
        )

    return (
        pack("metrics", metrics)
        .unionByName(pack("records", records))
        .unionByName(pack("ledger_a", ledger_a))
        .unionByName(pack("ledger_b", ledger_b))
    )


def unpack_section(report: DataFrame, section: str, schema: str) -> DataFrame:
    """Decode one section of a ``state_report`` back into typed columns."""
    return (
        report.where(F.col("section") == section)
        .select(F.from_json("payload", schema).alias("p"))
        .select("p.*")
    )


def pending_changes_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer and change type: feed events above its position, and the oldest one.

    Shows what kind of work a consumer still has to do, deletes in
    particular.  Everything is pending for a consumer that has committed nothing.
    """
    t = Tables(spark, tables_dir)
    pos = positions(t.batches).withColumn("position", F.coalesce("position", F.lit(NOTHING_READ).cast("bigint")))
    pending = measured_at(
        t.feed.withColumnRenamed(CHANGE_TYPE, "change"),
        _committed(pos),
        False,
        {"pending_events": (F.count("*"), F.sum), "oldest_pending_version": (F.min(COMMIT_VERSION), F.min)},
        ["change"],
    )
    return pos.join(pending, "position").select(
        "consumer", "change", F.col("pending_events").cast("bigint").alias("pending_events"), "oldest_pending_version"
    )


def delete_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer: currently deleted orders it has applied, those still pending,
    and the oldest pending delete version.

    An order is deleted when its winning event is a delete; a consumer has
    applied the delete once its position reaches the delete's version.
    """
    t = Tables(spark, tables_dir)
    deleted = (
        orders_states_at(t.source, t.feed, {"s": LATEST})
        .where(F.col("s").isNotNull() & ~is_live("s"))
        .select(F.col(f"s.{COMMIT_VERSION}").alias("deleted_version"))
    )
    pos = positions(t.batches).withColumn("position", F.coalesce("position", F.lit(NOTHING_READ).cast("bigint")))
    at = _committed(pos)
    done = measured_at(deleted, at, True, {"_done": (F.count("*"), F.sum)}, version="deleted_version")
    oldest = (F.min("deleted_version"), F.min)
    todo = measured_at(
        deleted, at, False, {"_todo": (F.count("*"), F.sum), "_oldest": oldest}, version="deleted_version"
    )
    zero = F.lit(0).cast("bigint")
    return pos.join(done, "position", "left").join(todo, "position", "left").select(
        "consumer",
        (F.coalesce(F.col("_done"), zero) + F.coalesce(F.col("_todo"), zero)).cast("bigint").alias("deleted_orders"),
        F.coalesce(F.col("_done"), zero).cast("bigint").alias("propagated"),
        F.coalesce(F.col("_todo"), zero).cast("bigint").alias("pending"),
        F.col("_oldest").alias("oldest_pending_version"),
    )


LATE_BATCH_SECONDS = 3600


def batch_commit_latency(
    spark: SparkSession, tables_dir: str, late_seconds: int = LATE_BATCH_SECONDS
) -> DataFrame:
    """Per consumer: how long after its newest event each committed batch was committed.

    A batch's data time is the newest commit time among the feed events in
    its version range; its latency is ``committed_at`` minus that, in whole
    seconds.  Per consumer: batches that read events, the largest and the
    total latency, and the batches slower than ``late_seconds``.  Feed rows
    are reduced to one row per version before they meet the batch ranges.
    """
    t = Tables(spark, tables_dir)
    commits = observe.per_version(t.feed, ts=F.max(COMMIT_TIMESTAMP))
    batches = (
        t.batches.where(F.col("end_version").isNotNull() & F.col("committed_at").isNotNull())
        .select("consumer", "batch_id", "start_version", "end_version", "committed_at")
        .distinct()
    )
    tagged = tag_with_ranges(
        commits, batches, COMMIT_VERSION, "start_version", "end_version", ["consumer", "batch_id", "committed_at"]
    )
    per_batch = tagged.groupBy("consumer", "batch_id", "committed_at").agg(F.max("ts").alias("data_time"))
    micros = F.unix_micros(F.col("committed_at")) - F.unix_micros(F.col("data_time"))
    latency = F.when(micros >= 0, F.floor(micros / F.lit(1_000_000))).otherwise(
        F.ceil(micros / F.lit(1_000_000))
    ).cast("bigint")
    return per_batch.withColumn("latency", latency).groupBy("consumer").agg(
        F.count("*").alias("batches"),
        F.max("latency").alias("max_latency_seconds"),
        F.sum("latency").cast("bigint").alias("total_latency_seconds"),
        F.count_if(F.col("latency") > late_seconds).cast("bigint").alias("late_batches"),
    )
