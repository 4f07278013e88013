"""Incremental, restartable consumers of a change feed.

A consumer has its own folder and runs three ``availableNow`` queries:

1. **ingest** - streams the events it has not read into its append-only
   ledger, unchanged (pre-images, deletes and dirty rows included).  On the
   first run the keyed table's snapshot, staged in the consumer's folder with
   its version ``V``, is streamed in as inserts, followed only by feed events
   above ``V``;
2. **apply** - streams the ledger through the consumer's change view into a
   stateful aggregate that holds every key's winning event, tombstones included.
   Spark keeps it in RocksDB on the executors and writes only its new files to the
   checkpoint.  The same keys, and no others, are written to the target;
3. **audit** - streams the ledger once more to set aside rows with a NULL key or
   unknown change type, and counts events in the same pass for the run log.

So a small batch costs as much as its changes, however large the table is.  The
target is a table of runs (see ``runs``): the state's live rows in the target's
columns.  It shows exactly the batches that the checkpoint has committed.  Events
that are not applied fall under a NULL key of the state, which therefore also
knows the newest version read.

If target or state is lost, ``rebuild_state`` streams the ledger anew, and the
consumer goes on from there.

Each query keeps its own checkpoint, so a consumer resumes where it stopped,
a rerun with no new events changes nothing, and consumers never affect each
other.  The batch functions run on the driver but only build plans; rows stay on
the executors.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions.changes import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    KNOWN_CHANGE_TYPES,
    UPDATE_POSTIMAGE,
    UPDATE_PREIMAGE,
)
from rowtide.functions.money import split_amount
from rowtide.functions.changes import winner_struct
from rowtide.operators.apply import ORDER_TIE_BREAK
from rowtide.operators.views import enrich_with_tax, fan_out_changes
from rowtide.session import shuffle_partitions
from rowtide.sources.feed import path_exists
from rowtide.sources.tables import FEED_COLUMNS, FEED_SCHEMA
from rowtide.streaming import folders
from rowtide.streaming.runs import Runs
from rowtide.streaming.feed_stream import append_ledger, read_change_stream, read_ledger, read_ledger_stream

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("feed_events", T.LongType()),
        T.StructField("events", T.LongType()),
        T.StructField("upserts", T.LongType()),
        T.StructField("deletes", T.LongType()),
        T.StructField("highest_version", T.LongType()),
    ]
)
SNAPSHOT_META_SCHEMA = T.StructType(
    [T.StructField("snapshot_version", T.LongType()), T.StructField("state_partitions", T.IntegerType())]
)
QUARANTINE_SCHEMA = T.StructType(FEED_SCHEMA.fields + [T.StructField("reason", T.StringType())])


# Partitions of a consumer's state: at least the session's, and one for so many
# ledger rows of the first batch.  Spark fixes their number in the checkpoint.
ROWS_PER_PARTITION = 500_000

#: Change type of ledger rows that are read but not applied.
IGNORED = "ignored"

# A task sorts the events of one piece of the ledger, so pieces and the row groups that they are made of stay small.
PIECE = 4 << 20
ROW_GROUPS = {"parquet.block.size": str(PIECE)}

# The checkpoint keeps RocksDB's files, not a log of changes: a consumer that goes on would have to replay
# the log, which after a first read holds the whole table.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
_settings = Lock()


@contextmanager
def stream_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for the streaming queries started inside; a query keeps those it started with."""
    with _settings:
        before = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in before.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)


PIECE_SIZE = "spark.sql.files.maxPartitionBytes"
_reading: dict[SparkSession, tuple[int, str]] = {}


@contextmanager
def small_pieces(spark: SparkSession) -> Iterator[None]:
    """Files are read in small pieces inside.

    A stream takes this setting from the session at every micro-batch, so it stays
    until the last of the queries that run side by side has ended.
    """
    with _settings:
        running, before = _reading.get(spark) or (0, spark.conf.get(PIECE_SIZE))
        _reading[spark] = running + 1, before
        spark.conf.set(PIECE_SIZE, str(PIECE))
    try:
        yield
    finally:
        with _settings:
            running, before = _reading.pop(spark)
            if running > 1:
                _reading[spark] = running - 1, before
            else:
                spark.conf.set(PIECE_SIZE, before)


@dataclass(frozen=True)
class ConsumerSpec:
    """What a consumer keeps: its key, its change view and its target columns."""

    name: str
    keys: tuple[str, ...]
    view: Callable[[DataFrame], DataFrame]
    target_columns: tuple[str, ...]
    tie_break: tuple[str, ...] = ORDER_TIE_BREAK
    lines: Callable[[DataFrame], DataFrame] | None = None  # The target's rows of an order, whose state is kept once.
    every_version: bool = False  # The version is part of the key: no batch needs the winners of an earlier one.

    @property
    def state_keys(self) -> tuple[str, ...]:
        return ("order_id",) if self.lines else self.keys

    def rows(self, winners: DataFrame) -> DataFrame:
        """The target's rows that winning events lead to, deleted ones included."""
        return self.lines(winners) if self.lines else winners


def _known() -> F.Column:
    return F.coalesce(F.col(CHANGE_TYPE).isin(*KNOWN_CHANGE_TYPES), F.lit(False))


def _valid() -> F.Column:
    """Whether a ledger row can be applied: it has a key and a known change type."""
    return F.col("order_id").isNotNull() & _known()


def _enriched_view(events: DataFrame) -> DataFrame:
    return enrich_with_tax(events)


def _order_lines(orders: DataFrame, n: int = 2) -> DataFrame:
    lines = fan_out_changes(orders, n)
    return lines.withColumn("line_amount", split_amount("amount", n))


ENRICHED_ORDERS = ConsumerSpec(
    name="enriched_orders",
    keys=("order_id",),
    view=_enriched_view,
    target_columns=("order_id", "customer", "region", "amount", "order_date", "amount_with_tax"),
)
ORDER_LINES = ConsumerSpec(
    name="order_lines",
    keys=("order_id", "line_number"),
    view=lambda events: events,
    target_columns=("order_id", "line_number", "customer", "region", "line_amount"),
    lines=_order_lines,
)
#: Lines of an order by its amount: up to each bound so many, above the last one more.
LINE_BOUNDS = (100, 1000)


def _varying_lines_view(events: DataFrame) -> DataFrame:
    n = F.lit(len(LINE_BOUNDS) + 1)
    for lines, bound in reversed(list(enumerate(LINE_BOUNDS, 1))):
        n = F.when(F.col("amount") <= bound, lines).otherwise(n)
    n = F.when(F.col("amount").isNull(), 1).otherwise(n)
    shares = [F.when(n == k, split_amount("amount", k)) for k in range(1, len(LINE_BOUNDS) + 2)]
    line = F.coalesce(*shares).alias("line_amount")
    return events.withColumn("lines", F.transform(F.sequence(F.lit(1), n), lambda i: F.struct(i.alias("line_number"), line)))


# One row per order that holds all its lines, so that an order's new lines replace the old ones together.
VARYING_LINES = ConsumerSpec(
    name="varying_lines",
    keys=("order_id",),
    view=_varying_lines_view,
    target_columns=("order_id", "customer", "region", "lines"),
)
CONSUMERS = {c.name: c for c in (ENRICHED_ORDERS, ORDER_LINES)}

# Keeps every version of an order, not only the newest.
ORDER_HISTORY = ConsumerSpec(
    name="order_history",
    keys=("order_id", "valid_from"),
    view=lambda events: events.withColumn("valid_from", F.col(COMMIT_VERSION)),
    target_columns=("order_id", "customer", "region", "amount", "order_date", "valid_from"),
    every_version=True,
)


class Consumer:
    """One consumer's folder: staged snapshot, ledger, checkpoints, target, run log and quarantine."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: ConsumerSpec,
        partitions: int | None = None,
        max_files_per_trigger: int | None = None,
    ):
        self.spark = spark
        self.root = root
        self.spec = spec
        self.partitions = partitions
        self.max_files_per_trigger = max_files_per_trigger
        self._feed_events = 0

    # Layout -------------------------------------------------------------
    def _p(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    @property
    def ledger_path(self) -> str:
        return self._p("ledger")

    @property
    def state_root(self) -> str:
        """Folder of the state in use: its checkpoint and the target written with it."""
        n = folders.newest_below(self.spark, self._p("rebuilt"))
        return self._state_folder(n or 0)

    def _state_folder(self, generation: int) -> str:
        return self._p(f"state-{generation:06d}")

    @property
    def runlog_root(self) -> str:
        return self._p("runlog")

    @property
    def quarantine_root(self) -> str:
        return self._p("quarantine")

    # Snapshot hand-over -------------------------------------------------
    def stage_snapshot(self, snapshot: DataFrame, version: int) -> int:
        """Stage the first read (live rows as inserts at ``version``) once.

        The snapshot goes to the consumer's own folder, not into the ledger:
        a streaming file sink's readers ignore files a batch job adds to it.
        The version is kept with it; later runs reuse the staged one.
        """
        meta = self._p("snapshot_meta")
        if self.has_snapshot():
            return self.snapshot_version()
        snapshot.select(*FEED_COLUMNS).write.mode("overwrite").parquet(self._p("snapshot"))
        partitions = self.partitions or shuffle_partitions(self.spark)
        self.spark.createDataFrame([(int(version), int(partitions))], SNAPSHOT_META_SCHEMA).write.mode(
            "overwrite"
        ).parquet(meta)
        return int(version)

    def has_snapshot(self) -> bool:
        """Whether a first-read snapshot has been staged already."""
        return path_exists(self.spark, os.path.join(self._p("snapshot_meta"), "_SUCCESS"))

    def snapshot_version(self) -> int:
        return int(self._meta()["snapshot_version"])

    def _meta(self):
        return self.spark.read.schema(SNAPSHOT_META_SCHEMA).parquet(self._p("snapshot_meta")).first()

    # Ingest ---------------------------------------------------------------
    def ingest(self, feed_paths: Sequence[str], after: int | None = None) -> None:
        """Append unread feed events (and the staged snapshot) to the ledger.

        Files of a feed that was written anew, as by compaction, are new to the
        consumer; with its position as ``after`` it reads no event of them twice.
        """
        v = max(self.snapshot_version(), after or 0)
        streams = [
            self.spark.readStream.schema(FEED_SCHEMA).parquet(self._p("snapshot"))
        ] + [
            read_change_stream(self.spark, p, v, max_files_per_trigger=self.max_files_per_trigger)
            for p in feed_paths
        ]
        stream = streams[0]
        for s in streams[1:]:
            stream = stream.unionByName(s)
        with small_pieces(self.spark):
            with stream_settings(self.spark, ROW_GROUPS):
                q = append_ledger(
                    stream, self.ledger_path, self._p("_checkpoints", "ingest"), None
                )
            q.awaitTermination()

    # Apply ----------------------------------------------------------------
    def _events(self, ledger: DataFrame) -> DataFrame:
        """The ledger in the consumer's change view; rows that can't be applied have a NULL key."""
        applied = _valid() & (F.col(CHANGE_TYPE) != UPDATE_PREIMAGE)
        marked = ledger.select(*FEED_COLUMNS).withColumns(
            {"order_id": F.when(applied, F.col("order_id")), CHANGE_TYPE: F.when(applied, F.col(CHANGE_TYPE)).otherwise(IGNORED)}
        )
        return self.spec.view(marked)

    def _winners(self, events: DataFrame) -> DataFrame:
        """The winning event of every key; over a stream, this is a stateful aggregate."""
        carry = [c for c in events.columns if c not in self.spec.state_keys]
        return events.groupBy(*self.spec.state_keys).agg(
            F.max(winner_struct(COMMIT_VERSION, self.spec.tie_break, carry)).alias("winner")
        )

    def _runs(self, root: str) -> Runs:
        return Runs(self.spark, os.path.join(root, "target"), self.spec.keys, self.spec.tie_break)

    def apply_batch(self, changed: DataFrame, batch_id: int) -> None:
        """Write the newest state of the keys that one micro-batch touched."""
        winners = changed.where("order_id IS NOT NULL").select(*self.spec.state_keys, "winner.*")
        self._target.write(self.spec.rows(winners), batch_id)

    def _apply_versions(self, batch: DataFrame, batch_id: int) -> None:
        """Write every version that one micro-batch holds; they are dealt first, so that a task sorts them once."""
        events = self._events(batch).where("order_id IS NOT NULL").repartition(*self.spec.keys)
        self.apply_batch(self._winners(events), batch_id)

    def apply(self, root: str | None = None) -> None:
        """Stream the ledger through the state until it is drained.

        A consumer that keeps every version has no state besides its target.
        """
        if not path_exists(self.spark, self.ledger_path):
            return
        root = root or self.state_root
        self._target = self._runs(root)
        partitions = int(self._meta()["state_partitions"])
        if self._committed(root) < 0:
            partitions = max(partitions, read_ledger(self.spark, self.ledger_path).count() // ROWS_PER_PARTITION)
        with small_pieces(self.spark):
            with stream_settings(self.spark, STATE_STORE | {"spark.sql.shuffle.partitions": str(partitions)}):
                ledger = read_ledger_stream(self.spark, self.ledger_path, max_files_per_trigger=self.max_files_per_trigger)
                if self.spec.every_version:
                    writer = ledger.writeStream.foreachBatch(self._apply_versions)
                else:
                    writer = self._winners(self._events(ledger)).writeStream.outputMode("update").foreachBatch(self.apply_batch)
                query = (
                    writer
                    .option("checkpointLocation", os.path.join(root, "checkpoint"))
                    .trigger(availableNow=True)
                    .start()
                )
            query.awaitTermination()

    def rebuild_state(self) -> None:
        """Derive lost or damaged state and target from the ledger, tombstones included.

        They get a folder of their own, which is used once it is complete.  A
        rebuild that was stopped goes on where it was.
        """
        generation = (folders.newest_below(self.spark, self._p("rebuilt")) or 0) + 1
        self.apply(self._state_folder(generation))
        folders.write_batch(self.spark.range(1), self._p("rebuilt"), generation)

    # Audit ----------------------------------------------------------------
    def audit_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Set aside what can't be applied, and count the ledger rows of a micro-batch in the same pass."""
        ct, seen = F.col(CHANGE_TYPE), Observation()
        counted = batch.select(*FEED_COLUMNS).observe(
            seen,
            F.count_if(F.col(COMMIT_VERSION) > F.lit(self.snapshot_version())).alias("feed_events"),
            F.count("*").alias("events"),
            F.count_if(ct.isin(INSERT, UPDATE_POSTIMAGE)).alias("upserts"),
            F.count_if(ct == DELETE).alias("deletes"),
            F.max(COMMIT_VERSION).alias("highest_version"),
        )
        reason = F.when(F.col("order_id").isNull(), "null_key").when(~_known(), "bad_change_type")
        folders.write_batch(counted.withColumn("reason", reason).where("reason IS NOT NULL"), self.quarantine_root, batch_id)
        counts = seen.get
        row = (int(batch_id), *(counts[f.name] for f in RUN_LOG_SCHEMA.fields[1:]))
        folders.write_batch(self.spark.createDataFrame([row], RUN_LOG_SCHEMA).coalesce(1), self.runlog_root, batch_id)
        self._feed_events += counts["feed_events"]

    def audit(self) -> None:
        """Stream the ledger into quarantine and run log until it is drained."""
        if not path_exists(self.spark, self.ledger_path):
            return
        query = (
            read_ledger_stream(self.spark, self.ledger_path, max_files_per_trigger=self.max_files_per_trigger)
            .writeStream.foreachBatch(self.audit_batch)
            .option("checkpointLocation", self._p("_checkpoints", "audit"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    # End to end -----------------------------------------------------------
    def sync(self, feed_paths: Sequence[str], snapshot: DataFrame, snapshot_version: int) -> int:
        """Stage the snapshot (first run only), ingest unread events, apply them.

        Returns the number of feed rows (snapshot excluded) this run applied,
        from the run-log rows of the micro-batches it committed.
        """
        self.stage_snapshot(snapshot, snapshot_version)
        return self.catch_up(feed_paths)

    def catch_up(self, feed_paths: Sequence[str], after: int | None = None) -> int:
        """Ingest and apply unread events (above ``after``); the number of feed rows this run applied.

        A batch that an earlier run began but did not commit is applied, and
        counted, by this one.
        """
        self._feed_events = 0
        self.ingest(feed_paths, after)
        self.apply()
        self.audit()
        return self._feed_events

    def target(self) -> DataFrame:
        """The consumer's target: live rows of its state (empty before the first batch)."""
        schema, state = self._target_schema(), self.state()
        if state is None:
            return self.spark.createDataFrame([], schema)
        return state.where(F.col("_live")).select(*schema.names)

    def _checkpoint(self) -> str | None:
        """The checkpoint that holds the state, if there is one yet."""
        path = os.path.join(self.state_root, "checkpoint")
        return path if path_exists(self.spark, os.path.join(path, "state")) else None

    def committed(self) -> int:
        """The newest micro-batch that the checkpoint has committed, or -1."""
        return self._committed(self.state_root)

    def _committed(self, root: str) -> int:
        done = folders.matching(self.spark, os.path.join(root, "checkpoint", "commits", "[0-9]*"))
        return max((int(os.path.basename(path)) for path in done), default=-1)

    def state(self, batch_id: int | None = None) -> DataFrame | None:
        """Newest row of every key with its version, tombstones included (None before the first batch).

        It is read from the target's files, by default as of the newest committed batch.
        """
        return self._runs(self.state_root).read(self.committed() if batch_id is None else batch_id)

    def stored_state(self) -> DataFrame | None:
        """The same rows by what Spark keeps in the checkpoint, and one with NULL keys for events not applied.

        The largest version in it is the consumer's position.
        """
        path = self._checkpoint()
        if path is None:
            return None
        return self.spec.rows(self.spark.read.format("statestore").load(path).select("key.*", "value.max.*"))

    def run_log(self) -> DataFrame:
        """One row per applied micro-batch: events, upserts, deletes, highest version."""
        if not path_exists(self.spark, self.runlog_root):
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(
            os.path.join(self.runlog_root, f"{folders.PREFIX}*")
        )

    def quarantine(self) -> DataFrame:
        """Every quarantined ledger row with its reason."""
        if not path_exists(self.spark, self.quarantine_root):
            return self.spark.createDataFrame([], QUARANTINE_SCHEMA)
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(
            os.path.join(self.quarantine_root, f"{folders.PREFIX}*")
        )

    def _target_schema(self) -> T.StructType:
        money = T.DecimalType(12, 2)
        types = {
            "order_id": T.LongType(),
            "line_number": T.IntegerType(),
            "customer": T.StringType(),
            "region": T.StringType(),
            "amount": money,
            "order_date": T.DateType(),
            "amount_with_tax": money,
            "line_amount": money,
            "valid_from": T.LongType(),
            "lines": T.ArrayType(T.StructType([T.StructField("line_number", T.IntegerType()), T.StructField("line_amount", money)])),
        }
        return T.StructType([T.StructField(c, types[c]) for c in self.spec.target_columns])
