"""Reads of a change feed and of a keyed table as change events.

A feed is an append-only table of row images: the five order columns plus
``_change_type``, ``_commit_version`` and ``_commit_timestamp``.  Filters on
the commit version are plain column predicates, so Spark pushes them into the
Parquet scan (row-group skipping on version statistics, partition pruning when
the feed is partitioned by version).
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    INSERT,
)
from rowtide.functions.times import minus_days
from rowtide.session import shuffle_partitions


def snapshot_as_inserts(
    table: DataFrame, version: int | Column, commit_time: Column
) -> DataFrame:
    """Every row of a keyed table as one ``insert`` event at ``version``.

    A consumer's first read: live rows only, earlier history is not replayed.
    Repeated rows and NULL keys are kept as they are stored.
    """
    v = version if isinstance(version, Column) else F.lit(version)
    return table.withColumns(
        {
            CHANGE_TYPE: F.lit(INSERT),
            COMMIT_VERSION: v.cast("bigint"),
            COMMIT_TIMESTAMP: commit_time.cast("timestamp"),
        }
    )


def changes_since(feed: DataFrame, version: int) -> DataFrame:
    """Feed events with a commit version strictly greater than ``version``."""
    return feed.where(F.col(COMMIT_VERSION) > F.lit(version))


def changes_through(feed: DataFrame, version: int | Column) -> DataFrame:
    """Feed events with a commit version at most ``version``."""
    v = version if isinstance(version, Column) else F.lit(version)
    return feed.where(F.col(COMMIT_VERSION) <= v)


def latest_version(feed: DataFrame) -> DataFrame:
    """One row: the newest commit version, whatever the storage order."""
    return feed.agg(F.max(COMMIT_VERSION).alias("latest_version"))


def expire_changes(feed: DataFrame, as_of: Column, days: int = 30) -> DataFrame:
    """Events still inside the retention window: commit time >= ``as_of - days``.

    Nothing is deleted; the rows strictly older are the ones that would expire.
    """
    return feed.where(F.col(COMMIT_TIMESTAMP) >= minus_days(as_of, days))


def write_feed(events: DataFrame, path: str, mode: str = "append", files: int | None = None) -> None:
    """Write change rows clustered by commit version.

    Rows are range-partitioned and sorted on the version, so each file and
    row group covers a narrow version range and a version-bounded read skips
    the rest by Parquet statistics.  The order key is the second range key,
    so one very large commit (a snapshot, a bulk update) is split over many
    tasks instead of landing in one.  The schema is the feed's; no partition
    column is added.
    """
    n = files or shuffle_partitions(events.sparkSession)
    (
        events.repartitionByRange(n, F.col(COMMIT_VERSION), F.col("order_id"))
        .sortWithinPartitions(COMMIT_VERSION, "order_id")
        .write.mode(mode)
        .parquet(path)
    )


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Open a fixed-schema Parquet table, creating it empty only when absent.

    An existing table is never dropped, replaced or rewritten; calling this
    twice gives the same rows.  Creation writes to the path with mode
    ``ignore``, which is a no-op when the path already exists.
    """
    if not _exists(spark, path):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    return _exists(spark, path)
