"""Jobs over the change feed itself: change views, reads by version and time,
de-duplication and the quarantine check.

Each job takes the session and the folder holding the tables and returns a
lazy DataFrame.  None of them shuffles except de-duplication and validation,
which group on whole rows or on the order key.
"""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions.changes import COMMIT_VERSION
from rowtide.functions.times import utc_instant
from rowtide.operators import audit, views
from rowtide.session import new_run_folder
from rowtide.sources import feed as feed_source
from rowtide.sources.tables import FEED_COLUMNS, FEED_SCHEMA, ORDERS_SCHEMA, Tables, table_path

SINCE_VERSION = 30000000
RETENTION_AS_OF = "2026-12-31 00:00:00"
RETENTION_DAYS = 30
SNAPSHOT_TIME = "2026-01-01 00:00:00"


def drop_preimages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change view keeping every feed event except update pre-images."""
    return views.drop_preimages(Tables(spark, tables_dir).feed)


def enrich_with_tax(spark: SparkSession, tables_dir: str, rate: Decimal = Decimal("0.10")) -> DataFrame:
    """Every feed event with ``amount_with_tax`` added."""
    return views.enrich_with_tax(Tables(spark, tables_dir).feed, rate)


def fan_out_changes(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Every non-pre-image event copied once per line number 1..n, deletes included."""
    return views.fan_out_changes(views.drop_preimages(Tables(spark, tables_dir).feed), n)


def split_line_amount(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Line-level change view: lines 1..n with the amount split, narrowed to line columns."""
    return views.line_changes(Tables(spark, tables_dir).feed, n)


def changes_since(spark: SparkSession, tables_dir: str, version: int = SINCE_VERSION) -> DataFrame:
    """Feed events newer than ``version``."""
    return feed_source.changes_since(Tables(spark, tables_dir).feed, version)


def latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest commit version of the feed."""
    return feed_source.latest_version(Tables(spark, tables_dir).feed)


def expire_changes(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = RETENTION_AS_OF,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Feed events still inside the retention window at ``as_of`` (UTC)."""
    return feed_source.expire_changes(Tables(spark, tables_dir).feed, utc_instant(as_of), days)


def snapshot_as_inserts(
    spark: SparkSession, tables_dir: str, version: int = 0, commit_time: str = SNAPSHOT_TIME
) -> DataFrame:
    """Every keyed-table row as one insert event at the snapshot version."""
    t = Tables(spark, tables_dir)
    return feed_source.snapshot_as_inserts(t.source, version, utc_instant(commit_time)).select(
        *FEED_COLUMNS
    )


def ensure_table(spark: SparkSession, tables_dir: str, name: str = "source_orders") -> DataFrame:
    """Open the keyed table with its fixed schema, creating it empty only if absent."""
    return feed_source.ensure_table(spark, table_path(tables_dir, name), ORDERS_SCHEMA)


def dedupe_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with replayed copies removed: each distinct event once."""
    return Tables(spark, tables_dir).feed.distinct()


def validate_change_feed(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Quarantine list: feed rows a consumer must not apply or must treat with care.

    The feed is read once: its distinct rows are written with their number of
    copies, and the checks read those.  Both outputs are then written as one table partitioned by
    ``reason``: the quarantined rows land in their reason's partition (the
    side table) and the rows passed on, unchanged and one copy per replayed
    event, in the NULL-reason partition (the checked feed).  Readers take
    either side by partition pruning.  Returns the side table.
    """
    t = Tables(spark, tables_dir)
    work = work_dir or new_run_folder(spark, "validate_change_feed")
    counted = audit.count_copies(t.feed)
    counted.write.mode("overwrite").parquet(os.path.join(work, "distinct_rows"))
    counted = spark.read.schema(counted.schema).parquet(os.path.join(work, "distinct_rows"))
    passed, quarantined = audit.split_counted(counted, t.source)
    checked = passed.withColumn("reason", F.lit(None).cast("string")).unionByName(quarantined)
    path = os.path.join(work, "checked_feed")
    # No shuffle by reason: nearly every row passes, and one partition value
    # would put them all in one task.  Each task writes its own rows.
    (
        checked.sortWithinPartitions("reason", COMMIT_VERSION)
        .write.mode("overwrite")
        .partitionBy("reason")
        .parquet(path)
    )
    side = spark.read.schema(checked.schema).parquet(path).where(F.col("reason").isNotNull())
    return side.select(*FEED_COLUMNS, "reason")


def checked_feed(spark: SparkSession, path: str) -> DataFrame:
    """The rows a validation run passed on, from its checked-feed table."""
    return spark.read.parquet(path).where(F.col("reason").isNull()).select(*FEED_COLUMNS)


#: Versions whose feed rows are stored together.
VERSION_GROUP = 1 << 20


def cluster_feed_by_version(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rewrite the feed in groups of versions; rows and version range of each group.

    Late rows go to the group of their version, and no file holds two groups, so
    ``clustered_changes_since`` opens only those that can have newer versions.
    """
    path = os.path.join(work_dir or new_run_folder(spark, "cluster_feed_by_version"), "order_changes")
    group = F.floor(F.col(COMMIT_VERSION) / VERSION_GROUP)
    grouped = Tables(spark, tables_dir).feed.withColumn("version_group", group)
    grouped.hint("rebalance", "version_group").write.mode("overwrite").partitionBy("version_group").parquet(path)
    return (
        clustered_changes_since(spark, path)
        .groupBy(F.col("version_group").cast("bigint").alias("version_group"))
        .agg(
            F.count("*").alias("events"),
            F.min(COMMIT_VERSION).alias("first_version"),
            F.max(COMMIT_VERSION).alias("last_version"),
        )
    )


def clustered_changes_since(spark: SparkSession, path: str, version: int = -1) -> DataFrame:
    """Events above ``version`` of a feed that ``cluster_feed_by_version`` wrote."""
    schema = T.StructType([*FEED_SCHEMA.fields, T.StructField("version_group", T.LongType())])
    rows = spark.read.schema(schema).parquet(path)
    return rows.where((F.col("version_group") >= version // VERSION_GROUP) & (F.col(COMMIT_VERSION) > version))
