"""Building blocks of the console metrics: per-version feed counts matched to
consumer positions, ledger summaries, focus keys and presence labels.

Feed-wide counts are first reduced to one row per commit version (a partial
aggregate), and only those rows meet the consumer positions, a small table
of one row per consumer.  The feed itself is never joined to anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.changes import CHANGE_TYPE, COMMIT_VERSION, INSERT
from rowtide.operators.requests import requested_keys

SAMPLE_IDS = 10
SAMPLE_KEYS = 15


def per_version(feed: DataFrame, **measures: Column) -> DataFrame:
    """One row per commit version with the given aggregate measures."""
    return feed.groupBy(COMMIT_VERSION).agg(*[m.alias(n) for n, m in measures.items()])


def ledger_rows(source: DataFrame, feed: DataFrame, through: int | None) -> DataFrame:
    """A consumer's ledger as ``order_id, version, change``: the version-0
    table as inserts plus every stored feed row up to its position."""
    snap = source.select(
        "order_id", F.lit(0).cast("bigint").alias("version"), F.lit(INSERT).alias("change")
    )
    bound = F.lit(through) if through is not None else F.lit(None).cast("bigint")
    ev = feed.where(F.col(COMMIT_VERSION) <= bound).select(
        "order_id", F.col(COMMIT_VERSION).alias("version"), F.col(CHANGE_TYPE).alias("change")
    )
    return snap.unionByName(ev)


def ledger_summary(ledger: DataFrame, samples: int = SAMPLE_IDS) -> DataFrame:
    """Per ``(version, change)``: event count and the ``samples`` smallest ids.

    The sample is ranked before it is collected: ``row_number() <= samples``
    plans as a window group limit that runs on the map side too, so even a
    group holding every row of a snapshot commit moves at most ``samples``
    rows per task into the final collect.
    """
    groups = ["version", "change"]
    counts = ledger.groupBy(*groups).agg(F.count("*").alias("events"))
    w = Window.partitionBy(*groups).orderBy(F.col("order_id").asc())
    smallest = (
        ledger.where(F.col("order_id").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= samples)
        .groupBy(*groups)
        .agg(F.sort_array(F.collect_list("order_id")).alias("sample_ids"))
    )
    return counts.join(smallest, groups, "left").select(
        *groups,
        "events",
        F.coalesce(F.col("sample_ids"), F.array().cast("array<bigint>")).alias("sample_ids"),
    )


def recent_groups(ledger: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` newest ``(version, change)`` groups, version descending then change."""
    groups = ledger.select("version", "change").distinct()
    top = groups.orderBy(F.desc("version"), F.asc("change")).limit(n)
    return top


def smallest_keys(keys: DataFrame, n: int = SAMPLE_KEYS) -> DataFrame:
    """The ``n`` smallest distinct non-NULL ``order_id`` values.

    Repeats go first, and ``row_number() <= n`` is limited on every map task
    before the single final ranking, so at most ``n`` rows of each task meet.
    """
    w = Window.orderBy(F.col("order_id").asc())
    return (
        keys.where(F.col("order_id").isNotNull())
        .select("order_id")
        .distinct()
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= n)
        .select("order_id")
    )


def focus_keys(key_requests: DataFrame, source: DataFrame, samples: int = SAMPLE_KEYS) -> DataFrame:
    """Keys the console inspects: traced keys (``focused``) plus the smallest sample keys."""
    selected = requested_keys(key_requests, "trace").withColumn("focused", F.lit(True))
    sample = smallest_keys(source, samples).withColumn("focused", F.lit(False))
    return selected.unionByName(sample).groupBy("order_id").agg(F.max("focused").alias("focused"))


def child_counts(
    children: DataFrame, keys: tuple[str, ...] = ("order_id",), key_rows: DataFrame | None = None
) -> DataFrame:
    """Derived rows per parent key, optionally only for the keys in ``key_rows``.

    The key filter is a semi-join placed below the aggregate, so only the
    chosen parents' rows are grouped.
    """
    if key_rows is not None:
        children = children.join(key_rows.select(*keys).distinct(), list(keys), "left_semi")
    return children.groupBy(*keys).agg(F.count("*").alias("lines"))


def presence_labels(trace: DataFrame) -> DataFrame:
    """Status labels from presence alone (values are not compared)."""
    src = F.col("source_present")
    a = F.col("a_present")
    b = F.col("b_lines") > 0
    return trace.select(
        "order_id",
        F.when(src, F.lit("Present")).otherwise(F.lit("Removed")).alias("source_label"),
        F.when(a & src, F.lit("Present"))
        .when(a & ~src, F.lit("Pending delete"))
        .otherwise(F.lit("Absent"))
        .alias("a_label"),
        F.when(b & src, F.lit("present"))
        .when(b & ~src, F.lit("stale"))
        .otherwise(F.lit("absent"))
        .alias("b_class"),
    )
