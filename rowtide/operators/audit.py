"""Checks and audits over a change feed: quarantine reasons, update diffs,
commit history and per-key history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    KNOWN_CHANGE_TYPES,
    UPDATE_POSTIMAGE,
    UPDATE_PREIMAGE,
    change_type_rank,
)
from rowtide.operators.sequence import number_within_keys
from rowtide.session import shuffle_partitions
from rowtide.sources.tables import FEED_COLUMNS

NULL_KEY = "null_key"
BAD_CHANGE_TYPE = "bad_change_type"
REPEAT = "repeat"
MISSING_PREIMAGE = "missing_preimage"
UNKNOWN_KEY_DELETE = "unknown_key_delete"

#: Feed rows of one task that counts commits, and tasks that share one commit.
ROWS_PER_TASK = 1_000_000
VERSION_PARTS = 16


def quarantine(feed: DataFrame, source: DataFrame) -> DataFrame:
    """Offending feed rows, each with the first reason that applies (see ``split_feed``)."""
    return split_feed(feed, source)[1]


def count_copies(feed: DataFrame) -> DataFrame:
    """Each distinct feed row once, with its number of copies in ``_copies``."""
    return feed.groupBy(*FEED_COLUMNS).agg(F.count("*").alias("_copies"))


def split_feed(feed: DataFrame, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a feed into ``(passed, quarantined)``.

    ``quarantined`` holds the offending rows, each with the first reason that
    applies; ``passed`` holds every other row unchanged, one copy of each
    replayed event.

    Reasons in order: ``null_key``; ``bad_change_type`` (exact,
    case-sensitive); ``repeat`` (n-1 of n identical rows); ``missing_preimage``
    (a post-image with no pre-image at its key and version);
    ``unknown_key_delete`` (a delete for a key absent from the keyed table and
    never inserted or updated at a lower version).
    """
    return split_counted(count_copies(feed), source)


def split_counted(counted: DataFrame, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``split_feed`` of a feed given as ``count_copies``, which is read several times."""
    cols = list(FEED_COLUMNS)
    ct = F.col(CHANGE_TYPE)
    unusable = F.when(F.col("order_id").isNull(), F.lit(NULL_KEY)).when(
        ~F.coalesce(ct.isin(*KNOWN_CHANGE_TYPES), F.lit(False)), F.lit(BAD_CHANGE_TYPE)
    )
    # Every copy of an unusable row is an offender, and all but one of another.
    extra = counted.select(
        *cols,
        F.coalesce(unusable, F.lit(REPEAT)).alias("reason"),
        (F.col("_copies") - F.when(unusable.isNull(), 1).otherwise(0)).alias("_copies"),
    )
    extra = expand_counts(extra.where(F.col("_copies") > 0), "_copies").select(*cols, "reason")
    distinct = counted.where(unusable.isNull()).select(*cols)

    # Each remaining check applies to one change type, so the distinct rows
    # split by type; post-images and deletes are flagged by the joins their
    # check needs, and the passed rows come out without another shuffle.
    others = distinct.where(~ct.isin(UPDATE_POSTIMAGE, DELETE))

    pre_keys = (
        distinct.where(ct == UPDATE_PREIMAGE)
        .select("order_id", COMMIT_VERSION)
        .distinct()
        .withColumn("_has_pre", F.lit(True))
    )
    posts = distinct.where(ct == UPDATE_POSTIMAGE).join(pre_keys, ["order_id", COMMIT_VERSION], "left")
    post_bad = F.col("_has_pre").isNull()

    # Orders are reduced to one row each, and to the few with a delete before
    # they were first set, so a hot order's deletes meet only those.
    version = F.col(COMMIT_VERSION)
    unknown = (
        distinct.groupBy("order_id")
        .agg(F.min(F.when(ct == DELETE, version)).alias("_deleted"), F.min(F.when(ct.isin(INSERT, UPDATE_POSTIMAGE), version)).alias("_set"))
        .where("_deleted <= coalesce(_set, _deleted)")
        .join(source.select("order_id"), "order_id", "left_anti")
        .select("order_id", "_set", F.lit(True).alias("_unknown"))
    )
    deletes = distinct.where(ct == DELETE).join(unknown, "order_id", "left")
    delete_bad = F.col("_unknown").isNotNull() & (version <= F.coalesce("_set", version))

    passed = (
        others.unionByName(posts.where(~post_bad).select(*cols))
        .unionByName(deletes.where(~delete_bad).select(*cols))
    )
    flagged = posts.where(post_bad).select(*cols, F.lit(MISSING_PREIMAGE).alias("reason")).unionByName(
        deletes.where(delete_bad).select(*cols, F.lit(UNKNOWN_KEY_DELETE).alias("reason"))
    )
    return passed, extra.unionByName(flagged)


# Largest number of copies one task expands from a single counted row.
EXPAND_CHUNK = 100_000


def expand_counts(counted: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One output row per unit of ``count_col``, without expanding a large count in one task.

    A row whose count is large (one replayed event copied millions of times)
    is first split into chunks of at most ``chunk`` units; the chunk rows are
    spread over tasks round-robin and only then expanded, so the output of
    one hot group is produced by many tasks.
    """
    n = F.col(count_col)
    chunks = counted.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("long"))).alias("_chunk"),
    ).withColumn("_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
    spread = shuffle_partitions(counted.sparkSession)
    chunks = chunks.repartition(spread)
    return chunks.select(
        "*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))).alias("_unit")
    ).drop("_chunk", "_size", "_unit", count_col)


def update_diffs(feed: DataFrame) -> DataFrame:
    """Old and new values side by side for every distinct update post-image.

    The old values come from the pre-image at the same key and version; when
    there is none, or several different ones, they are NULL.
    """
    rows = feed.where(F.col("order_id").isNotNull()).distinct()
    pre = (
        rows.where(F.col(CHANGE_TYPE) == UPDATE_PREIMAGE)
        .groupBy("order_id", COMMIT_VERSION)
        .agg(
            F.count("*").alias("_n"),
            F.max("amount").alias("_amount"),
            F.max("region").alias("_region"),
        )
        .select(
            "order_id",
            COMMIT_VERSION,
            F.when(F.col("_n") == 1, F.col("_amount")).alias("old_amount"),
            F.when(F.col("_n") == 1, F.col("_region")).alias("old_region"),
        )
    )
    post = rows.where(F.col(CHANGE_TYPE) == UPDATE_POSTIMAGE).select(
        "order_id",
        COMMIT_VERSION,
        F.col("amount").alias("new_amount"),
        F.col("region").alias("new_region"),
    )
    j = post.join(pre, ["order_id", COMMIT_VERSION], "left")
    return j.select(
        "order_id",
        COMMIT_VERSION,
        "old_amount",
        "new_amount",
        (F.col("new_amount") - F.col("old_amount")).cast("decimal(13,2)").alias("amount_change"),
        "old_region",
        "new_region",
        (~F.col("old_region").eqNullSafe(F.col("new_region"))).alias("region_changed"),
    )


def commit_log(feed: DataFrame) -> DataFrame:
    """One row per commit version: time and counts of each change type.

    A version's orders are counted in parts, so that a large commit is shared by
    several tasks.
    """

    def count_of(kind: str) -> F.Column:
        return F.count_if(F.col(CHANGE_TYPE) == kind)

    tasks = max(shuffle_partitions(feed.sparkSession), feed.count() // ROWS_PER_TASK)
    events = feed.select(
        F.col(COMMIT_VERSION).alias("version"),
        F.pmod(F.xxhash64("order_id"), F.lit(VERSION_PARTS)).alias("part"),
        COMMIT_TIMESTAMP,
        CHANGE_TYPE,
        "order_id",
    )
    counts = {
        "events": F.count("*"),
        "inserts": count_of(INSERT),
        "updates": count_of(UPDATE_POSTIMAGE),
        "preimages": count_of(UPDATE_PREIMAGE),
        "deletes": count_of(DELETE),
        "distinct_orders": F.count_distinct("order_id"),
    }
    parts = events.repartition(tasks, "version", "part").groupBy("version", "part").agg(
        F.max(COMMIT_TIMESTAMP).alias("commit_timestamp"), *(count.alias(name) for name, count in counts.items())
    )
    return parts.repartition(tasks, "version").groupBy("version").agg(
        F.max("commit_timestamp").alias("commit_timestamp"), *(F.sum(name).alias(name) for name in counts)
    )


def key_history(feed: DataFrame, keys: DataFrame) -> DataFrame:
    """Distinct feed rows of the given keys with their position in each key's history.

    History order: version, then change type (insert, pre-image, post-image,
    delete), then amount, customer, region, order date ascending, NULL first.
    Numbering is hot-key safe (see ``number_within_keys``).
    """
    rows = feed.join(keys.select("order_id").distinct(), "order_id", "left_semi").distinct()
    order = [
        F.col(COMMIT_VERSION).asc(),
        change_type_rank().asc(),
        F.col("amount").asc_nulls_first(),
        F.col("customer").asc_nulls_first(),
        F.col("region").asc_nulls_first(),
        F.col("order_date").asc_nulls_first(),
        F.col(CHANGE_TYPE).asc_nulls_first(),
        F.col(COMMIT_TIMESTAMP).asc_nulls_first(),
    ]
    numbered = number_within_keys(rows, ["order_id"], order, "seq")
    return numbered.select(
        "order_id", "seq", "customer", "region", "amount", "order_date",
        CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP,
    )
