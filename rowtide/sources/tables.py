"""Fixed schemas of the tables the library reads and writes, and their readers.

Tables are always read with their declared schema, never an inferred one, so
that an empty folder, a streaming read and a batch read agree on types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY_TYPE = T.DecimalType(12, 2)

ORDER_COLUMNS = ("order_id", "customer", "region", "amount", "order_date")
PAYLOAD_COLUMNS = ("customer", "region", "amount", "order_date")

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("amount", MONEY_TYPE),
        T.StructField("order_date", T.DateType()),
    ]
)

FEED_SCHEMA = T.StructType(
    ORDERS_SCHEMA.fields
    + [
        T.StructField("_change_type", T.StringType()),
        T.StructField("_commit_version", T.LongType()),
        T.StructField("_commit_timestamp", T.TimestampType()),
    ]
)
FEED_COLUMNS = tuple(f.name for f in FEED_SCHEMA.fields)

ARCHIVE_SCHEMA = T.StructType(
    ORDERS_SCHEMA.fields + [T.StructField("exported_at", T.TimestampType())]
)

ADJUSTMENTS_SCHEMA = T.StructType(
    [
        T.StructField("adjustment_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("delta", MONEY_TYPE),
        T.StructField("reason", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("requested_by", T.StringType()),
    ]
)

KEY_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("request_kind", T.StringType()),
        T.StructField("ids", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("requested_by", T.StringType()),
    ]
)

CONSUMER_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("consumer", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("start_version", T.LongType()),
        T.StructField("end_version", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

ROUND_MARKERS_SCHEMA = T.StructType(
    [
        T.StructField("marker_id", T.LongType()),
        T.StructField("baseline_version", T.LongType()),
        T.StructField("seed_rows", T.LongType()),
        T.StructField("reset_at", T.TimestampType()),
    ]
)

BASELINE_SCHEMA = T.StructType(
    [
        T.StructField("baseline_version", T.LongType()),
        T.StructField("seed_rows", T.LongType()),
        T.StructField("reset_at", T.TimestampType()),
    ]
)

LINES_TARGET_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("customer", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("line_amount", MONEY_TYPE),
    ]
)

SCHEMAS = {
    "order_changes": FEED_SCHEMA,
    "source_orders": ORDERS_SCHEMA,
    "order_archive": ARCHIVE_SCHEMA,
    "amount_adjustments": ADJUSTMENTS_SCHEMA,
    "key_requests": KEY_REQUESTS_SCHEMA,
    "consumer_batches": CONSUMER_BATCHES_SCHEMA,
    "round_markers": ROUND_MARKERS_SCHEMA,
    "order_lines_target": LINES_TARGET_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a tables folder (``NAME.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of a named table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """The tables of one deployment, read lazily with their fixed schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    @property
    def feed(self) -> DataFrame:
        return self.read("order_changes")

    @property
    def source(self) -> DataFrame:
        return self.read("source_orders")

    @property
    def archive(self) -> DataFrame:
        return self.read("order_archive")

    @property
    def adjustments(self) -> DataFrame:
        return self.read("amount_adjustments")

    @property
    def key_requests(self) -> DataFrame:
        return self.read("key_requests")

    @property
    def batches(self) -> DataFrame:
        return self.read("consumer_batches")

    @property
    def markers(self) -> DataFrame:
        return self.read("round_markers")

    @property
    def lines_target(self) -> DataFrame:
        return self.read("order_lines_target")
