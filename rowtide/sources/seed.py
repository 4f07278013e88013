"""Deterministic seed orders for a fresh keyed table.

Order ``i + 1`` for ``i`` in ``0..n-1``: customer ``Customer NNN`` cycling
through 100 customers, region cycling through the four below, an amount of
20.00 plus ``37 i mod 9800`` cents, and an order date cycling through the 30
days from 2026-01-01.  Built with ``spark.range`` so it is generated on the
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Region of order i + 1 is REGIONS[i mod 4].
REGIONS = ("NSW", "VIC", "QLD", "WA")
SEED_DATE = "2026-01-01"


def seed_orders(spark: SparkSession, n: int = 1000) -> DataFrame:
    """``n`` deterministic orders with keys 1..n."""
    i = F.col("id")
    region = F.element_at(F.array(*[F.lit(r) for r in REGIONS]), (i % 4 + 1).cast("int"))
    return spark.range(n).select(
        (i + 1).alias("order_id"),
        F.concat(F.lit("Customer "), F.lpad((i % 100 + 1).cast("string"), 3, "0")).alias("customer"),
        region.alias("region"),
        ((F.lit(2000) + (i * 37) % 9800) / 100).cast("decimal(12,2)").alias("amount"),
        F.date_add(F.to_date(F.lit(SEED_DATE)), (i % 30).cast("int")).alias("order_date"),
    )
