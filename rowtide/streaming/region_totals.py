"""A consumer that keeps totals per region current from the orders that changed."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.streaming import folders
from rowtide.streaming.consumer import Consumer, ConsumerSpec

REGION_ORDERS = ConsumerSpec(
    name="region_totals",
    keys=("order_id",),
    view=lambda events: events,
    target_columns=("order_id", "customer", "region", "amount", "order_date"),
)
TOTALS = "region string, orders bigint, amounts bigint, total decimal(22,2)"


def _totals(orders: DataFrame, sign: int = 1) -> DataFrame:
    """Orders, non-NULL amounts and their sum per region, taken off with ``sign`` -1."""
    total = F.coalesce(F.sum("amount"), F.lit(0)) * sign
    return orders.where("_live").groupBy("region").agg(
        (F.count("*") * sign).alias("orders"),
        (F.count("amount") * sign).alias("amounts"),
        total.cast("decimal(22,2)").alias("total"),
    )


class RegionTotals(Consumer):
    """Keeps the newest state of every order, and totals over the live ones.

    A micro-batch takes its orders' earlier states off the totals and adds their
    new ones.  It starts from the totals of the batch before it and writes its
    own, so a replay counts once.
    """

    def __init__(self, spark: SparkSession, root: str, **options):
        super().__init__(spark, root, REGION_ORDERS, **options)

    def _stored(self, root: str, batch_id: int) -> DataFrame | None:
        """Totals after a batch; None before the first one."""
        if batch_id < 0:
            return None
        return self.spark.read.schema(TOTALS).parquet(folders.batch_folder(os.path.join(root, "totals"), batch_id))

    def apply_batch(self, changed: DataFrame, batch_id: int) -> None:
        super().apply_batch(changed, batch_id)
        new = self._target.written(batch_id)
        parts = [_totals(new)]
        before = self._target.read(batch_id - 1)
        if before is not None:
            parts.append(_totals(before.join(new.select("order_id"), "order_id", "left_semi"), -1))
        root = os.path.dirname(self._target.root)
        earlier = self._stored(root, batch_id - 1)
        if earlier is not None:
            parts.append(earlier)
        sums = reduce(DataFrame.unionByName, parts).groupBy("region").agg(
            F.sum("orders").alias("orders"),
            F.sum("amounts").alias("amounts"),
            F.sum("total").cast("decimal(22,2)").alias("total"),
        )
        folders.write_batch(sums.where("orders > 0"), os.path.join(root, "totals"), batch_id)

    def totals(self) -> DataFrame:
        """``region``, ``orders`` and ``total_amount`` of every region with a live order."""
        stored = self._stored(self.state_root, self.committed())
        if stored is None:
            stored = self.spark.createDataFrame([], TOTALS)
        return stored.selectExpr("region", "orders", "if(amounts > 0, total, NULL) AS total_amount")
