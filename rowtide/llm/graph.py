"""Connected components of a distributed list of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.staging import stage

#: Links that one task merges in memory.
LOCAL = 500_000


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node of a task's links with the smallest node that they lead to."""
    table = pa.Table.from_batches(batches, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    ends = np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()])
    nodes, ends = np.unique(ends, return_inverse=True)
    up = list(range(len(nodes)))
    for a, b in zip(*ends.reshape(2, -1).tolist()):
        while up[a] != a:
            up[a] = a = up[up[a]]
        while up[b] != b:
            up[b] = b = up[up[b]]
        up[max(a, b)] = min(a, b)
    for i, parent in enumerate(up):  # parents come first
        up[i] = up[parent]
    roots = nodes[np.array(up, np.int64)]
    inner = roots != nodes
    yield pa.RecordBatch.from_arrays([pa.array(nodes[inner]), pa.array(roots[inner])], names=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` (long ``a``, long ``b``).

    The component is its smallest node.  First every ``LOCAL`` links are merged
    by themselves.  If there are more, each round then hangs every node's larger
    neighbours, and then its smaller ones, on its smallest neighbour, until only
    stars are left; that takes a number of rounds logarithmic in the size of a
    component.  No node's neighbours are ever gathered in one place.
    """
    links = stage(links.where("a <> b").select("a", "b"), "links")
    parts = -(-links.count() // LOCAL) or 1
    links = stage(links.repartition(parts).mapInArrow(_forest, "a long, b long"), "links")
    while parts > 1 and not _are_stars(links):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stage(smaller.union(least.select("a", "m")).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour or only larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 OR up = 1 AND down = 1").count() == 0
