"""Consumer positions and round baselines from the bookkeeping tables.

``consumer_batches`` records each committed micro-batch of each consumer; a
consumer's position is the largest committed ``end_version`` (a batch still
running has a NULL end and does not count).  ``round_markers`` records resets;
the current baseline is the marker with the latest ``reset_at``.

These tables are small and of fixed size, so their one-row aggregates are
cheap; where a feed filter needs a position as a bound, ``position_of``
returns it as a scalar so the bound reaches the Parquet scan as a literal
predicate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.changes import COMMIT_VERSION

ENRICHED_ORDERS = "enriched_orders"
ORDER_LINES = "order_lines"


def positions(batches: DataFrame) -> DataFrame:
    """One row per consumer: ``consumer, position`` (NULL when nothing committed)."""
    return batches.groupBy("consumer").agg(F.max("end_version").alias("position"))


#: Stands for the position of a consumer that has committed nothing: every version is above it.
NOTHING_READ = -1


def measured_at(
    events: DataFrame,
    at: Sequence[int],
    read: bool,
    measures: dict[str, tuple[Column, Callable[[str], Column]]],
    by: Sequence[str] = (),
    version: str = COMMIT_VERSION,
) -> DataFrame:
    """Measures of the events up to each position (``read``), or of those above it.

    ``measures`` gives each name an aggregate and the function that combines
    its parts.  Events are summarised between neighbouring positions first, in
    one pass; only those few rows then go to every position that they concern.
    A position without such events has no row.
    """
    found = F.array(*(F.lit(p) for p in sorted(set(at)))).cast("array<bigint>")
    v = F.col(version)
    edge = F.array_min(F.filter(found, lambda p: p >= v)) if read else F.array_max(F.filter(found, lambda p: p < v))
    between = events.groupBy(edge.alias("_edge"), *by).agg(*(m.alias(n) for n, (m, _) in measures.items()))
    concerned = F.filter(found, lambda p: p >= F.col("_edge") if read else p <= F.col("_edge"))
    return (
        between.select(F.explode(concerned).alias("position"), *by, *measures)
        .groupBy("position", *by)
        .agg(*(combine(n).alias(n) for n, (_, combine) in measures.items()))
    )


def position_of(batches: DataFrame, consumer: str) -> int | None:
    """A consumer's committed position as a scalar (None when it has none)."""
    row = (
        batches.where(F.col("consumer") == consumer)
        .agg(F.max("end_version").alias("p"))
        .first()
    )
    return None if row is None else row["p"]


def positions_of(batches: DataFrame, consumers: tuple[str, ...]) -> dict[str, int | None]:
    """Committed positions of the named consumers, in one job (None when absent)."""
    rows = (
        batches.where(F.col("consumer").isin(*consumers))
        .groupBy("consumer")
        .agg(F.max("end_version").alias("p"))
        .collect()
    )
    found = {r["consumer"]: r["p"] for r in rows}
    return {c: found.get(c) for c in consumers}


def current_baseline(markers: DataFrame) -> DataFrame:
    """One row: the marker with the latest ``reset_at``, ties to the greatest id."""
    w = F.max(F.struct("reset_at", "marker_id", "baseline_version", "seed_rows")).alias("m")
    return markers.agg(w).select("m.*")


def baseline_version_of(markers: DataFrame) -> int | None:
    """The current baseline version as a scalar."""
    row = current_baseline(markers).first()
    return None if row is None else row["baseline_version"]
