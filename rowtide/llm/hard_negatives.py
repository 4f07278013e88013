"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Vectors are scanned dimension by dimension, the anchor's largest components
first.  What the dimensions not read yet can still add is bounded by each
block's smallest and largest values, so most rows drop out before their scores
are complete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.staging import stage

#: Dimensions read between two looks at the bounds.
STEP = 16
#: Fewest and most rows in a block.  A block is held by one task.
BLOCK_ROWS = (1 << 13, 1 << 18)

POSITIVE = "anchor_id long, positive_id long, positive_score long"
NEGATIVE = f"{POSITIVE}, negative_id long, negative_score long"


class Block:
    """Rows of one block, sorted by label, with their vectors stored by dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(labels, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        self.low, self.high = vectors.min(0), vectors.max(0)
        self.largest = np.maximum(np.abs(self.low), np.abs(self.high)).astype(float)
        self._columns = {np.int64: np.ascontiguousarray(vectors[order].T)}

    def _exact(self, vector: np.ndarray) -> tuple[type, np.ndarray]:
        """The columns in the fastest type that holds every partial score exactly."""
        bound = np.abs(vector.astype(float)) @ self.largest
        kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
        if kind not in self._columns:
            self._columns[kind] = self._columns[np.int64].astype(kind)
        return kind, self._columns[kind]

    def best(
        self, anchor: int, label: int, vector: np.ndarray, same: bool, windows: list[tuple[float, float]], k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the ``k`` best rows in every window of scores, both ends included.

        ``same`` looks at rows of the anchor's label, else at all others.
        """
        first, last = (np.searchsorted(self.labels, label, side) for side in ("left", "right")) if same else (0, len(self.ids))
        keep = self.ids[first:last] != anchor
        if not same:
            keep &= self.labels != label
        rows = np.flatnonzero(keep)
        kind, columns = self._exact(vector)
        columns = columns[:, first:last]
        order = np.argsort(-np.abs(vector), kind="stable")
        ends = np.sort(np.stack([vector * self.low, vector * self.high]), axis=0)
        vector = vector.astype(kind)
        scores = np.zeros(len(rows), kind)
        for i in range(0, max(len(order), 1), STEP):
            read, rest = order[i : i + STEP], order[i + STEP :]
            if 2 * len(rows) > last - first:
                scores += (vector[read] @ columns[read])[rows]
            else:
                scores += vector[read] @ columns[np.ix_(read, rows)]
            least, most = (scores + bound for bound in ends[:, rest].sum(1).astype(kind))
            found = []
            for low, high in windows:
                may = (most >= low) & (least <= high)
                sure = least[may & (least >= low) & (most <= high)]
                if len(sure) > k:
                    may &= most >= np.partition(sure, len(sure) - k)[len(sure) - k]
                found.append(may)
            if len(rest):
                keep = np.logical_or.reduce(found)
                rows, scores = rows[keep], scores[keep]
        for may in found:
            ids, exact = self.ids[first:last][rows[may]], scores[may].astype(np.int64)
            top = np.lexsort((ids, -exact))[:k]
            yield ids[top], exact[top]


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; missing last components are zero."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _scan(width: int, find: Callable, names: list[str]) -> Callable:
    """Reads a partition's rows into one block, and then searches it for each anchor that follows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = [], None
        for batch in batches:
            anchors = batch.column("anchor").to_numpy(zero_copy_only=False)
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            vectors = _vectors(batch.column("vector"), width)
            rows = int(np.searchsorted(anchors, True))
            if rows:
                held.append((ids[:rows], labels[:rows], vectors[:rows]))
            if rows == len(anchors) or not (held or block):
                continue
            if block is None:
                block, held = Block(*(np.concatenate(part) for part in zip(*held))), []
            goals = batch.column("positives").slice(rows).to_pylist()
            out = [
                part for i, goal in enumerate(goals, rows) for part in find(block, int(ids[i]), int(labels[i]), vectors[i], goal)
            ]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*out)], names)

    return scan


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels within a window of scores.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored.  A component ``x`` counts as ``floor(scale * x)``, and a score is the
    inner product of two such vectors, a whole number of at most 64 bits.
    Higher scores come first, and among equal ones smaller ids.  An anchor's
    positives are the first rows of its label; a negative's score lies between
    the two percentages of the positive's score in ``window``.  Rows with an
    anchor's own id are neither.  Rows with a NULL id, label or vector, or with a
    component that is NULL or not finite, take no part.  A shorter vector has
    zeros at its end.

    Every anchor meets every row: rows are dealt into blocks, and each block is
    sent all anchors, which are the smaller table.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stage(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("label").cast("long").alias("label"),
            F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long")).alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        ),
        "vectors",
    )
    count, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    size = min(max(count // rows.sparkSession.sparkContext.defaultParallelism, BLOCK_ROWS[0]), BLOCK_ROWS[1])
    blocks = max(1, -(-count // size))

    def searched(anchors: DataFrame, find: Callable, schema: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        dealt = rows.select(
            F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
            F.lit(False).alias("anchor"),
            "vec_id", "label", "vector",
            F.lit(None).cast("array<struct<id: bigint, score: bigint>>").alias("positives"),
        )
        sent = anchors.select(every.alias("block"), F.lit(True).alias("anchor"), "vec_id", "label", "vector", "positives")
        names = [c.split()[0] for c in schema.split(", ")]
        return (
            dealt.unionByName(sent)
            .repartitionById(blocks, "block")
            .sortWithinPartitions("anchor")
            .drop("block")
            .mapInArrow(_scan(width, find, names), schema)
        )

    def alike(block: Block, anchor: int, label: int, vector: np.ndarray, _: None) -> Iterator[tuple]:
        for ids, scores in block.best(anchor, label, vector, True, [(-np.inf, np.inf)], positives):
            yield np.full(len(ids), anchor), ids, scores

    def unlike(block: Block, anchor: int, label: int, vector: np.ndarray, goals: list[dict]) -> Iterator[tuple]:
        low, high = window
        windows = [(-(-low * g["score"] // 100), high * g["score"] // 100) for g in goals]
        for goal, (ids, scores) in zip(goals, block.best(anchor, label, vector, False, windows, negatives)):
            yield (*(np.full(len(ids), x) for x in (anchor, goal["id"], goal["score"])), ids, scores)

    def first(found: DataFrame, by: list[str], score: str, row: str, k: int) -> DataFrame:
        best = Window.partitionBy(*by).orderBy(F.desc(score), row)
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    anchors = rows.where("anchor").dropDuplicates(["vec_id"])
    no_goal = F.lit(None).cast("array<struct<id: bigint, score: bigint>>")
    near = first(
        searched(anchors.withColumn("positives", no_goal), alike, POSITIVE), ["anchor_id"], "positive_score", "positive_id", positives
    )
    goals = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    found = searched(anchors.join(goals, "vec_id"), unlike, NEGATIVE)
    return first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
