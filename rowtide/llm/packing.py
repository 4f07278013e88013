"""Documents packed into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the
sum of squared lengths).  Pieces of one length are alike to all three, so the
whole corpus is packed from its histogram of lengths, of which there are at
most as many as a sequence has tokens; Spark then deals the pieces out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.staging import stage
from rowtide.llm.tokens import encoder
from rowtide.llm.words import text_blocks

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, ids binary, task int, number long"
#: How much room left in tokens, documents and attention cost counts in the choice of a sequence.
WEIGHTS = (1.0, 0.25, 0.25)
RUNS = "length int, first long, n long, sequence long, offset int, each int"


def best_fit(
    counts: dict[int, int],
    tokens: int,
    documents: int | None = None,
    attention: int | None = None,
    weights: tuple[float, float, float] = WEIGHTS,
    rule: str = "norm",
) -> list[tuple[int, int, int, int, int, int]]:
    """Pack ``counts[length]`` pieces of every length, longest first.

    Among the open sequences that can take a piece under every capacity, the
    one with the least weighted norm of what is left (``norm``), or the largest
    weighted dot product of piece and residual (``dot``), gets it.  Sequences
    in the same state are handled together.  Each returned run ``(length,
    first, n, sequence, offset, each)`` puts pieces ``first`` to ``first + n``
    of a length into sequences from ``sequence`` on, ``each`` in one, from
    ``offset``.
    """
    full = np.array([tokens, documents or tokens, attention or tokens**2], float)
    left, size, start = np.empty((0, 3)), np.empty(0, np.int64), np.empty(0, np.int64)
    used, out = 0, []
    scale = np.array(weights) / full**2
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length**2], float)
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds a sequence's capacities")
        first, rest = 0, counts[length]
        while rest:
            fits = np.flatnonzero((left >= need).all(1))
            if len(fits):
                after = left[fits] - need
                score = after**2 @ scale if rule == "norm" else -(left[fits] * need) @ scale
                at = int(fits[np.argmin(score)])
                room, begin, have = left[at], int(start[at]), int(size[at])
            else:
                at, room, begin = None, full, used
                have = -(-rest // int((full // need).min()))
                used += have
            each = min(int((room // need).min()), rest)
            bins = min(have, rest // each)
            out.append((length, first, bins * each, begin, int(tokens - room[0]), each))
            first, rest = first + bins * each, rest - bins * each
            states = [(room - each * need, bins, begin), (room, have - bins, begin + bins)]
            if at is not None:
                left, size, start = (np.delete(x, at, 0) for x in (left, size, start))
            for state, n, b in states:
                if n and state.min() >= 1:
                    left = np.vstack([left, state])
                    size, start = np.append(size, n), np.append(start, b)
    return out


def _pieces(ranks_path: str, tokens: int, last_id: int, keep_ids: bool):
    end = np.array([last_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(tokens + 1, np.int64).tolist()
        for batch in batches:
            for row, _, offsets in text_blocks(batch.column("text")):
                own = batch.slice(row, len(offsets) - 1)
                out = []
                for doc_id, ids in zip(
                    own.column("doc_id").to_pylist(), encoder(ranks_path).encode(own.column("text").to_pylist())
                ):
                    ids += end
                    n = len(ids) // 4
                    stops = range((n - 1) % tokens + 1, n + 1, tokens)
                    start = 0
                    for k, stop in enumerate(stops):
                        part = ids[4 * start : 4 * stop]
                        out.append(
                            (doc_id, k, start, stop - start, zlib.crc32(part), part if keep_ids else None, task, seen[stop - start])
                        )
                        seen[stop - start] += 1
                        start = stop
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "task", "number"]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), kinds)], names=names)

    return pieces


def pack_documents(
    docs: DataFrame,
    ranks_path: str,
    tokens: int = 2048,
    documents: int | None = None,
    attention: int | None = None,
    weights: tuple[float, float, float] = WEIGHTS,
    rule: str = "norm",
    last_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Token sequences of at most ``tokens`` ids that hold every document of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and a
    NULL text is an empty one.  A document is its text's ids and then
    ``last_id``.  A longer one is cut into full pieces, of which the first may
    be shorter.  ``documents`` and ``attention`` cap what one sequence holds; unset,
    they are what ``tokens`` allows, and the room left in them still takes part in
    the choice of a sequence, by ``weights``.  Returns a row for each
    piece: ``doc_id``, ``piece``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32``, ``ids`` (little-endian unsigned 32-bit, NULL
    unless ``keep_ids``), ``sequence_id`` and ``offset``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stage(docs.mapInArrow(_pieces(ranks_path, tokens, last_id, keep_ids), PIECES), "pieces")
    counts = stage(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    # At most one row for each possible length.
    lengths = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = best_fit(lengths, tokens, documents, attention, weights, rule)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = pieces.join(counts, ["length", "task"]).withColumn("at", F.col("before") + F.col("number"))
    runs = docs.sparkSession.createDataFrame(runs, RUNS)
    placed = placed.alias("p").join(
        F.broadcast(runs.alias("r")), F.expr("p.length = r.length AND at >= first AND at < first + n")
    )
    return placed.select(
        "doc_id",
        "piece",
        "start",
        F.col("p.length").cast("long").alias("length"),
        "ids_crc32",
        "ids",
        F.expr("sequence + (at - first) DIV each").alias("sequence_id"),
        F.expr("offset + (at - first) % each * p.length").cast("long").alias("offset"),
    )
