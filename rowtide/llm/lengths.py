"""Exact token totals for every context limit, from a histogram of lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.staging import stage
from rowtide.llm.tokens import encoder
from rowtide.llm.words import text_blocks

#: Neighbouring lengths summed by one task.
SPAN = 1024


def _counts(ranks_path: str):
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, offsets in text_blocks(batch.column("text")):
                texts = batch.column("text").slice(row, len(offsets) - 1).to_pylist()
                n = np.array([len(ids) // 4 for ids in encoder(ranks_path).encode(texts)], np.int64)
                length, docs = np.unique(n, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(docs)], names=["length", "n_docs"])

    return counts


def length_histogram(docs: DataFrame, ranks_path: str) -> DataFrame:
    """How many documents have each number of tokens, and what every context limit keeps.

    ``docs`` needs ``text``; other columns are ignored, and a NULL text has no
    tokens.  One row for each ``length`` that occurs: ``n_docs``; ``n_shorter``
    and ``n_longer``, the documents below and above it; ``quantile``, the share
    of documents of at most this length; ``tokens_upto``, the tokens of those;
    ``tokens_kept``, the tokens left when every document is cut to this
    length; and ``tokens_cut``, the tokens that such a limit loses.  For a limit
    that is no document's length, read the next lower row: each of its
    ``n_longer`` documents keeps the difference more.  An empty table has no rows.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    counted = texts.mapInArrow(_counts(ranks_path), "length long, n_docs long")
    histogram = stage(
        counted.groupBy("length")
        .agg(F.sum("n_docs").alias("n_docs"))
        .withColumn("span", F.expr(f"length DIV {SPAN}")),
        "lengths",
    )
    sums = [F.sum("n_docs").alias("docs"), F.sum(F.expr("n_docs * length")).alias("tokens")]
    spans = histogram.groupBy("span").agg(*sums)
    later = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "span",
        *(F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"later_{c}") for c in ("docs", "tokens")),
        *(F.sum(c).over(Window.partitionBy()).alias(f"all_{c}") for c in ("docs", "tokens")),
    )
    longer = Window.partitionBy("span").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    rows = histogram.join(spans, "span").select(
        "*",
        (F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("later_docs")).alias("n_longer"),
        (F.coalesce(F.sum(F.expr("n_docs * length")).over(longer), F.lit(0)) + F.col("later_tokens")).alias("above"),
    )
    return rows.select(
        "length",
        "n_docs",
        F.expr("all_docs - n_longer - n_docs").alias("n_shorter"),
        "n_longer",
        F.expr("(all_docs - n_longer) / all_docs").alias("quantile"),
        F.expr("all_tokens - above").alias("tokens_upto"),
        F.expr("all_tokens - above + n_longer * length").alias("tokens_kept"),
        F.expr("above - n_longer * length").alias("tokens_cut"),
    )
