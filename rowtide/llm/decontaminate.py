"""Benchmark text inside training documents, found by winnowed fingerprints.

Of the word k-grams in every window, only the one with the least hash is kept.
Two texts that share a whole window keep the same k-gram of it, so joining the
kept ones finds every shared span of ``window`` words; comparing the words
around each match gives its extent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.staging import stage
from rowtide.llm.words import NOT_ALPHANUMERIC, Words, text_blocks

#: Bits of the filter that documents' fingerprints pass before the join; 2 MB, whatever the benchmark's size.
FILTER_BITS = 24
MARK = "struct<gram: long, at: long, size: int, before: array<long>, after: array<long>>"


def _gram_size(window: int) -> int:
    return (window + 1) // 2


def kept_grams(words: Words, window: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, word position and text of the ``k``-grams that winnowing keeps.

    Equal least hashes in one window of words are all kept.
    """
    wide = window - k + 1
    grams, first = words.grams(k)
    if len(grams) < wide:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    n = len(grams) - wide + 1
    least = grams[:n].copy()
    for j in range(1, wide):
        np.minimum(least, grams[j : j + n], out=least)
    keep = np.zeros(len(grams), bool)
    for j in range(wide):
        keep[j : j + n] |= grams[j : j + n] == least
    at = np.flatnonzero(keep)
    text = np.searchsorted(first, at, "right") - 1
    return grams[at], at - first[text], text


def _around(words: Words, text: int, at: int, size: int, reach: int) -> tuple[list[int], list[int]]:
    """Up to ``reach`` words on each side of a match, the nearest first."""
    low, high = words.first[text], words.first[text + 1]
    hashes, start = words.hashes.view(np.int64), low + at
    return (
        hashes[max(low, start - reach) : start][::-1].tolist(),
        hashes[start + size : min(high, start + size + reach)].tolist(),
    )


def _marks(window: int, short: list[int], wanted: np.ndarray | None):
    """Fingerprints of each text; ``wanted`` is the filter they must pass.

    Without it the texts are benchmark items: one with fewer words than
    ``window`` is one fingerprint.  With it, runs of each ``short`` length are
    looked up too.
    """
    k = _gram_size(window)

    def passing(grams: np.ndarray) -> np.ndarray:
        bits = grams >> np.uint64(64 - FILTER_BITS)
        return wanted[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1) > 0

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text")):
                words = Words(data, offsets, NOT_ALPHANUMERIC)
                counts = np.diff(words.first)
                found = [[] for _ in counts]
                grams, at, text = kept_grams(words, window, k)
                if wanted is None:
                    ok = counts[text] >= window
                else:
                    ok = passing(grams)
                for gram, i, t in zip(grams[ok].view(np.int64).tolist(), at[ok].tolist(), text[ok].tolist()):
                    before, after = _around(words, t, i, k, window - k)
                    found[t].append({"gram": gram, "at": i, "size": k, "before": before, "after": after})
                for size in short if wanted is not None else sorted({n for n in counts.tolist() if 0 < n < window}):
                    grams, first = words.grams(size)
                    if wanted is None:
                        hits = first[:-1][counts == size]
                    else:
                        hits = np.flatnonzero(passing(grams))
                    for i in hits.tolist():
                        t = int(np.searchsorted(first, i, "right")) - 1
                        gram = int(grams[i : i + 1].view(np.int64)[0])
                        found[t].append({"gram": gram, "at": i - int(first[t]), "size": -size, "before": [], "after": []})
                own = batch.slice(row, len(counts)).drop_columns(["text"])
                kind = pa.list_(
                    pa.struct(
                        [("gram", pa.int64()), ("at", pa.int64()), ("size", pa.int32())]
                        + [(x, pa.list_(pa.int64())) for x in ("before", "after")]
                    )
                )
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(counts), pa.array(found, kind)], names=[*own.schema.names, "n_words", "marks"]
                )

    return marks


def _filter(fingerprints: DataFrame) -> np.ndarray:
    """Which leading bits occur: at most 2^18 rows reach the driver."""
    bit = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    rows = fingerprints.select(bit.alias("b")).selectExpr("shiftright(b, 6) AS word", "shiftleft(1L, int(b & 63)) AS bit")
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for word, bits in rows.groupBy("word").agg(F.bit_or("bit")).collect():
        out[word] = bits
    return out.view(np.uint64)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The benchmark items that occur in each document, and where.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Words are runs of a-z, 0-9 and
    non-ASCII characters, A-Z in lower case.  An item occurs where ``window`` of
    its words in a row do, or all of them if it has fewer; one without words
    never does.  Returns a row for each row of ``docs``: ``doc_id``,
    ``text_key`` (``xxhash64`` of the text), ``n_words``, ``n_hit`` (words inside
    an occurrence), ``items`` (distinct item ids as sorted strings, without
    NULL) and ``spans`` (word positions from start to before stop, sorted and
    apart).  A NULL text has no words.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = stage(
        items.mapInArrow(_marks(window, [], None), f"item_id string, n_words long, marks array<{MARK}>")
        .select("item_id", F.explode("marks").alias("m"))
        .select("item_id", "m.gram", "m.size", "m.before", "m.after")
        .distinct(),
        "benchmark-marks",
    )
    short = [-r.size for r in items.where("size < 0").select("size").distinct().collect()]  # fewer than window rows
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.xxhash64("text").alias("text_key"),
    )
    marked = stage(
        docs.mapInArrow(
            _marks(window, short, _filter(items)), f"doc_id long, text_key long, n_words long, marks array<{MARK}>"
        ).withColumn("row", F.monotonically_increasing_id()),
        "document-marks",
    )

    def alike(side: str) -> str:
        """How many words the two texts share next to the match, on one side."""
        same = f"zip_with(d.{side}, i.{side}, (x, y) -> x <=> y)"
        return f"if(array_position({same}, false) = 0, size({same}), int(array_position({same}, false)) - 1)"

    hits = (
        marked.select("row", F.explode("marks").alias("m"))
        .select("row", "m.*")
        .alias("d")
        .join(items.alias("i"), F.expr("d.gram = i.gram AND d.size = i.size"))
        .selectExpr("row", "item_id", "at", "abs(d.size) AS size", "d.size < 0 AS whole", f"{alike('before')} AS l", f"{alike('after')} AS r")
        .where(f"whole OR l + size + r >= {window}")
        .selectExpr("row", "item_id", "at - l AS start", "at + size + r AS stop")
    )
    spans = hits.groupBy("row").agg(
        F.sort_array(F.collect_set("item_id")).alias("items"),
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"),
    )
    merged = """aggregate(spans, array(spans[0]), (done, s) -> if(
        s.start > element_at(done, -1).stop,
        concat(done, array(s)),
        concat(slice(done, 1, size(done) - 1),
               array(named_struct('start', element_at(done, -1).start, 'stop', greatest(element_at(done, -1).stop, s.stop))))))"""
    spans = spans.select("row", "items", F.expr(merged).alias("spans"))
    return marked.join(spans, "row", "left").select(
        "doc_id",
        "text_key",
        "n_words",
        F.expr("coalesce(aggregate(spans, 0L, (n, s) -> n + s.stop - s.start), 0L)").alias("n_hit"),
        F.expr("coalesce(items, array())").cast("array<string>").alias("items"),
        "spans",
    )
