"""Passages that documents share, also with small edits, by chaining seeds.

Seeds are word k-grams that winnowing keeps.  Each is joined with its first
occurrence in the corpus, so a passage that many documents share makes one
match for each of them and never a pair for every two.  Where neighbouring seeds
lead to different places, they are also joined as one run with the run's first
occurrence: that finds the copy of a passage whose parts stood elsewhere before.
The matches of two documents are chained where they run in the same order in
both, and the chains' ends are aligned word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.decontaminate import kept_grams
from rowtide.llm.staging import stage
from rowtide.llm.words import WHITE_SPACE, Words, text_blocks

#: Words in a seed, and in a window of which one seed is kept.
SEED, WINDOW = 8, 23
#: Seeds in a run, and the most words from one of its seeds to the next.
RUNS, STEP = (2, 3, 4), 2 * WINDOW
#: What a chain loses for each word that it skips on either side; a seed earns its words.
GAP = 0.15
#: Words around a chain that alignment may add, and the grid on which texts are cut.
MARGIN, GRID = 32, 64
#: Alignment stops where mismatches have cost so much; one costs two matches.
DROP = 12

MARKED = "doc_id long, text_key long, n_words long, unit long, grams array<long>, at array<int>"


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unit = TaskContext.get().partitionId() << 33
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column("text")):
            words = Words(data, offsets, WHITE_SPACE)
            grams, at, text = kept_grams(words, WINDOW, SEED)
            n = len(offsets) - 1
            ends = pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32))
            own = batch.slice(row, n)
            yield pa.RecordBatch.from_arrays(
                [
                    own.column("doc_id"),
                    own.column("text_key"),
                    pa.array(np.diff(words.first)),
                    pa.array(np.arange(unit, unit + n)),
                    pa.ListArray.from_arrays(ends, pa.array(grams.view(np.int64))),
                    pa.ListArray.from_arrays(ends, pa.array(at.astype(np.int32))),
                ],
                names=["doc_id", "text_key", "n_words", "unit", "grams", "at"],
            )
            unit += n


def chains(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Best chains of matches at ``(a, b)``: first and last match of each.

    A chain's matches rise in both texts.  Each adds a seed's words to the
    score of the best chain before it, less ``GAP`` for every word between.  A
    Fenwick tree over the places in ``b`` finds that chain.
    """
    order = np.lexsort((-b, a))
    a, b = a[order].tolist(), b[order].tolist()
    rank = {x: i + 1 for i, x in enumerate(sorted(set(b)))}
    size = len(rank)
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (size + 1)
    score, before = [], []
    for i, (x, y) in enumerate(zip(a, b)):
        best, at = (float("-inf"), -1), rank[y] - 1
        while at:
            best = max(best, tree[at])
            at &= at - 1
        gain = best[0] - GAP * (x + y)
        score.append(SEED + max(gain, 0.0))
        before.append(best[1] if gain > 0 else -1)
        entry, at = (score[i] + GAP * (x + y), i), rank[y]
        while at <= size:
            if tree[at] < entry:
                tree[at] = entry
            at += at & -at
    out: list[tuple[int, int, int, int]] = []
    used = [False] * len(a)
    for last in sorted(range(len(a)), key=score.__getitem__, reverse=True):
        if used[last]:
            continue
        at = first = last
        while at >= 0 and not used[at]:
            used[at], first, at = True, at, before[at]
        # Alignment will carry a better chain over one that lies within its margin.
        if not any(c[0] - MARGIN // 2 <= a[first] and a[last] <= c[1] + MARGIN // 2 for c in out):
            out.append((a[first], a[last], b[first], b[last]))
    return out


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        ends, match = batch.column("matches").offsets.to_numpy(), batch.column("matches").values
        a, b = (match.field(i).to_numpy() for i in (0, 1))
        for unit, first, low, high in zip(batch.column("unit").to_pylist(), batch.column("first").to_pylist(), ends, ends[1:]):
            found += [(unit, first, *c) for c in chains(a[low:high], b[low:high])]
        names = ["unit", "first", "a0", "a1", "b0", "b1"]
        columns = zip(*found) if found else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=names)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each wanted part of a text, as 32 bits each."""
    for batch in batches:
        units, parts = batch.column("unit").to_pylist(), batch.column("parts").to_pylist()
        for row, data, offsets in text_blocks(batch.column("text")):
            words = Words(data, offsets, WHITE_SPACE)
            short = (words.hashes >> np.uint64(32)).astype("<u4")
            out = [
                (units[row + i], p["low"], p["high"], short[a : b][p["low"] : p["high"]].tobytes())
                for i, (a, b) in enumerate(zip(words.first, words.first[1:]))
                for p in parts[row + i]
            ]
            kinds = [pa.int64()] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out) if out else [[]] * 4, kinds)], names=["unit", "low", "high", "words"]
            )


def _reach(same: np.ndarray) -> int:
    """How far an alignment goes on, given which of the next words are equal."""
    score = np.cumsum(np.where(same, 1, -2))
    drop = np.flatnonzero(np.maximum.accumulate(np.maximum(score, 0)) - score > DROP)
    score = score[: drop[0]] if len(drop) else score
    return int(np.argmax(score)) + 1 if len(score) and score.max() > 0 else 0


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["unit", "first", "start", "stop", "first_start", "first_stop", "shared"]
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            a, b = np.frombuffer(r["a_words"], "<u4"), np.frombuffer(r["b_words"], "<u4")
            a0, a1 = r["a0"] - r["a_low"], r["a1"] - r["a_low"] + SEED
            b0, b1 = r["b0"] - r["b_low"], r["b1"] - r["b_low"] + SEED
            n = min(a0, b0)
            back = _reach((a[a0 - n : a0] == b[b0 - n : b0])[::-1])
            n = min(len(a) - a1, len(b) - b1)
            on = _reach(a[a1 : a1 + n] == b[b1 : b1 + n])
            a0, b0, a1, b1 = a0 - back, b0 - back, a1 + on, b1 + on
            # Words in runs of three that both passages have.
            x, y = (w[:-2] * np.uint32(31) + w[1:-1] * np.uint32(1009) + w[2:] for w in (a[a0:a1], b[b0:b1]))
            both = np.convolve(np.isin(x, y), np.ones(3)) > 0
            out.append((r["unit"], r["first"], a0 + r["a_low"], a1 + r["a_low"], b0 + r["b_low"], b1 + r["b_low"], int(both.sum())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int64()) for x in (zip(*out) if out else [[]] * len(names))], names=names
        )


def _run_matches(found: DataFrame) -> DataFrame:
    """Matches of runs of seeds whose own first occurrences don't lie together.

    ``found`` has the repeated seeds of each ``unit`` at ``at``, with ``first``
    and ``b``, where the seed first occurs.  Whether two seeds lie together there
    depends on the seeds alone, so all copies of a run make the same choice.
    """
    order = Window.partitionBy("unit").orderBy("at")
    near = F.expr(f"next.at - at <= {STEP}").alias("near")
    apart = F.expr(f"next.first <> first OR next.b <= b OR next.b - b > {STEP}").alias("apart")
    runs = (
        found.withColumn("next", F.lead(F.struct("first", "b", "at")).over(order))
        .withColumn("seeds", F.collect_list(F.struct("grams", "at", near, apart)).over(order.rowsBetween(0, max(RUNS) - 1)))
        .withColumn("n", F.explode(F.array(*map(F.lit, RUNS))))
        .where("size(seeds) >= n")
        .select("unit", F.expr("slice(seeds, 1, n)").alias("run"), F.expr("slice(seeds, 1, n - 1)").alias("steps"))
        .where("forall(steps, s -> s.near) AND exists(steps, s -> s.apart)")
        .select("unit", F.xxhash64("run.grams").alias("key"), F.col("run.at").alias("at"))
    )
    runs = stage(runs, "seed-runs")
    firsts = runs.groupBy("key").agg(F.min(F.struct("unit", "at")).alias("one"), F.max("unit").alias("last")).where("one.unit < last")
    places = F.explode(F.arrays_zip(F.col("at").alias("a"), F.col("one.at").alias("b"))).alias("m")
    found = runs.join(firsts, "key").where("unit > one.unit").select("unit", F.col("one.unit").alias("first"), places)
    return found.select("unit", "first", "m.a", "m.b")


def shared_passages(docs: DataFrame, least: int = 40, similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``least`` words that an earlier document has too.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Earlier
    means a smaller ``doc_id`` (NULL comes last), then a smaller ``text_key``.  Words are runs of anything but white space,
    A-Z in lower case.  Any ``WINDOW`` equal words in a row seed a match, and at
    least ``similarity`` of a passage's words must lie in equal runs of three.
    A passage ends where the earlier document's does; where yet another document
    shares up to about 20 words more, those may stay outside.
    Returns ``doc_id``, ``text_key`` (``xxhash64`` of the text), ``start`` and
    ``stop`` (word positions, stop excluded), the same of the earlier document
    as ``first_id``, ``first_key``, ``first_start``, ``first_stop``, and
    ``shared``, the words in equal runs.  Texts without a shared passage, empty
    and NULL ones among them, have no row.
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.xxhash64("text").alias("text_key"),
    )
    marked = stage(docs.mapInArrow(_seeds, MARKED), "seeds")
    seeds = marked.select("unit", F.explode(F.arrays_zip("grams", "at")).alias("s")).select("unit", "s.grams", "s.at")
    repeated = seeds.groupBy("grams").agg(F.min("unit").alias("one"), F.max("unit").alias("other")).where("one < other").select("grams")
    # From here on, a unit is its text's place in the order of documents.
    names = marked.select("unit", "doc_id", "text_key").orderBy(F.asc_nulls_last("doc_id"), "text_key", "unit")
    names = stage(names.withColumn("place", F.monotonically_increasing_id()), "places")
    found = seeds.join(repeated, "grams").join(names.select("unit", "place"), "unit")
    found = stage(found.select(F.col("place").alias("unit"), "grams", "at"), "repeated-seeds")
    names = names.select(F.col("place").alias("unit"), "doc_id", "text_key")
    firsts = found.groupBy("grams").agg(F.min(F.struct("unit", "at")).alias("one")).select("grams", "one.*").toDF("grams", "first", "b")
    found = stage(found.join(firsts, "grams"), "matched-seeds")
    pairs = (
        found.where("unit > first")
        .select("unit", "first", F.col("at").alias("a"), "b")
        .union(_run_matches(found))
        .groupBy("unit", "first")
        .agg(F.collect_set(F.struct("a", "b")).alias("matches"))
    )
    spans = pairs.mapInArrow(_chained, "unit long, first long, a0 long, a1 long, b0 long, b1 long")
    enough = f"a1 - a0 + {SEED + 2 * MARGIN} >= {least}"

    def part(low: str, high: str) -> list[F.Column]:
        return [
            F.expr(f"greatest(0, ({low} - {MARGIN}) DIV {GRID} * {GRID})").alias("low"),
            F.expr(f"(({high} + {SEED + MARGIN}) DIV {GRID} + 1) * {GRID}").alias("high"),
        ]

    spans = stage(
        spans.where(enough).select("*", F.struct(*part("a0", "a1")).alias("a"), F.struct(*part("b0", "b1")).alias("b")), "chains"
    )
    parts = spans.select("unit", "a").union(spans.select("first", "b")).groupBy("unit").agg(F.collect_set("a").alias("parts"))
    wanted = parts.join(names, "unit")
    texts = docs.alias("d").join(wanted.alias("w"), F.expr("d.text_key = w.text_key AND d.doc_id <=> w.doc_id"))
    cut = stage(texts.select("unit", "parts", "text").mapInArrow(_cut, "unit long, low long, high long, words binary").dropDuplicates(["unit", "low", "high"]), "parts")

    def side(name: str, unit: str) -> DataFrame:
        return cut.select(
            F.col("unit").alias(unit), F.struct("low", "high").alias(name), F.col("low").alias(f"{name}_low"), F.col("words").alias(f"{name}_words")
        )

    aligned = (
        spans.join(side("a", "unit"), ["unit", "a"])
        .join(side("b", "first"), ["first", "b"])
        .drop("a", "b")
        .mapInArrow(_aligned, "unit long, first long, start long, stop long, first_start long, first_stop long, shared long")
        .where(f"stop - start >= {least} AND shared >= {similarity} * (stop - start)")
    )
    return (
        aligned.join(names, "unit")
        .join(names.selectExpr("unit AS first", "doc_id AS first_id", "text_key AS first_key"), "first")
        .select("doc_id", "text_key", "start", "stop", "first_id", "first_key", "first_start", "first_stop", "shared")
    )


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, texts = batch.column("_spans").to_pylist(), []
        for row, data, offsets in text_blocks(batch.column("text")):
            words = Words(data, offsets, WHITE_SPACE)
            for i, (low, high) in enumerate(zip(offsets, offsets[1:])):
                kept, at, first = [], low, words.first[i]
                for s in sorted(spans[row + i] or [], key=lambda s: s["start"]):
                    begin = words.starts[first + s["start"]]
                    kept.append(data[at : max(at, begin)].tobytes())
                    at = max(at, words.ends[first + s["stop"] - 1])
                texts.append(b"".join([*kept, data[at:high].tobytes()]).decode())
        columns = batch.drop_columns(["_spans"])
        where = columns.schema.get_field_index("text")
        yield columns.set_column(where, "text", pa.array(texts, pa.string()))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given passages cut out of their texts.

    ``passages`` has ``doc_id``, ``text_key``, ``start`` and ``stop`` as
    ``shared_passages`` returns them.  All columns and all texts without such a
    passage stay as they are; a document that has no word left goes.
    """
    spans = passages.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "stop")).alias("_spans"))
    found = docs.alias("d").join(
        spans.alias("s"), F.expr("xxhash64(string(d.text)) = s.text_key AND d.doc_id <=> s.doc_id"), "left"
    )
    found = found.select("d.*", "_spans")
    cut = found.where("_spans IS NOT NULL").mapInArrow(_without, docs.schema).where("text RLIKE r'[^\\t-\\r ]'")
    return found.where("_spans IS NULL").drop("_spans").union(cut)
