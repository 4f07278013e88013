"""Near-duplicate documents by circulant MinHash.

Two permutations of one universe make a whole signature: the first scatters a
document's shingles, the second is read at every circular shift.  Coordinate
``k`` is the least entry of the second permutation at the shingles' places,
shifted by ``k``.  Bands of coordinates nominate documents; whole shingle sets
decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.graph import components
from rowtide.llm.groups import runs
from rowtide.llm.staging import stage
from rowtide.llm.words import WHITE_SPACE, Words, mix, text_blocks

#: Places that shingles are scattered over.
UNIVERSE = 1 << 20
#: 30 bands of 6: a pair at similarity 0.85 shares none with a chance under one in a million.
BANDS, ROWS = 30, 6
#: Bytes of text that one block of a candidate group holds.
GROUP_BLOCK = 2 << 20

DIGEST = "doc_id long, text_key long, n_bytes long, n_shingles long, set_1 long, set_2 long, bands array<long>"


@cache
def permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and every circular window of the second one."""
    rng = np.random.default_rng(20)
    scatter, ring = (rng.permutation(UNIVERSE).astype(np.uint32) for _ in range(2))
    ring = np.concatenate([ring, ring[: BANDS * ROWS]])
    return scatter, np.lib.stride_tricks.sliding_window_view(ring, BANDS * ROWS)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of every text, and where each text's begin.

    A text with fewer words than ``size`` has all of them as its one shingle.
    """
    grams, first = words.grams(size)
    counts = np.diff(words.first)
    sets = []
    for i, n in enumerate(counts.tolist()):
        if n >= size:
            own = np.sort(grams[first[i] : first[i + 1]])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            own = words.hashes[words.first[i] : words.first[i + 1]]
            powers = np.arange(3, 3 + 2 * n, 2, dtype=np.uint64) ** np.uint64(9)
            sets.append(mix(np.array([(own * powers).sum() + np.uint64(n)], np.uint64))[: min(n, 1)])
    ends = np.cumsum([0, *map(len, sets)])
    return np.concatenate([*sets, np.empty(0, np.uint64)]), ends


def band_keys(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of band keys for each set; sets must not be empty."""
    scatter, ring = permutations()
    places = scatter[(shingles >> np.uint64(40)).astype(np.int64) % UNIVERSE]
    signature = np.full((len(first) - 1, BANDS * ROWS), UNIVERSE, np.uint32)
    for low in range(0, len(places), 2048):
        high = min(low + 2048, len(places))
        a, b = np.searchsorted(first, low, "right") - 1, np.searchsorted(first, high, "left")
        cuts = np.maximum(first[a:b], low) - low
        least = np.minimum.reduceat(ring[places[low:high]], cuts, axis=0)
        np.minimum(signature[a:b], least, out=signature[a:b])
    bands = signature.reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], len(bands), 0)
    for j in range(ROWS):
        keys = mix(keys * np.uint64(31) + bands[:, :, j])
    return keys.view(np.int64)


def set_marks(shingles: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that name each set."""
    out = []
    for salt in (1, 2):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(salt)), dtype=np.uint64)])
        out.append((sums[first[1:]] - sums[first[:-1]]).view(np.int64))
    return out[0], out[1]


def _digest(size: int):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text")):
                shingles, first = shingle_sets(Words(data, offsets, WHITE_SPACE), size)
                n, full = np.diff(first), np.flatnonzero(np.diff(first))
                keys = band_keys(shingles, np.append(first[full], first[-1])) if len(full) else np.empty(0, np.int64)
                ends = np.concatenate([[0], np.cumsum(np.where(n > 0, BANDS, 0))]).astype(np.int32)
                own = batch.slice(row, len(n))
                yield pa.RecordBatch.from_arrays(
                    [
                        own.column("doc_id"),
                        own.column("text_key"),
                        pa.array(np.diff(offsets)),
                        pa.array(n),
                        *map(pa.array, set_marks(shingles, first)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel())),
                    ],
                    names=["doc_id", "text_key", "n_bytes", "n_shingles", "set_1", "set_2", "bands"],
                )

    return digest


def common(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the given sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    place, owner = (np.cumsum(shared) - 1)[place[shared[place]]], owner[shared[place]]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(place, [low, low + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], place[a:b] - low] = 1
        out += has @ has.T
    return out


def _linked(size: int, percent: int):
    """Every text of a block with the first one that links lead to."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "block"):
            nodes = group["node"].to_numpy()
            nodes, rows = np.unique(nodes, return_index=True)
            texts, sets = group["text"].take(pa.array(rows)).combine_chunks(), []
            for _, data, offsets in text_blocks(texts):
                shingles, first = shingle_sets(Words(data, offsets, WHITE_SPACE), size)
                sets += [shingles[a:b] for a, b in zip(first, first[1:])]
            n = np.array([len(x) for x in sets])
            both = common(sets).astype(np.int64)
            near = 100 * both >= percent * (n[:, None] + n[None] - both)
            left, found = np.ones(len(nodes), bool), []
            while left.any():
                reached = [int(np.argmax(left))]
                root, left[reached[0]] = nodes[reached[0]], False
                while reached:
                    new = np.flatnonzero(near[at := reached.pop()] & left)
                    left[new] = False
                    reached += new.tolist()
                    found += [(nodes[x], root) for x in new]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"]
            )

    return linked


def _links_within(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare the texts that share a ``block``."""
    ordered = members.select("block", "node", "text").repartition("block").sortWithinPartitions("block")
    return stage(ordered.mapInArrow(_linked(size, percent), "a long, b long"), "near-links")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 85) -> DataFrame:
    """The group of near copies of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Two
    documents are linked if their sets of ``size``-word shingles share at least
    ``percent`` % of their union.  Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable over links), ``kept``
    (whether it is the document's own) and ``text_key`` (``xxhash64`` of the
    text), one row for each row of ``docs``.  A document without words is linked with nothing.  A NULL
    ``doc_id`` is no candidate for ``component_id`` while the group has another.

    Equal sets count once.  The bands connect sets into candidate groups.  A
    group's texts are compared in blocks: first every block together with the
    group's first one, which joins true groups; then whatever is still apart
    from the group's largest part, with every block.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    digest = stage(docs.mapInArrow(_digest(size), DIGEST), "shingles")
    mark = ["set_1", "set_2", "n_shingles"]
    sets = stage(
        digest.where("n_shingles > 0")
        .groupBy(*mark)
        .agg(
            F.min("doc_id").alias("least_id"),
            F.min(F.struct("doc_id", "text_key", "n_bytes")).alias("one"),
            F.first("bands").alias("bands"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "shingle-sets",
    )

    keys = sets.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    groups = stage(
        components(keys.join(shared, "key").select(F.col("node").alias("a"), F.col("least").alias("b"))), "near-groups"
    )
    members = groups.join(sets.select("node", "one.*"), "node")
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_bytes") / GROUP_BLOCK, F.count("*") / 256)).alias("n_blocks")
    )
    members = members.join(blocks, "component").withColumn("part", F.pmod(F.xxhash64("node"), "n_blocks"))
    texts = stage(
        docs.alias("d")
        .join(members.alias("m"), F.expr("d.text_key = m.text_key AND d.doc_id <=> m.doc_id"))
        .groupBy("node", "component", "part", "n_blocks")
        .agg(F.first("text").alias("text")),
        "near-texts",
    )

    def block(part: str) -> F.Column:
        return F.xxhash64("component", F.expr(part)).alias("block")

    hubs = texts.where("part = 0 AND n_blocks > 1").select(
        "node", "text", "component", F.explode(F.expr("sequence(1, n_blocks - 1)")).alias("part")
    )
    links = _links_within(texts.select("node", "text", block("part")).union(hubs.select("node", "text", block("part"))), size, percent)

    joined = components(links)
    large = texts.where("n_blocks > 1").select("node", "component", "part", "n_blocks")
    if not large.isEmpty():
        parts = large.join(joined.withColumnRenamed("component", "joined"), "node", "left")
        parts = parts.withColumn("joined", F.coalesce("joined", "node"))
        counts = parts.groupBy("component", "joined").count()
        largest = counts.groupBy("component").agg(F.max_by("joined", F.struct("count", "joined")).alias("main"))
        apart = parts.join(largest, "component").where("joined <> main")
        chunks = apart.groupBy("component").agg(F.ceil(F.count("*") / 256).alias("n_chunks"))
        apart = stage(apart.join(chunks, "component").withColumn("chunk", F.pmod(F.xxhash64("node", F.lit(1)), "n_chunks")), "near-apart")
        pair = F.xxhash64("component", "part", "chunk").alias("block")
        rest = (
            apart.select("node", "component", "chunk", F.explode(F.expr("sequence(0, n_blocks - 1)")).alias("part"))
            .join(texts.select("node", "text"), "node")
            .select("node", "text", pair)
        )
        against = (
            texts.join(chunks, "component")
            .withColumn("chunk", F.explode(F.expr("sequence(0, n_chunks - 1)")))
            .select("node", "text", pair)
        )
        joined = components(joined.union(_links_within(rest.union(against), size, percent)).toDF("a", "b"))

    least = (
        joined.join(sets.select("node", "least_id"), "node")
        .groupBy("component")
        .agg(F.min("least_id").alias("component_id"))
    )
    named = sets.join(joined.join(least, "component"), "node", "left").select(
        *mark, F.coalesce("component_id", "least_id").alias("component_id")
    )
    return (
        digest.join(named, mark, "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"), "text_key")
    )
