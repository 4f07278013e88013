"""Cheapest repair of damaged conversations, so that user and assistant take turns.

A conversation becomes a string with one symbol for each turn: its role and what
is wrong with it.  Frequent pairs of symbols are replaced by rules again and
again.  For each rule, a small table holds the cheapest edits that lead from one
state of the dialogue to another; it comes from the tables of the rule's two
parts, and serves every conversation in which the rule occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.staging import stage

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Added for a truncated turn that stays.
TRUNCATED = 1

#: States of a dialogue: nothing yet, after the system's turn, the user's, the assistant's.
EMPTY, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: Where a kept turn leads, by the first letter of its role.
KEPT = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "o": {}}
#: Where a turn of the role that is due leads.
DUE = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Turns to insert at the end of a dialogue.
MISSING = {EMPTY: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = ("su", "ua", "au")

#: Symbols of sound turns by role (system, user, assistant, other), then of truncated ones, then of those to delete.
SYMBOLS = "suaoSUAO0123"
ROLE_OF = str.maketrans(SYMBOLS, "suao" * 3)

WHITE_SPACE = " \t\n\x0b\f\r"
#: Rules of one batch of conversations, and how often a pair must occur to become one.
RULES, OFTEN = 512, 4
#: Bits of a turn's place that number it within a chunk of one conversation.
CHUNK_BITS = 12

Table = list[list[tuple[int, str] | None]]


def _table_of(symbol: str) -> Table:
    """Cheapest cost and edits from state to state over one turn, with insertions before it.

    All edits of a turn end with the one that consumes it, so no two of them
    begin alike to the end, and comparing them decides for whatever follows.
    """
    table: Table = [[None] * 4 for _ in STATES]
    role, extra = symbol.translate(ROLE_OF), TRUNCATED if symbol.isupper() else 0
    for start in STATES:
        state = start
        for inserted in range(3):
            steps = [(DELETE, state, 0)]
            if not symbol.isdigit():
                steps.append((REROLE, DUE[state], extra))
                if state in KEPT[role]:
                    steps.append((KEEP, KEPT[role][state], extra))
            for edit, end, more in steps:
                way = (COSTS[INSERT] * inserted + COSTS[edit] + more, INSERT * inserted + edit)
                table[start][end] = min(filter(None, (table[start][end], way)))
            state = DUE[state]
    return table


def _joined(first: Table, second: Table) -> Table:
    """The table of two sequences, one after the other."""
    table: Table = [[None] * 4 for _ in STATES]
    for start in STATES:
        for end in STATES:
            ways = [
                (a[0] + b[0], a[1], b[1]) for a, b in zip(first[start], (row[end] for row in second)) if a and b
            ]
            if ways:
                cost, *edits = min(ways)
                table[start][end] = cost, "".join(edits)
    return table


def _compress(codes: np.ndarray, tables: list[Table]) -> np.ndarray:
    """Replace frequent pairs by rules, whose tables are appended; 0 separates sequences."""
    for rule in range(len(tables), len(tables) + RULES):
        if len(codes) < 2:
            break
        pairs = codes[:-1] * rule + codes[1:]
        counts = np.bincount(pairs[(codes[:-1] > 0) & (codes[1:] > 0)], minlength=1)
        pair = int(counts.argmax())
        if counts[pair] < OFTEN:
            break
        at = np.flatnonzero(pairs == pair)
        # In a run of one symbol, every second pair overlaps the one before.
        begins = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
        at = at[(at - begins) % 2 == 0]
        codes[at] = rule
        codes = np.delete(codes, at + 1)
        tables.append(_joined(tables[pair // rule], tables[pair % rule]))
    return codes


def _cheapest(codes: np.ndarray, tables: list[Table]) -> tuple[int, str]:
    """Cost and edits of one compressed conversation.

    A way is its cost, its rank among the ways by their edits, and a rope of
    edits: the rope before it and one more piece.
    """
    ways: dict[int, tuple[int, int, tuple | None]] = {EMPTY: (0, 0, None)}
    for code in codes.tolist():
        table, found = tables[code], {}
        for end in STATES:
            steps = [
                (cost + table[start][end][0], rank, table[start][end][1], rope)
                for start, (cost, rank, rope) in ways.items()
                if table[start][end]
            ]
            if steps:
                found[end] = min(steps, key=lambda s: s[:2])
        order = sorted(found, key=lambda end: found[end][1:3])
        ways = {end: (found[end][0], rank, (found[end][3], found[end][2])) for rank, end in enumerate(order)}
    cost, _, end = min((cost + COSTS[INSERT] * MISSING[end], rank, end) for end, (cost, rank, _) in ways.items())
    pieces, rope = [INSERT * MISSING[end]], ways[end][2]
    while rope:
        rope, piece = rope
        pieces.append(piece)
    return cost, "".join(reversed(pieces))


def cheapest_repairs(conversations: list[str]) -> list[tuple[int, str]]:
    """Cost and edits for every string of turn symbols; of equally cheap edits the first in ASCII order."""
    letters = np.zeros(256, np.int64)
    tables: list[Table] = [[]]
    for symbol in SYMBOLS:
        letters[ord(symbol)] = len(tables)
        tables.append(_table_of(symbol))
    letters[[ord(c) for c in "0123"]] = letters[ord("0")]  # a turn to delete may have any role
    different = {c: i for i, c in enumerate(dict.fromkeys(conversations))}
    codes = _compress(letters[np.frombuffer("\0".join(different).encode(), np.uint8)], tables)
    cuts = np.flatnonzero(codes == 0)
    found = [_cheapest(part[part > 0], tables) for part in np.split(codes, cuts)]
    return [found[different[c]] for c in conversations]


def _with_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        symbols = batch.column("symbols").to_pylist()
        roles = [s.translate(ROLE_OF) for s in symbols]
        illegal = [len(r) - 1 - sum(r[i : i + 2] in LEGAL for i in range(len(r) - 1)) for r in roles]
        costs, edits = zip(*cheapest_repairs(symbols)) if symbols else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(edits, pa.string())],
            ["conv_id", "illegal", "cost", "audit"],
        )


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation with a ``place`` that rises in their order, written once.

    Turns come by ``turn``, NULL first, and within one by role and text.  NULL
    roles and texts are empty; rows without a ``conv_id`` take no part.  A long
    conversation is spread over several tasks.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
    )
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stage(rows.withColumn("place", F.monotonically_increasing_id()), "conversation-turns")


def diagnose(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and its cheapest repair, from ``ordered_turns``.

    A turn's first fault counts: ``blank`` (white space only), ``duplicate`` (same
    role and text as an earlier turn), ``truncated`` (doesn't end with one of
    ``.!?``).  ``gaps`` are missing turn numbers, ``illegal`` neighbours that are not
    system-user, user-assistant or assistant-user.  Blank and duplicate turns
    must go; ``audit`` has one letter for each edit: keep, rerole, delete, insert.
    A conversation's symbols, one byte a turn, meet in one task.
    """
    text = F.rtrim("text", F.lit(WHITE_SPACE))
    rows = turns.select("conv_id", "place", "turn", F.left("role", F.lit(1)).alias("initial"), F.right(text, F.lit(1)).alias("last"),
                        F.md5(F.concat_ws("\0", "role", "text")).alias("line"))
    firsts = rows.groupBy("conv_id", "line").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("last") == "", "blank").when(F.col("first").isNull(), "duplicate")
    fault = fault.when(~F.col("last").isin(".", "!", "?"), "truncated")
    role = F.instr(F.lit("sua"), F.col("initial"))
    role = F.when((role == 0) | (F.col("initial") == ""), 4).otherwise(role)
    group = F.when(F.col("fault") == "truncated", 4).when(F.col("fault").isNotNull(), 8).otherwise(0)
    rows = rows.join(firsts, "place", "left").withColumn("fault", fault)
    chunks = rows.groupBy("conv_id", F.shiftright("place", CHUNK_BITS).alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("place", F.substring(F.lit(SYMBOLS), role + group, F.lit(1)).alias("symbol")))).alias("found"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
    )
    whole = chunks.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("chunk", F.array_join("found.symbol", "").alias("symbols")))).alias("found"),
        *(F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")),
    )
    whole = stage(whole.withColumn("symbols", F.array_join("found.symbols", "")).drop("found"), "conversation-symbols")
    repairs = whole.select("conv_id", "symbols").mapInArrow(_with_repairs, "conv_id long, illegal long, cost long, audit string")
    numbers = turns.groupBy("conv_id").agg(F.max("turn").alias("last"), F.min("turn").alias("first"), F.countDistinct("turn").alias("n"))
    gaps = numbers.select("conv_id", F.coalesce(F.expr("last - first + 1 - n"), F.lit(0)).alias("gaps"))
    found = gaps.join(whole.drop("symbols"), "conv_id").join(repairs, "conv_id")
    return stage(found, "conversation-repairs")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the edits, which come as a conversation's first row, on the turns that follow."""
    edits, at, state, position = "", 0, EMPTY, 0
    conv = None
    for batch in batches:
        out: list[tuple] = []

        def add(role: str, text: str) -> None:
            nonlocal position
            out.append((conv, position, role, text))
            position += 1

        def insert() -> None:
            nonlocal at, state
            while at < len(edits) and edits[at] == INSERT:
                state = DUE[state]
                add(ROLES[state], "")
                at += 1

        for conv_id, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
            if place < 0:
                conv, edits, at, state, position = conv_id, text, 0, EMPTY, 0
                insert()
                continue
            edit, at = edits[at], at + 1
            if edit == REROLE:
                state = DUE[state]
                add(ROLES[state], text)
            elif edit == KEEP:
                state = KEPT[role[0]][state]
                add(role, text)
            insert()
        columns = list(zip(*out)) or [()] * 4
        types = (pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "position", "role", "text"])


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations, from ``ordered_turns`` and ``diagnose``: ``conv_id, position, role, text``.

    Inserted turns have an empty text.  Each partition holds whole conversations,
    one after another and in order, and only a batch of turns is held at a time.
    """
    edits = repairs.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = edits.unionByName(turns.select("conv_id", "place", "role", "text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return rows.mapInArrow(_apply, "conv_id long, position long, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from ``repaired_turns`` as it returns them."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running = None, None
        for batch in batches:
            done = []
            for conv_id, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if running:
                        done.append((conv, running.hexdigest()))
                    conv, running = conv_id, hashlib.sha256()
                running.update(f"{'' if position == 0 else chr(10)}{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["conv_id", "sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([conv]), pa.array([running.hexdigest()])], ["conv_id", "sha256"])

    return repaired.mapInArrow(hashed, "conv_id long, sha256 string")
