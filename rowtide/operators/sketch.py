"""Small sketches of keyed tables whose difference lists the rows in which the tables differ.

A sketch has three parts of equal width.  Every row falls in one cell of each
part, and a cell holds the number of its rows and sums of their keys and hashes.
Subtracting two sketches cancels the rows that both tables have.  A cell that is
left with one row gives that row away; taking it out of its other two cells may
free others, until all are found.

A sketch is one aggregate with a partial step on every task, and its size
depends on its width alone, so two tables of any size are compared by moving a
few megabytes.  It decodes about twice as many rows as one part has cells.  With
more differences than that the result is None, and the tables must be joined.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 3
WIDTH = 1 << 14
#: Modulus of all mixing, and one multiplier for each value that is mixed.
PRIME = (1 << 31) - 1
#: Whose powers are the multipliers that place a row, and those of its check: the square of a value of its own,
#: which no sum of other rows' squares imitates.  Rows that are placed alike by chance still differ in it.
PLACE, CHECK = 48271, 69621
HALF = 1 << 31


def _multiplier(i: int, base: int = PLACE) -> int:
    return pow(base, i + 2, PRIME)


def _mix(parts: Sequence, mod, base: int):
    """A value that depends on all ``parts``; another ``base`` gives an independent one."""
    return mod(sum(mod(mod(p, PRIME) * _multiplier(i, base), PRIME) for i, p in enumerate(parts)), PRIME)


def _cell(x, square, part: int, width: int, mod):
    a, b = _multiplier(20 + part), _multiplier(30 + part)
    return mod(mod(x * a, PRIME) + mod(square * b, PRIME), width) + part * width


def _halves(value: Column) -> list[Column]:
    return [F.shiftright(value, 31), value.bitwiseAND(HALF - 1)]


def sketch(rows: DataFrame, keys: Sequence[str], values: Sequence[str], width: int = WIDTH) -> DataFrame:
    """Sketch of a table by its integer ``keys`` and the ``values`` to compare: ``cell, rows`` and sums.

    Repeated rows count as often as they are stored.  Sketches of parts of a
    table add up to that of the whole.  A row's values enter as a 64-bit hash.
    """
    hashed = F.xxhash64(*values, *(F.col(v).isNull() for v in values))
    parts = [half for value in (*(F.col(k).cast("bigint") for k in keys), hashed) for half in _halves(value)]
    names = [f"part{i}" for i in range(len(parts))]

    def mod(value: Column, n: int) -> Column:
        return F.pmod(value, F.lit(n).cast("bigint"))

    rows = rows.select(*(p.alias(n) for p, n in zip(parts, names)))
    x, y = (_mix([F.col(n) for n in names], mod, base) for base in (PLACE, CHECK))
    rows = rows.withColumns({"x": x, "y": y}).withColumn("square", mod(F.col("y") * F.col("y"), PRIME))
    cells = F.array(*(_cell(F.col("x"), F.col("square"), p, width, mod) for p in range(PARTS)))
    return (
        rows.withColumn("cell", F.explode(cells))
        .groupBy("cell")
        .agg(F.count("*").alias("rows"), *(F.sum(n).alias(n) for n in (*names, "square")))
    )


def differences(
    first: DataFrame, second: DataFrame, keys: Sequence[str], width: int = WIDTH
) -> list[tuple[int, ...]] | None:
    """Keys of the rows that only one of two sketched tables has, each with how many more ``first`` has.

    A changed row appears twice, with 1 and with -1.  None if there are too many.
    Each row found empties a cell for good.  One that is found again, or more rows
    than cells, show that the cells can't be told apart.
    """
    names = [c for c in first.columns if c != "cell"]
    cells = np.zeros((PARTS * width, len(names)), np.int64)
    for side, sign in ((first, 1), (second, -1)):
        found = np.array(side.select("cell", *names).collect(), np.int64).reshape(-1, len(names) + 1)
        cells[found[:, 0]] += sign * found[:, 1:]
    out: dict[tuple[int, ...], int] = {}
    at = np.flatnonzero(cells.any(1))
    while len(at):
        at = at[cells[at, 0] != 0]
        counts = cells[at, :1]
        whole = (cells[at, 1:] % counts == 0).all(1)
        at, rows = at[whole], cells[at[whole], 1:] // counts[whole]
        x, y = (_mix(rows[:, :-1].T, np.mod, base) for base in (PLACE, CHECK))
        square = y * y % PRIME
        places = np.stack([_cell(x, square, p, width, np.mod) for p in range(PARTS)], 1)
        alone = (square == rows[:, -1]) & (places == at[:, None]).any(1)
        if not alone.any():
            break
        rows, first_of = np.unique(rows[alone], axis=0, return_index=True)
        counts, places = cells[at[alone], 0][first_of], places[alone][first_of]
        found = dict(zip(map(tuple, rows.tolist()), counts.tolist()))
        if out.keys() & found.keys() or len(out) + len(found) > len(cells):
            return None
        out |= found
        taken = counts[:, None] * np.concatenate([np.ones((len(rows), 1), np.int64), rows], 1)
        for part in range(PARTS):
            np.subtract.at(cells, places[:, part], taken)
        at = np.unique(places)
        at = at[cells[at].any(1)]
    if cells.any():
        return None
    return [(*(row[2 * i] * HALF + row[2 * i + 1] for i in range(len(keys))), n) for row, n in out.items()]
