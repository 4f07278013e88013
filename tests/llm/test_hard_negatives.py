"""Hard negatives against complete scores of all pairs, on small random vectors with odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from rowtide.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string, anchor string"


def odd_vectors(n: int, dims: int, span: float = 0.4) -> list[tuple]:
    r = random.Random(n)
    rows = [(i, [r.gauss(0, span) for _ in range(dims)], r.choice((0, 0, 0, 1, 2, None)), "s", None) for i in range(n)]
    for i in range(0, n, 9):  # ties
        rows[i] = (i, rows[i // 2][1], *rows[i][2:])
    rows[5] = (5, None, 1, None, None)
    rows[6] = (6, [None, *rows[6][1][1:]], 1, None, None)
    rows[7] = (7, [float("nan"), *rows[7][1][1:]], 0, None, None)
    rows[8] = (8, [float("-inf"), *rows[8][1][1:]], 0, None, None)
    rows[11] = (11, rows[11][1][: dims // 2], 0, None, None)
    return rows


def brute_force(rows: list[tuple], every: int, window: tuple[int, int] = (30, 90)) -> list[tuple]:
    whole = {}
    for i, v, label, *_ in rows:
        if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = label, [math.floor(256 * float(np.float32(x))) for x in v]
    out = []
    for a, (label, v) in whole.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items() if i != a)
        for p, i, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and window[0] * -p <= 100 * -s[0] <= window[1] * -p]
            out += [(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits[:10], 1)]
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", (70, 90))  # several blocks
    for n, dims, span in ((400, 40, 0.4), (120, 3, 0.4), (60, 20, 1e5)):
        rows = odd_vectors(n, dims, span)
        got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
        want = brute_force(rows, 10)
        assert want and sorted(map(tuple, got.collect())) == want


def test_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
