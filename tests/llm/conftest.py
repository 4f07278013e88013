"""Small made-up documents with odd rows, shared by the text tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, record string, node long"
WORDS = [a + b + c for a in ("ba", "do", "ki", "lu", "me") for b in ("r", "st", "n", "v") for c in ("a", "en", "ol", "ix", "um")]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    """NULLs in every column, empty and long texts, ties, repeated rows and repeated ids."""
    base = [
        (1, prose(1, 120)), (2, prose(2, 200)), (2, prose(2, 200)), (2, prose(3, 60)), (3, prose(1, 120)),
        (4, prose(1, 120) + " " + prose(9, 3)), (5, ""), (6, None), (None, prose(4, 80)), (None, None), (7, " \n\t "),
        (8, "one two"), (9, "ONE  two"), (10, prose(5, 30_000)), (11, "x" * 100_000), (12, "é|ü " * 70),
    ]
    rows = [(i, t, "en", "web", "clash", 7) for i, t in base]
    return rows + [(13, prose(6, 90), None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
