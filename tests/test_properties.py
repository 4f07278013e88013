"""Property tests against plain-Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T
from rowtide.operators.sequence import number_within_keys

MAX_KEY = 1000
WS = " \t\n\r\f\v"


def python_rule(ids):
    """The key-list rule written directly in Python."""
    if ids is None:
        return None, "type"
    tokens = ids.split(",")
    if not (1 <= len(tokens) <= 100) or not all(re.fullmatch(r"[ \t\n\r\f\v]*[0-9]+[ \t\n\r\f\v]*", t) for t in tokens):
        return None, "format"
    values = [int(t.strip(WS)) for t in tokens]
    if not all(1 <= v <= MAX_KEY for v in values):
        return None, "range"
    return sorted(set(values)), None


# Made-up request strings: numbers with padding, junk characters and separators.
token = st.one_of(
    st.integers(0, 1200).map(str),
    st.integers(0, 50).map(lambda v: f"00{v}"),
    st.text(alphabet="0123456789 \t\n-+x,;１", max_size=6),
    st.integers(10**18, 10**21).map(str),
)
id_lists = st.one_of(
    st.none(),
    st.lists(token, min_size=0, max_size=6).map(",".join),
    st.lists(st.integers(1, 9).map(str), min_size=99, max_size=102).map(",".join),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 10**6)), min_size=1, max_size=300, unique_by=lambda r: r[1]),
    st.integers(1, 6),
)
def test_numbering_matches_python(spark, rows, parts):
    df = spark.createDataFrame(rows, "k long, v long")
    out = number_within_keys(df, ["k"], [F.col("v").asc()], "seq", partitions=parts).collect()
    got = {(r["k"], r["v"]): r["seq"] for r in out}
    want = {}
    for k in {r[0] for r in rows}:
        for i, v in enumerate(sorted(v for kk, v in rows if kk == k), start=1):
            want[(k, v)] = i
    assert got == want
