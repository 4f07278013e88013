"""Repairs of conversations against a search through all edits.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from rowtide.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string, audit string, place int"


def searched(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cheapest cost and first edits for ``(initial, fault)`` turns, trying every edit at every turn."""

    @cache
    def best(i: int, roles: str, inserted: int) -> tuple[int, str]:
        ways = []
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            ways.append((0, ""))
        if inserted < 3:
            for r in "ua":
                ways.append((2, "I", i, roles + r, inserted + 1))
        if i < len(turns):
            initial, fault = turns[i]
            ways.append((3, "D", i + 1, roles, 0))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                ways.append((more, "K", i + 1, roles + initial, 0))
                ways += [(2 + more, "R", i + 1, roles + r, 0) for r in "ua"]
        out = []
        for way in ways:
            if len(way) == 2:
                out.append(way)
            elif re.fullmatch("s?(ua)*u?", way[3]):
                # Only whose turn is next matters for what follows.
                rest = best(way[2], re.sub("(ua)+(?=ua)", "", way[3]), way[4])
                out.append((way[0] + rest[0], way[1] + rest[1]))
        return min(out, default=(10**9, ""))

    return best(0, "", 0)


def faults(rows: list[tuple]) -> list[tuple[str, str]]:
    seen, out = set(), []
    for _, role, text in rows:
        ends = text.rstrip(" \t\n\x0b\f\r")[-1:]
        fault = "blank" if not ends else "duplicate" if (role, text) in seen else "truncated" if ends not in ".!?" else ""
        seen.add((role, text))
        out.append((role[:1] or "-", fault))  # no role fits nowhere
    return out


def repaired(rows: list[tuple], audit: str) -> str:
    out, rows = [], iter(rows)
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(rows)
        due = "assistant" if out and out[-1][0][0] == "u" else "user"
        if edit != "D":
            out.append((role if edit == "K" else due, text))
    return "\n".join(f"{r}:{t}" for r, t in out)


def odd_conversations() -> list[tuple]:
    r = random.Random(3)
    rows = []
    for conv in range(300):
        for turn in range(r.randrange(1, 12)):
            role = r.choice(["user", "assistant", "user", "assistant", "system", "tool", "", "umpire"])
            text = r.choice(["Yes.", "No", "Why?", " ", "", "Well!\n", f"Turn {turn}.", f"Cut {turn}", "é."])
            rows.append((conv, r.choice([turn, turn, turn * 2, None]), role, text, "x", 1))
    rows += [(400, t, ("user", "assistant")[t % 2], f"Line {t}.", None, None) for t in range(9000) if t % 1000 != 7]
    return rows + [(401, None, None, None, None, None), (None, 1, "user", "Hi.", None, None)]


def test_repairs_equal_search_and_digests_equal_repaired_text(spark):
    rows = odd_conversations()
    turns = c.ordered_turns(spark.createDataFrame(rows, SCHEMA))
    repairs = c.diagnose(turns)
    got = {r.conv_id: r for r in repairs.collect()}
    digests = dict(map(tuple, c.digests(c.repaired_turns(turns, repairs)).collect()))
    convs = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            convs.setdefault(conv, []).append((turn, role or "", text or ""))
    assert set(got) == set(convs)
    for conv, turns in convs.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        found, r = faults(turns), got[conv]
        numbers = {t for t, *_ in turns if t is not None}
        initials = [i for i, _ in found]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [r.blank, r.duplicate, r.truncated] == [sum(f == k for _, f in found) for k in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        if len(turns) < 100:
            assert (r.cost, r.audit) == searched(found), (conv, found)
        text = repaired(turns, r.audit)
        assert digests.get(conv, hashlib.sha256().hexdigest()) == hashlib.sha256(text.encode()).hexdigest()
    # One missing turn costs an inserted one, or an edit of as little.
    assert got[400].cost == 2 * 9 and got[400].gaps == 9


def test_rules_change_no_result():
    r = random.Random(8)
    strings = ["".join(r.choice("suaoSUAO0123uauaua") for _ in range(r.randrange(0, 30))) for _ in range(400)] + ["u" * 37]
    together = c.cheapest_repairs(strings)
    assert together == [c.cheapest_repairs([s])[0] for s in strings]


def test_no_conversations(spark):
    turns = c.ordered_turns(spark.createDataFrame([], SCHEMA))
    repairs = c.diagnose(turns)
    assert repairs.count() == 0 and c.digests(c.repaired_turns(turns, repairs)).count() == 0
