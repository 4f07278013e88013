"""Personal data against plain patterns tried at every character, on made-up numbers and addresses."""

from __future__ import annotations

import hashlib
import random
import re
import time

from rowtide.llm import personal_data as pii
from rowtide.llm import queries

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def checksum(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (2 if i % 2 else 1)
        total += d // 10 + d % 10
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    out = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 12 <= len(digits) <= 19 and checksum(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if ok:
                out.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(out)]


def made_up_texts() -> list[str]:
    r = random.Random(5)
    pieces = ["a@b.c", "@", ".", "_x", "1.2.3.4", "256.1.1.1", "0001.2.3.4", "+1 (212) 555-0100", "+", "-", " ", "é",
              "4111 1111 1111 1111", "4111111111111112", "7", "...", "x@y", "@z.w", "12.", "\n", "٣"]
    return ["".join(r.choice(pieces) for _ in range(r.randrange(1, 25))) for _ in range(3000)]


def test_common_kinds_equal_plain_patterns():
    scorers = pii._scorers(pii.KINDS[:4])
    for text in made_up_texts():
        assert [(s["kind"], s["start"], s["end"]) for s in pii.find_spans(text, scorers)] == plain_spans(text), text


def test_checksums_and_context_decide(spark):
    rows = [
        (1, "My IBAN is GB82 WEST 1234 5698 7654 32."),
        (2, "My IBAN is GB83 WEST 1234 5698 7654 32."),
        (3, "Her SSN: 212-09-9999"),
        (4, "Part number 212-09-9999"),
        (5, 'token = "' + "0123456789abcdef" * 2 + '"'),
        (6, "commit " + "0123456789abcdef" * 2),
    ]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [("iban", 11, 38)], 2: [], 3: [("ssn", 9, 20)], 4: [], 5: [("secret", 9, 41)], 6: []}


def test_job_over_odd_documents(spark, odd_rows, no_docs, tmp_path):
    texts = [*odd_rows, (20, "write to é.b@c.de or +44 20 7946 0000", None, None, None, None)]
    spark.createDataFrame(texts, no_docs.schema).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.personal_data(spark, str(tmp_path)).collect()
    want = []
    for doc_id, text, *_ in texts:
        base = plain_spans(text or "")
        counts = tuple(sum(s[0] == k for s in base) for k in PLAIN)
        want.append((doc_id, *counts, hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in base).encode()).hexdigest()))
    assert sorted(map(repr, (tuple(r)[:6] for r in rows))) == sorted(map(repr, want))
    assert pii.personal_data(no_docs).count() == 0


def test_time_is_linear_in_hostile_texts():
    scorers = pii._scorers(pii.KINDS)
    begin = time.monotonic()
    for unit in ("a", "1", "@", "a@", "1.", "+1 ", "+1", "a.", "GB82 ", "1-"):
        pii.find_spans(unit * (600_000 // len(unit)), scorers)
    assert time.monotonic() - begin < 30
