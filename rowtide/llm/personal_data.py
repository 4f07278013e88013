"""Personal data and secrets in texts: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"

#: Characters of an address before its "@".
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")

#: Characters before and after a span in which a context word counts.
NEAR = 40


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Looks back from each "@": trying a pattern at every character would be quadratic in a long word.
    low, at = 0, text.find("@")
    while at >= 0:
        start = low + len(text[low:at].rstrip(LOCAL))
        found = DOMAIN.match(text, at + 1) if start < at else None
        low = found.end() if found else at + 1
        if found:
            yield start, low
        at = text.find("@", low)


def _matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text))


def _digits(found: str) -> list[int]:
    return [ord(c) - 48 for c in found if "0" <= c <= "9"]


def luhn(found: str) -> bool:
    """Whether the digits pass the Luhn check: every second one from the right doubled, the sum divisible by ten."""
    digits = _digits(found)[::-1]
    return (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def mod_97(found: str) -> bool:
    """Whether an account number's letters and digits, with the first four moved last, leave 1 when divided by 97."""
    code = "".join(c for c in found if c.isalnum())
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _byte_parts(found: str) -> bool:
    return all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in found.split(".")))


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: what proposes a span, what confirms it, and which words nearby speak for it.

    ``score`` is that of a confirmed span; a context word adds ``CONTEXT``.
    """

    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context: str


CONTEXT = 0.3
#: Spans below this score are not reported.
ENOUGH = 0.5

#: In the order in which spans with the same start are listed.  The first four are certain enough without context.
KINDS = (
    Kind("email", _emails, lambda s: True, 0.7, r"e-?mail|contact|courriel|correo"),
    Kind("ip", _matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _byte_parts, 0.5, r"ip|host|server|address|adresse"),
    Kind(
        "card",
        _matches(r"[0-9](?:[ -]?[0-9])+"),
        lambda s: 12 <= len(_digits(s)) <= 19 and luhn(s),
        0.6,
        r"card|visa|mastercard|carte|karte|tarjeta",
    ),
    Kind(
        "phone",
        _matches(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda s: 9 <= len(_digits(s)) <= 15,
        0.6,
        r"phone|call|tel|mobile|fax|t[ée]l[ée]phone|telefon|tel[ée]fono",
    ),
    Kind(
        "iban",
        _matches(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
        mod_97,
        0.7,
        r"iban|account|compte|konto|cuenta",
    ),
    Kind(
        "ssn",
        _matches(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"),
        lambda s: True,
        0.3,
        r"ssn|social security",
    ),
    Kind(
        "secret",
        _matches(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,128}(?![A-Za-z0-9+/_-])"),
        lambda s: any(c.isdigit() for c in s) and any(c.isalpha() for c in s),
        0.3,
        r"token|secret|password|passwd|api[ _-]?key|credential",
    ),
)


def _scorers(kinds: tuple[Kind, ...]) -> list[tuple[Kind, re.Pattern]]:
    return [(k, re.compile(rf"(?<![^\W_])(?:{k.context})(?![^\W_])", re.IGNORECASE)) for k in kinds]


def find_spans(text: str, scorers: list[tuple[Kind, re.Pattern]]) -> list[dict]:
    """The reported spans of one text, by start and then by kind."""
    spans = []
    for order, (kind, context) in enumerate(scorers):
        for start, end in kind.propose(text):
            if not kind.confirm(text[start:end]):
                continue
            near = context.search(text[max(0, start - NEAR) : start]) or context.search(text[end : end + NEAR])
            score = round(kind.score + (CONTEXT if near else 0), 2)
            if score >= ENOUGH:
                spans.append((start, order, {"kind": kind.name, "start": start, "end": end, "score": score}))
    spans.sort(key=lambda s: s[:2])
    return [s for *_, s in spans]


def personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Every span of personal data in every text: ``doc_id`` and ``spans`` (kind, start, end, score).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and
    repeated rows give repeated results.  Positions count characters, the end
    excluded.  Spans of one kind never overlap, spans of two kinds may.  A NULL
    or empty text has no spans.  Time is linear in a text's length.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorers = _scorers(kinds)
        for batch in batches:
            found = [find_spans(t, scorers) if t else [] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, spans)], ["doc_id", "spans"])

    spans = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
    )
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scan, f"doc_id long, spans {SPANS}")
