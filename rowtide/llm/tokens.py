"""Token ids of texts under a public byte-level vocabulary."""

from __future__ import annotations

import base64
import os
import re
from functools import cache, cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the vocabulary's texts are split before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A word with the space before it, or another single white-space character.
#: No token crosses such a piece's edge unless white space is doubled.
PIECE = re.compile(r" ?\S+|\s")
DOUBLED = re.compile(r"\s\s")
#: Special tokens have ids of their own, and the libraries disagree on whether these characters are white space.
ODD = re.compile(r"<\||[\x1c-\x1f\x85]")
#: Pieces whose ids are remembered by one Python worker.
REMEMBERED = 400_000


class Encoder:
    """Token ids as little-endian unsigned 32-bit integers, with the ids of words remembered.

    ``ranks_path`` names a file of byte-pair ranks.  The tokenizer's own file, with
    the same name and ``.json``, lies beside it and encodes texts with special
    tokens or odd control characters.
    """

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self._lengths[rank] = len(token)
        self._known: dict[str, bytes] = {}
        self._tokenizer_path = f"{os.path.splitext(ranks_path)[0]}.json"

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_file(self._tokenizer_path)

    def _ids(self, text: str) -> np.ndarray:
        if ODD.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self._encoding.encode_ordinary(text), "<u4")

    def _learn(self, pieces: list[str], between: str) -> None:
        """Encode many pieces as one text and cut its ids at their edges."""
        ids = self._ids(between.join(pieces))
        ends = np.cumsum(self._lengths[ids])
        sizes = np.array([len(p.encode()) for p in pieces], np.int64)
        stops = np.cumsum(sizes + len(between)) - len(between)
        first = np.searchsorted(ends, stops - sizes, "right").tolist()
        last = (np.searchsorted(ends, stops, "left") + 1).tolist()
        data = ids.tobytes()
        self._known.update((p, data[4 * a : 4 * b]) for p, a, b in zip(pieces, first, last))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; NULL has none."""
        pieces = [None if not t or DOUBLED.search(t) or ODD.search(t) else PIECE.findall(t) for t in texts]
        new = set().union(*filter(None, pieces)).difference(self._known)
        if len(self._known) + len(new) > REMEMBERED:
            self._known.clear()
            new = set().union(*filter(None, pieces))
        spaced = [p for p in new if p[0] == " "]
        if spaced:
            self._learn(spaced, "")
        if bare := [p for p in new if p[0] != " " and not p.isspace()]:
            self._learn(bare, "\n")
        self._known.update((p, self._ids(p).tobytes()) for p in new if p.isspace())
        known = self._known.__getitem__
        return [
            b"".join(map(known, own)) if own else self._ids(t).tobytes() if t else b"" for t, own in zip(texts, pieces)
        ]


@cache
def encoder(ranks_path: str) -> Encoder:
    """One encoder for each file and Python worker."""
    return Encoder(ranks_path)
