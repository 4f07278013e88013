"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

A logistic model on the presence of words minimises the non-negative
positive-unlabelled risk: the loss of calling unlabelled texts clean, less what
the toxic ones among them would cost by the class prior, and never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.words import NOT_ALPHANUMERIC, Words, mix, text_blocks

#: Most confirmed and unlabelled texts, and most words, that a model is fitted on.
POSITIVE, UNLABELLED, FEATURES = 5_000, 15_000, 2_000


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words of each text, and where each text's begin."""
    own = [np.unique(words.hashes[a:b]) for a, b in zip(words.first, words.first[1:])]
    return np.concatenate([*own, np.empty(0, np.uint64)]), np.cumsum([0, *map(len, own)])


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in text_blocks(batch.column("text")):
            words, first = _distinct(Words(data, offsets, NOT_ALPHANUMERIC))
            sets = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(words.view(np.int64)))
            yield pa.RecordBatch.from_arrays([sets], names=["words"])


def _draw(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` of the rows, or all if there are fewer, spread evenly by ``doc_id``."""
    n = rows.count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30))
    return rows.where(draw * n < 0.95 * most * (1 << 30))


def _sets_of(texts: DataFrame, most: int) -> list[np.ndarray]:
    """The word sets of the texts, never more than ``most``."""
    table = texts.select("text").mapInArrow(_word_sets, "words array<long>").limit(most).toArrow()
    return [x.values.to_numpy().view(np.uint64) for x in table["words"]]


def _unlike(sets: list[np.ndarray]) -> list[np.ndarray]:
    """``sets`` without most near copies, whose common words would look telling.

    Sets with the same six least hashes, each under a scrambling of its own, count once.
    """
    seen = {tuple(int(mix(x ^ np.uint64(salt)).min()) for salt in range(6)): x for x in sets if len(x)}
    return [*seen.values(), *(x for x in sets if not len(x))]


def fit(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, features: int = FEATURES, steps: int = 600
) -> tuple[np.ndarray, np.ndarray, float]:
    """Words (sorted), their weights, and the intercept, of the least non-negative risk."""
    prior = min(max(prior, 0.001), 0.5)
    positive, unlabelled = _unlike(positive), _unlike(unlabelled)
    n_p, n_u = max(len(positive), 1), max(len(unlabelled), 1)
    rows = positive + unlabelled
    owner = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    words, place = np.unique(np.concatenate([*rows, np.empty(0, np.uint64)]), return_inverse=True)
    in_p = np.bincount(place[owner < len(positive)], minlength=len(words))
    in_u = np.bincount(place[owner >= len(positive)], minlength=len(words))
    share = (in_u + in_p + 1) / (n_u + n_p + 2)
    # How far a word's share among the toxic texts is from that among the others, in standard errors.
    apart = np.abs(in_p / n_p - in_u / n_u) / np.sqrt(share * (1 - share) * (1 / n_p + 1 / n_u))
    chosen = np.sort(np.argsort(-apart, kind="stable")[:features])
    chosen = chosen[apart[chosen] > 5]
    x = np.zeros((len(rows), len(chosen)), np.float32)
    column = np.full(len(words), -1)
    column[chosen] = np.arange(len(chosen))
    used = column[place] >= 0
    x[owner[used], column[place[used]]] = 1

    weights, bias = np.zeros(len(chosen)), float(np.log(prior / (1 - prior)))
    moments = np.zeros((2, len(chosen) + 1))
    is_p = np.arange(len(rows)) < len(positive)
    for step in range(1, steps + 1):
        z = x @ weights + bias
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, z)
        clean_risk = as_clean[~is_p].sum() / n_u - prior * as_clean[is_p].sum() / n_p
        if clean_risk >= 0:
            slope = np.where(is_p, -prior / n_p, p / n_u)
        else:  # step back from a negative risk of the clean class
            slope = np.where(is_p, prior * p / n_p, -p / n_u)
        grad = np.append(x.T @ slope + 1e-5 * weights, slope.sum())
        moments = np.array([[0.9], [0.99]]) * moments + np.array([[0.1], [0.01]]) * np.array([grad, grad**2])
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return words[chosen], weights, float(bias)


def _scores(words: np.ndarray, weights: np.ndarray, bias: float):
    hashed = np.zeros(1 << 16, bool)
    hashed[words >> np.uint64(48)] = True

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text")):
                own = Words(data, offsets, NOT_ALPHANUMERIC)
                z = np.full(len(offsets) - 1, bias)
                at = np.flatnonzero(hashed[own.hashes >> np.uint64(48)])
                which = np.searchsorted(words, own.hashes[at])
                which[which == len(words)] = 0
                ok = words[which] == own.hashes[at] if len(words) else np.zeros(len(at), bool)
                text = np.searchsorted(own.first, at[ok], "right") - 1
                pairs = np.unique(text * max(len(words), 1) + which[ok])
                text, word = np.divmod(pairs, max(len(words), 1))
                np.add.at(z, text, weights[word])
                score = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(z)), pa.array(score)], names=["doc_id", "score"]
                )

    return scores


def toxicity(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.7,
    most_toxic: int = POSITIVE,
    most_unlabelled: int = UNLABELLED,
    most_words: int = FEATURES,
) -> DataFrame:
    """A toxicity score from 0 to 1 for every document.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic`` (1 for confirmed toxic; NULL is no label); other columns are
    ignored.  Labels of a third of all ids, by ``crc32`` of the id, are held out.
    The others' toxic texts are the confirmed examples, and their toxic share is
    the class prior; all texts not held out are the unlabelled ones.  The model
    is fitted on samples of at most ``most_toxic`` and ``most_unlabelled`` texts
    and looks at the ``most_words`` most telling words.  A NULL text has no words; a
    text without words gets the intercept's score.  Without any confirmed
    example every text scores below ``threshold``.  Returns ``doc_id``,
    ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on) for each
    row of ``docs``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 3 == 1
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "toxic")
    known = known.where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    # The ids are drawn before they meet the texts, so no text is shuffled.
    toxic_ids = F.broadcast(_draw(known.where("toxic = 1").select("doc_id"), most_toxic).limit(most_toxic))
    positive = _sets_of(docs.join(toxic_ids, "doc_id", "left_semi"), most_toxic)
    model = fit(positive, _sets_of(_draw(docs.where(~held_out), most_unlabelled), most_unlabelled), prior, most_words)
    return docs.mapInArrow(_scores(*model), "doc_id long, score double").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
