"""Document quality rules whose thresholds follow each language and source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.staging import stage

SPACE = r"[\t-\r ]"
#: Measures of a document, with the least spread that a threshold allows above or below the middle half.
MEASURES = {
    "chars_per_word": ("word_chars / n_words", 3.0),
    "symbols_per_word": ("n_symbols / n_words", 0.15),
    "repeated_lines": ("n_dup_lines / n_lines", 0.5),
    "repeated_words": ("n_repeat_words / n_words", 0.3),
}
#: A document fails beyond so many times the middle half's spread.
REACH = 4.0
#: Documents of a group that weigh as much in its thresholds as those of the wider group do.
WEIGHT = 200


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` (columns ``record`` and ``text``) with counts of words, symbols, lines and repeats."""
    docs = docs.select(
        "record",
        F.split(F.regexp_replace("text", f"^{SPACE}+|{SPACE}+$", ""), f"{SPACE}+").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\t-\r ]")).alias("lines"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).alias("n_symbols"),
    )
    docs = docs.select(
        "record",
        "n_symbols",
        F.expr("if(words[0] = '', 0, size(words))").alias("n_words"),
        F.char_length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.expr(
            "slice(transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))),"
            " 1, greatest(size(words) - 2, 0))"
        ).alias("windows"),
    )
    # Windows next to an equal one in sorted order occur more than once.
    docs = docs.withColumn(
        "windows",
        F.expr(
            "if(size(array_distinct(windows)) = size(windows), array(),"
            " sort_array(transform(windows, (h, i) -> struct(h, i))))"
        ),
    )
    docs = docs.withColumn(
        "repeats",
        F.expr(
            "sort_array(filter(transform(windows, (w, j) ->"
            " if(w.h = get(windows, j - 1).h OR w.h = get(windows, j + 1).h, w.i, null)), i -> i IS NOT NULL))"
        ),
    )
    n_repeat = "aggregate(transform(repeats, (i, j) -> least(3, coalesce(get(repeats, j + 1), i + 3) - i)), 0, (a, b) -> a + b)"
    counts = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")
    return docs.select(
        "record", *(F.col(c).cast("long").alias(c) for c in counts), F.expr(n_repeat).cast("long").alias("n_repeat_words")
    )


def thresholds(counts: DataFrame) -> DataFrame:
    """The range of each measure that documents of one ``lang`` and ``source`` may have.

    Each pair is summarised by one quantile sketch for each measure.  Sketches
    of a language's sources merge into the language's, and those into the
    corpus's.  A group's thresholds are drawn towards those of the wider group,
    the more so the fewer documents it has.
    """
    sketches = stage(
        counts.where("n_words > 0")
        .groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(F.expr(how).cast("double")).alias(m) for m, (how, _) in MEASURES.items())),
        "quantile-sketches",
    )

    def fences(groups: DataFrame, *by: str) -> DataFrame:
        out = []
        for m, (_, least) in MEASURES.items():
            low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75))
            reach = F.greatest(REACH * (high - low), F.lit(least))
            out += [(low - reach).alias(f"{m}_from"), (high + reach).alias(f"{m}_to")]
        return groups.select(*by, "n", F.struct(*out).alias("fences"))

    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]
    langs = fences(sketches.groupBy("lang").agg(*merged), "lang").selectExpr("lang AS l", "n AS n_l", "fences AS by_lang")
    corpus = fences(sketches.groupBy(F.lit("corpus")).agg(*merged)).selectExpr("fences AS by_corpus")
    found = fences(sketches, "lang", "source").join(langs, F.expr("lang <=> l"), "left").crossJoin(F.broadcast(corpus))

    def drawn(own: str, n: str, wider: str) -> str:
        ends = (f"{m}_{end}" for m in MEASURES for end in ("from", "to"))
        return f"struct({', '.join(f'({n} * {own}.{e} + {WEIGHT} * {wider}.{e}) / ({n} + {WEIGHT}) AS {e}' for e in ends)})"

    found = found.withColumn("by_lang", F.expr(drawn("by_lang", "n_l", "by_corpus")))
    return found.select("lang", "source", F.expr(drawn("fences", "n", "by_lang")).alias("fences"))


def judge(docs: DataFrame) -> DataFrame:
    """Counts of every document and whether it is kept.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; NULL languages
    and sources are a group of their own, a NULL text has no words, and other
    columns are ignored.  A document fails the base rule (``base_failed``) with
    fewer than 50 words, or if over half of its words lie in three-word windows
    that it repeats.  It is ``kept`` if it passes and all its measures lie in
    the range that its language and source set.  One row for each row of
    ``docs``, with ``text_key`` (``xxhash64`` of the text) to find it again.
    """
    record = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), "lang", "source", F.xxhash64(F.col("text").cast("string")).alias("text_key")
    )
    docs = docs.select(record.alias("record"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts = stage(text_counts(docs).select("record.*", *(c for c in COUNTS), "n_lines"), "text-counts")
    limits = stage(thresholds(counts), "thresholds").selectExpr("lang AS l", "source AS s", "fences")
    judged = counts.join(limits, F.expr("lang <=> l AND source <=> s"), "left")
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    within = " AND ".join(f"{how} BETWEEN fences.{m}_from AND fences.{m}_to" for m, (how, _) in MEASURES.items())
    return judged.select(
        "doc_id",
        *COUNTS,
        failed.alias("base_failed"),
        F.when(failed, False).otherwise(F.expr(within)).alias("kept"),
        "text_key",
    )


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
