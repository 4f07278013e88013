"""Jobs over the text tables of a folder: ``documents``, ``pages``, ``labels``, ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import decontaminate, lengths, licenses, packing, pages, passages, quality, sharding
from rowtide.llm import near_duplicates as near
from rowtide.llm import personal_data as pii
from rowtide.llm import toxicity
from rowtide.llm.staging import stage
from rowtide.sources.tables import table_path


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and the one document each group keeps."""
    return near.near_duplicates(_read(spark, tables_dir, "documents"))


def _ranks(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Which training sequence of 2,048 tokens holds each piece of each document, and where.

    ``tokenizers`` is the folder of vocabulary files, by default ``$TOKENIZER_DIR``.
    """
    pieces = packing.pack_documents(_read(spark, tables_dir, "documents"), _ranks(tokenizers), keep_ids=False)
    return pieces.drop("ids")


def token_lengths(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Documents by number of tokens, with the tokens that each context limit keeps and cuts."""
    return lengths.length_histogram(_read(spark, tables_dir, "documents"), _ranks(tokenizers))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is text of benchmark items, and a digest of which items."""
    found = decontaminate.contamination(*(_read(spark, tables_dir, t) for t in ("documents", "benchmark")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards of near equal size over all documents, in order of ``doc_id``."""
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shard_by_size(docs, "doc_id", "size", 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document, and whether it is like enough to its language and source to be kept."""
    return quality.judge(_read(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents name or quote, with the sentences that say so."""
    return licenses.license_spans(_read(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones."""
    return toxicity.toxicity(*(_read(spark, tables_dir, t) for t in ("documents", "labels")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, and its length in characters."""
    return pages.main_text(_read(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share, each with the document that has it first.

    That document has rows of its own, with itself as ``first_id``.
    """
    shared = passages.shared_passages(_read(spark, tables_dir, "documents")).drop("text_key", "first_key")
    shared = stage(shared, "passages")
    first = shared.groupBy("first_id", "first_start", "first_stop").agg(F.max("shared").alias("shared"))
    own = first.selectExpr(
        "first_id AS doc_id", "first_start AS start", "first_stop AS stop", "first_id", "first_start", "first_stop", "shared"
    )
    return shared.union(own)


BASE_KINDS = ("email", "ip", "card", "phone")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and secrets in every document: counts of four common kinds, and where all spans lie.

    ``base_sha256`` is a digest of the spans of those four kinds.
    """
    found = pii.personal_data(_read(spark, tables_dir, "documents"))

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(F.expr(f"bigint(size(filter(spans, s -> s.kind = '{k}')))").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
