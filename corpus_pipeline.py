"""From raw documents to packed training sequences, one written table after another.

``run`` applies ``STAGES`` in order.  Each stage takes the documents that the one
before it kept, and all but the last return them with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rowtide.llm import decontaminate, near_duplicates, packing, passages, quality
from rowtide.llm.staging import chosen, stage
from rowtide.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or are unlike their language and source."""
    return chosen(docs, quality.judge(docs).where("kept"))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of each document."""
    kept = near_duplicates.near_duplicates(docs).where("kept")
    return chosen(docs, kept).dropDuplicates(["doc_id", "text"])


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too; where given, ``n_chars`` follows."""
    cut = passages.without_passages(docs, stage(passages.shared_passages(docs), "passages"))
    return cut.selectExpr(*("bigint(char_length(text)) AS n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns))


def benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold text of a benchmark item."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return chosen(docs, decontaminate.contamination(docs, benchmark).where("n_hit = 0"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2,048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_groups),
    ("repeated passages", repeated_passages),
    ("benchmark text", benchmark_text),
    ("training sequences", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed training sequences of the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
