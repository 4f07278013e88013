"""The corpus pipeline keeps clean documents and acts on each stage's findings."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages(spark, tmp_path):
    clean = [(i, prose(i, 120)) for i in range(20)]
    item = prose(77, 30)
    rows = clean + [(20, clean[0][1]), (21, "too short"), (22, f"{prose(22, 90)} {item} {prose(23, 90)}"), (1, clean[1][1])]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed if r.piece == 0) == list(range(20))
    kept = docs
    for _, apply in corpus_pipeline.STAGES[:-1]:
        kept = apply(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
