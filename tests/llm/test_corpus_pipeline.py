"""The stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_operators import DOCS, odd_docs


def test_stages_keep_clean_texts_and_one_of_each_group(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.columns == ["doc_id", "lang", "source", "ids", "n_tokens", "decodes_to_text"]
    rows = tokens.collect()
    kept = {r.doc_id for r in rows}
    assert all(r.decodes_to_text and len(r.ids) == r.n_tokens for r in rows)
    assert not kept & {0, 1, 2, 3}, "texts without a letter have no language"
    assert not kept & {10, 11, 12}, "copies of document 9"


def test_stages_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
