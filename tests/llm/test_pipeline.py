"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import corpus_pipeline


def test_unlabelled_documents_with_letters_stay(spark, tmp_path):
    rows = [(i, f"some words {i}", None) for i in range(20)] + [(20, None, None), (21, "12 !", None), (22, "\u4e2d\u6587", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    left = corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()
    assert {row.doc_id for row in left} == {*range(20), 22}


def test_copies_and_passages_go_whatever_their_id(spark, tmp_path):
    same, other, passage = (" ".join(f"{x}{k}" for k in range(30)) for x in ("same", "other", "passage"))
    rows = [(5, same), (5, same), (3, same), (None, same), (None, other), (None, other), (7, passage), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = corpus_pipeline.not_in_benchmark(spark, docs, str(tmp_path))
    assert sorted(row.text for row in left.collect()) == sorted([same] * 4 + [other] * 2)
    assert {tuple(row) for row in corpus_pipeline.one_of_each(spark, left, str(tmp_path)).collect()} == {(3, same), (None, other)}
