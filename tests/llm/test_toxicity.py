"""Toxic documents are found from few labels and without looking at the fold that is held out."""

from __future__ import annotations

import os
import zlib

from dassflow.llm.queries import toxicity
from tests.conftest import data_dir


def test_few_labels_find_most_held_out_toxic_documents(spark):
    base = data_dir("sf0.01")
    labels = spark.read.parquet(os.path.join(base, "labels.parquet"))
    scored = toxicity(spark, base)
    assert [f.dataType.simpleString() for f in scored.schema] == ["bigint", "boolean", "double", "int"]
    rows = scored.join(labels, "doc_id", "left").collect()
    assert all(row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) and row.predicted == (row.score >= 0.7) for row in rows)
    toxic, clean = ([row.predicted for row in rows if row.held_out and row.toxic == x] for x in (1, 0))
    assert sum(toxic) > 0.6 * len(toxic) and sum(clean) < 0.03 * len(clean)
