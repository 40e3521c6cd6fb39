"""The corpus pipeline on the smallest tables and on odd ones."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_stages_keep_columns_and_pack_what_is_left(spark, request, folder):
    source = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{source}/documents.parquet")
    rows, left = docs.count(), docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.saved(stage(spark, left, source), "test")
        assert left.columns == docs.columns
    packed = corpus_pipeline.STAGES[-1][1](spark, left, source)
    assert 0.5 * rows < left.count() < rows
    assert packed.select("doc_id").distinct().count() == left.select("doc_id").distinct().count()
