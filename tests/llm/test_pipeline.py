"""The corpus pipeline stage by stage."""

from __future__ import annotations

import corpus_pipeline
from rankfeat.llm.storage import read_table


def test_stages_take_effect(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    counts = [docs.count()]
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.saved(stage(spark, docs, sf_small), "test")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] > counts[3] > 0
    assert counts[4] != counts[3]
    assert docs.filter("n_chars != char_length(text)").count() == 0
    encoded = corpus_pipeline.encode(spark, docs, sf_small)
    assert encoded.count() == counts[4] and encoded.filter("n_tokens = 0 or n_tokens is null").count() == 0


def test_odd_rows_pass(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
