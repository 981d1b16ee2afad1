"""Operators and pipeline stages leave columns alone, whatever they are called."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rankfeat.llm import infilling, lines, mixing, near_duplicates
from rankfeat.llm.columns import free_names, quoted
from rankfeat.llm.storage import read_table

NAMES = ["_id", "_hash", "_size", "_copies", "_doc_id", "_starts", "a.b", "Size", "copies", "gone_id", "cut_id", "text_hash", "node", "first", "x`y"]


def named(docs):
    return docs.select("*", *[F.concat(F.lit(f"{n} "), F.col("doc_id").cast("string")).alias(n) for n in NAMES])


def assert_kept(out):
    rows = out.select("doc_id", *map(quoted, NAMES)).limit(50).collect()
    assert rows
    for row in rows:
        assert list(row)[1:] == [None if row[0] is None else f"{n} {row[0]}" for n in NAMES]


@pytest.mark.parametrize("apply", [
    mixing.mixed_documents, lines.without_repeated_lines, near_duplicates.without_near_duplicates, infilling.with_infilling,
], ids=lambda f: f.__name__)
def test_operators(spark, sf_tiny, apply):
    assert_kept(apply(named(read_table(spark, sf_tiny, "documents"))))


def test_replaced_columns(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc", "k")], "doc_id long, text string, N_LINES string")
    assert lines.without_repeated_lines(docs).columns == ["doc_id", "text", "n_lines", "n_removed_lines"]


def test_pipeline_stages(spark, sf_tiny):
    docs = named(read_table(spark, sf_tiny, "documents"))
    for _, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, sf_tiny)
        assert out.columns == docs.columns
        assert_kept(out)
    assert corpus_pipeline.encode(spark, docs, sf_tiny).count() == docs.count()


def test_free_names():
    assert free_names(["a", "_A", "b"], "a", "b", "c", "c") == ["__a", "_b", "c", "_c"]
