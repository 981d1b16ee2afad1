"""The quality model: accuracy on held-out labels, and odd rows."""

from __future__ import annotations

import numpy as np

from rankfeat.llm import quality
from rankfeat.llm.storage import read_table


def test_held_out_accuracy(spark, sf_small):
    labels = read_table(spark, sf_small, "labels")
    out = quality.score_documents(spark, sf_small).join(labels, "doc_id").filter("held_out").toPandas()
    good, bad = (out.loc[out.quality == q, "score"].to_numpy() for q in (1, 0))
    assert np.mean(good[:, None] > bad[None]) > 0.97
    assert (out.predicted == out.quality).mean() > 0.95


def test_accepted_rows_keep_their_columns(spark, sf_small):
    docs, labels = (read_table(spark, sf_small, name) for name in ("documents", "labels"))
    kept = quality.accepted_documents(docs, labels)
    predicted = quality.quality_scores(docs, labels).filter("predicted = 1")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == sorted(r.doc_id for r in predicted.collect())


def test_interaction_is_learned():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.AdditiveModel.fit(x[:3000], y[:3000])
    assert np.mean((model.score(x[3000:]) > 0.5) == y[3000:]) > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 3), (1, None, 3), (None, "", 0), (2, "word " * 50_000, 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    out = quality.quality_scores(docs, labels).collect()
    assert len(out) == 4 and {r.score for r in out} == {0.5}
    assert quality.quality_scores(docs.limit(0), labels).count() == 0
