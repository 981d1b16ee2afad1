"""Fingerprints: equality, likeness and where edits are found."""

from __future__ import annotations

import random

import pytest

from rankfeat.llm import merkle


def rows_of(spark, pairs):
    return spark.createDataFrame([(i, a, b, "z") for i, (a, b) in enumerate(pairs)], "doc_id long, text string, other string, fingerprint string")


def test_equal_and_edited_texts(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    text = "\n".join(" ".join(rng.choices(words, k=30)) for _ in range(40))
    lines = text.split("\n")
    edited = "\n".join([*lines[:20], "one new line", *lines[20:25], lines[25] + " more", *lines[26:]])
    pairs = [(text, text), (text, edited), (text, " ".join(rng.choices("xyz", k=400))), (None, ""), ("", "a"), ("é\n\n\nb ", "é\n\n\nb"), ("w " * 100_000, "w " * 100_000)]
    out = merkle.fingerprint_versions(rows_of(spark, pairs), {"other": "other"}).orderBy("doc_id").collect()
    assert out[0].asDict().keys() == {"doc_id", "fingerprint", "other_fingerprint", "near_other"}
    for row, (a, b) in zip(out, pairs):
        assert (row.fingerprint == row.other_fingerprint) == ((a or "") == (b or ""))
        assert (row.fingerprint[:32] == row.other_fingerprint[:32]) == ((a or "") == (b or ""))
    assert [out[0].near_other, out[3].near_other, out[4].near_other, out[6].near_other] == [1, 1, 0, 1]
    assert 0.95 < out[1].near_other < 1 and out[2].near_other == 0
    assert merkle.changed_paragraphs(out[1].fingerprint, out[1].other_fingerprint) == [20, 26]
    assert merkle.likeness(*map(merkle.runs_of, (out[1].fingerprint, out[1].other_fingerprint))) == pytest.approx(out[1].near_other)


def test_same_print_in_any_company(spark):
    texts = ["a b\nc", "", "long " * 300 + "\n\nx", "a b\nc"]
    one = [merkle._fingerprinted(merkle.pa.array([t]))[0][0] for t in texts]
    assert merkle._fingerprinted(merkle.pa.array(texts))[0] == one


def test_empty_table(spark):
    assert merkle.fingerprints(spark.createDataFrame([], "doc_id long, text string")).columns == ["doc_id", "fingerprint"]
