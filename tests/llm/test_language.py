"""Language identification: code lengths against a direct coder, and held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rankfeat.llm import language
from rankfeat.llm.storage import read_table
from rankfeat.llm.text_arrays import blocks


def direct_chance(sample: bytes, context: bytes, byte: int) -> float:
    """The chance of a byte after a context, by counting the sample anew."""
    k = len(context)
    after = Counter(sample[i + k] for i in range(len(sample) - k) if sample[i:i + k] == context)
    lower = (lambda b: direct_chance(sample, context[1:], b)) if k else (lambda b: 1 / 256)
    if not after:
        return lower(byte)
    total = sum(after.values()) + len(after)
    if byte in after:
        return after[byte] / total
    return len(after) / total * lower(byte) / (1 - sum(map(lower, after)))


def test_code_lengths(monkeypatch):
    monkeypatch.setattr(language, "_POSITIONS_TOGETHER", 5)
    samples = {"x": b"abracadabra", "y": "ab éé cab\n".encode(), "z": b"a"}
    model = language.LanguageModel.fit(samples, order=2)
    texts = ["abra", "", "cad éa", "z", "aaaaaaaaaa", None, "b"]
    (_, data, offsets), = blocks(pa.array(texts))
    got = model.code_bits(data, offsets)
    for row, text in zip(got, texts):
        t = (text or "").encode()
        for bits, lang in zip(row, model.languages):
            expected = sum(-math.log2(direct_chance(samples[lang], t[max(0, i - 2):i], t[i])) for i in range(len(t)))
            assert bits == pytest.approx(expected, abs=1e-3)


def test_chances_of_all_bytes_sum_to_one():
    model = language.LanguageModel.fit({"x": b"abracadabra abc"}, order=2)
    for context in (b"ab", b"qa", b"zz"):
        data = np.frombuffer(b"".join(context + bytes([b]) for b in range(256)), np.uint8)
        rows = model.code_bits(data, np.arange(0, len(data) + 1, 3))[:, 0]
        begin = model.code_bits(data[:2], np.array([0, 2]))[0, 0]
        assert np.exp2(begin - rows).sum() == pytest.approx(1, abs=1e-4)


def test_held_out_accuracy(spark, sf_small):
    langs = {r.doc_id: r.lang for r in read_table(spark, sf_small, "documents").collect()}
    out = [r for r in language.identify_languages(spark, sf_small).collect() if r.held_out and langs[r.doc_id]]
    assert len(out) > 150 and all(0 <= r.score <= 1 for r in out)
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in out]) > 0.97


def test_odd_rows(spark):
    rows = [(1, "aaa bbb", "aa"), (2, "zzz yyy", "zz"), (1, None, "aa"), (None, "", None), (5, "12 34 !?", None), (6, "aa b", None), (6, "aa b", None), (7, "y" * 600_000, None)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, lang string, score string")
    model = language.LanguageModel.fit(language.sampled_texts(docs.limit(2)))
    out = sorted((r.doc_id or 0, r.lang_pred, r.score > 0.5) for r in language.predicted_languages(docs, model).collect())
    assert out == [(0, "und", False), (1, "aa", True), (1, "und", False), (2, "zz", True), (5, "und", False), (6, "aa", True), (6, "aa", True), (7, "zz", True)]
    nothing = language.LanguageModel.fit(language.sampled_texts(docs.limit(0)))
    assert {r.lang_pred for r in language.predicted_languages(docs, nothing).collect()} == {"und"}
    assert language.predicted_languages(docs.limit(0), model).count() == 0


def test_many_languages_are_compared_in_groups():
    samples = {f"l{i:02}": bytes([97 + i]) * 30 for i in range(20)}
    model = language.LanguageModel.fit(samples, order=1)
    bits = model.code_bits(np.frombuffer(b"ccccc", np.uint8), np.array([0, 5]))
    assert len(model.groups) == 3 and model.languages[bits[0].argmin()] == "l02"
