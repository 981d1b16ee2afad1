"""Repeated byte strings against a dictionary of all windows."""

from __future__ import annotations

import random

import pytest

from rankfeat.llm import repeated_bytes
from rankfeat.llm.repeated_bytes import LENGTH, without_repeats


def brute_force(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            window = data[i:i + LENGTH]
            if window in seen:
                gone[i:i + LENGTH] = b"\1" * LENGTH
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc_id] = (len(data), sum(gone), spans, kept)
    return out


@pytest.mark.parametrize("common_runs", [repeated_bytes.COMMON_RUNS, 2])
def test_same_as_all_windows(spark, monkeypatch, common_runs):
    # With a low limit most repeated strings are common ones, which are compared in parts.
    monkeypatch.setattr(repeated_bytes, "COMMON_RUNS", common_runs)
    monkeypatch.setattr(repeated_bytes, "SAMPLED", 2)
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 8)))
    base = [" ".join(word() for _ in range(rng.randint(10, 300))) for _ in range(25)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 400, "ab" * 300, "ab" * 300 + "c", base[0], "z" + base[0], "abcdefg " * 100]
    for _ in range(150):
        a, b = rng.choice(base), rng.choice(base)
        i, j = rng.randrange(len(a)), rng.randrange(len(b))
        texts.append(a[i:i + rng.randint(80, 400)] + word() + b[j:j + rng.randint(50, 300)])
    rng.shuffle(texts)
    rows = [(i if i else None, t) for i, t in enumerate(texts)]
    out = without_repeats(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, start string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out} == brute_force(rows)
    assert len(out) == len(rows)


def test_equal_rows_are_one_document(spark):
    text = " ".join(str(i * i) for i in range(200))
    rows = [(1, text), (1, text), (2, text), (2, text), (2, "other")]
    out = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    size = len(text)
    assert sorted((r.doc_id, r.n_bytes, r.n_removed) for r in out) == [(1, size, 0)] * 2 + [(2, 5, 0)] + [(2, size, size)] * 2


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
