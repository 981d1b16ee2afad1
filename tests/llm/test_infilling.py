"""Fill-in-the-middle texts against plain slicing, and exact round trips."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from rankfeat.llm import infilling

# Made-up texts: marks, line breaks, signs beyond 16 bits, patterns' own signs, a long text.
TEXTS = [None, "", "a", "ab\ncd\r\n", "🙂é 𝔘" * 7, "$1 \\ {2}+ (x)", "has <S> in it", "<P", "w\x00rd " * 20_000, "x" * 1000, "y" * 2001]


def sliced(doc_id, text):
    """Form, cuts and output, by slicing."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_equals_slicing_and_comes_back(spark):
    rows = [(None if i == 30 else i, TEXTS[i % len(TEXTS)]) for i in range(200)]
    out = infilling.with_infilling(spark.createDataFrame(rows, "doc_id long, text string"))
    out = out.withColumn("restored", infilling.restored_text(F.col("output"), F.col("form"))).collect()
    assert len(out) == len(rows) and {r.form for r in out} == {"plain", "psm", "spm"}
    for r in out:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == sliced(r.doc_id, r.text)
        assert r.restored == (r.text or "")


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, "one two", 5, "k", 7.5), (1, "one two", 5, "k", 7.5)], "doc_id long, text string, n int, key string, `a.b` double")
    out = infilling.with_infilling(docs)
    assert out.columns == ["doc_id", "text", "key", "a.b", "n", "form", "prefix_chars", "middle_chars", "output"]
    rows = out.collect()
    assert rows[0] == rows[1] and rows[0]["key"] == "k" and rows[0]["n"] == 7
    assert infilling.with_infilling(docs.limit(0)).count() == 0


def test_report(spark, sf_tiny):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").collect()}
    out = infilling.infill_report(spark, sf_tiny).collect()
    assert {r.doc_id for r in out} == set(texts) and len(out) == len(texts)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in out:
        *expected, output = sliced(r.doc_id, texts[r.doc_id])
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == expected
        assert r.output_sha256 == digest(output) and r.restored_sha256 == digest(texts[r.doc_id] or "")
