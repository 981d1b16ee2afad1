"""Lexical search against scoring every document for every query in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from rankfeat.llm import lexical
from rankfeat.llm.storage import read_table

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def scored_one_by_one(docs, items, size):
    """(item, rank, document, score) of the best documents."""
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    counted = [(doc_id, c) for doc_id, c in counted if c]
    n_all, l_all = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms_of(text))
    out = []
    for item, query in queries.items():
        rows = []
        for doc_id, c in counted:
            m = 50 + 50 * sum(c.values()) * n_all // l_all
            score = sum(
                math.floor(1000 * math.log((2 * n_all + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in query if t in c
            )
            if score > 0:
                rows.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item, i, row[3], -row[0]) for i, row in enumerate(sorted(rows, key=lambda r: r[:3])[:size], 1)]
    return out


def found(result):
    return sorted((tuple(r) for r in result.select("item_id", "rank", "doc_id", "score").collect()), key=str)


@pytest.mark.parametrize("small", [False, True])
def test_equals_scoring_one_by_one(spark, monkeypatch, small):
    if small:  # several groups of queries, segments, blocks and text chunks
        monkeypatch.setattr(lexical, "TERMS_TOGETHER", 40)
        monkeypatch.setattr(lexical, "_CHUNK_BYTES", 16)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Ünd", "日本", "A1", "x" * 50]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(900)]
    docs += [(5, "w1 w2"), (5, "w1 w2"), (None, "w1 w2"), (None, None), (1000, ""), (1001, "._- \t"), (1002, "w3 " * 5000)]
    items = [(i, text(8)) for i in range(12)] + [(3, "w7 W7"), (None, "w59 a1"), (20, None), (21, "unseen"), (22, "")]
    out = lexical.ranked_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id int, text string"), size=7
    )
    assert found(out) == sorted(scored_one_by_one(docs, items, 7), key=str)


def test_blocks_are_skipped_without_loss(spark, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_DOCUMENTS", 4)
    monkeypatch.setattr(lexical, "SEGMENT_DOCUMENTS", 100)
    rng = random.Random(6)
    docs = [(i, " ".join(rng.choices("abcdefghij", k=rng.randint(1, 12))) + (" rare" if i % 97 == 0 else "")) for i in range(700)]
    items = [(0, "a b rare"), (1, "c"), (2, "a b c d e f g h i j")]
    schema = "doc_id long, text string"
    segments = lexical.index_segments(spark.createDataFrame(docs, schema), [b"a", b"b"]).count()
    assert segments >= 1
    out = lexical.ranked_documents(spark.createDataFrame(docs, schema).coalesce(1), spark.createDataFrame(items, "item_id long, text string"), size=5)
    assert found(out) == sorted(scored_one_by_one(docs, items, 5), key=str)


def test_empty_tables_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 3, "x")], "doc_id long, text string, rank int, `a.b` string")
    items = spark.createDataFrame([("q", "b", 1.0)], "item_id string, text string, score double")
    assert [tuple(r)[:3] for r in lexical.ranked_documents(docs, items).collect()] == [("q", 1, 1)]
    assert lexical.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical.ranked_documents(docs, items.limit(0)).count() == 0


def test_report(spark, sf_tiny):
    docs, items = (read_table(spark, sf_tiny, name).select(key, "text").collect() for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert found(lexical.search_items(spark, sf_tiny)) == sorted(scored_one_by_one(docs, items, 50), key=str)
