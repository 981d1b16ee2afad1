"""Source targets against step-by-step sharing, and the rounding's promises."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest

from rankfeat.llm import mixing


def shared_step_by_step(sizes):
    """Targets by sharing the excess again and again."""
    weights = [mixing.WEIGHTS[i % 3] for i in range(len(sizes))]
    targets, free, rest = [0.0] * len(sizes), set(range(len(sizes))), 1.5 * sum(sizes)
    while free:
        total = sum(weights[i] for i in free)
        above = {i for i in free if rest * weights[i] / total > 2 * sizes[i]}
        if not above:
            for i in free:
                targets[i] = rest * weights[i] / total
            break
        for i in above:
            targets[i] = 2.0 * sizes[i]
            rest -= targets[i]
        free -= above
    return targets


def test_targets(spark):
    for sizes in ([10, 1000, 50, 70, 3, 900], [5], [0, 0], [0, 8, 1]):
        rows = [(None if i == len(sizes) - 1 else f"s{i}", s, 1) for i, s in enumerate(sizes)]
        out = mixing.source_targets(spark.createDataFrame(rows, "source string, source_size long, documents long")).collect()
        by_source = {r.source: r.target for r in out}
        assert [by_source[r[0]] for r in rows] == pytest.approx(shared_step_by_step(sizes))


def test_pivot_keeps_the_sum_and_the_chances():
    rng = np.random.default_rng(1)
    sizes, chances = np.array([90.0, 40, 40, 10, 7, 1]), np.array([0.3, 0.5, 0.9, 0.2, 0.4, 0.6])
    total = np.zeros(6)
    for _ in range(20_000):
        left, extra = mixing.pivot(chances, sizes, rng)
        assert np.count_nonzero(left) <= 1
        assert (left + extra) @ sizes == pytest.approx(chances @ sizes)
        total += left + extra
    assert total / 20_000 == pytest.approx(chances, abs=0.02)


def test_mix_meets_its_targets(spark):
    rows = [(i if i else None, ["a", "b", None][i % 7 % 3], 1 + i * 37 % 200) for i in range(3000)] + [(5, "a", 0), (5, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    out = mixing.sampled_copies(docs, leaf_rows=20).collect()
    again = mixing.sampled_copies(docs.repartition(5), leaf_rows=20).collect()
    assert sorted(map(str, out)) == sorted(map(str, again))
    taken, target = defaultdict(int), {}
    for r in out:
        assert 0 <= r.copies <= 2 * r.rows
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert sum(r.rows for r in out) == len(rows)
    for source in target:
        assert abs(taken[source] - target[source]) <= 200


def test_large_ids_beside_a_null_id(spark):
    """No document gets lost: with one source, all are taken at least once."""
    ids = [2**60 + i for i in range(40)] + [None]
    docs = spark.createDataFrame([(i, "a b c", "x") for i in ids], "doc_id long, text string, source string")
    out = [r.doc_id for r in mixing.mixed_documents(docs).collect()]
    assert set(out) == set(ids)
    assert abs(3 * len(out) - 1.5 * 3 * len(ids)) <= 3


def test_repeated_rows_meet_the_target(spark):
    rows = [(1, "one two three four", "x")] * 1000 + [(i, "a b c d e", "x") for i in range(2, 300)] + [(i, "a b", "y") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mixed_documents(docs).collect()
    targets = {r.source: r.target for r in mixing.sampled_copies(docs.select("doc_id", "source", mixing.word_count().alias("size"))).collect()}
    for source, target in targets.items():
        assert abs(sum(len(r.text.split()) for r in out if r.source == source) - target) <= 5
    once = sum(r.doc_id == 1 and r.source == "x" for r in out)
    assert 1000 <= once <= 2000 or once == round(targets["x"] / 5490 * 1000)


def test_report_keeps_its_promises(spark, sf_tiny):
    rows = spark.read.parquet(f"{sf_tiny}/documents.parquet").select("doc_id", "text", "source").collect()
    sizes = {r.doc_id: len(re.findall("[^\x20\x09-\x0D]+", r.text or "")) for r in rows}
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r.doc_id)
    order = sorted(by_source, key=lambda s: (s is None, (s or "").encode()))
    targets = dict(zip(order, shared_step_by_step([sum(sizes[i] for i in by_source[s]) for s in order])))
    out = mixing.mix_report(spark, sf_tiny).collect()
    assert sorted(r.doc_id for r in out) == sorted(sizes)
    for source in order:
        part = [r for r in out if r.source == source]
        assert {r.doc_id for r in part} == set(by_source[source])
        assert {r.source_size for r in part} == {sum(sizes[i] for i in by_source[source])}
        assert all(r.size == sizes[r.doc_id] and r.taken % max(r.size, 1) == 0 and r.taken <= 2 * r.size for r in part)
        assert [r.target for r in part] == pytest.approx([targets[source]] * len(part))
        assert abs(sum(r.taken for r in part) - targets[source]) <= max(r.size for r in part)


def test_rows_of_the_mix(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 7), (1, "a b", "x", 7), (None, None, None, None)], "doc_id long, text string, source string, size int")
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns
    assert out.filter("doc_id = 1").count() == 3  # half as much again
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
