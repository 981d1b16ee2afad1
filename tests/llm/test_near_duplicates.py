"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random
import re

import pytest

from rankfeat.llm import near_duplicates
from rankfeat.llm.components import connected_components


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def all_pairs(rows, width, percent):
    sets = {i: shingles(t, width) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_same_as_all_pairs(spark, width, percent):
    rng = random.Random(width)
    words = [f"w{i}" for i in range(300)]
    passage = rng.choices(words, k=60)
    texts = [None, "", "  \n", "One two", "one TWO", "É a b c", "é a b c", "word " * 9000, "Word " * 500]
    for size in (30, 80, 200):
        for _ in range(6):
            base = rng.choices(words, k=size)
            for _ in range(12):
                copy = list(base)
                for _ in range(rng.randint(0, size // 20)):
                    copy[rng.randrange(size)] = rng.choice(words)
                texts.append(" ".join(copy))
    texts += [" ".join([*passage, *rng.choices(words, k=rng.randint(1, 60))]) for _ in range(60)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")
    out = near_duplicates.near_duplicate_groups(docs, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.first.doc_id) for r in out} == all_pairs(rows, width, percent)
    assert len(out) == len(rows)


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", 1), (1, "a b c d e f", 2), (1, "a b c d e f", 2), (None, "x", 3), (4, "x", 4), (5, None, 5), (6, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first int")
    out = near_duplicates.without_near_duplicates(docs)
    assert out.columns == docs.columns
    assert sorted(r["first"] for r in out.select("first").collect()) == [2, 2, 3, 5, 6]
    assert near_duplicates.without_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(100)] + [(500, 501), (7, 7)]
    out = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in out} == {i: 0 for i in range(101)} | {500: 500, 501: 500}
    assert len(out) == 103
