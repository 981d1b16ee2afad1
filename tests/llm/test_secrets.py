"""Secret scanning against plain regular expressions on every text.

All keys and passwords here are made up for the test.
"""

from __future__ import annotations

import random

from rankfeat.llm import secrets

TEXTS = [
    None, "", "no secrets", 'PassWord = "hunter22x"', "paſſword=abcdef", "api_key: abc", "APIKEY:abcdefg token==x.y-z/123",
    "AKIA" + "Z9" * 10 + " AKIA12", "x" * 50_000 + " secret='" + "k" * 40 + "'", "é" * 9 + "0123456789abcdef" * 3 + "G",
    "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1" * 20, "xoxb-" + "12345-" * 4, "eyJ" + "a" * 9 + ".eyJ" + "b" * 9 + "." + "c" * 9,
    "TOK", "EN=abcdefgh",
]


def brute_force(text):
    found = []
    for order, rule in enumerate(secrets.BASE_RULES + secrets.MARKED_RULES):
        for m in rule.compiled().finditer(text or ""):
            if len(m.group(rule.group)) >= rule.min_length:
                found.append((m.start(), order, rule.kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_queries_of_the_rules():
    queries = {r.kind: secrets.trigram_query(r) for r in secrets.BASE_RULES}
    assert queries["hex"] is True
    assert secrets._grams(queries["access"]) == {"aki", "kia"}
    assert {"tok", "oke", "ken", "api", "key"} <= secrets._grams(queries["assign"])


def test_same_as_plain_scan(spark):
    rng = random.Random(5)
    pieces = ["token", "=", ": ", "'", "secret", "AKIA", "ABCDEFGH1234567890", "deadbeef01", " ", "é", "api", "_key", "x9/y"]
    texts = TEXTS + ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    out = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert out == {i: brute_force(t) for i, t in enumerate(texts)}


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "token=abcdefg")] * 2, "doc_id long, text string")
    assert [len(r.secrets) for r in secrets.find_secrets(docs).collect()] == [1, 1]
    assert secrets.find_secrets(docs.limit(0)).count() == 0
