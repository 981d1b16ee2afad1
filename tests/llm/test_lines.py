"""Line deduplication against a direct loop over windows."""

from __future__ import annotations

import random

from rankfeat.llm.lines import without_repeated_lines


def brute_force(rows):
    """Kept text per (doc_id, text), going through the windows in order."""
    seen, kept = {}, {}
    for doc_id, text in sorted(set(r for r in rows if r[1] is not None), key=lambda r: (r[0] is not None, r[0] or 0)):
        lines = text.split("\n")
        gone = set()
        for i in range(max(1, len(lines) - 2)):
            window = tuple(lines[i:i + 3])
            if any(line.strip(" ") for line in window):
                if seen.setdefault(window, (doc_id, i)) != (doc_id, i):
                    gone |= {i, i + 1, i + 2}  # a text with fewer lines is one window
        kept[doc_id, text] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return kept


def test_same_as_loop(spark):
    rng = random.Random(2)
    rows = [(i, "\n".join(rng.choices("abcd", k=rng.randint(1, 12)))) for i in range(200)]
    rows += [(None, "x\ny\nz\nw"), (500, "q\nx\ny\nz"), (501, None), (502, ""), (503, "\n\n\n\n"), (504, "\n\n\n\n"), rows[3], (505, "m\n" * 5000)]
    docs = spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, n_lines string")
    out = without_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "n_lines", "n_removed_lines"]
    expected = brute_force(rows)
    got = sorted(((r.doc_id or -1, r.text or "") for r in out.collect()))
    assert got == sorted((i or -1, expected.get((i, t)) or "") for i, t in rows)


def test_copies_of_short_texts_go(spark):
    long = "one long line " * 20
    rows = [(1, long), (2, long), (3, "a\nb"), (4, "a\nb"), (5, "a"), (6, f"{long}\nother"), (7, " "), (8, " ")]
    out = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in out] == [long, "", "a\nb", "", "a", f"{long}\nother", " ", " "]
    assert [r.n_removed_lines for r in out] == [0, 1, 0, 2, 0, 0, 0, 0]


def test_empty_table(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
