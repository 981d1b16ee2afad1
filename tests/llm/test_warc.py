"""Archives: an exact round trip through written files."""

from __future__ import annotations

import hashlib
import os

from rankfeat.llm import warc


def test_round_trip(spark, tmp_path):
    long_text = "WARC/1.1\r\nWARC-Type: response\r\n\r\nhéllo\r\n\r\n" * 20
    rows = [
        (1, "http://a/", long_text, "z"), (2, None, long_text, None), (3, "http://b/\r\nX: y", None, None), (4, "http://c/WARC/1.0", "short", None),
        (5, "http://c/", "short", None), (None, "http://d/", "q" * 200_000, None), (7, "u", "\r\n" * 60, None), (7, "u", "\r\n" * 60, None), (9, "", "WARC/1.", ""),
    ]
    path = os.path.join(tmp_path, "archive")
    warc.write_captures(spark.createDataFrame(rows, "page_id long, url string, html string, record string"), path)
    records = warc.read_records(spark, path)
    assert records.filter("complete").count() == records.count() == 27
    captures = {(r.metadata[0].payload, r.response.target_uri): r for r in warc.assemble_captures(records).collect()}
    assert len(captures) == 8
    for page_id, url, html, _ in rows:
        clean_url = (url or "").replace("\r", "").replace("\n", "")
        capture = captures[f"id: {page_id or ''}\r\n".encode(), clean_url]
        assert len(capture.requests) == len(capture.metadata) == 1
        digest = hashlib.sha256((html or "").encode()).hexdigest()
        assert capture.response.declared_digest == f"sha256:{digest}"
        if page_id == 2:
            first = captures[b"id: 1\r\n", "http://a/"]
            assert (capture.response.record_type, capture.response.refers_to) == ("revisit", first.record_id)
        else:
            assert (capture.response.record_type, bytes(capture.response.payload)) == ("response", (html or "").encode())


def test_empty_table(spark, tmp_path):
    path = os.path.join(tmp_path, "archive")
    warc.write_captures(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.assemble_captures(warc.read_records(spark, path)).count() == 0
