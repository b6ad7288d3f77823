"""Archives: exact round trip of payloads, revisits, and records joined into captures."""

from __future__ import annotations

import gzip
import hashlib
import os
import re

from hazmart.llm import warc

LONG = "<p>" + "long payload " * 20 + "</p>"
# Made-up pages; some imitate the archive's own structure.
HTML = {1: None, 2: "", 3: "short", 4: "short", 5: LONG, 6: LONG, 7: "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc",
        8: "é\U0001f600\n" * 50, 9: "\n", 10: "\r\n\r\n", 11: LONG, 12: "x" * 99, 13: "x" * 99, 14: "x" * 100, 15: "x" * 100}


def pages(spark):
    return spark.createDataFrame([(i, f"http://a.example/{i}\nx", h, 0) for i, h in HTML.items()],
                                 "page_id long, url string, html string, size int")


def test_payloads_survive_the_archive(spark, scratch):
    folder = os.path.join(scratch, "archives")
    warc.write_archives(pages(spark), folder)
    rows = warc.captures(warc.read_records(spark, folder)).collect()
    assert len(rows) == len(HTML)
    for row in rows:
        page_id = int(re.search(rb"page-id: (\d+)", row.metadata.content)[1])
        head, _, payload = bytes(row.response.content).partition(b"\r\n\r\n")
        assert head.startswith(b"HTTP/1.1 200") and row.request.content.startswith(b"GET http://a.example/")
        expected = (HTML[page_id] or "").encode()
        first = min(i for i, h in HTML.items() if h == HTML[page_id])
        if len(expected) >= 100 and first != page_id:
            assert (row.response.type, payload, row.response.refers_to) == ("revisit", b"", f"<urn:page:response:{first}>")
        else:
            assert (row.response.type, payload, row.response.refers_to) == ("response", expected, None)
        assert row.response.payload_digest == "sha256:" + hashlib.sha256(expected).hexdigest()


def test_report_over_a_table(spark, scratch):
    pages(spark).write.parquet(os.path.join(scratch, "pages.parquet"))
    got = {r.page_id: r for r in warc.page_captures(spark, scratch, os.path.join(scratch, "out")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if r.refers_to} == {
        6: ("revisit", 5), 11: ("revisit", 5), 15: ("revisit", 14)}
    assert all(got[i].payload_bytes == len((h or "").encode()) for i, h in HTML.items())


def test_pages_without_an_id_are_archived(spark, scratch):
    rows = [(None, "http://a.example/x", "short"), (None, "http://a.example/y", LONG), (5, "http://a.example/z", LONG), (None, "http://a.example/w", "x" * 200),
            (None, "http://a.example/v", "x" * 200)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(os.path.join(scratch, "pages.parquet"))
    got = warc.page_captures(spark, scratch, os.path.join(scratch, "out")).collect()
    assert {(r.page_id, r.url[-1], r.payload_bytes, r.record_type, r.refers_to) for r in got} == {
        (None, "x", 5, "response", None), (None, "y", len(LONG), "revisit", 5), (5, "z", len(LONG), "response", None),
        (None, "w", 200, "response", None), (None, "v", 200, "response", None)}
    assert len(got) == 5


def test_archives_of_others(spark, scratch):
    """One gzip member per record, other header cases, a record that breaks off, and a response nobody refers to."""
    record = b"WARC/1.0\r\nwarc-type: %s\r\nWARC-Record-ID: <%s>\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n"
    with open(os.path.join(scratch, "one.warc.gz"), "wb") as out:
        for kind, name, extra, body in ((b"response", b"a", b"", b"\xff\x00\nraw"), (b"request", b"b", b"WARC-Concurrent-To: <a>\r\n", b"GET"),
                                        (b"response", b"c", b"", b""), (b"request", b"d", b"WARC-Concurrent-To: <zz>\r\n", b"GET")):
            out.write(gzip.compress(record % (kind, name, extra, len(body), body)))
        out.write(gzip.compress(b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <cut>\r\nContent-Length: 99\r\n\r\nab"))
    got = {r.record_id: r for r in warc.captures(warc.read_records(spark, scratch)).collect()}
    assert set(got) == {"<a>", "<c>"}
    assert bytes(got["<a>"].response.content) == b"\xff\x00\nraw" and got["<a>"].request.content == b"GET"
    assert got["<c>"].request is None


def test_empty_table(spark, scratch):
    folder = os.path.join(scratch, "none")
    warc.write_archives(pages(spark).limit(0), folder)
    assert warc.captures(warc.read_records(spark, folder)).count() == 0
