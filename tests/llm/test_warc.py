"""Archives are read back as they were written."""

import gzip
from pathlib import Path

import pyarrow as pa
import pytest

from dimforge.llm import warc

PAGES = [
    (1, "http://a.example/", "<p>short</p>"), (2, None, None), (3, "http://b.example/", ""),
    (4, "http://c.example/", "é" * 70_000), (5, "http://d.example/", "é" * 70_000),
    (6, "u\r\nX: y", "line\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nab\r\n"), (7, "u", "\r\n\r\n\r\n\r\n"), (7, "u", "\r\n\r\n\r\n\r\n"),
    (None, "u", "<p>short</p>"), (8, "u", "x" * warc.SEGMENT_BYTES),
]


def test_round_trip(rows, scratch, spark):
    warc.write_archive(rows([(*p, 0) for p in PAGES], "page_id int, url string, html string, digest int"), f"{scratch}/a")
    payloads = sorted(bytes(r.payload) for r in warc.read_payloads(spark, f"{scratch}/a").collect() if r.payload is not None)
    assert payloads == sorted(t.encode() for t in [
        "<p>short</p>", "", "é" * 70_000, PAGES[5][2], PAGES[6][2], PAGES[6][2], "x" * warc.SEGMENT_BYTES])
    got = {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
           for r in warc.archived_pages(spark, f"{scratch}/a").collect()}
    largest = {(t or ""): max(i for i, _, u in PAGES if i is not None and (u or "") == (t or "")) for _, _, t in PAGES}
    want = set()
    for i, _, text in PAGES:
        body, top = (text or "").encode(), largest[text or ""]
        want.add((i, len(body), warc.payload_digest(body), "response" if i == top else "revisit", None if i == top else top))
    assert got == want


def test_short_payloads_are_never_revisits(rows, scratch, spark):
    warc.write_archive(rows([(1, "u", "abc"), (2, "u", "abc")], "page_id int, url string, html string"), f"{scratch}/b",
                       min_revisit_bytes=4)
    assert [r.record_type for r in warc.archived_pages(spark, f"{scratch}/b").collect()] == ["response"] * 2


def test_a_missing_segment_is_noticed(spark, scratch):
    records = warc.page_records("<urn:page:1:D>", "u", b"y" * 100_000, "D", None, "2024-01-01T00:00:00Z")
    assert len(records) > 3
    Path(scratch, "cut.txt.gz").write_bytes(gzip.compress(b"".join(r + warc.SEPARATOR for r in records[:2] + records[3:])))
    (page,) = warc.read_payloads(spark, scratch).collect()
    assert page.payload is None


def test_a_file_cut_within_a_record_fails():
    piece = pa.RecordBatch.from_pydict({"value": [b"WARC/1.1\r\nContent-Length: 50", b"too short"]})
    with pytest.raises(ValueError):
        list(warc.parse_records(iter([piece])))


def test_chunked_framing():
    for payload in (b"", b"a", b"\r\n0\r\n\r\n", bytes(range(256)) * 100):
        assert warc.unchunked(warc.chunked(payload)) == payload


def test_empty_table(rows, scratch, spark):
    warc.write_archive(rows([], "page_id int, url string, html string"), f"{scratch}/c")
    assert warc.archived_pages(spark, f"{scratch}/c").collect() == []
