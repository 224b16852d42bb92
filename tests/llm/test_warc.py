import base64
import gzip
import hashlib
import io

from fermata.llm.warc import archive_pages, normalise, warc_record

SCHEMA = "page_id long, url string, html string, digest string, row int"


def test_round_trip(table):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é\r\n\r\nx", "b" * 3_000_000, "<p>a</p>", "tail\r\n"]
    rows = [(i, f"http://x.example/{i}?q=a b\r\nc", h, "d", 1) for i, h in enumerate(html)] + [(99, None, "c", "d", 1), (None, "u", "n", "d", 1)]
    got = {r.page_id: r for r in archive_pages(table(rows, SCHEMA), archive_bytes=1000).collect()}
    assert len(got) == len(rows)
    latest = {}
    for page_id, _, text, *_ in rows:
        latest[text or ""] = page_id
    for page_id, _, text, *_ in rows:
        payload, row = (text or "").encode(), got[page_id]
        revisit = latest[text or ""] != page_id
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("revisit", latest[text or ""]) if revisit else ("response", None))


def test_small_payloads_stay_responses(table):
    rows = [(1, "u", "ab", "d", 1), (2, "u", "ab", "d", 1), (3, "u", "abc", "d", 1), (4, "u", "abc", "d", 1)]
    got = {r.page_id: r.record_type for r in archive_pages(table(rows, SCHEMA), min_bytes=3).collect()}
    assert got == {1: "response", 2: "response", 3: "revisit", 4: "response"}
    assert archive_pages(table([], SCHEMA)).count() == 0


def test_each_record_becomes_a_member():
    records = [warc_record(i, "http://x.example/", bytes([65 + i]) * 10**i, None, "2025-01-01T00:00:00Z") for i in range(6)]
    target = io.BytesIO()
    index = list(normalise(io.BytesIO(gzip.compress(b"".join(records))), target))
    assert [gzip.decompress(target.getvalue()[a : a + n]) for a, n, _ in index] == records
    assert sum(n for _, n, _ in index) == len(target.getvalue())
