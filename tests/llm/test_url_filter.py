from datetime import datetime

from pyspark.sql import functions as F

from fermata.llm.url_filter import filter_captures, host_of


def day(n):
    return datetime(2025, 1, n)


def test_entries_count_from_addition_to_removal(spark):
    events = spark.createDataFrame([
        ("spam", "bad.example", "add", day(5)), ("spam", "BAD.example", "remove", day(10)), ("spam", "bad.example", "add", day(20)),
        ("malware", "x.bad.example", "add", day(7)), ("malware", "x.bad.example", "add", day(7)), ("spam", None, "add", day(1)),
        ("spam", "odd.example", "add", day(3)), ("spam", "odd.example", "remove", day(3)),
    ], "list string, domain string, action string, listed_at timestamp")
    cases = [
        ("http://bad.example/a", 4, None), ("http://bad.example/a", 5, ["spam:bad.example"]),
        ("http://bad.example/a", 5, ["spam:bad.example"]), ("https://u:p@Y.Bad.Example.:80/", 9, ["spam:bad.example"]),
        ("http://bad.example", 10, None), ("http://x.bad.example?q", 8, ["malware:x.bad.example", "spam:bad.example"]),
        ("http://x.bad.example", 12, ["malware:x.bad.example"]), ("http://notbad.example", 6, None), ("http://odd.example", 4, None),
        (None, 6, None), ("no address", 6, None), ("http://bad.example/" + "a" * 100_000, 25, ["spam:bad.example"]),
    ]
    rows = [(i, url, day(d), "old") for i, (url, d, _) in enumerate(cases)] + [(90, "http://bad.example", None, "old")]
    captures = spark.createDataFrame(rows, "page_id int, url string, fetched_at timestamp, blocked string")
    got = {r.page_id: r for r in filter_captures(captures, events).collect()}
    assert len(got) == len(rows) and not got[90].blocked
    assert [got[i].blocked_by for i in range(len(cases))] == [expected for *_, expected in cases]
    assert filter_captures(captures.limit(0), events).count() == 0
    assert filter_captures(captures, events.limit(0)).where("blocked").count() == 0


def test_hosts(spark):
    urls = ["//A.b/c", "ftp://h:21/", "http:///x", "", "mailto:a@b"]
    frame = spark.createDataFrame([(u,) for u in urls], "url string").select(host_of(F.col("url")).alias("h"))
    assert [r.h for r in frame.collect()] == ["a.b", "h", None, None, None]
