"""Round trips of web archives; the pages are made up for the tests."""

import hashlib

from tendero.llm import warc

SCHEMA = "page_id long, url string, html string, refers_to string"


def test_round_trip_with_records_inside_payloads(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK", 4096)
    inner = warc.record(77, "http://inside", b"x" * 300, None, "2024-01-01T00:00:00Z").decode()
    copy = "copy " * 500
    rows = [(i, f"http://host/{i}", inner * (i % 4) + "ü" * i * 9, "x") for i in range(60)]
    rows += [(100, "http://a b\r\nWARC/1.0", copy, None), (101, None, copy, None), (102, "u", copy, None), (103, "u", "short", None),
             (104, "u", "short", None), (105, "u", None, None), (106, "u", "WARC/1.0\r\n" * 5000, None), (None, "u", "nameless", None)]
    archives = warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert len(found) == len(rows)
    for page_id, _, html, _ in rows:
        payload, own = (html or "").encode(), found[page_id]
        assert (own.payload_bytes, own.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        if page_id in (100, 101):
            assert (own.record_type, own.refers_to, own.payload) == ("revisit", 102, None)
        else:
            assert (own.record_type, own.refers_to, bytes(own.payload)) == ("response", None, payload)
    assert found[100].url == "http://a%20b%0D%0AWARC/1.0"


def test_repeated_ids_keep_every_payload(spark):
    one, two, three = "one " * 500, "two " * 500, "three " * 500
    rows = [(1, "u", one, None), (1, "v", two, None), (2, "w", one, None), (2, "w", one, None), (None, "x", one, None), (None, "y", three, None),
            (None, "z", three, None)]
    found = warc.read_archives(warc.write_archives(spark.createDataFrame(rows, SCHEMA))).collect()
    digest = lambda text: hashlib.sha1(text.encode()).hexdigest()
    assert sorted(((r.url, r.record_type, r.refers_to, r.payload_digest) for r in found), key=str) == sorted([
        ("u", "revisit", 2, digest(one)), ("v", "response", None, digest(two)), ("w", "response", None, digest(one)),
        ("w", "response", None, digest(one)), ("x", "revisit", 2, digest(one)), ("y", "response", None, digest(three)),
        ("z", "response", None, digest(three))], key=str)
    assert {r.payload_digest for r in found if r.payload} == {digest(t) for t in (one, two, three)}


def test_empty_table(spark):
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], SCHEMA))).count() == 0
