"""ARC to WARC conversion on small archives made up for the tests."""

import base64
import gzip
import hashlib

from marketframe.llm import web_archives

FILES = "path string, content binary, note string"
V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def version_block(version, fields):
    block = f"{version} 0 Someone\n{fields}\n".encode()
    return f"filedesc://a.arc 0.0.0.0 19990101000000 text/plain {len(block)}\n".encode() + block


def record(url, number, body, rest="", date="20010203040506"):
    block = f"HTTP/1.0 200 OK\r\nX-Number: {number}\r\n\r\n".encode() + body
    return f"{url} 1.2.3.4 {date} text/html {rest}{len(block)}\n".encode() + block


def digest(body):
    return base64.b32encode(hashlib.sha1(body).digest()).decode()


def converted(spark, tmp_path, rows, **options):
    files = spark.createDataFrame(rows, FILES)
    return web_archives.convert_archives(files, str(tmp_path / "warc"), "X-Number", **options).collect()


def test_both_versions_come_back_whole(spark, tmp_path):
    tricky = b"x\nhttp://a.example/ 1.2.3.4 20010203040506 text/html 3\nWARC/1.1\r\n\r\n\r\n\xff\x00end\r\n\r\n"
    old = b"\n".join([version_block(1, V1), record("http://a.example/with blank", 1, tricky), record("http://b.example/", 2, b"")])
    new = b"\n".join([version_block(2, V2), record("http://c.example/", 3, tricky, "200 - - 0 a.arc "),
                      b"dns:c.example 1.2.3.4 200102030405 text/dns 200 - - 0 a.arc 4\nhost"])
    members = b"".join(gzip.compress(part + b"\n") for part in new.split(b"\n", 5))
    rows = converted(spark, tmp_path, [("old", old, None), ("new", new, "x"), ("none", None, None), ("empty", b"", None)])
    found = {r.number: r for r in rows if r.number}
    assert (found[1].record_type, bytes(found[1].payload), found[1].url) == ("response", tricky, "http://a.example/with blank")
    assert (found[1].date, found[1].intact, found[1].payload_digest) == ("2001-02-03T04:05:06Z", True, digest(tricky))
    assert (found[3].record_type, found[3].payload, found[3].payload_bytes) == ("revisit", None, len(tricky))
    assert (found[3].refers_to, found[3].refers_to_number) == (found[1].record_id, 1)
    assert (found[2].record_type, found[2].payload_bytes) == ("response", 0)
    (host,) = [r for r in rows if r.number is None]
    assert (host.record_type, bytes(host.payload), host.http_headers, host.date) == ("resource", b"host", None, "2001-02-03T04:05:00Z")
    assert [b for _, b in web_archives.arc_records(members)] == [b for _, b in web_archives.arc_records(new)]


def test_damaged_headers_are_skipped_and_cut_records_kept():
    good = record("http://a.example/", 1, b"body")
    content = b"\n".join([version_block(1, V1), b"http://lost.example/ 1.2.3.4 soon text/html many", good, good[:-2]])
    whole = len(good.split(b"\n", 1)[1])
    assert [len(b) for _, b in web_archives.arc_records(content)] == [whole, whole - 2]


def test_a_large_group_of_copies_refers_to_its_smallest_number(spark, tmp_path):
    numbers = list(range(300, 0, -1)) + [1]
    content = b"\n".join([version_block(1, V1)] + [record("http://a.example/", n, b"same") for n in numbers]
                         + [record("http://b.example/", 400 + n, b"ab") for n in range(2)])
    rows = converted(spark, tmp_path, [("a", content, None)], revisit_bytes=3)
    kept = [r for r in rows if r.record_type == "response"]
    assert sorted(r.number for r in kept) == [1, 400, 401]
    assert {r.refers_to_number for r in rows if r.record_type == "revisit"} == {1}
    assert len(rows) == 303


def test_no_archives_give_no_records(spark, tmp_path):
    assert converted(spark, tmp_path, []) == []
