"""Header lines of both ARC versions, declared lengths, and damaged files. The archives are made up for the test."""

import gzip

import pytest

from voltcast.llm.archives import arc_records, converted

ABOUT = b"1 0 maker\nURL IP-address Archive-date Content-type Archive-length\n"
V1 = b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(ABOUT), ABOUT)
V2 = b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain 200 - - 0 a.arc 9\n2 0 maker"


def test_each_version_has_its_own_fields():
    first = list(arc_records(V1 + b"http://x/ 1.2.3.4 20010203040506 text/html 5\n\nab\n\n\nhttp://y/ 1.2.3.4 20010203040506 text/html 0\n\n"))
    assert [(r["url"], r["date"], r["block"]) for r in first] == [(b"http://x/", b"20010203040506", b"\nab\n\n"), (b"http://y/", b"20010203040506", b"")]
    second = list(arc_records(V2 + b"\n\nhttp://x/ 1.2.3.4 20010203040506 text/html 404 sum - 77 a.arc 2\nab"))
    assert [(r["status"], r["offset"], r["block"]) for r in second] == [(b"404", b"77", b"ab")]


@pytest.mark.parametrize("record", [b"http://x/ 1.2.3.4 2001 text/html 9\nab\n", b"http://x/ text/html 2\nab\n", b"http://x/ 1.2.3.4 2001 text/html two\nab\n"])
def test_damaged_records_are_an_error(record):
    with pytest.raises(ValueError):
        list(arc_records(V1 + record))


def test_binary_payloads_are_converted_once(spark, tmp_path):
    body = bytes(range(256))
    records = b""
    for key in (3, 1, 2):
        block = b"HTTP/1.0 200 OK\r\nNumber: %d\r\n\r\n%s" % (key, body)
        records += b"http://x/ 1.2.3.4 20010203040506 image/png %d\n%s\n" % (len(block), block)
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc.gz").write_bytes(gzip.compress(V1) + gzip.compress(records))
    got = sorted((r.key, r.payload_bytes, r.record_type, r.refers_to) for r in converted(spark, f"{tmp_path}/arc", f"{tmp_path}/warc", "Number").collect())
    assert got == [(1, 256, "response", None), (2, 256, "revisit", 1), (3, 256, "revisit", 1)]
    text = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "warc").glob("part*"))
    assert text.count(body) == 1 and text.count(b"WARC-Date: 2001-02-03T04:05:06Z") == 3


def test_files_with_a_member_for_each_record_are_unpacked():
    import gzip
    import os

    from voltcast.llm.archives import _unpacked

    records = [os.urandom(n) for n in (0, 1, 5_000, 40_000, 16_384)] * 50
    members = b"".join(map(gzip.compress, records))
    assert _unpacked(members) == _unpacked(b"".join(records)) == b"".join(records)
    assert _unpacked(members + b"not packed") == b"".join(records) + b"not packed"


def page(key, body, declared=None):
    block = b"HTTP/1.0 200 OK\r\nNumber: %d\r\n\r\n%s" % (key, body)
    return b"http://x/%d 1.2.3.4 20010203040506 text/html %s\n%s\n" % (key, declared or b"%d" % len(block), block)


def test_damaged_records_are_set_aside(spark, tmp_path):
    """Lengths that are no number, too small, too large within the file and beyond its end, and a gzip member with flipped bytes."""
    bad = [page(2, b"two", b"many"), page(4, b"four\nlines", b"20"), page(6, b"six", b"60"), page(8, b"eight", b"99999")]
    good = [page(k, b"page %d" % k) for k in (1, 3, 5, 7)]
    plain = V1 + b"".join(x for pair in zip(good, bad) for x in pair)
    at = {plain.index(b"http://x/%d " % k) for k in (2, 4, 6, 8)}
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_bytes(plain)
    members = [gzip.compress(r) for r in (V1, page(11, b"x" * 50), page(12, b"y" * 50), page(13, b"z" * 50))]
    members[2] = members[2][:12] + bytes(b ^ 255 for b in members[2][12:30]) + members[2][30:]
    (tmp_path / "arc" / "b.arc.gz").write_bytes(b"".join(members))
    with pytest.raises(Exception, match="damaged ARC record|decompressing"):
        converted(spark, f"{tmp_path}/arc", f"{tmp_path}/failed", "Number").count()
    got = {r.key for r in converted(spark, f"{tmp_path}/arc", f"{tmp_path}/warc", "Number", f"{tmp_path}/damaged").collect()}
    assert {1, 3, 5, 7, 11, 13} <= got and not got & {2, 4, 6, 8, 12}
    listed = spark.read.json(f"{tmp_path}/damaged").collect()
    assert at <= {r["at"] for r in listed if r.file.endswith("a.arc")}
    assert any("gzip member" in r.header for r in listed if r.file.endswith("b.arc.gz"))
