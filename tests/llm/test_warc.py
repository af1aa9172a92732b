"""Archives read back give the pages that were written, with equal payloads stored once."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

import pytest

from shopwright.llm.warc import archive_pages, normalise, read_records

KIND = "page_id long, url string, html string"


def _pages():
    """Made-up pages: long and short ones, copies, odd characters, and payloads that look like headers."""
    pick = random.Random(1)
    text = lambda n: "".join(pick.choices("abc é漢\r\n<>:", k=n))
    big, small = text(1500), text(400)
    rows = [(i, f"http://example.org/{i}", text(pick.randrange(4000))) for i in range(60)]
    rows += [(100 + i, "http://example.org/copy", big) for i in range(20)] + [(200 + i, "u", small) for i in range(3)]
    rows += [(300, None, None), (301, "a\r\nWARC-Type: x", ""), (302, "u", "WARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40), (303, "u", "é" * 500), (304, "u", "é" * 500)]
    return rows + [(305, "u", text(2_500_000))]


def test_round_trip(spark, scratch):
    rows = _pages()
    found = read_records(archive_pages(spark.createDataFrame(rows, KIND).repartition(4), scratch)).collect()
    best = {}
    for i, _, html in rows:
        best[html or ""] = max(i, best.get(html or "", 0))
    got = {r["id"]: r for r in found}
    assert len(found) == len(got) == len(rows)
    for i, _, html in rows:
        raw, r = (html or "").encode(), got[i]
        again = len(raw) >= 1000 and best[html or ""] != i
        assert (r["payload_bytes"], r["payload_digest"]) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", best[html]) if again else ("response", None))
        assert r["payload"] == (None if again else raw)


def test_each_record_is_a_member_at_its_offset(spark, scratch):
    index = archive_pages(spark.createDataFrame(_pages()[:80], KIND).coalesce(1), scratch).orderBy("archive", "record_offset").collect()
    end = {}
    for r in index:
        assert r["record_offset"] == end.get(r["archive"], 0)
        with open(r["archive"], "rb") as f:
            f.seek(r["record_offset"])
            assert gzip.decompress(f.read(r["record_length"])).endswith(b"\r\n\r\n")
        end[r["archive"]] = r["record_offset"] + r["record_length"]
    assert all(os.path.getsize(path) == size for path, size in end.items())


def test_archives_of_other_tools(spark, scratch):
    # A made-up archive as one stream, with a record that is no page.
    record = lambda kind, block: f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()
    path = f"{scratch}/other.warc.gz"
    with gzip.open(path, "wb") as f:
        f.write(record("warcinfo", "software: x") + record("resource", "") + record("resource", "two"))
    archives = spark.createDataFrame([(path,), (None,)], "archive string")
    once = normalise(archives, f"{scratch}/once")
    twice = normalise(once.select("archive"), f"{scratch}/twice")
    for index in (once, twice):
        assert [(r["record_type"], r["payload"]) for r in read_records(index).collect()] == [
            ("warcinfo", b"software: x"), ("resource", b""), ("resource", b"two")]
    with open(path, "rb") as f:
        raw = f.read()
    with open(path, "wb") as f:
        f.write(raw[:-20])
    with pytest.raises(Exception, match="EOFError"):
        normalise(archives, f"{scratch}/short")


def test_empty_table_null_and_repeated_ids(spark, scratch):
    assert read_records(archive_pages(spark.createDataFrame([], KIND), f"{scratch}/a")).count() == 0
    rows = [(None, "u", "x" * 2000), (5, "u", "x" * 2000), (5, "u", "x" * 2000), (None, "u", "y" * 2000)]
    found = read_records(archive_pages(spark.createDataFrame(rows, KIND), f"{scratch}/b"), payloads=False).collect()
    assert sorted((r["id"] or 0, r["record_type"], r["refers_to"] or 0) for r in found) == [
        (0, "response", 0), (0, "revisit", 5), (5, "response", 0), (5, "revisit", 5)]
