"""WARC archives: round trips of made-up pages, and damaged or foreign archives."""

import base64
import gzip
import hashlib
import os

import pytest

from dinerlytics.llm import warc

SCHEMA = "page_id long, url string, html string"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark, scratch):
    quoted = "<p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n</p>\r\n"
    rows = [
        (1, "http://a.example/x y\r\nWARC-Type: none", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "http://b.example", "<p>é</p>"),
        (3, "u", None), (4, "u", ""), (5, "u", quoted), (6, "u", "€" * 200_000), (7, "u", "€" * 200_000), (8, "u", "\r\n"), (10, "u", "0\r\n\r\n"),
        (11, "u", "€" * 9_000), (11, "u", "€" * 9_000), (None, "u", "<p>é</p>"), (12, "u", "one"), (12, "u", "two"),
    ]
    pages = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA + ", payload string").repartition(4)
    warc.write_archives(pages, f"{scratch}/archives", segment_bytes=4000, chunk_bytes=999)
    got = warc.read_archives(spark, f"{scratch}/archives").collect()
    assert all(row["intact"] for row in got) and len(got) == len(rows)
    last = {}
    for page_id, _, html in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if page_id is None else page_id)
    name = lambda page_id, html: f"urn:page:{'' if page_id is None else page_id}:{digest(html)}"
    want = []
    for page_id, url, html in rows:
        html = html or ""
        whole = page_id is None or page_id == last[html]
        want.append((
            name(page_id, html), "response" if whole else "revisit", None if whole else name(last[html], html),
            url and url.replace(" ", "%20").replace("\r", "%0D").replace("\n", "%0A"), len(html.encode()), digest(html), True, html.encode() if whole else None,
        ))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_small_payloads_are_written_whole(spark, scratch):
    warc.write_archives(spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], SCHEMA), f"{scratch}/a", least_copied=3)
    kinds = {row["record_id"].split(":")[2]: row["record_type"] for row in warc.read_archives(spark, f"{scratch}/a", payloads=False).collect()}
    assert kinds == {"1": "response", "2": "response", "3": "revisit", "4": "response"}


def test_empty_table(spark, scratch):
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def record(kind, block, **fields):
    lines = ["WARC/1.0", f"WARC-Type: {kind}", *(f"{name.replace('_', '-')}: {value}" for name, value in fields.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_foreign_and_damaged_archives(spark, scratch):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    parts = [http + b"first ", b"second ", b"third"]
    total = sum(map(len, parts))
    segments = [
        record("continuation", parts[2], WARC_Record_ID="<c>", WARC_Segment_Origin_ID="<a>", WARC_Segment_Number=3, WARC_Segment_Total_Length=total),
        record("response", parts[0], WARC_Record_ID="<a>", WARC_Segment_Number=1),
        record("continuation", parts[1], WARC_Record_ID="<b>", WARC_Segment_Origin_ID="<a>", WARC_Segment_Number=2),
    ]
    alone = record("response", http + b"plain", WARC_Record_ID="<p>")
    wrong = record("response", http + b"plain", WARC_Record_ID="<w>", WARC_Payload_Digest="sha1:AAAA")
    torn = record("response", http.replace(b"text/html", b"x\r\nTransfer-Encoding: chunked") + b"5\r\nhello\r\n5\r\nwo", WARC_Record_ID="<t>")
    files = {
        # Each record may be a gzip member of its own; segments may lie in several archives.
        "one": gzip.compress(record("warcinfo", b"made up")) + gzip.compress(segments[0]) + gzip.compress(alone),
        "two": gzip.compress(segments[1] + wrong + torn + segments[2] + record("response", http + b"cut off here", WARC_Record_ID="<o>")[:-12]),
        "gap": gzip.compress(segments[1].replace(b"<a>", b"<g>") + segments[0].replace(b"<a>", b"<g>")),
    }
    os.makedirs(f"{scratch}/foreign")
    for name, data in files.items():
        with open(f"{scratch}/foreign/{name}.warc.gz", "wb") as file:
            file.write(data)
    got = {row["record_id"]: (bytes(row["payload"]), row["intact"]) for row in warc.read_archives(spark, f"{scratch}/foreign").collect()}
    assert got.pop("o")[1] is False
    assert got == {"a": (b"first second third", True), "p": (b"plain", True), "w": (b"plain", False), "t": (b"hellowo", False), "g": (b"first third", False)}


def test_other_files_are_refused():
    with pytest.raises(ValueError, match="no WARC"):
        list(warc.split_records([("f", 0, b"<html>")]))
    with pytest.raises(ValueError, match="gzip"):
        list(warc.split_records([("f", 100, b"WARC/1.0")]))
