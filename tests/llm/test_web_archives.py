"""Archives of pages made up for the tests, read back by the library and by a plain reader of the format."""

from __future__ import annotations

import gzip
import hashlib
from collections import defaultdict
from pathlib import Path

import pytest

from shoal.llm import web_archives
from shoal.llm.staging import Staging
from shoal.llm.web_archives import archive_round_trip, read_payloads, write_archives

SCHEMA = "page_id long, url string, html string, record_id string, content string"


def pages(spark, empty: bool = False):
    """Pages of every length around the limits, copies, and payloads that look like archive records."""
    shared, other = "<p>é😀</p>" * 100, "x" * 1000
    record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = [None, "", "short", "short", "y" * 999, "y" * 999, other, other, other, shared, shared.upper()]
    html += [record, record * 50, "WARC/1.1", "a" * 997 + "WARC/1.1", "WARC/1.1\r\n", "end\r\n", "end\r\n\r\n", "\r\nWARC/1.1\r\nWARC/1.", "\x00\r\n\r\n"]
    html += ["z" * n for n in (4095, 4096, 4097, 12288)] + ["é" * 30_000] * 40
    urls = [None, "", "http://a.example/WARC/1.1", "http://b.example/é x\r\nPage-ID: 7", "http://c.example/?q=1&r=%20#top"]
    rows = [(number, urls[number % len(urls)], text, "clash", "clash") for number, text in enumerate(html)]
    rows += [(6, None, other, None, None), (None, None, shared, None, None), (None, None, None, None, None)]
    return spark.createDataFrame([] if empty else rows, SCHEMA).repartition(3)


def expected(rows: list) -> list[tuple]:
    """Every page's record, from comparing whole payloads."""
    largest = defaultdict(list)
    for row in rows:
        largest[row.html or ""].append(-1 if row.page_id is None else row.page_id)
    out, stored = [], set()
    for row in sorted(rows, key=lambda row: -1 if row.page_id is None else row.page_id):
        payload = (row.html or "").encode()
        first = max(largest[row.html or ""])
        known = (payload, first) in stored or first != (-1 if row.page_id is None else row.page_id)
        stored.add((payload, -1 if row.page_id is None else row.page_id))
        revisit = len(payload) >= 1000 and known
        out.append((row.page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("chunk", [1 << 20, 4096, 5])
def test_pages_come_back_whole(spark, chunk, monkeypatch):
    monkeypatch.setattr(web_archives, "CHUNK_BYTES", chunk)
    docs = pages(spark) if chunk > 5 else pages(spark).where("length(html) < 1500 OR html IS NULL")
    found = archive_round_trip(docs)
    assert found.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, found.collect()), key=repr) == expected(docs.collect())


def test_files_follow_the_format(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archives, "CHUNK_BYTES", 4096)
    write_archives(pages(spark), f"{scratch}/warc", Staging(spark, "test"))
    ids, payloads = set(), defaultdict(dict)
    for file in Path(scratch, "warc").glob("part-*"):
        data = gzip.decompress(file.read_bytes())
        while data:
            header, data = data.split(b"\r\n\r\n", 1)
            version, *lines = header.decode("ascii").split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            size = int(fields["Content-Length"])
            block, end, data = data[:size], data[size : size + 4], data[size + 4 :]
            assert (version, end, len(fields)) == ("WARC/1.1", b"\r\n\r\n", len(lines))
            ids.add(fields["WARC-Record-ID"])
            origin = fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])
            payloads[origin][int(fields.get("WARC-Segment-Number", 1))] = (fields, block)
    assert len(ids) == sum(map(len, payloads.values()))
    read = []
    for parts in payloads.values():
        assert sorted(parts) == list(range(1, len(parts) + 1))
        whole = b"".join(parts[number][1] for number in sorted(parts))
        total = parts[len(parts)][0].get("WARC-Segment-Total-Length")
        assert total is None if len(parts) == 1 else int(total) == len(whole)
        if parts[1][0]["WARC-Type"] == "response":
            read.append(whole.split(b"\r\n\r\n", 1)[1])
    rows = expected(pages(spark).collect())
    assert sorted(hashlib.sha1(payload).hexdigest() for payload in read) == sorted(row[2] for row in rows if row[3] == "response")


def test_truncated_archives_are_noticed(spark, scratch):
    Path(scratch, "cut").write_bytes(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 500\r\n\r\nabc\r\n\r\n")
    with pytest.raises(Exception, match="record cut short"):
        read_payloads(spark, f"{scratch}/cut", Staging(spark, "test")).collect()


def test_no_pages_give_no_records(spark):
    assert archive_round_trip(pages(spark, empty=True)).count() == 0
