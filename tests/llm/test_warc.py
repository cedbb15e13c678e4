"""Archives come back as written, chunk by chunk."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re

from cohortlens.llm import warc


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def round_trip(spark, path, rows, **options):
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path, **options)
    return warc.read_archive(spark, path).collect()


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 7)
    texts = ["", None, "short", "exactly", "é漢字 with\r\nbreaks\r\n", "\r\n" * 9, "\r\r\n\r", "WARC/1.1\r\n\r\n0\r\n\r\n", "short", "x" * 7000, "", "0\r\n"]
    rows = [(i + 10, f"http://h/{i}\r\n x" if i else None, t) for i, t in enumerate(texts)]
    chunks = {}
    for r in round_trip(spark, str(tmp_path / "a"), rows):
        chunks.setdefault(r.record_id, []).append(r)
    payloads = {page: (t or "").encode() for page, _, t in rows}
    assert sorted(chunks) == sorted(payloads)
    for page, payload in payloads.items():
        own = sorted(chunks[page], key=lambda r: r.chunk)
        first = min(p for p, other in payloads.items() if other == payload)
        assert [r.last for r in own] == [False] * (len(own) - 1) + [True]
        assert (own[-1].size, own[-1].digest) == (len(payload), sha1(payload))
        if page == first:
            assert own[0].record_type == "response" and own[0].refers_to is None
            assert b"".join(r.data for r in own) == payload
            assert all(len(r.data) <= 7 and r.digest == sha1(payload[: r.size]) for r in own)
        else:
            assert own[0].record_type == "revisit" and own[0].refers_to == first


def test_blocks_have_their_stated_length(spark, tmp_path):
    round_trip(spark, str(tmp_path / "a"), [(1, "http://a/", "some text"), (2, None, ""), (3, "u", "some text")])
    data = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "a").glob("*.gz"))
    at, types = 0, []
    while at < len(data):
        head, at = data[at : data.index(b"\r\n\r\n", at)], data.index(b"\r\n\r\n", at) + 4
        types.append(re.search(rb"WARC-Type: (\w+)", head)[1])
        at += int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])
        assert data[at : at + 4] == b"\r\n\r\n"
        at += 4
    assert sorted(types) == [b"response", b"response", b"revisit"]


def test_small_payloads_can_be_kept_whole(spark, tmp_path):
    rows = [(1, "a", "tiny"), (2, "b", "tiny"), (3, "c", "rather long"), (4, "d", "rather long")]
    got = {r.record_id: r.record_type for r in round_trip(spark, str(tmp_path / "a"), rows, least_bytes=5)}
    assert got == {1: "response", 2: "response", 3: "response", 4: "revisit"}


def test_odd_rows(spark, tmp_path):
    rows = [(None, "a", "x"), (5, "a", "y"), (5, "a", "y"), (5, "b", "z"), (6, None, None)]
    got = sorted((r.record_id or 0, r.digest, r.record_type) for r in round_trip(spark, str(tmp_path / "a"), rows))
    assert got == sorted((i or 0, sha1((t or "").encode()), "response") for i, _, t in rows)
    assert round_trip(spark, str(tmp_path / "none"), []) == []
