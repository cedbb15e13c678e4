"""Portal payload decoding and CSV save/reload."""

from __future__ import annotations

import base64
import csv
import io
import json
import math
import os
import tempfile

from cohortlens.sources import portal

HEADER = "subject_id,session,start_time,end_time,score,finished,test_data"


def _body(csv_text: str, wrap: bool = False) -> str:
    b64 = base64.b64encode(csv_text.encode()).decode()
    if wrap:
        b64 = "\n".join(b64[i : i + 76] for i in range(0, len(b64), 76))
    return json.dumps({"components": [{"effects": {"html": "<p/>"}}, {"effects": {"download": {"content": b64, "filename": "x.csv"}}}]})


def test_unpack_embedded_csv_matches_python_parser(spark):
    # Made-up session exports, including quoted commas, doubled quotes, a quoted line break, CRLF,
    # NA, empty numeric cells and a header-only file.
    doc1 = HEADER + '\r\nP1,3,2025-08-02 16:45:17,,69.9,1,"[""a, b""]"\r\nP2,NA,NA,2025-01-01,,0,"line 1\nline 2"\r\n'
    doc2 = HEADER + "\nP3,,2026-01-01,,NaN,,\n"
    doc3 = HEADER + "\n"
    bodies = [
        (1, _body(doc1, wrap=True)),
        (2, _body(doc2)),
        (3, _body(doc3)),
        (4, "<html><body>419</body></html>"),
        (5, json.dumps({"components": [{"effects": {"html": "x"}}]})),
        (6, json.dumps({"components": [{"effects": {"download": {"content": "abcde"}}}]})),
    ]
    df = spark.createDataFrame(bodies, "download_id bigint, body string")
    rows, rejects = portal.unpack_embedded_csv(df)
    got = sorted(tuple(r) for r in rows.collect())

    expected = []
    for did, text in [(1, doc1), (2, doc2), (3, doc3)]:
        recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        header = recs[0]
        for i, rec in enumerate(recs[1:], start=1):
            cell = dict(zip(header, rec))

            def text_of(k):
                v = cell.get(k)
                return None if v == "NA" else v

            def num(k, conv):
                v = text_of(k)
                if v is None or v.strip() == "":
                    return None
                return conv(v)

            expected.append(
                (did, i, text_of("subject_id"), num("session", int), text_of("start_time"), text_of("end_time"), num("score", float), num("finished", int), text_of("test_data"))
            )
    def norm(rows):
        return sorted(tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows)

    assert norm(got) == norm(expected)
    assert {r.download_id: r.reason for r in rejects.collect()} == {4: "body is not JSON", 5: "no download content", 6: "invalid base64"}


def test_csv_round_trip_is_exact(spark):
    # Made-up rows with commas, quotes, line breaks, an 'NA' text, NaN and nulls.
    rows = [
        ("P1", 1, "2025-01-01 10:00:00", None, 1.5, 1, '[1,2,"x"]'),
        ("P2", None, "a,b", 'say "hi"', float("nan"), 0, "line 1\nline 2"),
        ("NA", 3, "", "", None, None, ""),
        (" P4 ", 4, " 2025-01-01", "\tlate ", 2.0, 1, "  "),
        ("P1", 1, "2025-01-01 10:00:00", None, 1.5, 1, '[1,2,"x"]'),
    ]
    df = spark.createDataFrame(rows, portal.SESSION_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "sessions")
    portal.write_sessions_csv(df, path)
    back = portal.read_sessions_csv(spark, path)

    def norm(r):
        return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r)

    expected = [norm(tuple(None if (isinstance(v, str) and v == "NA") else v for v in r)) for r in rows]
    assert sorted(map(norm, back.collect()), key=str) == sorted(expected, key=str)


def test_ingest_requires_columns(spark):
    import pytest

    from cohortlens.sources.tables import SchemaError

    df = spark.createDataFrame([("P1", 1)], "subject_id string, session int")
    with pytest.raises(SchemaError):
        portal.ingest_portal_sessions(df)
