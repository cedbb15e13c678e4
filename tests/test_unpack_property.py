"""Payload decoding is an exact round trip of what was encoded."""

from __future__ import annotations

import base64
import csv
import io
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.sources import portal

HEADER = ["subject_id", "session", "start_time", "end_time", "score", "finished", "test_data"]
TEXT = st.text(alphabet='ab ,"\n\r\tNA-1', max_size=12).filter(lambda t: t != "NA")
ROW = st.tuples(
    TEXT,
    st.one_of(st.none(), st.integers(0, 999)),
    TEXT,
    TEXT,
    st.one_of(st.none(), st.floats(0, 100, allow_nan=False).map(lambda x: round(x, 2))),
    st.one_of(st.none(), st.sampled_from([0, 1])),
    TEXT,
)


def _payload(rows, crlf, wrap):
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\r\n" if crlf else "\n")
    writer.writerow(HEADER)
    for r in rows:
        writer.writerow(["NA" if v is None else v for v in r])
    b64 = base64.b64encode(buf.getvalue().encode()).decode()
    if wrap:
        b64 = "\n".join(b64[i : i + 60] for i in range(0, len(b64), 60))
    return json.dumps({"components": [{"effects": {"download": {"content": b64, "filename": "s.csv"}}}]})


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.lists(ROW, max_size=6), st.booleans(), st.booleans()), min_size=1, max_size=6))
def test_decoding_returns_the_encoded_rows(spark, docs):
    # Made-up session rows, including delimiters, quotes and line breaks inside fields.
    bodies = [(i, _payload(rows, crlf, wrap)) for i, (rows, crlf, wrap) in enumerate(docs)]
    df = spark.createDataFrame(bodies, "download_id bigint, body string")
    rows, rejects = portal.unpack_embedded_csv(df)
    got = sorted((tuple(r) for r in rows.collect()), key=repr)
    expected = sorted(
        ((i, n + 1, *r) for i, (doc_rows, _, _) in enumerate(docs) for n, r in enumerate(doc_rows)),
        key=repr,
    )
    assert got == expected
    assert rejects.count() == 0
