"""Tests for WARC parsing and revisit resolution, using hand-written records."""

import gzip
from collections import Counter

from eventimpact.llm.revisits import resolve_revisits
from eventimpact.llm.warc import parse_archives, read_warc
from tests.llm.corpus import documents

NOT_MODIFIED = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
FILES_SCHEMA = "path string, content binary"


def make_warc_record(kind, name, url, minute, block, **fields):
    date = (
        "never"
        if minute is None
        else f"2026-01-01T{minute // 60:02}:{minute % 60:02}:00Z"
    )
    fields = {
        "Type": kind,
        "Record-ID": name,
        "Target-URI": url,
        "Date": date,
        **fields,
    }
    warc_headers = "".join(
        f"WARC-{key.replace('_', '-')}: {value}\r\n" for key, value in fields.items()
    )
    return (
        f"WARC/1.1\r\n{warc_headers}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def response(name, url, minute, headers="", body=b"body", status=200, **fields):
    block = f"HTTP/1.1 {status} OK\r\n{headers}\r\n".encode() + body
    return make_warc_record("response", name, url, minute, block, **fields)


def revisit(name, url, minute, headers="", profile=NOT_MODIFIED, **fields):
    block = f"HTTP/1.1 304 Not Modified\r\n{headers}\r\n".encode()
    return make_warc_record(
        "revisit", name, url, minute, block, Profile=profile, **fields
    )


def resolved(spark, *records):
    files_df = documents(
        spark,
        [(f"{n}.warc", content) for n, content in enumerate(records)],
        FILES_SCHEMA,
    )
    return resolve_revisits(
        parse_archives(files_df).selectExpr("*", "1 AS capture")
    ).collect()


def test_reads_plain_and_gzipped_files_with_corrupt_records(spark, tmp_path):
    body = b"\xff\0\r\n\r\nWARC/1.1\r\n" * 400_000
    first = response("a", "http://x.example/", 0, "X-Long: one\r\n two\r\n", body)
    second = make_warc_record("metadata", "b", "http://x.example/", 1, b"note")
    (tmp_path / "plain.warc").write_bytes(first + second + second[:-9])
    gzip_members = map(gzip.compress, [first, second, b"junk"])
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(gzip_members))
    rows = read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    assert [
        (r.offset, r.record_type, r.status, r.headers, r.payload) for r in rows
    ] == [
        *[(0, "response", 200, [("X-Long", "one two")], body)] * 2,
        *[(len(first), "metadata", None, None, b"note")] * 2,
        *[(len(first + second), "unreadable", None, None, None)] * 2,
    ]


def test_only_permitted_headers_are_updated(spark):
    stored_headers = 'ETag: "1"\r\nContent-Length: 4\r\nVary: a\r\nVary: b\r\nServer: old\r\nX-Hop: old\r\n'
    revisit_headers = 'etag: "1"\r\nContent-Length: 0\r\nVARY: c\r\nAge: 5\r\n'
    revisit_headers += "Connection: x-hop\r\nX-Hop: new\r\n"
    (row,) = resolved(
        spark,
        response("a", "http://x.example/?b&a", 0, stored_headers),
        revisit("r", "HTTP://X.example:80/?a&b#top", 1, revisit_headers),
    )
    assert (row.outcome, row.original_id, row.payload) == ("resolved", "a", b"body")
    unchanged_headers = [("Content-Length", "4"), ("Server", "old"), ("X-Hop", "old")]
    assert row.headers == [
        *unchanged_headers,
        ("etag", '"1"'),
        ("VARY", "c"),
        ("Age", "5"),
    ]


def test_all_resolution_outcomes(spark):
    x, y, z = (f"http://{name}.example/" for name in "xyz")
    rows = resolved(
        spark,
        response("x1", x, 10, 'ETag: "1"\r\nLast-Modified: Monday\r\n', b"one"),
        *[response("x2", x, 20, 'ETag: W/"2"\r\n', b"", Payload_Digest="sha1:AB")] * 2,
        response("gone", x, 25, status=404),
        response("y1", y, 10, body=b"smaller id")
        + response("y2", y, 10, body=b"larger id"),
        revisit("same instant", x, 10, 'ETag: "1"\r\n'),
        *[revisit("weak", x, 11, 'ETag: W/"1"\r\nLast-Modified: Friday\r\n')] * 2,
        revisit("dated", x, 20, "Last-Modified: Monday\r\n"),
        revisit("older version", x, 30, 'ETag: "1"\r\n'),
        revisit("strong for weak", x, 30, 'ETag: "2"\r\n'),
        revisit("digest", x, 30, Payload_Digest="SHA1:ab"),
        revisit("other kind", x, 30, "Last-Modified: Monday\r\n"),
        revisit("other profile", x, 30, profile="identical-payload-digest"),
        revisit("bare", y, 30) + revisit("orphan", z, 30),
        revisit("no url", "", 30) + revisit("no date", x, None) + response("n", "", 0),
        None,
        b"",
    )
    assert Counter(
        (r.record_id, r.outcome, r.original_id, r.payload) for r in rows
    ) == Counter(
        [
            ("same instant", "no_earlier_response", None, None),
            *[("weak", "resolved", "x1", b"one")] * 2,
            ("dated", "resolved", "x1", b"one"),
            ("older version", "validator_mismatch", "x2", None),
            ("strong for weak", "validator_mismatch", "x2", None),
            ("digest", "resolved", "x2", b""),
            ("other kind", "no_validator", "x2", None),
            ("bare", "resolved", "y2", b"larger id"),
            ("orphan", "no_earlier_response", None, None),
            ("no url", "unusable", None, None),
            ("no date", "unusable", None, None),
        ]
    )
    assert all((row.headers is None) == (row.outcome != "resolved") for row in rows)


def test_resolves_skewed_url_across_partitions(spark, as_on_a_cluster):
    url = "http://hot.example/"
    response_minutes = (5, 150)
    records = [
        (
            response(f"f{m}", url, m, body=b"%d" % m)
            if m in response_minutes
            else revisit(m, url, m)
        )
        for m in range(200)
    ]
    rows = sorted(
        resolved(spark, b"".join(records)), key=lambda row: int(row.record_id)
    )
    assert [row.payload for row in rows] == [None] * 5 + [b"5"] * 144 + [b"150"] * 49


def test_no_files(spark):
    assert resolved(spark) == []
