"""Tests for WARC parsing and revisit resolution. All archives, including corrupt ones, are synthetic."""

import gzip
import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from gridtide.llm.revisits import canonical_url, resolve_revisits
from gridtide.llm.warc_records import parse_warc, read_warc
from tests.llm.corpus import collect_by_doc_id, documents, with_conflicting_columns


def warc_record(
    warc_type: str,
    record_id: str,
    url: str | None,
    minute: int | None,
    block: bytes,
    *more: str,
) -> bytes:
    fields = [
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"content-length: {len(block)}",
        *more,
    ]
    fields += [f"WARC-Target-URI: http://{url}"] * (url is not None)
    fields += (
        []
        if minute is None
        else [f"WARC-Date: 2024-03-10T{minute // 60:02d}:{minute % 60:02d}:00Z"]
    )
    return "\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def http_header_block(status: int, *headers: str) -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode()


def response_record(
    record_id, url, minute, *headers, body=None, status=200, more=()
) -> bytes:
    return warc_record(
        "response",
        record_id,
        url,
        minute,
        http_header_block(status, *headers) + (body or record_id.encode()),
        *more,
    )


def revisit_record(record_id, url, minute, *headers, more=()) -> bytes:
    return warc_record(
        "revisit", record_id, url, minute, http_header_block(304, *headers), *more
    )


def parse_warc_contents(spark, *contents):
    return parse_warc(
        spark.createDataFrame(
            pa.table({"content": pa.array(contents, pa.binary())})
        ).coalesce(2)
    )


def test_canonicalises_url_variants(spark):
    cases = {
        "<HTTP://name@A.Test:80?b=2&utm_source=x&a=1#top>": "http://a.test/?a=1&b=2",
        "https://a.test:443/Path?utm_medium=y": "https://a.test/Path",
        "https://a.test:80/": "https://a.test:80/",
        " dns:a.test": "dns:a.test",
        "": None,
        None: None,
    }
    result_df = documents(spark, list(cases)).withColumn(
        "url", canonical_url(F.col("text"))
    )
    assert collect_by_doc_id(result_df, "url") == list(cases.values())


def test_reads_plain_gzipped_and_corrupt_files(spark, tmp_path):
    body = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"
    response = response_record("a", "x", 150, "Vary: a,", "\tb", body=body)
    metadata = warc_record("metadata", "b", None, None, b"note")
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(response) + gzip.compress(metadata)
    )
    (tmp_path / "cut.warc").write_bytes(metadata + response[:-20])
    rows = read_warc(spark, tmp_path).collect()
    assert Counter(row.warc_type for row in rows) == {
        "response": 1,
        "metadata": 2,
        "malformed": 1,
    }
    (page,) = (row for row in rows if row.status == 200)
    assert (str(page.warc_date), page.headers, page.payload) == (
        "2024-03-10 02:30:00",
        [("Vary", "a, b")],
        body,
    )
    assert [
        row.warc_type
        for row in parse_warc_contents(
            spark, None, b"", b"junk", b"\x1f\x8bjunk"
        ).collect()
    ] == ["malformed"] * 2


def test_cache_validators_determine_revisit_outcome(spark):
    etag = 'ETag: "1"'
    last_modified = "Last-Modified: Friday"
    records = [
        response_record("old", "a", 1, 'ETag: "0"'),
        *[response_record("new", "a", 5, etag, last_modified)] * 2,
        response_record("mid", "a", 5, 'ETag: "2"'),
        response_record("error", "a", 6, etag, status=503),
        response_record("partial", "a", 7, etag, more=["WARC-Truncated: length"]),
        response_record("weak", "b", 1, 'etag: W/"1"'),
        response_record("nowhere", None, 1, etag),
        response_record("undated", "c", None, etag),
    ]
    cases = {
        revisit_record("strong", "A:80/#x", 9, etag): ("resolved", "new"),
        revisit_record("weakened", "a", 9, 'ETag: W/"1"'): ("resolved", "new"),
        revisit_record("dated", "a", 9, last_modified): ("resolved", "new"),
        revisit_record("linked", "a", 9, more=["WARC-Refers-To: new"]): (
            "resolved",
            "new",
        ),
        revisit_record("simultaneous", "a", 5, 'ETag: "0"'): ("resolved", "old"),
        revisit_record("outdated", "a", 9, 'ETag: "0"', last_modified): (
            "validator_mismatch",
            "new",
        ),
        revisit_record("strengthened", "b", 9, etag): ("validator_mismatch", "weak"),
        revisit_record("bare", "a", 9): ("no_validator", "new"),
        revisit_record("early", "a", 0, etag): ("no_earlier_response", None),
        revisit_record("lost", None, 9, etag): ("no_earlier_response", None),
        revisit_record("timeless", "a", None, etag): ("no_earlier_response", None),
        revisit_record("unknown", "c", 9, etag): ("no_earlier_response", None),
    }
    records_df = with_conflicting_columns(
        parse_warc_contents(spark, *records, *cases, *cases),
        "url",
        "key",
        "range",
        "outcome",
        "source_key",
    )
    rows = resolve_revisits(records_df).collect()
    record_ids = [content.split(b"\r\n")[2].decode().split()[1] for content in cases]
    expected = [
        (record_id, *result) for record_id, result in zip(record_ids, cases.values())
    ]
    assert Counter(
        (row.record_id, row.outcome, row.source_record_id) for row in rows
    ) == Counter(expected * 2)
    assert all(
        row.payload
        == (row.source_record_id.encode() if row.outcome == "resolved" else None)
        for row in rows
    )


def test_updates_only_allowed_headers_and_preserves_payload(spark):
    body = random.Random(1).randbytes(6_000_000)
    response = response_record(
        "a",
        "x",
        1,
        "ETag: 1",
        "Content-Length: 6000000",
        "vary: old",
        "Expires: soon",
        body=body,
    )
    revisit = revisit_record(
        "b",
        "x",
        2,
        "ETag: 1",
        "Content-Length: 0",
        "Vary: a",
        "VARY: b",
        "Connection: close",
    )
    (row,) = resolve_revisits(parse_warc_contents(spark, response + revisit)).collect()
    unchanged_headers = [("Content-Length", "6000000"), ("Expires", "soon")]
    assert row.headers == [
        *unchanged_headers,
        ("ETag", "1"),
        ("Vary", "a"),
        ("VARY", "b"),
    ]
    assert row.payload == body
    assert resolve_revisits(parse_warc_contents(spark)).collect() == []


def test_hot_url_spanning_range_partitions_matches_brute_force_search(spark, settings):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "12"}
    )
    rng = random.Random(2)
    fetches = [
        (f"{i:04d}", rng.choice(["hot"] * 6 + list("abz")), rng.randrange(600))
        for i in range(900)
    ]
    responses, revisits = fetches[:18], fetches[18:]
    records = [response_record(*fetch, "ETag: 1") for fetch in responses] + [
        revisit_record(*fetch, "ETag: 1") for fetch in revisits
    ]

    def find_latest_response_id(url: str, before: int) -> str | None:
        candidates = [
            (minute, record_id)
            for record_id, response_url, minute in responses
            if response_url == url and minute < before
        ]
        return max(candidates, default=(0, None))[1]

    result_df = resolve_revisits(parse_warc_contents(spark, b"".join(records))).select(
        "record_id", "source_record_id"
    )
    assert sorted(result_df.collect()) == [
        (record_id, find_latest_response_id(url, minute))
        for record_id, url, minute in revisits
    ]
