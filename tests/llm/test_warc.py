"""Test WARC round trips and the handling of deliberately corrupted synthetic archives."""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from garimpo.llm.warc import (
    ArchiveLayout,
    archived_pages,
    build_capture_index,
    read_archives,
    write_archives,
)
from garimpo.llm.warc_format import extract_http_payload, record, iter_records
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    run_reference_query,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

SCHEMA = "page_id long, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS + b"5;name=x\r\nhello\r\nA\r\n, archive!\r\n0\r\nTrailer: y\r\n\r\n"
)


def make_segment_records(name, block, size=30, total=None, **extra_headers):
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
    }
    continuation_headers = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": name}
    for segment_number, start in enumerate(range(0, len(block), size), 1):
        total_length = (total or len(block)) if start + size >= len(block) else None
        segment_headers = {
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": total_length,
        }
        yield record(
            (continuation_headers if start else response_headers | extra_headers)
            | segment_headers,
            block[start : start + size],
        )


def test_segmented_pages_round_trip_across_multiple_files(spark, tmp_path):
    forged_records = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n" * 9
    texts = [
        *EDGE_CASE_TEXTS,
        forged_records,
        generate_text(1, 9000),
        *("é" * n for n in range(40, 140)),
    ]
    pages = [(n, f"http://a.example/{n}", html) for n, html in enumerate(texts)]
    pages += [
        (None, None, "no id"),
        (-1, "http://a.example/ x\r\nWARC-Type: revisit", "odd url"),
    ]
    layout = ArchiveLayout(chunk_bytes=77, segment_bytes=300, records_per_file=20)
    write_archives(
        with_conflicting_columns(frame(spark, pages, SCHEMA), "payload", "id"),
        tmp_path / "a",
        layout,
    )

    results = read_archives(spark, tmp_path / "a").collect()
    assert Counter(
        (row.page_id, bytes(row.payload), row.record_type) for row in results
    ) == Counter(
        (page_id, (html or "").encode(), "response") for page_id, _, html in pages
    )
    assert {row.url for row in results} >= {
        "about:blank",
        "http://a.example/%20x%0D%0AWARC-Type:%20revisit",
    }

    archives = list((tmp_path / "a").glob("part-*.warc.gz"))
    assert len(archives) > 10
    remaining = archives[0].read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        member = decompressor.decompress(remaining)
        remaining = decompressor.unused_data
        assert (
            decompressor.eof
            and member.startswith(b"WARC/1.1\r\n")
            and len(list(iter_records(member))) == 1
        )
    with pytest.raises(AnalysisException):
        write_archives(frame(spark, pages, SCHEMA), tmp_path / "a")


def test_large_duplicates_become_revisit_records_of_max_page_id(spark, tmp_path):
    small_html, large_html = "x" * 999, "é" * 500
    pages = [
        (1, "u", small_html),
        (2, "u", small_html),
        (3, "u", large_html),
        (None, "u", large_html),
        *[(9, "u", large_html)] * 2,
    ]
    write_archives(
        frame(spark, pages, SCHEMA), tmp_path / "a", ArchiveLayout(segment_bytes=400)
    )
    small_metadata, large_metadata = (
        (len(html.encode()), hashlib.sha1(html.encode()).hexdigest())
        for html in (small_html, large_html)
    )
    assert Counter(
        map(tuple, build_capture_index(read_archives(spark, tmp_path / "a")).collect())
    ) == {
        (1, *small_metadata, "response", None, "ok"): 1,
        (2, *small_metadata, "response", None, "ok"): 1,
        (3, *large_metadata, "revisit", 9, "ok"): 1,
        (None, *large_metadata, "revisit", 9, "ok"): 1,
        (9, *large_metadata, "response", None, "ok"): 2,
    }


def test_reports_corrupt_records_and_reads_valid_ones(spark, tmp_path):
    valid_segments = list(make_segment_records("whole", CHUNKED_RESPONSE, 8))
    gap_segments = list(make_segment_records("gap", CHUNKED_RESPONSE))
    corrupt_records = [
        gap_segments[0],
        *gap_segments[2:],
        *list(make_segment_records("no end", CHUNKED_RESPONSE))[:-1],
        *list(make_segment_records("no start", CHUNKED_RESPONSE))[1:],
        *make_segment_records("length", CHUNKED_RESPONSE, total=5),
        *make_segment_records("framing", CHUNKED_HEADERS + b"ff\r\nshort\r\n0\r\n\r\n"),
        *make_segment_records(
            "digest", CHUNKED_RESPONSE, **{"WARC-Payload-Digest": "sha1:" + "A" * 32}
        ),
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(
            [*reversed(valid_segments[3:]), *corrupt_records, valid_segments[0][:15]]
        )
    )
    (tmp_path / "b.warc").write_bytes(
        b"noise\r\nmore\r\n" + gzip.decompress(b"".join(valid_segments[:5]))
    )
    results = read_archives(spark, tmp_path).collect()
    assert Counter((row.record_id, row.status) for row in results) == {
        ("whole", "ok"): 1,
        ("gap", "missing segment"): 1,
        ("no end", "missing segment"): 1,
        (None, "missing segment"): 1,
        ("length", "wrong total length"): 1,
        ("framing", "broken framing"): 1,
        ("digest", "wrong digest"): 1,
        (None, "damaged record"): 2,
    }
    assert [row.payload for row in results if row.payload is not None] == [
        b"hello, archive!"
    ]


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nhello\r\n", b"5\r\nhello!\r\n0\r\n\r\n", b"x\r\n"]
)
def test_malformed_chunks_return_no_payload(body):
    assert extract_http_payload(CHUNKED_HEADERS + body) is None


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_archives(frame(spark, [], SCHEMA), tmp_path / "a")
    assert build_capture_index(read_archives(spark, tmp_path / "a")).collect() == []


def test_sample_corpus_matches_reference(spark, corpus):
    assert_same_rows(
        archived_pages(spark, corpus).collect(),
        run_reference_query(corpus, "pages", "archived_pages"),
    )
