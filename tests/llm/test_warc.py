"""Tests for WARC round trips and hand-built archives with out-of-order or corrupt segments. All pages are synthetic."""

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from cohortlab.llm import queries, warc
from cohortlab.llm.warc_records import encode_chunked, extract_http_payload
from tests.llm.support import create_df, generate_text, read_rows, write_corpus
from tests.support import assert_same_rows
from tests.work import recorded

CHUNKED_HEAD = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
MESSAGE = (
    CHUNKED_HEAD
    + b"4;note=x\r\nab\xff\x00\r\nA\r\n\r\n0\r\n\r\n123\r\n0\r\nTrailer: 1\r\n\r\n"
)
PAYLOAD = b"ab\xff\x00\r\n0\r\n\r\n123"


def get_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), b32encode(sha1(payload).digest()).decode()


def make_segment_record(origin_id, segment_number, block, total_length=None, extra=""):
    record_type = "response" if segment_number == 1 else "continuation"
    id_header = (
        "WARC-Record-ID"
        if segment_number == 1
        else "WARC-Record-ID: <other>\r\nwarc-segment-origin-id"
    )
    length_header = (
        f"WARC-Segment-Total-Length: {total_length}\r\n" if total_length else ""
    )
    headers = (
        f"WARC/1.1\r\nWARC-Type: {record_type}\r\n{id_header}: {origin_id}\r\nWARC-Segment-Number: {segment_number}\r\n{length_header}{extra}"
        f"Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return headers.encode() + block + b"\r\n\r\n"


def test_round_trip_preserves_sample_pages(spark, medium_dir):
    rows = queries.archived_pages(spark, medium_dir).collect()
    expected = [
        (page_id, *get_length_and_digest(html), "response", None)
        for page_id, _, html in read_rows(medium_dir, "pages")
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert max(row.n_segments for row in rows) > 1


def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, tmp_path, any_scale
):
    long_text = generate_text(1, 30_000)
    delimiter_text = "\r\n0\r\n\r\nWARC/1.1\r\n\r\n"
    cases = [
        ((5, "http://a.example/é x\r\nWARC-Type: evil", long_text), "revisit", 3),
        ((3, None, long_text), "response", None),
        ((3, None, long_text), "revisit", 3),
        ((None, "", long_text), "revisit", 3),
        ((8, "http://a.example/", None), "revisit", 7),
        ((7, "http://a.example/", ""), "response", None),
        ((7, "http://a.example/", delimiter_text), "response", None),
        ((None, None, "alone"), "response", None),
    ]
    rows = queries.archived_pages(
        spark, write_corpus(tmp_path, pages=[page for page, *_ in cases])
    ).collect()
    assert_same_rows(
        [row[:5] for row in rows],
        [(page[0], *get_length_and_digest(page[2]), *rest) for page, *rest in cases],
    )


def test_small_payloads_are_not_deduplicated_and_blocks_fit_segment_size(
    spark, tmp_path
):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "é" * 300), (4, "u", "é" * 300)]
    warc.write_archives(
        create_df(spark, pages, "pages"),
        str(tmp_path),
        3,
        segment_bytes=31,
        chunk_bytes=7,
    )
    rows = (
        warc.read_archives(spark, str(tmp_path))
        .select("page_id", "record_type", "payload")
        .collect()
    )
    responses = [(page_id, "response", html.encode()) for page_id, _, html in pages[:3]]
    assert_same_rows(rows, [*responses, (4, "revisit", None)])
    lines = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.gz")
    ).split(b"\r\n")
    assert (
        max(
            int(line.split()[1]) for line in lines if line.startswith(b"Content-Length")
        )
        == 31
    )


def test_large_page_is_split_across_size_limited_files(spark, tmp_path):
    pages = [(1, "u", generate_text(1, 20_000)), (2, "u", generate_text(2, 10))]
    files_df = warc.write_archives(
        create_df(spark, pages, "pages"),
        str(tmp_path),
        segment_bytes=1000,
        file_bytes=8000,
    )
    sizes = [path.stat().st_size for path in tmp_path.glob("*.gz")]
    assert files_df.count() == len(sizes) > 5 and max(sizes) < 9000
    rows = (
        warc.read_archives(spark, str(tmp_path)).select("page_id", "payload").collect()
    )
    assert_same_rows(rows, [(page_id, html.encode()) for page_id, _, html in pages])


def test_reassembles_out_of_order_segments_and_reports_error_status(spark, tmp_path):
    parts = [MESSAGE[offset : offset + 8] for offset in range(0, len(MESSAGE), 8)]
    total = len(MESSAGE)
    valid_segments = [
        make_segment_record("<ok>", n, part, total if n == len(parts) else None)
        for n, part in enumerate(parts, 1)
    ]
    head, tail = MESSAGE[:50], MESSAGE[50:]
    corrupt_records = [
        make_segment_record("<gap>", 1, head)
        + make_segment_record("<gap>", 3, tail, total),
        make_segment_record("<headless>", 2, tail, total),
        make_segment_record("<endless>", 1, head),
        make_segment_record("<short>", 1, head)
        + make_segment_record("<short>", 2, tail[:-1], total),
        make_segment_record("<twice>", 1, head)
        + make_segment_record("<twice>", 2, tail, total)
        + make_segment_record("<twice>", 2, tail[::-1], total),
        make_segment_record("<frame>", 1, head)
        + make_segment_record("<frame>", 2, tail[::-1], total),
        make_segment_record(
            "<sum>", 1, head, extra=f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n"
        )
        + make_segment_record("<sum>", 2, tail, total),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([*valid_segments[::-2], *corrupt_records, valid_segments[0]])
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, valid_segments[-2::-2]))
    )
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert {row.record_id: (row.status, row.payload) for row in rows} == {
        "<ok>": ("ok", PAYLOAD),
        "<gap>": ("missing_segment", None),
        "<headless>": ("missing_segment", None),
        "<endless>": ("missing_segment", None),
        "<short>": ("wrong_length", None),
        "<twice>": ("conflicting_segments", None),
        "<frame>": ("broken_framing", None),
        "<sum>": ("wrong_digest", None),
    }
    assert_same_rows(
        warc.list_records(spark, str(tmp_path)).collect(), [row[:-1] for row in rows]
    )


def test_list_records_scans_archives_once(spark, tmp_path):
    pages = [
        (1, "u", generate_text(1, 2000)),
        (2, "u", "short"),
        (3, "u", "short"),
        (None, None, None),
    ]
    warc.write_archives(
        create_df(spark, pages, "pages"), str(tmp_path), segment_bytes=1000
    )
    with recorded(spark) as metrics:
        records = warc.list_records(spark, str(tmp_path)).collect()
    assert len(metrics.nodes_like("FileScan binaryFile")) == 1
    assert_same_rows(
        records, warc.read_archives(spark, str(tmp_path)).drop("payload").collect()
    )


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(make_segment_record("<a>", 1, MESSAGE)[:-20])
    with pytest.raises(PythonException, match="cut short"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_chunked_transfer_encoding():
    assert (
        encode_chunked(b"x" * 17, 16)
        == b"10\r\n" + b"x" * 16 + b"\r\n1\r\nx\r\n0\r\n\r\n"
    )
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n1\r\nx\r\n") == b"1\r\nx\r\n"
    for malformed_body in (b"1\r\nx\r\n", b"2\r\nx\r\n0\r\n\r\n", b"z\r\n"):
        assert extract_http_payload(CHUNKED_HEAD + malformed_body) is None
