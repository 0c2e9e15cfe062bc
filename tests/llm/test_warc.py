"""Tests for WARC round trips and for reading synthetic, deliberately corrupted archives."""

from __future__ import annotations

import gzip
import io
from collections import Counter
from pathlib import Path

import pytest

from leadmill.llm.gzip_members import inflate_members
from leadmill.llm.queries import warc_round_trip
from leadmill.llm.sql import ARCHIVED_RECORDS
from leadmill.llm.warc import (
    ArchiveLayout,
    resolve_revisits,
    read_archives,
    write_archives,
)
from leadmill.llm.warc_records import parse_http_payload, read_records, serialize_record
from tests.llm.corpus import collect_rows, documents, generate_text, query_duckdb

CHUNKED_RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
HTTP_HEADERS = {"Content-Type": "application/http; msgtype=response"}


def pages(spark, rows):
    return documents(spark, rows, "page_id long, url string, html string")


@pytest.mark.parametrize(
    ("response", "payload"),
    [
        (
            CHUNKED_RESPONSE_HEAD
            + b"3;note=1\r\nabc\r\nA \r\n\r\n0\r\n\r\nxyz\r\n0\r\nTrailer: t\r\n\r\n",
            b"abc\r\n0\r\n\r\nxyz",
        ),
        (CHUNKED_RESPONSE_HEAD + b"0\r\n\r\n", b""),
        (
            b"HTTP/1.1 200 OK\r\n\r\nTransfer-Encoding: chunked\r\n",
            b"Transfer-Encoding: chunked\r\n",
        ),
        (CHUNKED_RESPONSE_HEAD + b"3\r\nabcd\r\n0\r\n\r\n", None),
        (CHUNKED_RESPONSE_HEAD + b"3\r\nabc\r\n", None),
        (CHUNKED_RESPONSE_HEAD + b"f" * 40 + b"\r\nabc", None),
        (b"HTTP/1.1 200 OK", None),
    ],
)
def test_parses_chunked_transfer_encoding(response, payload):
    assert parse_http_payload(response) == payload


def test_round_trip_with_segments_across_archives(spark, tmp_path):
    shared_html = generate_text(1, 400)
    html_with_delimiters = "é\r\n\r\nWARC/1.1\r\n0\r\n\r\n\x00" * 50
    cases = [
        ((5, "http://a.test/5", shared_html), "revisit", 2),
        ((2, "http://a.test/2", shared_html), "response", None),
        ((2, "http://a.test/2", shared_html), "response", None),
        ((None, None, shared_html), "revisit", 2),
        *(
            ((page_id, "http://a.test/", "x" * 99), "response", None)
            for page_id in (6, 7)
        ),
        ((8, "http://a.test/", "é" * 50), "response", None),
        ((9, "http://a.test/", "é" * 50), "revisit", 8),
        ((10, "http://a.test/é", html_with_delimiters), "response", None),
        ((11, "", None), "response", None),
        ((12, None, ""), "response", None),
        (
            (13, "http://a.test/\r\nWARC-Type: revisit", generate_text(2, 30_000)),
            "response",
            None,
        ),
    ]
    layout = ArchiveLayout(archive_bytes=40_000, segment_bytes=700, chunk_bytes=123)
    manifest = write_archives(
        pages(spark, [page for page, _, _ in cases]), str(tmp_path), layout
    ).collect()
    assert len(manifest) > 3
    # Simulate an orphaned archive from a failed attempt, which is not listed in the manifest.
    (tmp_path / "left-over.warc.gz").write_bytes(
        Path(manifest[0].path.removeprefix("file:")).read_bytes()
    )

    records_df = resolve_revisits(read_archives(spark, str(tmp_path)), "payload")
    url_escapes = str.maketrans({"\r": "%0D", "\n": "%0A", " ": "%20"})
    assert collect_rows(
        records_df.select(
            "page_id", "url", "payload", "record_type", "refers_to", "problem"
        )
    ) == Counter(
        (
            page_id,
            url and url.translate(url_escapes),
            (html or "").encode(),
            record_type,
            refers_to,
            None,
        )
        for (page_id, url, html), record_type, refers_to in cases
    )


def test_corruption_is_reported_per_record(spark, tmp_path):
    block = CHUNKED_RESPONSE_HEAD + b"5\r\nhello\r\n0\r\n\r\n"

    def make_segments(record_id, total_length=len(block)):
        first_headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            **HTTP_HEADERS,
        }
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Segment-Origin-ID": record_id,
        }
        return [
            serialize_record({**first_headers, "WARC-Segment-Number": 1}, block[:20]),
            serialize_record(
                {**continuation_headers, "WARC-Segment-Number": 2}, block[20:53]
            ),
            serialize_record(
                {
                    **continuation_headers,
                    "WARC-Segment-Number": 3,
                    "WARC-Segment-Total-Length": total_length,
                },
                block[53:],
            ),
        ]

    valid_segments = make_segments("whole")
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [
                valid_segments[2],
                *make_segments("gap")[::2],
                *make_segments("headless")[1:],
                *make_segments("endless")[:2],
                *make_segments("short", total_length=5),
                *make_segments("forked"),
                make_segments("forked")[1].replace(b"hel", b"yel"),
                serialize_record(
                    {"WARC-Record-ID": "unframed", **HTTP_HEADERS},
                    CHUNKED_RESPONSE_HEAD + b"zz",
                ),
                serialize_record(
                    {
                        "WARC-Record-ID": "altered",
                        "WARC-Payload-Digest": f"sha256:{'0' * 64}",
                        **HTTP_HEADERS,
                    },
                    block,
                ),
                serialize_record({"WARC-Record-ID": "plain\r\n\ttext"}, b"as it is"),
            ]
        )
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(
            map(
                gzip.compress,
                [
                    valid_segments[1],
                    valid_segments[0],
                    valid_segments[1],
                    valid_segments[2],
                ],
            )
        )[:-40]
    )
    assert collect_rows(
        read_archives(spark, str(tmp_path)).select("record_id", "payload", "problem")
    ) == Counter(
        [
            ("whole", b"hello", None),
            *(
                (record_id, None, "missing segment")
                for record_id in ("gap", "headless", "endless")
            ),
            ("short", None, "wrong total length"),
            ("forked", None, "conflicting segments"),
            ("unframed", None, "broken framing"),
            ("altered", b"hello", "wrong digest"),
            ("plain text", b"as it is", None),
            (None, None, "damaged archive"),
        ]
    )


def make_resource_record(record_id, n_words=300):
    return serialize_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id},
        generate_text(record_id, n_words).encode(),
    )


def corrupt_byte(data, offset):
    corrupted = bytearray(data)
    corrupted[offset] ^= 0x55
    return bytes(corrupted)


def read_record_ids(chunks):
    return [
        record and int(record[0]["warc-record-id"]) for record in read_records(chunks)
    ]


def decompress_members(*members):
    return inflate_members(io.BufferedReader(io.BytesIO(b"".join(members))))


@pytest.mark.parametrize("piece_bytes", [1, 7, 1 << 20])
@pytest.mark.parametrize(
    "damage",
    [
        lambda record: record[:10],
        lambda record: record[:25],
        lambda record: record[:-200],
        lambda record: record[50:],
        lambda record: record.replace(b"Length: ", b"Length: 9"),
        lambda record: record.replace(b"Length: ", b"Length: 999999999999"),
        lambda record: record.replace(b"Length: ", b"Length: -"),
        lambda record: record[:-100] + b"some more bytes" + record[-100:],
        lambda record: b"\xff" * 5000,
    ],
)
def test_reader_recovers_after_corrupt_record(damage, piece_bytes):
    archive = b"".join(
        (
            damage(make_resource_record(record_id))
            if record_id in (0, 3, 6)
            else make_resource_record(record_id)
        )
        for record_id in range(7)
    )
    chunks = (
        archive[start : start + piece_bytes]
        for start in range(0, len(archive), piece_bytes)
    )
    assert read_record_ids(chunks) == [None, 1, 2, None, 4, 5, None]


def test_corrupt_or_truncated_gzip_member_loses_only_its_own_record():
    first, second, *others = (
        gzip.compress(make_resource_record(record_id)) for record_id in range(4)
    )
    # Skip the 10-byte gzip header, which includes a timestamp and other fields that no checksum covers.
    for offset in range(10, len(second) - 9):
        assert read_record_ids(
            decompress_members(first, corrupt_byte(second, offset), *others)
        ) == [0, None, 2, 3]
        assert read_record_ids(decompress_members(first, second[:offset], *others))[
            -3:
        ] == [None, 2, 3]


def test_gzip_members_may_be_padded_and_need_not_align_with_records():
    archive = b"".join(
        make_resource_record(record_id, 100_000) for record_id in range(5)
    )
    padded_members = (
        gzip.compress(archive[:1000]),
        bytes(600),
        gzip.compress(archive[1000:], 1),
        bytes(9),
    )
    assert read_record_ids(decompress_members(*padded_members)) == [0, 1, 2, 3, 4]
    assert read_record_ids(decompress_members(gzip.compress(archive, 1)[:-100])) == [
        0,
        1,
        2,
        3,
        None,
    ]


def test_corrupting_written_archive_loses_only_the_affected_page(spark, tmp_path):
    rows = [
        (page_id, f"http://a.test/{page_id}", generate_text(page_id, 500))
        for page_id in range(40)
    ]
    (archive,) = write_archives(
        pages(spark, rows).coalesce(1), str(tmp_path / "whole")
    ).collect()
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken/a.warc.gz").write_bytes(
        corrupt_byte(Path(archive.path.removeprefix("file:")).read_bytes(), 500)
    )
    records = read_archives(spark, str(tmp_path / "broken")).collect()
    assert Counter(record.problem for record in records) == {
        None: 39,
        "damaged archive": 1,
    }
    assert all(
        record.payload == rows[record.page_id][2].encode()
        for record in records
        if not record.problem
    )


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path)).isEmpty()
    assert resolve_revisits(read_archives(spark, str(tmp_path)), "payload").isEmpty()


def test_sample_pages_match_reference_sql(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    assert collect_rows(warc_round_trip(spark, folder)) == query_duckdb(
        folder, ARCHIVED_RECORDS
    )
