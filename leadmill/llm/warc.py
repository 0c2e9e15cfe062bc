"""Read and write WARC archives, with support for revisit and segmented records."""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.frames import (
    aggregate,
    add_or_replace_columns,
    add_columns,
    first_per_key,
    lookup,
    project,
    union,
)
from leadmill.functions.sql import case_when
from leadmill.llm.files import MANIFEST, create_file, distribute_files, open_seekable
from leadmill.llm.gzip_members import inflate_members
from leadmill.llm.rows import NULL_ID
from leadmill.llm.scratch import ScratchDirectory, materialize_parquet
from leadmill.llm.tasks import map_partition_rows
from leadmill.llm.warc_records import (
    parse_http_payload,
    build_http_response,
    read_records,
    serialize_record,
)
from leadmill.sources.folders import Folder, escape_glob

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_FIELD_CHARS = re.compile(r"[\s\x00-\x1f\x7f]")

# Maps column names to WARC header fields. Page-ID is this library's own extension field.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "refers_to_record": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
    "content_type": "content-type",
    "origin": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
# Columns that a segmented record inherits from its first segment.
_HEADER_COLUMNS = [
    "record_type",
    "page_id",
    "url",
    "refers_to_record",
    "stated_digest",
    "is_http",
    "path",
]


@dataclass(frozen=True)
class ArchiveLayout:
    """Byte sizes of archives, record segments and HTTP chunks, and the minimum payload size to deduplicate."""

    archive_bytes: int = 256 << 20
    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    min_revisit_bytes: int = 100


def _make_record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, ascii(key_parts))}>"


def _build_page_records(
    pages: Iterator[tuple], date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    """Yield a response or revisit record per page, plus continuation records if it exceeds one segment."""
    for page_id, url, payload, digest, original in pages:
        record_id = _make_record_id(page_id, url, digest)
        target_uri = url and _UNSAFE_FIELD_CHARS.sub(lambda match: quote(match[0]), url)
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": record_id,
            "WARC-Payload-Digest": f"sha256:{digest}",
            "WARC-Profile": original and _REVISIT_PROFILE,
            "WARC-Refers-To": original
            and _make_record_id(original["page_id"], original["url"], digest),
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": page_id,
        }
        block = build_http_response(payload, layout.chunk_bytes)
        segment_starts = range(0, len(block), layout.segment_bytes)
        for segment_number, start in enumerate(segment_starts, 1):
            if segment_number > 1:
                fields = {
                    "WARC-Type": "continuation",
                    "WARC-Record-ID": _make_record_id(record_id, segment_number),
                    "WARC-Segment-Origin-ID": record_id,
                    "WARC-Segment-Total-Length": (
                        len(block) if segment_number == len(segment_starts) else None
                    ),
                }
            segment_field = segment_number if len(segment_starts) > 1 else None
            fields |= {
                "WARC-Date": date,
                "WARC-Target-URI": target_uri,
                "WARC-Segment-Number": segment_field,
            }
            yield serialize_record(fields, block[start : start + layout.segment_bytes])


def _write_files(
    pages: Iterator[tuple], folder: str, date: str, layout: ArchiveLayout
) -> Iterator[tuple]:
    """Write archives with one gzip member per record. A record's segments may span multiple archives."""
    members = (
        gzip.compress(record, 1, mtime=0)
        for record in _build_page_records(pages, date, layout)
    )
    for file_index, first_member in enumerate(members):
        path, file = create_file(folder, file_index, "warc.gz")
        with file:
            num_bytes, num_records = file.write(first_member), 1
            while num_bytes < layout.archive_bytes and (member := next(members, None)):
                num_bytes, num_records = num_bytes + file.write(member), num_records + 1
        yield path, num_records, num_bytes


def write_archives(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    date: datetime | None = None,
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to WARC archives in a new folder and return the file manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as the
    response and its duplicates as revisits. Records are timestamped with ``date``, which defaults to now.

    Null html becomes an empty payload, and long pages are segmented, never truncated. A null url or id
    omits that header field; whitespace and control characters in a url are percent-encoded. Null ids
    sort last, and rows that tie for the smallest id are all responses. Duplicate rows are written as
    identical records. Empty input produces no archives, and other columns are ignored. Fails if the
    folder already has a manifest.
    """
    folder = Folder(pages.sparkSession, folder).uri
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = project(
        pages, "url", page_id="bigint(page_id)", payload="binary(coalesce(html, ''))"
    )
    pages = add_columns(
        pages, digest="sha2(payload, 256)", place=f"coalesce(page_id, {NULL_ID})"
    )
    with ScratchDirectory(pages.sparkSession) as scratch:
        originals_df = aggregate(
            pages.filter(f"length(payload) >= {layout.min_revisit_bytes}"),
            ["digest"],
            original="min(struct(place, page_id, url))",
            latest="max(place)",
        )
        originals_df = scratch.store(
            originals_df.filter("original.place < latest").drop("latest")
        )
        pages = project(
            add_columns(
                lookup(pages, originals_df, ["digest"]),
                is_revisit="original.place < place",
            ),
            "page_id",
            "url",
            "if(is_revisit, NULL, payload) AS payload",
            "digest",
            "if(is_revisit, original, NULL) AS original",
        )
        write_partition = partial(
            _write_files, folder=folder, date=timestamp, layout=layout
        )
        return materialize_parquet(
            map_partition_rows(
                pages, write_partition, "path string, n_records long, n_bytes long"
            ),
            f"{folder}/{MANIFEST}",
        )


def _list_archive_paths(spark: SparkSession, folder: str) -> DataFrame:
    if Folder(spark, folder).has(MANIFEST):
        return project(spark.read.parquet(escape_glob(f"{folder}/{MANIFEST}")), "path")
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return project(reader.load(escape_glob(folder)), "path")


def _read_files(paths: Iterator[tuple]) -> Iterator[tuple]:
    """Stream each archive's records, yielding a row with a null block for each corrupt region."""
    for (path,) in paths:
        with open_seekable(path) as file:
            chunks = (
                inflate_members(file) if path.endswith(".gz") else iter(file.read1, b"")
            )
            for record in read_records(chunks):
                fields, block = record or ({}, None)
                yield *map(fields.get, _FIELDS.values()), block, path


def _reassemble_segments(segments_df: DataFrame) -> DataFrame:
    """Return one row per first segment, with the ``blocks`` of all the record's segments across archives."""
    records_df = aggregate(
        add_or_replace_columns(segments_df, record_id="coalesce(origin, record_id)"),
        ["record_id"],
        head=f"min(struct(segment, {', '.join(_HEADER_COLUMNS)}))",
        parts="sort_array(collect_set(struct(segment, block)))",
        total_length="max(total_length)",
        copies="greatest(count_if(segment = 1), 1)",
    )
    error_expr = case_when(
        [
            (
                "size(array_distinct(parts.segment)) < size(parts)",
                "'conflicting segments'",
            ),
            (
                "total_length IS NULL OR parts.segment <> sequence(1L, size(parts))",
                "'missing segment'",
            ),
            (
                "total_length <> aggregate(parts, 0L, (total, part) -> total + length(part.block))",
                "'wrong total length'",
            ),
        ]
    )
    records_df = project(
        records_df,
        "record_id",
        "head.*",
        "copies",
        blocks="parts.block",
        problem=error_expr,
    )
    return project(
        add_columns(records_df, copy="explode(sequence(1, copies))"),
        "record_id",
        *_HEADER_COLUMNS,
        "blocks",
        "problem",
    )


def _decode_payloads(blocks: pa.Array, is_http: pa.Array) -> pa.Array:
    joined_blocks = (
        b"".join(parts.as_py()) if parts.is_valid else None for parts in blocks
    )
    payloads = (
        block and (parse_http_payload(block) if http else block)
        for block, http in zip(joined_blocks, is_http.to_pylist())
    )
    return pa.array(payloads, pa.binary())


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives in a folder's manifest, or all ``.warc`` and ``.warc.gz`` files if it has none.

    Segments are grouped by origin id, ordered by segment number and validated against the total length;
    only segmented records are shuffled. HTTP headers and chunked transfer encoding are stripped, and
    hexadecimal SHA-256 digests are verified.

    Returns one row per logical record with ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record``,
    ``path``, ``payload`` and ``problem``. Corrupt data does not fail the job: ``problem`` describes the error, and
    the payload is null unless the only error is a digest mismatch. Each corrupt region of an archive produces one
    such row, and later records are read as usual, unless the whole archive is a single gzip member. Revisits also
    have a null payload; see ``resolve_revisits``.
    """
    schema = ", ".join(
        [*(f"{column} string" for column in _FIELDS), "block binary", "path string"]
    )
    records_df = add_or_replace_columns(
        map_partition_rows(
            distribute_files(_list_archive_paths(spark, folder)), _read_files, schema
        ),
        **{
            name: f"try_cast({name} AS bigint)"
            for name in ("page_id", "segment", "total_length")
        },
        is_http="startswith(lower(content_type), 'application/http')",
    )
    unsegmented_df = project(
        records_df.filter("segment IS NULL"),
        "record_id",
        *_HEADER_COLUMNS,
        blocks="array(block)",
        problem="if(block IS NULL, 'damaged archive', NULL)",
    )
    records_df = add_columns(
        union(
            [
                unsegmented_df,
                _reassemble_segments(records_df.filter("segment IS NOT NULL")),
            ]
        ),
        has_payload="problem IS NULL AND record_type IS DISTINCT FROM 'revisit'",
    )
    decode_udf = F.arrow_udf(_decode_payloads, "binary")
    records_df = records_df.withColumn(
        "payload", decode_udf(F.expr("if(has_payload, blocks, NULL)"), "is_http")
    )
    expected_digest = (
        "nullif(regexp_extract(lower(stated_digest), '^sha-?256:([0-9a-f]{64})$'), '')"
    )
    error_expr = case_when(
        [
            ("has_payload AND payload IS NULL", "'broken framing'"),
            (f"{expected_digest} <> sha2(payload, 256)", "'wrong digest'"),
        ],
        otherwise="problem",
    )
    return project(
        records_df,
        "record_id",
        "record_type",
        "page_id",
        "url",
        "refers_to_record",
        "path",
        "payload",
        problem=error_expr,
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Fill ``columns`` of each revisit from the response it refers to, and add that page's id as ``refers_to``.

    Pass ``payload`` or columns derived from it. Revisits with no matching response get nulls.
    """
    records_df = materialize_parquet(records_df)
    responses_df = first_per_key(
        records_df.filter("record_type = 'response'"),
        ["record_id"],
        ["problem", "path"],
    )
    responses_df = project(
        responses_df, *columns, refers_to_record="record_id", refers_to="page_id"
    )
    revisits_df = lookup(
        records_df.filter("record_type = 'revisit'").drop(*columns),
        responses_df,
        ["refers_to_record"],
    )
    return union(
        [records_df.filter("record_type IS DISTINCT FROM 'revisit'"), revisits_df]
    )
