"""Store a tokenised corpus as a folder of wavelet-matrix shards that can be decoded or searched in place.

A shard is a single Zstandard frame containing, all little-endian: the 8 magic bytes; the document, token
and plane counts as 64-bit integers; each document's id and token count as 64-bit integers; a null mask
with one byte per document (1 if its id is null); and the bit-planes. The folder's manifest lists the
shards with the starting token position of each.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import aggregate, add_columns, project
from leadmill.functions.sql import literal_list
from leadmill.llm.arrays import (
    to_binary_column,
    sizes_to_offsets,
    batches_to_rows,
    slice_batches,
)
from leadmill.llm.expressions import let
from leadmill.llm.files import MANIFEST, create_file, distribute_files, open_file
from leadmill.llm.rows import DOC_KEY_COLUMNS, TEXT_BYTES, keyed
from leadmill.llm.scratch import materialize_parquet
from leadmill.llm.tokens import ENCODE_BATCH_BYTES, TOKEN_ID_DTYPE, broadcast_encoder
from leadmill.llm.wavelet_matrix import WaveletMatrix
from leadmill.sources.folders import Folder, escape_glob

_MAGIC_BYTES = b"WAVELET1"
_HEADER_FORMAT = "<8s3q"
_READ_BATCH_TOKENS = 1 << 16


class Shard(NamedTuple):
    """A group of complete documents: their ids, token offsets and tokens."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize and compress the shard."""
        sections = (
            struct.pack(
                _HEADER_FORMAT,
                _MAGIC_BYTES,
                len(self.doc_ids),
                self.tokens.size,
                len(self.tokens.packed),
            ),
            np.stack(
                (self.doc_ids.fill_null(0).to_numpy(), np.diff(self.offsets)), axis=1
            )
            .astype("<i8")
            .tobytes(),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes(),
            self.tokens.packed.tobytes(),
        )
        return zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            b"".join(sections)
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        """Deserialize a shard without unpacking its bit-planes."""
        content = zstandard.decompress(content)
        magic, num_documents, num_tokens, num_planes = struct.unpack_from(
            _HEADER_FORMAT, content
        )
        if magic != _MAGIC_BYTES:
            raise ValueError("Not a token shard")
        body = np.frombuffer(content, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        doc_table, null_mask, packed = np.split(
            body, [16 * num_documents, 17 * num_documents]
        )
        doc_ids, sizes = doc_table.view("<i8").reshape(-1, 2).T
        matrix = WaveletMatrix(packed.reshape(num_planes, -1), num_tokens)
        return cls(
            pa.array(doc_ids, mask=null_mask.view(bool)),
            sizes_to_offsets(sizes),
            matrix,
        )


def _build_shards(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, shard_tokens: int
) -> Iterator[Shard]:
    def build_shard(encoded_batches: list[tuple]) -> Shard:
        doc_ids, sizes, token_ids = zip(*encoded_batches, strict=True)
        offsets = sizes_to_offsets(np.concatenate(sizes))
        return Shard(
            pa.concat_arrays(doc_ids),
            offsets,
            WaveletMatrix.of(np.concatenate(token_ids)),
        )

    pending, num_tokens = [], 0
    for batch in slice_batches(batches, min(ENCODE_BATCH_BYTES, 2 * shard_tokens)):
        token_ids, offsets = encoder.value.encode(batch["data"])
        pending.append((batch["doc_id"], np.diff(offsets), token_ids))
        num_tokens += len(token_ids)
        if num_tokens >= shard_tokens:
            yield build_shard(pending)
            pending, num_tokens = [], 0
    if pending:
        yield build_shard(pending)


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Broadcast,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    for shard_index, shard in enumerate(_build_shards(batches, encoder, shard_tokens)):
        path, file = create_file(folder, shard_index, "wavelet.zst")
        with file:
            file.write(shard.to_bytes())
        yield pa.record_batch(
            {
                "path": [path],
                "n_documents": [len(shard.doc_ids)],
                "n_tokens": [shard.tokens.size],
            }
        )


def _load_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Shard]]:
    for path, start in batches_to_rows(batches, "path", "start"):
        with open_file(path) as file:
            yield start, Shard.from_bytes(file.read())


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for start, (doc_ids, offsets, tokens) in _load_shards(batches):
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_column(
                    tokens.decode().astype(TOKEN_ID_DTYPE), offsets
                ),
            }
        )


def _read_range(
    batches: Iterator[pa.RecordBatch], first: int, end: int
) -> Iterator[pa.RecordBatch]:
    for start, shard in _load_shards(batches):
        shard_positions = np.arange(
            max(first - start, 0), min(end - start, shard.tokens.size)
        )
        for positions in np.array_split(
            shard_positions, len(shard_positions) // _READ_BATCH_TOKENS + 1
        ):
            yield pa.record_batch(
                {"position": start + positions, "token": shard.tokens.access(positions)}
            )


def _count_tokens(
    batches: Iterator[pa.RecordBatch], tokens: list[int]
) -> Iterator[pa.RecordBatch]:
    for _, shard in _load_shards(batches):
        counts = pa.array(map(shard.tokens.count, tokens), pa.int64())
        yield pa.record_batch(
            {"token": pa.array(tokens, pa.int64()), "occurrences": counts}
        )


def _find_token(
    batches: Iterator[pa.RecordBatch], token: int
) -> Iterator[pa.RecordBatch]:
    for start, (doc_ids, offsets, tokens) in _load_shards(batches):
        positions = tokens.occurrences(token)
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "offset": positions - offsets[doc_indices],
                "position": start + positions,
            }
        )


class TokenShards:
    """Reader for the output of ``write_token_shards``. Token positions are zero-based and corpus-wide."""

    def __init__(self, spark: SparkSession, folder: str):
        self.manifest = spark.read.parquet(escape_glob(f"{folder}/{MANIFEST}"))

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return distribute_files(self.manifest).mapInArrow(_read_documents, schema)

    def between(self, first: int, end: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[first, end)``, reading only the overlapping shards."""
        shards_df = distribute_files(
            self.manifest.filter(f"start < {end} AND start + n_tokens > {first}")
        )
        return shards_df.mapInArrow(
            partial(_read_range, first=first, end=end), "position long, token long"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each given ``token`` without decoding any shard."""
        count_tokens = partial(_count_tokens, tokens=sorted(set(tokens)))
        shard_counts_df = distribute_files(self.manifest).mapInArrow(
            count_tokens, "token long, occurrences long"
        )
        return aggregate(shard_counts_df, ["token"], occurrences="sum(occurrences)")

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``doc_id``, in-document ``offset`` and corpus ``position`` of each occurrence of a token."""
        schema = "doc_id long, offset long, position long"
        return distribute_files(self.manifest).mapInArrow(
            partial(_find_token, token=token), schema
        )


def _sort_by_doc_key(documents_df: DataFrame) -> DataFrame:
    """Range-partition and sort ``keyed`` documents. ``orderBy`` samples whole rows, so it would read all texts twice.

    Range bounds are computed from the ids alone. A skewed id that spans several ranges is split by ``_variant``.
    """
    num_partitions = int(
        documents_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    quantiles = f"from_json('{[i / num_partitions for i in range(num_partitions)]}', 'array<double>')"
    (lower_bounds,) = project(
        documents_df,
        firsts=f"percentile_approx(_id, {quantiles}, {20 * num_partitions})",
    ).first()
    bounds = f"from_json('{sorted(lower_bounds or [])[1:]}', 'array<bigint>')"
    search_steps = f"array({literal_list(1 << bit for bit in reversed(range(num_partitions.bit_length())))})"
    first_partition, last_partition = (
        f"aggregate({search_steps}, 0, (at, step) -> if(get({bounds}, at + step - 1) {comparison} _id, at + step, at))"
        for comparison in ("<", "<=")
    )
    fraction = f"(shiftright(_variant, 32) + {2**31})"
    partition_id = let(
        f"int(first + shiftright((last - first + 1) * {fraction}, 32))",
        first=first_partition,
        last=last_partition,
    )
    return (
        add_columns(documents_df, number=partition_id)
        .repartitionById(num_partitions, "number")
        .sortWithinPartitions(*DOC_KEY_COLUMNS)
    )


def write_token_shards(
    documents_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 21,
) -> TokenShards:
    """Tokenise each ``text``, append ``end_id`` and write the token ids to a new folder in ``doc_id`` order.

    A shard is flushed once it reaches ``shard_tokens``. Documents are never split, so a very long one produces
    an oversized shard. Null or empty text encodes to just the end id. Every row is written: null ids sort last,
    and rows with the same id are ordered by a hash of their text. Empty input produces an empty manifest.
    Other columns are ignored. Fails if the folder already has a manifest.
    """
    spark = documents_df.sparkSession
    folder = Folder(spark, folder).uri
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)
    sorted_df = _sort_by_doc_key(keyed(project(documents_df, "doc_id", "text")))
    shards_df = project(sorted_df, doc_id="bigint(doc_id)", data=TEXT_BYTES).mapInArrow(
        partial(
            _write_shards, folder=folder, encoder=encoder, shard_tokens=shard_tokens
        ),
        "path string, n_documents long, n_tokens long",
    )
    # The unpartitioned window is safe because there is only one small row per file.
    materialize_parquet(
        add_columns(shards_df, start="sum(n_tokens) OVER (ORDER BY path) - n_tokens"),
        f"{folder}/{MANIFEST}",
    )
    return TokenShards(spark, folder)
