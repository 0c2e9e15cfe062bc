"""Tests for encoding, sequence packing and token shards, checked against tokenizing each full text directly."""

from __future__ import annotations

from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from leadmill.llm.files import distribute_files
from leadmill.llm.packing import pack_documents
from leadmill.llm.queries import sequence_packing, token_shard_round_trip
from leadmill.llm.tables import resolve_tokenizer_path
from leadmill.llm.token_shards import write_token_shards
from leadmill.llm.tokens import Encoder
from leadmill.llm.wavelet_matrix import WaveletMatrix
from tests.llm.corpus import (
    collect_rows,
    documents,
    edge_case_rows,
    generate_text,
    sample_rows,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
_PARTS = [*"  \n\t\x1c\x85\xa0    　aZΣé́'.,!~7😀語", "'s", "the", "<|endoftext|>"]
_PARTS += [*'\r"$)-/=@>_', "\N{COMBINING LONG SOLIDUS OVERLAY}", "\n\n", "\nWe"]


@cache
def tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name, **options):
    return Encoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"),
        end_id=1,
        **options,
    )


def token_ids(name, text, end_id):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def reference_decomposition(rows, max_length):
    for doc_id, text in rows:
        ids, start = token_ids(BYTES, text, 1), 0
        while start < len(ids):
            length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
            yield doc_id, start, length, len(ids), packed(ids[start : start + length])
            start += length


@pytest.mark.parametrize("name", [BYTES, WORDS])
@given(
    st.lists(
        st.lists(st.sampled_from(_PARTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
@example(["\n\n", "a"])
@settings(deadline=None, derandomize=True, database=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = encoder(name).encode(pa.array([text.encode() for text in texts]))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        token_ids(name, text, 1) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_characters_in_any_word_position_match_full_text_encoding(name):
    text = "".join(
        f" {c} {c}{c} {c}ab ab{c} A{c}b é{c}{c.lower()}" for c in map(chr, range(0x600))
    )
    assert encoder(name).encode(pa.array([text.encode()]))[0].tolist() == token_ids(
        name, text, 1
    )


@pytest.mark.parametrize("remembered_words", [0, 1, 7, 1000, 100_000])
def test_token_ids_do_not_depend_on_word_cache_size(remembered_words):
    similar_words = " ".join(
        "a" * size + suffix
        for size in range(28, 35)
        for suffix in ("", "b", "c", "\x00")
    )
    for text in (similar_words, generate_text(1, 70_000), similar_words):
        ids, _ = encoder(BYTES, remembered_words=remembered_words).encode(
            pa.array([text.encode()])
        )
        assert ids.tolist() == token_ids(BYTES, text, 1)


def test_added_token_is_matched_inside_plain_words():
    extended_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTES))
    extended_tokenizer.add_tokens(["okapi"])
    ids, _ = Encoder(extended_tokenizer.to_str(), end_id=1).encode(
        pa.array([b"two okapis"])
    )
    assert ids.tolist() == [*extended_tokenizer.encode("two okapis").ids, 1]


def test_falls_back_to_full_text_encoding_when_tokens_span_words():
    phrase_tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "good day": 5}, unk_token="?")
    )
    assert Encoder(phrase_tokenizer.to_str(), end_id=1).encode(
        pa.array([b"good day", b""])
    )[0].tolist() == [5, 1, 1]


def test_chunks_match_binary_decomposition_in_contiguous_buckets(
    spark, many_partitions
):
    rows = [
        *((seed, generate_text(seed, seed * 3)) for seed in range(30)),
        *edge_case_rows(),
    ]
    chunks = pack_documents(
        documents(spark, rows),
        resolve_tokenizer_path(BYTES),
        1,
        max_length=64,
        batch_tokens=256,
    )
    chunks = sorted(chunks.collect(), key=lambda chunk: chunk.sequence_id)
    actual = Counter(
        (chunk.doc_id, chunk.start, chunk.length, chunk.doc_tokens, chunk.ids)
        for chunk in chunks
    )
    assert actual == Counter(reference_decomposition(rows, 64))
    assert [(chunk.sequence_id, chunk.offset) for chunk in chunks] == [
        (i, 0) for i in range(len(chunks))
    ]
    bucket_sizes = sorted(
        Counter(chunk.length for chunk in chunks).items(), reverse=True
    )
    expected_batches = [
        (length, i * length // 256)
        for length, size in bucket_sizes
        for i in range(size)
    ]
    assert [(chunk.length, chunk.batch) for chunk in chunks] == expected_batches


def test_packing_sample_documents_does_not_depend_on_partitioning(
    spark, tiny, configure
):
    expected = reference_decomposition(
        sample_rows(tiny, "documents", "doc_id", "text"), 2048
    )
    chunks = collect_rows(sequence_packing(spark, tiny))
    assert Counter(chunk[:5] for chunk in chunks) == Counter(
        (*span, crc32(ids), doc_tokens) for *span, doc_tokens, ids in expected
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    assert collect_rows(sequence_packing(spark, tiny)) == chunks


@given(
    st.lists(st.integers(0, 5) | st.integers(0, 70_000), max_size=60),
    st.integers(1, 40),
)
@settings(deadline=None, derandomize=True, database=None)
def test_wavelet_matrix_queries_match_plain_list(ids, repeats):
    ids = ids * repeats
    matrix = WaveletMatrix.of(np.array(ids, np.uint32))
    assert (
        matrix.decode().tolist() == matrix.access(np.arange(len(ids))).tolist() == ids
    )
    for token in (*ids[:3], 0, 6, -1, 1 << 20):
        assert matrix.count(token) == ids.count(token)
        assert matrix.occurrences(token).tolist() == [
            position for position, value in enumerate(ids) if value == token
        ]


def test_large_wavelet_matrix_round_trip():
    ids = np.random.default_rng(0).integers(70_000, size=200_001, dtype=np.uint32)
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(len(ids))).tolist()
        == ids.tolist()
    )


def test_shards_store_all_documents_in_order_and_are_searchable(
    spark, many_partitions, tmp_path
):
    rows = [
        *((seed, generate_text(seed, seed * 9)) for seed in range(60, 0, -1)),
        *edge_case_rows(),
    ]
    shards = write_token_shards(
        documents(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path(WORDS),
        2,
        shard_tokens=4000,
    )
    stored_docs = sorted(
        shards.documents().collect(), key=lambda document: document.start
    )
    expected = Counter(
        (doc_id, packed(token_ids(WORDS, text, 2))) for doc_id, text in rows
    )
    assert (
        Counter((document.doc_id, document.ids) for document in stored_docs) == expected
    )
    assert [document.doc_id for document in stored_docs] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [document.start for document in stored_docs] == [
        0,
        *accumulate(document.n_tokens for document in stored_docs[:-1]),
    ]

    corpus_tokens = [
        (row.doc_id, offset, int(token))
        for row in stored_docs
        for offset, token in enumerate(np.frombuffer(row.ids, "<u4"))
    ]
    target_token = corpus_tokens[2000][2]
    expected_occurrences = Counter(
        (doc_id, offset, position)
        for position, (doc_id, offset, token) in enumerate(corpus_tokens)
        if token == target_token
    )
    assert collect_rows(shards.occurrences(target_token)) == expected_occurrences
    assert dict(shards.counts([2, target_token, 99_999]).collect())[
        target_token
    ] == len(expected_occurrences)
    assert sorted(shards.between(900, 9000).collect()) == [
        (position, corpus_tokens[position][2]) for position in range(900, 9000)
    ]


def test_skewed_doc_id_is_split_across_shards_preserving_order(
    spark, configure, tmp_path
):
    docs_df = documents(
        spark,
        [(7 if seed % 2 else seed, generate_text(seed, 5)) for seed in range(400)],
    )

    def write_shards(num_partitions):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        return write_token_shards(
            docs_df, str(tmp_path / num_partitions), resolve_tokenizer_path(WORDS), 2
        )

    shards = write_shards("8")
    assert max(shard.n_documents for shard in shards.manifest.collect()) < 120
    assert collect_rows(shards.documents()) == collect_rows(
        write_shards("1").documents()
    )


def test_files_share_partitions_when_count_exceeds_task_limit(spark):
    distributed_df = distribute_files(
        spark.range(10).selectExpr("string(id) AS path"), most_tasks=3
    )
    partition_by_path = dict(
        distributed_df.selectExpr("path", "spark_partition_id()").collect()
    )
    assert len(partition_by_path) == 10 and set(partition_by_path.values()) == {0, 1, 2}


def test_empty_input_returns_no_chunks_or_shards(spark, tmp_path):
    assert pack_documents(
        documents(spark, []), resolve_tokenizer_path(BYTES), 1
    ).isEmpty()
    assert (
        write_token_shards(
            documents(spark, []), str(tmp_path), resolve_tokenizer_path(WORDS), 2
        )
        .documents()
        .isEmpty()
    )


def test_sample_documents_round_trip_through_shards(spark, tiny):
    expected, start = Counter(), 0
    for doc_id, text in sorted(sample_rows(tiny, "documents", "doc_id", "text")):
        ids = token_ids(WORDS, text, 2)
        expected[doc_id, start, len(ids), crc32(packed(ids))] += 1
        start += len(ids)
    assert collect_rows(token_shard_round_trip(spark, tiny)) == expected
