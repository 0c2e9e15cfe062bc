"""Test token alignment against whole-text encoding and a byte-by-byte reference implementation."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leadmill.llm.alignment import (
    LINK_DTYPE,
    align_tokenizers,
    count_linked_ids,
    score_links,
)
from leadmill.llm.queries import compute_tokenizer_alignment
from leadmill.llm.sentence_pieces import SentencePieceEncoder
from leadmill.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import (
    collect_rows,
    documents,
    edge_case_rows,
    generate_text,
    sample_rows,
)

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_PARTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "the",
    "In",
    "'s",
    ";",
    ".",
    "12",
    "é",
    "語",
    "😀",
    "\xa0",
    "\x00",
    "<s>",
]


def files():
    return resolve_tokenizer_path("byte_bpe_50k.json"), resolve_tokenizer_path(
        "piece_bpe_32k.model"
    )


@cache
def tokenizers():
    byte_tokenizer = Tokenizer.from_file(files()[0])
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=files()[1])


@cache
def piece_encoder():
    return SentencePieceEncoder(
        Path(files()[1]).read_bytes(), end_id=0, remembered_words=50
    )


@cache
def walk(text):
    """Return the token overlaps and alignment groups of a text by mapping each byte to its token in both tokenizers."""
    if not text or SPACE_MARKER in text:
        return [], []
    byte_tokenizer, piece_tokenizer = tokenizers()
    encoded = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = piece_tokenizer.encode(text)
    b_tokens = [
        re.sub(
            f"^<0x..>$|{SPACE_MARKER}", " ", piece_tokenizer.id_to_piece(token_id)
        ).encode()
        for token_id in b_ids
    ]
    byte_to_token = (
        [index for index, token in enumerate(tokens) for _ in token]
        for tokens in (encoded.tokens, b_tokens)
    )
    overlaps = list(dict.fromkeys(zip(*byte_to_token, strict=True)))
    groups = []
    a_ids = encoded.ids
    for (a, b), (prev_a, prev_b) in zip(overlaps, [(-1, -1), *overlaps]):
        if a != prev_a and b != prev_b:
            groups.append(([], []))
        groups[-1][0].extend(a_ids[prev_a + 1 : a + 1])
        groups[-1][1].extend(b_ids[prev_b + 1 : b + 1])
    return overlaps, groups


def count_links(text):
    return Counter(
        (a, b) for a_ids, b_ids in walk(text)[1] for a in a_ids for b in b_ids
    )


def format_alignment(text):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in walk(text)[1]
    )


def count_pairs(texts):
    counts = Counter(pair for text in texts for pair in count_links(text))
    max_counts = defaultdict(int)
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    return {(a, b): (count, count == max_counts[a]) for (a, b), count in counts.items()}


def reference_metrics(text, pair_counts):
    groups, links = walk(text)[1], count_links(text)
    count_sum, n_best = (
        sum(count * pair_counts[pair][i] for pair, count in links.items())
        for i in (0, 1)
    )
    n_a, n_b = (sum(len(group[side]) for group in groups) for side in (0, 1))
    return n_a, n_b, len(groups), links.total(), n_best, count_sum


@given(
    st.lists(
        st.lists(st.sampled_from(_PARTS), min_size=1, max_size=20).map("".join),
        min_size=1,
        max_size=3,
    )
)
@settings(deadline=None, derandomize=True, database=None, max_examples=400)
def test_per_word_encoding_matches_whole_text_encoding(texts):
    ids, _ = piece_encoder().encode(pa.array([f" {text}".encode() for text in texts]))
    assert ids.tolist() == [
        token_id for text in texts for token_id in (*tokenizers()[1].encode(text), 0)
    ]


@pytest.mark.parametrize("broadcast_pairs", [0, 30, 250_000])
def test_edge_cases_match_byte_level_reference(spark, many_partitions, broadcast_pairs):
    texts = [
        "<|endoftext|> <s></s>",
        f"a {SPACE_MARKER}mark",
        " ",
        "  two\n\n lines ",
        "".join(_PARTS),
        generate_text(1, 99),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    aligned_df = align_tokenizers(documents(spark, rows), *files(), with_overlaps=True)
    pair_counts = count_pairs(text for _, text in rows)
    actual = Counter()
    for row in score_links(aligned_df, broadcast_pairs).collect():
        links = frozenset(
            ((a, b), count)
            for a, b, count in np.frombuffer(row.links, LINK_DTYPE).tolist()
        )
        metrics = row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum
        assert row.n_overlaps == len(row.overlaps)
        actual[
            row.doc_id, metrics, row.groups, links, tuple(map(tuple, row.overlaps))
        ] += 1
    assert actual == Counter(
        (
            doc_id,
            reference_metrics(text, pair_counts),
            format_alignment(text),
            frozenset(count_links(text).items()),
            tuple(walk(text)[0]),
        )
        for doc_id, text in rows
    )


def test_tied_pairs_are_all_marked_best(spark):
    texts = ["1234 語", "1234 😀", "12"]
    pair_rows = count_linked_ids(
        align_tokenizers(documents(spark, list(enumerate(texts))), *files())
    ).collect()
    assert {
        (row.a_id, row.b_id): (row.documents, row.is_best) for row in pair_rows
    } == count_pairs(texts)
    assert max(Counter(row.a_id for row in pair_rows if row.is_best).values()) > 1


def test_large_group_is_counted_without_materializing_links(spark):
    syllables = (consonant + vowel for consonant in "abcdefgh" for vowel in "aeiou")
    syllable = next(
        syllable for syllable in syllables if len(walk(syllable * 50)[1]) < 4
    )
    row = score_links(
        align_tokenizers(documents(spark, [(1, syllable * 100_000)]), *files())
    ).first()
    assert (
        row.n_links
        == sum(len(a) * len(b) for a, b in walk(syllable * 100_000)[1])
        > 2**31
    )
    assert row.n_best == row.count_sum == row.n_links


def test_handles_empty_input_and_documents_without_tokens(spark):
    assert not score_links(align_tokenizers(documents(spark, []), *files())).collect()
    scored_df = score_links(
        align_tokenizers(documents(spark, [(1, None), (2, SPACE_MARKER)]), *files())
    )
    assert collect_rows(scored_df.drop("doc_id")) == {(0, 0, 0, 0, 0, "", b"", 0, 0): 2}


def test_sample_documents_match_brute_force(spark, tiny):
    rows = sample_rows(tiny, "documents", "doc_id", "text")
    pair_counts = count_pairs(text for _, text in rows)
    assert collect_rows(compute_tokenizer_alignment(spark, tiny)) == Counter(
        (
            doc_id,
            *reference_metrics(text, pair_counts),
            format_alignment(text)
            and sha256(format_alignment(text).encode()).hexdigest(),
        )
        for doc_id, text in rows
    )
