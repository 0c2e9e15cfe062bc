"""Encode text as token ids with a ``tokenizers`` vocabulary, caching the encoding of each distinct word."""

from __future__ import annotations

import os
import re
from array import array
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from leadmill.llm.arrays import (
    to_binary_column,
    get_binary_buffers,
    sizes_to_offsets,
    concat_ranges,
)
from leadmill.llm.word_memo import WordCache, build_word_keys

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODE_BATCH_BYTES = 1 << 20

# About 120 MB per worker.
_WORD_CACHE_CAPACITY = 1_600_000
_LOOKUP_BATCH_SIZE = 1 << 15
_PROBE_TEXT = "It's one of the  12,345.6 naïve tests, isn't it ? \n\n Yes.\tIn New York, U.S.A.\nCafé!\n\nOr\n\n\nnot"
# The Latin, Greek and Cyrillic letters.
_ALPHABET = "".join(filter(str.isalpha, map(chr, range(0x530))))
_SPACES = b" \n"
# Excludes brackets, pipes and underscores, which appear in special tokens.
_PUNCTUATION = b'!"#$%&()*+,-./:;=?@'
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = b"\xc2\x9a\x80\x81"


def _isin(data: np.ndarray, values: bytes) -> np.ndarray:
    return reduce(np.logical_or, (data == value for value in values))


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Boundaries fall at row boundaries, before a space that is known to follow non-whitespace, before
    punctuation that follows a letter, and on both sides of a newline followed by a letter in the same row.
    """
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    follows_word = is_letter[1:-1] | (data[1:-1] > 0x20) & ~_isin(
        data[:-2], _UNICODE_SPACE_BYTES
    )
    is_line_start, is_boundary = np.zeros((2, len(data) + 1), bool)
    is_line_start[1:-1] = (data[:-1] == ord("\n")) & is_letter[1:]
    is_line_start[offsets] = False
    is_boundary[2:-1] = (
        _isin(data[2:], _SPACES) & follows_word
        | _isin(data[2:], _PUNCTUATION) & is_letter[1:-1]
    )
    is_boundary[:-1] |= is_line_start[:-1] | is_line_start[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


class _WordTokenizer:
    """Encodes individual words, bypassing the expensive normaliser and pre-tokenizer for most of them.

    A *plain* word is an optional space followed by letters, of which only the first may be uppercase. The output
    of both steps is precomputed per letter, so plain words can be passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer, alphabet: str):
        self._tokenizer = tokenizer
        space_prefix = "".join(self._pieces(" a")).removesuffix("a")
        char_map = {
            letter: normalized
            for letter in alphabet
            if (normalized := self._spelling(letter, space_prefix))
        }
        added_tokens = map(str.strip, _get_added_tokens(tokenizer))
        lowercase_letters = "".join(filter(str.islower, char_map))
        has_plain_words = lowercase_letters and all(
            token and not token.isalpha() for token in added_tokens
        )
        self._plain = re.compile(
            f" ?[{''.join(char_map)}][{lowercase_letters}]*"
            if has_plain_words
            else "(?!)"
        )
        char_map[" "] = space_prefix
        self._spellings = [
            char_map.get(chr(code_point))
            for code_point in range(ord(max(char_map)) + 1)
        ]

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _spelling(self, letter: str, space_prefix: str) -> str | None:
        """Return a letter's normalised, pre-tokenized form, or None if it varies within a word or splits the word."""
        normalized = "".join(self._pieces(f" {letter}")).removeprefix(space_prefix)
        template = "{0}a{0}{0}a{0}" if letter.islower() else "{0}a"
        return (
            normalized
            if self._pieces(" " + template.format(letter))
            == [space_prefix + template.format(normalized)]
            else None
        )

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and each word's offset into them."""
        tokenize = self._tokenizer.model.tokenize
        plain_mask = list(map(bool, map(self._plain.fullmatch, words)))
        fallback_words = [
            word
            for word, is_plain in zip(words, plain_mask, strict=True)
            if not is_plain
        ]
        fallback_encodings = iter(
            self._tokenizer.encode_batch_fast(fallback_words, add_special_tokens=False)
        )
        ids, offsets = array("I"), [0]
        for word, is_plain in zip(words, plain_mask, strict=True):
            if is_plain:
                ids.fromlist(
                    [token.id for token in tokenize(word.translate(self._spellings))]
                )
            else:
                ids.fromlist(next(fallback_encodings).ids)
            offsets.append(len(ids))
        return np.asarray(ids), np.array(offsets)


class Encoder:
    """Produces the same ids as tokenizing each whole text without special tokens, followed by an end id.

    Most tokenizers never emit a token that spans a word boundary, so texts are split into words and up to
    ``remembered_words`` encodings are cached. If splitting changes how a probe text is encoded, the encoder
    falls back to tokenizing whole texts.
    """

    def __init__(
        self,
        tokenizer_json: str,
        end_id: int,
        remembered_words: int = _WORD_CACHE_CAPACITY,
    ):
        self._definition = tokenizer_json
        self._end_id = end_id
        self._remembered_words = remembered_words
        self._tokenizer: _WordTokenizer | None = None
        self._memo: WordCache | None = None
        self._by_word = True

    def _load(self) -> None:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer, self._memo = _WordTokenizer(tokenizer, _ALPHABET), WordCache(
            self._remembered_words
        )
        probe = " ".join([_PROBE_TEXT, *_get_added_tokens(tokenizer)])
        ids, _ = self.encode(pa.array([probe.encode()]))
        if ids[:-1].tolist() != tokenizer.encode(probe, add_special_tokens=False).ids:
            self._tokenizer, self._memo, self._by_word = (
                _WordTokenizer(tokenizer, ""),
                WordCache(0),
                False,
            )

    def _encode_words(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words between ``boundaries`` and the token count per word."""
        keys = build_word_keys(data, boundaries)
        entries = self._memo.find(keys)
        cache_misses = np.flatnonzero(entries == 0)
        words = (
            to_binary_column(data, boundaries).take(cache_misses).dictionary_encode()
        )
        word_indices = words.indices.to_numpy()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, offsets = self._tokenizer.encode(
            [word.decode("utf-8", "replace") for word in distinct_words]
        )
        first_occurrences = cache_misses[np.unique(word_indices, return_index=True)[1]]
        entries[cache_misses] = self._memo.add(
            keys.take(first_occurrences, axis=0), ids, offsets
        )[word_indices]
        return self._memo.ids(entries)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a binary column of UTF-8 texts, returning the token ids and each row's offset into them."""
        if self._tokenizer is None:
            self._load()
        data, offsets = get_binary_buffers(texts)
        boundaries = (
            _find_word_boundaries(data, offsets)
            if self._by_word
            else np.unique(offsets)
        )
        batches = (
            boundaries[start : start + _LOOKUP_BATCH_SIZE + 1]
            for start in range(0, len(boundaries), _LOOKUP_BATCH_SIZE)
        )
        ids, sizes = map(
            np.concatenate,
            zip(*(self._encode_words(data, batch) for batch in batches), strict=True),
        )
        offsets = sizes_to_offsets(sizes)[np.searchsorted(boundaries, offsets)]
        return np.insert(
            ids.astype(TOKEN_ID_DTYPE, copy=False), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))


class _PickleByValue:
    """Serializes an object with cloudpickle, like task code, so it unpickles where its class is not importable."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Broadcast:
    """Broadcast an encoder so that executors need no local vocabulary file and workers reuse it across tasks."""
    return broadcast_by_value(
        spark, Encoder(Path(tokenizer_path).read_text(encoding="utf-8"), end_id)
    )
