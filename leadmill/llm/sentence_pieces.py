"""Reading a SentencePiece model: the bytes that its pieces stand for, and an encoder that remembers words."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
from sentencepiece import SentencePieceProcessor

from leadmill.llm.arrays import sizes_to_offsets
from leadmill.llm.tokens import Encoder
from leadmill.llm.word_memo import WordCache

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Finds every piece that reaches across a place at which ``Encoder`` cuts texts into words.
_CROSS_WORD_PATTERN = re.compile(rb"[^ ] |.\n|\n.|[A-Za-z][!-@]", re.DOTALL)
# The protocol buffer ``normalizer_spec { add_dummy_prefix: false }``. Appended to a model, it overrides that field.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
_PROBE_TEXT = " Two  ﬁne \t lines,\N{NO-BREAK SPACE}１ e\N{COMBINING ACUTE ACCENT}\n "


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id, with the space mark as a space. Control pieces and the unknown piece have none."""

    def spelled(number: int) -> bytes:
        piece = model.id_to_piece(number)
        if model.is_byte(number):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return (
            b""
            if model.is_control(number) or model.is_unknown(number)
            else piece.replace(_SPACE_MARK, " ").encode()
        )

    return [spelled(number) for number in range(model.get_piece_size())]


class _SentencePieceWordTokenizer:
    """Encodes words as they are, without the space that the model puts before a text."""

    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(model_proto=definition + _NO_LEADING_SPACE)

    def keeps_words_apart(self) -> bool:
        """Whether the model leaves text as it is and has no piece that joins two words."""
        spellings = piece_bytes(self._model)
        is_literal = (
            b"".join(spellings[number] for number in self._model.encode(_PROBE_TEXT))
            == _PROBE_TEXT.encode()
        )
        return is_literal and not any(map(_CROSS_WORD_PATTERN.search, spellings))

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and the words' offsets into them."""
        encoded = self._model.encode(words, num_threads=1) if words else []
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter(
            chain.from_iterable(encoded), np.uint32, sizes.sum()
        ), sizes_to_offsets(sizes)


class SentencePieceEncoder(Encoder):
    """An ``Encoder`` whose definition is a serialised SentencePiece model. Texts must bring their leading space."""

    def _load(self) -> None:
        self._tokenizer = _SentencePieceWordTokenizer(self._definition)
        self._by_word = self._tokenizer.keeps_words_apart()
        self._memo = WordCache(self._remembered_words if self._by_word else 0)
