"""Lossless tokenizers, whose tokens decode to the exact input bytes, including whitespace.

They never merge a visible character with the following space, so texts can be split at those
boundaries and each distinct word, with its leading spaces, is encoded only once.
"""

from abc import ABC, abstractmethod
from itertools import chain, count

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelftide.llm.batches import to_byte_buffers, segment_sums
from shelftide.llm.encoders import WordCache

_SPACING_PROBE = " It's  a\ttest, \r\n\x0b of 12   3\u00a0 \u2003 spaces é . "
# Second-to-last UTF-8 byte of the non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# Bytes that a byte-level vocabulary maps to themselves. All others map to code points starting at 256.
_PRINTABLE_BYTES = frozenset(
    (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
)
# The symbol that represents a space in a SentencePiece vocabulary.
_SENTENCEPIECE_SPACE = "\u2581"


class ByteEncoder(ABC):
    """Base class for encoding batches of texts. ``token_bytes`` maps each token id to its bytes."""

    def __init__(self, token_bytes: list[bytes], remembered_words: int):
        self.token_bytes = pa.array(token_bytes, pa.large_binary())
        self._memory = WordCache(remembered_words)
        if not np.array_equal(
            self.encode(pa.array([_SPACING_PROBE]))[0],
            self._encode_words([_SPACING_PROBE])[0],
        ):
            raise ValueError("This tokenizer drops white space or looks across it.")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count per text."""
        return self.encode_split(*split_before_spaces(texts))

    def encode_split(
        self, distinct_words: pa.Array, codes: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`, but takes the output of :func:`split_before_spaces` so that encoders can share it."""
        ids, lengths = self._memory.spell(distinct_words, codes, self._encode_words)
        return ids, segment_sums(lengths, word_counts)

    @abstractmethod
    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all words and the token count per word."""


class ByteLevelEncoder(ByteEncoder):
    """Encoder for a byte-level tokenizer from the ``tokenizers`` library. Does not add special tokens.

    With ``plain_specials``, special token strings in the input are encoded as regular text.
    """

    def __init__(
        self,
        tokenizer_file: str,
        plain_specials: bool = False,
        remembered_words: int = 1_000_000,
    ):
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self._plain_specials = plain_specials
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        codepoint_to_byte = dict(
            zip(
                count(256),
                (byte for byte in range(256) if byte not in _PRINTABLE_BYTES),
            )
        )
        tokens = map(
            self._tokenizer.id_to_token,
            range(max(self._tokenizer.get_vocab().values()) + 1),
        )
        token_bytes = [
            (token or "").translate(codepoint_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]
        super().__init__(token_bytes, remembered_words)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Reapply this setting, which is lost when the tokenizer is pickled and sent to an executor.
        self._tokenizer.encode_special_tokens = self._plain_specials
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32), np.bincount(
            encoding.word_ids, minlength=len(words)
        )


class SentencePieceEncoder(ByteEncoder):
    """Encoder for a SentencePiece model. The model prepends a space to every text, so inputs must start with one."""

    def __init__(self, model_file: str, remembered_words: int = 1_000_000):
        self._model = SentencePieceProcessor(model_file=str(model_file))
        super().__init__(
            [
                self._piece_bytes(piece_id)
                for piece_id in range(self._model.get_piece_size())
            ],
            remembered_words,
        )

    def _piece_bytes(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._model.is_byte(piece_id)
            else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        space_ids = [self._model.piece_to_id(_SENTENCEPIECE_SPACE)]
        encoded = [
            ids or space_ids
            for ids in self._model.encode([word[1:] for word in words], num_threads=1)
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )


def split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before each space that follows a visible character, preserving all bytes.

    Return the distinct words, each occurrence's index into them, and the word count per text.
    """
    data, offsets = to_byte_buffers(texts)
    space_positions = np.flatnonzero(data[2:] == 0x20) + 2
    prev_bytes = data[space_positions - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions] = (prev_bytes > 0x20) & ~(
        (prev_bytes >= 0x80) & np.isin(data[space_positions - 2], _UNICODE_SPACE_BYTES)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    dict_array = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    ).dictionary_encode()
    return (
        dict_array.dictionary,
        dict_array.indices.to_numpy(),
        np.diff(np.searchsorted(boundaries, offsets)),
    )
