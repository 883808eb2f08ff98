"""Encode batches of texts into token ids using a tokenizer from the ``tokenizers`` library."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelftide.llm.batches import concat_ranges, segment_sums, split_words

_SPACING_PROBE = " It's  a\ttest,\r\n\x0bof 12 3\x0cspaces . "
_WORDS_PER_CALL = 512
_BYTES_PER_WORD = 48


class TextEncoder:
    """Encodes each text as a whole, without special tokens, padding or truncation."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        encoded = [np.array(self._ids(text.as_py()), np.uint32) for text in texts]
        return np.concatenate(encoded), np.array([len(ids) for ids in encoded])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class WordCache:
    """Caches token ids by word to avoid encoding the same word repeatedly.

    Once the cache exceeds ``capacity`` words, only the oldest half is kept, since common words tend to appear early.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._words = pa.array([], pa.large_string())
        self._offsets = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def spell(
        self,
        vocab: pa.Array,
        indices: np.ndarray,
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids and token counts of ``vocab[indices]``, calling ``encode`` on cache misses."""
        slots = self._slots(vocab.cast(pa.large_string()), encode)
        starts = self._offsets[slots]
        lengths = (self._offsets[slots + 1] - starts)[indices]
        return self._ids[concat_ranges(starts[indices], lengths)], lengths

    def _slots(self, vocab: pa.Array, encode: Callable) -> np.ndarray:
        """Return the cache slot of each word, encoding and inserting any that are missing."""
        if len(self._words) > self._capacity:
            half = self._capacity // 2
            self._words, self._offsets = self._words[:half], self._offsets[: half + 1]
            self._ids = self._ids[: self._offsets[-1]]
        # Also limit the size in bytes: scripts written without spaces produce few but very long words.
        if self._words.nbytes > self._capacity * _BYTES_PER_WORD:
            self._words, self._offsets, self._ids = (
                self._words[:0],
                self._offsets[:1],
                self._ids[:0],
            )
        positions = pc.index_in(self._words, value_set=vocab).fill_null(-1).to_numpy()
        slots = np.full(len(vocab), -1)
        slots[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))
        self._remember(vocab.take(misses), encode)
        return slots

    def _remember(self, words: pa.Array, encode: Callable) -> None:
        batches = [
            encode(words[i : i + _WORDS_PER_CALL].to_pylist())
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        ends = np.cumsum(
            np.concatenate([self._offsets[-1:], *(lengths for _, lengths in batches)])
        )
        self._words = pa.concat_arrays([self._words, words])
        self._offsets = np.concatenate([self._offsets[:-1], ends])
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in batches)])


class WordEncoder(TextEncoder):
    """A much faster equivalent of :class:`TextEncoder` for tokenizers that drop whitespace and never merge across it."""

    def __init__(self, tokenizer_file: str, remembered_words: int = 1_000_000):
        super().__init__(tokenizer_file)
        if self._ids(_SPACING_PROBE) != [
            id_ for word in _SPACING_PROBE.split() for id_ in self._ids(word)
        ]:
            raise ValueError(
                "This tokenizer encodes white space, so it needs a TextEncoder."
            )
        self._memory = WordCache(remembered_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        vocab, indices, word_counts = split_words(texts)
        ids, lengths = self._memory.spell(vocab, indices, self._encode_words)
        return ids, segment_sums(lengths, word_counts)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        space_offsets = np.cumsum([len(word) + 1 for word in words]) - 1
        word_indices = np.searchsorted(
            space_offsets, [start for start, _ in encoding.offsets], side="right"
        )
        return np.array(encoding.ids, np.uint32), np.bincount(
            word_indices, minlength=len(words)
        )
