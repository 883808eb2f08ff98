"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_text_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes`` bytes, so that memory use is independent of batch size."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    boundaries = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:end]


def iter_document_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield the ``doc_id`` and ``text`` columns of each batch, chunked by :func:`iter_text_chunks`."""
    for batch in filter(len, batches):
        doc_ids = batch["doc_id"]
        for texts in iter_text_chunks(batch["text"], chunk_bytes):
            yield doc_ids[: len(texts)], texts
            doc_ids = doc_ids[len(texts) :]


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes, and the offsets of each start plus the final end."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and offset buffers. Inverse of :func:`to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_segments(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Concatenate each consecutive segment of strings into one binary value. Segments may be empty."""
    data, offsets = to_byte_buffers(values)
    return from_byte_buffers(data, offsets[np.r_[0, np.cumsum(lengths)]])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace. Return the distinct words, each occurrence's index into them, and word counts per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    dict_array = word_lists.flatten().dictionary_encode()
    codes = dict_array.indices.to_numpy()
    # Leading or trailing whitespace, or an empty text, produces an empty string.
    is_word = pc.binary_length(dict_array.dictionary).to_numpy() > 0
    word_mask = is_word[codes]
    remapped_codes = (np.cumsum(is_word, dtype=np.int32) - 1)[codes[word_mask]]
    return (
        dict_array.dictionary.filter(is_word),
        remapped_codes,
        segment_sums(word_mask, word_lists.value_lengths().to_numpy()),
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of values. Segments may be empty."""
    sums = np.zeros(len(lengths), np.result_type(values.dtype, np.int64))
    is_nonempty = lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[is_nonempty], dtype=sums.dtype
    )
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and per-list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[tuple[tuple, Iterator]]:
    """Group sorted rows by ``key``, streaming each group as batches so that no group has to fit in memory."""

    def iter_group_slices() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_changes = [
                np.diff(batch[name].to_numpy(zero_copy_only=False)) != 0 for name in key
            ]
            for start, end in pairwise(
                [0, *(np.flatnonzero(np.any(key_changes, axis=0)) + 1), len(batch)]
            ):
                yield batch[start:end]

    return groupby(
        iter_group_slices(),
        lambda group_slice: tuple(group_slice[name][0].as_py() for name in key),
    )
