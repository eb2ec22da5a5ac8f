"""Helpers for chunking Arrow batches within a task and reading their text columns as bytes and words."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changefold.llm.arrays import (
    GOLDEN_GAMMA,
    find_equal_runs,
    mix64,
    lengths_to_offsets,
    ranges,
)

Batches = Iterable[pa.RecordBatch]

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_chunks(
    batches: Batches, column: str = "text", size: int = 1 << 18
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks that exceed ``size`` bytes or elements by at most one row."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        row_offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
        for start, length in zip(*find_equal_runs(row_offsets // size), strict=True):
            yield batch.slice(start, length)


def iter_groups(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per distinct key. The input must be sorted by the integer columns in ``keys``."""
    buffer, current_key = [], None
    for batch in batches:
        columns = [numbers(batch[key]) for key in keys]
        for start, length in zip(*find_equal_runs(*columns), strict=True):
            key = [column[start] for column in columns]
            if buffer and key != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, length))
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric or boolean column without nulls to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a data buffer and byte offsets."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each matrix row as a binary value."""
    return to_binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def binary_to_matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize binary values into matrix rows. Inverse of ``matrix_to_binary``."""
    texts = Texts.of(column)
    return texts.data[: texts.offsets[-1]].view(dtype).reshape(len(column), -1)


class Texts(NamedTuple):
    """Texts in a contiguous buffer with eight bytes of trailing padding. Text i spans offsets i to i + 1."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Read a string or binary column without nulls."""
        column = column.cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][
            : len(column) + 1
        ]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        return cls(np.concatenate((data, np.zeros(8, np.uint8))), offsets - offsets[0])

    def eights(self) -> np.ndarray:
        """Return a sliding view of the buffer with one little-endian uint64 at each byte offset."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))


class Words(NamedTuple):
    """Byte ranges of the words in a batch of texts. The words of text i span offsets i to i + 1.

    A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
    """

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Words":
        """Split a string or binary column without nulls on ASCII whitespace."""
        texts = Texts.of(
            pc.binary_join_element_wise(column.cast(pa.binary()), b"", b" ")
        )
        data = texts.data[: texts.offsets[-1]]
        boundaries = np.flatnonzero(
            np.diff((data != 32) & ((data < 9) | (data > 13)), prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    def hashes(self) -> np.ndarray:
        """Hash each word to 64 bits by summing the hashes of its 8-byte blocks. Most words fit in one block."""

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            values = self.texts.eights()[starts] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            return mix64(values + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) >> 3
        indices = np.repeat(long_words, extra_blocks)
        block_offsets = ranges(1, extra_blocks) << 3
        np.add.at(
            hashes,
            indices,
            hash_blocks(
                self.starts[indices] + block_offsets, lengths[indices] - block_offsets
            ),
        )
        return hashes

    def spelled(self, indices: np.ndarray) -> pa.BinaryArray:
        """Return the bytes of the words at ``indices``."""
        boundaries = np.append(
            np.column_stack((self.starts, self.ends)), self.texts.offsets[-1]
        )
        return to_binary_array(self.texts.data, boundaries).take(2 * indices)

    def joined(self, indices: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        """Join the words at ``indices`` into space-separated texts, with ``lengths[i]`` words in text i."""
        return pc.binary_join(to_list_array(self.spelled(indices), lengths), b" ")
