"""Ragged arrays backed by flat NumPy arrays, for vectorized processing of text batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"


class RaggedArray:
    """Variable-length rows: row `i` is `values[offsets[i]:offsets[i + 1]]`. Text is UTF-8 bytes."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Convert an Arrow list, string or binary array, which must not contain nulls."""
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if pa.types.is_list(array.type):
            values = array.values.to_numpy()
            offsets = array.offsets.to_numpy().astype(np.int64)
        else:
            array = array.cast(pa.large_binary())
            _, offsets_buffer, data_buffer = array.buffers()
            values = np.frombuffer(data_buffer or b"", np.uint8)
            offsets = np.frombuffer(offsets_buffer, np.int64)[array.offset :][
                : len(array) + 1
            ]
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray.from_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def slices(self, max_values: int) -> Iterator[RaggedArray]:
        """Yield slices of whole rows, up to `max_values` each. A longer row gets its own slice."""
        start = 0
        while start < len(self):
            base = self.offsets[start]
            stop = max(
                start + 1, np.searchsorted(self.offsets, base + max_values, "right") - 1
            )
            offsets = self.offsets[start : stop + 1]
            yield RaggedArray(self.values[base : offsets[-1]], offsets - base)
            start = stop

    def sums(self) -> np.ndarray:
        totals = np.zeros(len(self), self.values.dtype)
        nonempty_rows = np.flatnonzero(self.lengths)
        totals[nonempty_rows] = np.add.reduceat(
            self.values, self.offsets[nonempty_rows]
        )
        return totals

    def to_lists(self) -> pa.Array:
        return to_list_array(pa.array(self.values), self.offsets)

    def to_binary(self) -> pa.Array:
        """Return each row's raw bytes as an Arrow binary array."""
        byte_offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(
        starts - ends + lengths, lengths
    )


def split_spans(
    starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split spans into chunks of up to `max_length`; return starts, lengths and in-span indices."""
    chunk_counts = -(-lengths // max_length)
    chunk_indices = concat_ranges(0, chunk_counts)
    chunk_offsets = chunk_indices * max_length
    chunk_lengths = np.minimum(
        np.repeat(lengths, chunk_counts) - chunk_offsets, max_length
    )
    return np.repeat(starts, chunk_counts) + chunk_offsets, chunk_lengths, chunk_indices


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of maximal runs of true values, split at row boundaries."""
    is_start, is_end = mask.copy(), mask.copy()
    is_start[1:] &= ~mask[:-1]
    is_end[:-1] &= ~mask[1:]
    boundaries = offsets[(offsets > 0) & (offsets < len(mask))]
    is_start[boundaries], is_end[boundaries - 1] = (
        mask[boundaries],
        mask[boundaries - 1],
    )
    starts = np.flatnonzero(is_start)
    return starts, np.flatnonzero(is_end) + 1 - starts


def is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in `byte_set`."""
    lookup_table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def lowercase_ascii_bytes(data: np.ndarray) -> np.ndarray:
    """Lowercase A-Z, leaving all other bytes unchanged."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def pack_byte_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack spans of one to eight bytes into little-endian unsigned 64-bit integers."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_windows = np.ndarray(len(data), "<u8", padded, strides=1)
    unused_bits = (64 - 8 * lengths).astype(np.uint64)
    return sliding_windows[starts] << unused_bits >> unused_bits


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    chunk_starts, chunk_lengths, chunk_indices = split_spans(starts, lengths, 8)
    end_offsets = (chunk_indices * 8 + chunk_lengths).astype(np.uint64)
    chunk_hashes = mixed(
        mixed(pack_byte_spans(data, chunk_starts, chunk_lengths)) + end_offsets
    )
    return np.add.reduceat(chunk_hashes, np.flatnonzero(chunk_indices == 0))


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
