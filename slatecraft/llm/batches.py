"""Helpers for code that runs on Arrow batches inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values so that every output bit depends on every input bit."""
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values = (values ^ (values >> shift)) * multiplier
    return values ^ (values >> 31)


def chunk_by_size[Rows: (pa.Array, pa.RecordBatch)](
    rows: Rows, sizes: pa.Array, limit: int
) -> Iterator[Rows]:
    """Yield consecutive chunks of whole rows, each exceeding `limit` by at most its last row.

    Intermediate arrays are many times larger than their input text, so chunking bounds task memory.
    """
    sizes = sizes.to_numpy().astype(np.int64)
    _, starts, counts = np.unique(
        lengths_to_offsets(sizes) // limit, return_index=True, return_counts=True
    )
    for start, count in zip(starts, counts):
        yield rows.slice(start, count)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment."""
    return np.cumsum(lengths) - lengths


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of `values` as floats. Empty segments sum to 0."""
    sums = np.zeros(len(lengths))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[non_empty], dtype=np.float64
    )
    return sums


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    lengths = pc.list_value_length(lists).to_numpy().astype(np.int64)
    return (
        pc.list_flatten(lists, recursive=True).to_numpy(zero_copy_only=False),
        lengths,
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and list lengths; the inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - lengths_to_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


class TokenizedBatch:
    """A batch of `texts` split into byte tokens on ASCII `separators`, with A-Z lowercased.

    A newline is always a separator. `values` holds the flattened tokens of all texts, and
    `per_text` holds the token count of each text.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        encoded = texts.cast(pa.large_binary())
        self._joined = b"\n".join(encoded.to_numpy(zero_copy_only=False)).lower()
        in_token = ~self._is_one_of(separators)
        boundaries = np.flatnonzero(np.diff(in_token, prepend=False, append=False))
        self._starts = boundaries[::2]
        offsets = np.append(0, np.cumsum(boundaries[1::2] - self._starts))
        buffers = map(
            pa.py_buffer, (offsets, np.frombuffer(self._joined, np.uint8)[in_token])
        )
        self.values = pa.Array.from_buffers(
            pa.large_binary(), len(self._starts), [None, *buffers]
        )
        text_starts = lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
        self.per_text = np.diff(
            self._starts.searchsorted(text_starts), append=len(self._starts)
        )

    def _is_one_of(self, characters: bytes) -> np.ndarray:
        table = bytes(byte in characters + b"\n" for byte in range(256))
        return np.frombuffer(self._joined.translate(table), bool)

    def follows_any(self, delimiters: bytes) -> np.ndarray:
        """Flag tokens separated from the previous token by a newline or any of `delimiters`."""
        mask = np.zeros(len(self._starts) + 1, bool)
        mask[
            np.searchsorted(self._starts, np.flatnonzero(self._is_one_of(delimiters)))
        ] = True
        return mask[:-1]
