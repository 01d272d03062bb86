"""Vectorised word splitting and hashing for batches of texts, using NumPy over Arrow buffers."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

CHUNK_BYTES = 4 << 20

_LANE_BYTES = 8
_MAX_LANES = 4
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(_LANE_BYTES + 1)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` begins with word ``firsts[t]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary array."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large = values.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = values.buffers()
    dtype = np.int64 if is_large else np.int32
    n_offsets = values.offset + len(values) + 1
    offsets = np.frombuffer(offsets, dtype, n_offsets)[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array over ``data`` without copying it; the inverse of ``to_buffers``.

    ``offsets`` are measured in elements of ``data``, not in bytes.
    """
    offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    values = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return values.cast(pa.binary()).view(dtype)


def slice_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return each ``data[start:end]`` in a binary array. Ranges must be sorted and disjoint."""
    with_gaps = from_buffers(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of identical rows, followed by the final end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    is_boundary[[0, -1]] = True
    return np.flatnonzero(is_boundary)


def chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` in ``column``, or a single oversized row."""
    for batch in batches:
        _, offsets = to_buffers(batch[column])
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end
            # Arrow's pool would otherwise retain freed memory, doubling the worker's footprint.
            pa.default_memory_pool().release_unused()


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def split_words(texts: pa.Array) -> Words:
    """Split each text into words on ASCII whitespace."""
    data, offsets = to_buffers(texts)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = ~is_space(data)
    before, after = in_word[:-1], in_word[1:]
    is_boundary = before != after
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & after)
    return Words(
        data,
        starts,
        np.flatnonzero(is_boundary & before),
        np.searchsorted(starts, offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mixing function."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def hash_words(words: Words) -> np.ndarray:
    """Return a 64-bit hash of each word, vectorised across words eight bytes at a time."""
    padded = np.concatenate([words.data, np.zeros(_LANE_BYTES, np.uint8)])
    lanes = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))
    sizes = words.ends - words.starts
    hashes = sizes.astype(np.uint64) * _GOLDEN
    pending = slice(None)
    for offset in range(0, _MAX_LANES * _LANE_BYTES, _LANE_BYTES):
        mask = _LOW_BYTES[np.minimum(sizes[pending] - offset, _LANE_BYTES)]
        hashes[pending] = mix64(
            hashes[pending] ^ (lanes[words.starts[pending] + offset] & mask)
        )
        pending = np.flatnonzero(sizes > offset + _LANE_BYTES)
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(
            words.data[words.starts[i] : words.ends[i]]
        )
    return hashes


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` consecutive hashes, indexed by start position."""
    n_windows = max(len(hashes) - size + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(size):
        combined *= _GOLDEN
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)
