"""NumPy helpers for hashing and for flat arrays with one contiguous segment per document."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser, and the 64-bit golden ratio.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_SLICE_VALUES = 1 << 16


def iter_slices(length: int) -> Iterator[slice]:
    """Yield array slices small enough for intermediate results to fit in the CPU cache."""
    return (
        slice(start, start + _SLICE_VALUES) for start in range(0, length, _SLICE_VALUES)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash with full avalanche: every input bit affects every output bit."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(30)
    mixed *= _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_to_slots(values: np.ndarray, bits: int) -> np.ndarray:
    """Map each uint64 value to a slot in a hash table of size ``2 ** bits``."""
    slots = values * GOLDEN_RATIO_64
    slots >>= np.uint64(64 - bits)
    return slots.view(np.int64)


class ValueCounts:
    """Exact counter for uint64 values that uses a hash table to avoid sorting frequent ones.

    Each slot counts the first value to occupy it. Collisions go to an overflow buffer, whose size is ``set_aside``.
    """

    def __init__(self, bits: int) -> None:
        self._bits = bits
        self._others = [np.zeros(0, np.uint64)]
        self.set_aside = 0
        self._values = np.zeros(1 << bits, np.uint64)
        self._counts = np.zeros((1 << bits) + 1, np.int64)

        # An empty slot holds a sentinel that hashes to a different slot. 0 hashes to slot 0, so use 1 there.
        self._values[0] = 1

    def add(self, values: np.ndarray) -> None:
        """Increment the count for each element of ``values``."""
        slots = hash_to_slots(values, self._bits)
        miss_indices = np.flatnonzero(self._values.take(slots, mode="clip") != values)
        miss_slots = slots.take(miss_indices)
        values = values.take(miss_indices)
        insert_indices = np.flatnonzero(self._counts.take(miss_slots) == 0)
        self._values[miss_slots.take(insert_indices)] = values.take(insert_indices)
        collision_indices = np.flatnonzero(self._values.take(miss_slots) != values)
        self._others.append(values.take(collision_indices))
        self.set_aside += len(collision_indices)
        slots[miss_indices.take(collision_indices)] = len(self._values)
        np.add.at(self._counts, slots, 1)

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct values and their counts."""
        occupied = np.flatnonzero(self._counts[:-1] > 0)
        overflow_values, counts = np.unique(
            np.concatenate(self._others), return_counts=True
        )
        return np.append(self._values.take(occupied), overflow_values), np.append(
            self._counts.take(occupied), counts
        )


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the next value in its sequence."""
    return mix64(hashes * GOLDEN_RATIO_64 + next_values.astype(np.uint64, copy=False))


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of each string. The input must not contain nulls."""
    _, offset_buffer, data_buffer = (
        binary_array := strings.cast(pa.large_binary())
    ).buffers()
    if len(binary_array) == 0 or data_buffer is None:
        return np.zeros(0, np.uint8), np.zeros(len(binary_array) + 1, np.int64)
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, binary_array.offset * 8
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into one Arrow binary value. ``unpack_segments`` reverses this."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_segments(cells: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack Arrow binary values into one flat array of ``dtype``."""
    chunks = cells.chunks if isinstance(cells, pa.ChunkedArray) else [cells]
    return np.concatenate(
        [np.zeros(0, np.uint8), *(string_bytes(chunk)[0] for chunk in chunks)]
    ).view(dtype)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string by combining the hashes of its (position, byte) pairs."""
    data, offsets = string_bytes(strings)
    return mix64(
        segment_sum(mix64(segment_positions(offsets) << 8 | data), offsets, np.uint64)
    )


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sum(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment; 0 for an empty one."""
    return _reduce_segments(np.add, values, offsets, dtype)


def segment_max(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the maximum of each segment; 0 for an empty one."""
    return _reduce_segments(np.maximum, values, offsets, values.dtype)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal on all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the codes and the distinct values in order of first appearance."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray, default: float
) -> np.ndarray:
    """Look up each key's value by binary search in a sorted hash array, returning ``default`` for missing keys."""
    if len(sorted_keys) == 0:
        return np.full(len(keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(
        sorted_keys[indices] == keys, values[indices], values.dtype.type(default)
    )


def _reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type
) -> np.ndarray:
    is_nonempty = offsets[1:] > offsets[:-1]
    reduced = np.zeros(len(is_nonempty), dtype)
    reduced[is_nonempty] = ufunc.reduceat(
        values, offsets[:-1][is_nonempty], dtype=dtype
    )
    return reduced
