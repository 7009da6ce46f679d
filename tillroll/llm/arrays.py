"""NumPy helpers for ragged arrays: variable-length lists stored as a flat array plus offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    non_empty = offsets[1:] > offsets[:-1]
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty])
    sums = np.zeros(len(non_empty), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous value. The first is always True."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the Rabin-Karp hash of each sliding window of ``width`` hashes, modulo 2**64.

    The window width doubles at each step, so this takes O(log width) passes over the array.
    """
    base = 0x9E3779B97F4A7C15
    if len(values) < width:
        return values[:0]
    hashes, span = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = hashes[:-span] * np.uint64(pow(base, span, 2**64)) + hashes[span:]
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(base) + values[span:]
            span += 1
    return hashes


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
