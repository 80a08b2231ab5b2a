"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text handled at once. Working arrays take some tens of times as much.
SLICE_BYTES = 500_000

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def text_ranges(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of rows that hold about ``size`` bytes of text. No text is cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *cuts.tolist(), len(texts)])
        if stop > start
    )


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that are bounded by the size of one column."""
    return (
        batch[rows] for batch in batches for rows in text_ranges(batch[column], size)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly, one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each non-null string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive hashes, by the position at which it starts."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.full(count, width, np.uint64)
    for offset in range(width):
        combined *= _GOLDEN_RATIO
        combined += hashes[offset : offset + count]
    return splitmix64(combined)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(
    lengths: Iterable[int] | np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Cut flat values into one list per row."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def spanning_forest_edges(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same ids as the given ones, but at most one for each id."""
    ids, ends = np.unique(np.concatenate([sources, targets]), return_inverse=True)
    left, right = ends.reshape(2, -1)
    root = np.arange(len(ids))
    while (apart := left != right).any():
        left, right = left[apart], right[apart]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
    linked = root != np.arange(len(ids))
    return ids[linked], ids[root[linked]]
