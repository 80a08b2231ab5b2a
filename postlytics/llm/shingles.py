"""Task-local operations on word shingle sets: bottom-k sketching and exact Jaccard comparison."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from postlytics.llm.arrays import (
    hash_strings,
    list_array,
    spanning_forest_edges,
    text_slices,
    window_hashes,
)

_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class ShingleConfig:
    """The shingle length in ``words``, and the Jaccard similarity ``threshold`` at which two sets match."""

    words: int
    threshold: Fraction
    sketch_size: int

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than ``words`` words is treated as a single shingle.
        """
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        tokens = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = tokens.flatten().dictionary_encode()
        word_hashes = hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
        shingle_hashes = window_hashes(word_hashes, self.words).view(np.int64)
        sets = []
        for start, stop in pairwise(tokens.offsets.to_pylist()):
            if stop - start < self.words:
                sets.append(
                    window_hashes(word_hashes[start:stop], max(stop - start, 1)).view(
                        np.int64
                    )
                )
            else:
                sorted_hashes = np.sort(shingle_hashes[start : stop - self.words + 1])
                sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
        return sets

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the shingle count, set fingerprint and bottom-k sketch of each ``document``."""
        for batch in text_slices(batches):
            sets = self.sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in sets])
            bottom_k = np.concatenate(
                [shingles[: self.sketch_size] for shingles in sets]
            )
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "n_shingles": sizes,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets
                    ],
                    "sketch": list_array(np.minimum(sizes, self.sketch_size), bottom_k),
                }
            )

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the pairs whose ``text`` and ``other_text`` meet the threshold, and drop both columns."""
        for batch in text_slices(batches):
            pairs = zip(
                self.sets(batch["text"]), self.sets(batch["other_text"]), strict=True
            )
            is_match = [
                self._links(
                    len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)
                )
                for a, b in pairs
            ]
            yield batch.drop_columns(["text", "other_text"]).filter(pa.array(is_match))

    def count_holders(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the per-batch document frequency of each shingle in a ``crowd``, with an example ``row``."""
        for batch in text_slices(batches):
            sets = self.sets(batch["text"])
            row_indices = np.repeat(
                np.arange(len(sets)), [len(shingles) for shingles in sets]
            )
            shingle_keys = np.concatenate(sets) ^ batch["crowd"].to_numpy()[row_indices]
            unique_keys, first_indices, doc_freqs = np.unique(
                shingle_keys, return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {
                    "shingle": unique_keys,
                    "row": batch["row"].take(row_indices[first_indices]),
                    "holders": doc_freqs,
                }
            )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Compare a tile's query rows (``asking``) with all its rows. Return a spanning forest of matches."""
        sets = self.sets(tile["text"].combine_chunks())
        sizes = np.array([len(shingles) for shingles in sets])
        query_rows = np.flatnonzero(tile["asking"].to_numpy())
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
        chunks, columns = np.divmod(
            np.cumsum(doc_freqs > 1)[shingle_ids[is_shared]], _SHINGLES_PER_BATCH
        )
        overlaps = np.zeros((len(query_rows), len(sets)), np.int64)
        for chunk in np.unique(chunks):
            incidence = np.zeros((len(sets), _SHINGLES_PER_BATCH), np.float32)
            incidence[rows[chunks == chunk], columns[chunks == chunk]] = 1
            overlaps += (incidence[query_rows] @ incidence.T).astype(np.int64)
        left, right = np.nonzero(self._links(overlaps, sizes[query_rows, None] + sizes))
        ids = tile["doc_id"].to_numpy()
        return pa.table(
            list(spanning_forest_edges(ids[query_rows[left]], ids[right])),
            ["source", "target"],
        )

    def _links(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )
