"""Tokenise a batch of texts with two vocabularies and align the two token id streams.

The texts in a batch are concatenated. Both streams decode to the same bytes, so they share a token boundary
at the end of every text, and a single pass aligns the whole batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlytics.llm.arrays import lengths_to_offsets
from postlytics.llm.vocabularies import Vocabulary


@dataclass(frozen=True)
class Stream:
    """Concatenated token ids of several texts; text ``i`` is ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Array, id_dtype: np.dtype) -> "Stream":
        """Deserialise the output of :meth:`pack`."""
        ids = np.frombuffer(b"".join(packed.to_pylist()), id_dtype)
        return cls(
            ids, lengths_to_offsets(pc.binary_length(packed).to_numpy()) // ids.itemsize
        )

    def pack(self) -> pa.Array:
        """Serialise to one binary value per text, which is much cheaper for Spark to transfer than an array."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.ids.itemsize),
            pa.py_buffer(self.ids),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        ).cast(pa.binary())


def tokenize(texts: pa.Array, vocabularies: Sequence[Vocabulary]) -> list[Stream]:
    """Encode each full text with a leading space, returning one stream per vocabulary.

    Texts that are null, empty or do not round-trip exactly get no ids. Tokens never cross word boundaries,
    so each distinct word in the batch is encoded only once.
    """
    prefixed = [
        b" " + text if text else b""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    words, word_offsets = _split_words(
        b"".join(prefixed), lengths_to_offsets(list(map(len, prefixed)))
    )
    words = words.dictionary_encode()
    encoded, round_trips = zip(
        *(vocabulary.encode(words.dictionary) for vocabulary in vocabularies),
        strict=True,
    )

    word_ids, word_counts = words.indices.to_numpy(), np.diff(word_offsets)
    is_lossless = (
        np.diff(
            lengths_to_offsets(~np.logical_and.reduce(round_trips)[word_ids])[
                word_offsets
            ]
        )
        == 0
    )
    word_ids, word_offsets = word_ids[
        np.repeat(is_lossless, word_counts)
    ], lengths_to_offsets(word_counts * is_lossless)
    ordered_ids = (ids.take(word_ids) for ids in encoded)
    return [
        Stream(
            ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)[word_offsets]
        )
        for ids in ordered_ids
    ]


class Alignment:
    """Aligned token groups and links between two streams that decode to the same texts.

    Group ``g`` spans tokens ``a_cuts[g]`` to ``a_cuts[g + 1]`` of stream A, and likewise ``b_cuts`` for
    stream B. Text ``i`` spans groups ``group_bounds[i]`` to ``group_bounds[i + 1]``.
    """

    def __init__(
        self, a: Stream, b: Stream, a_lengths: np.ndarray, b_lengths: np.ndarray
    ) -> None:
        self.a, self.b = a, b
        self._a_ends = np.cumsum(a_lengths)
        self._b_ends = np.cumsum(b_lengths)
        # Arrow builds a hash table mapping B's end offsets to their indices and probes it with A's. The
        # offsets are increasing, so the shared boundaries are already sorted.
        b_indices = pc.index_in(self._a_ends, value_set=pa.array(self._b_ends))
        self.a_cuts = np.append(
            0, pc.indices_nonzero(b_indices.is_valid()).to_numpy().astype(np.int64) + 1
        )
        self.b_cuts = np.append(0, b_indices.drop_null().to_numpy() + 1)
        self.group_bounds = np.searchsorted(self.a_cuts, a.bounds)
        # A group has no shared interior boundary, so its link count is its token count minus one.
        self.link_bounds = a.bounds + b.bounds - self.group_bounds

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the A and B indices of all token pairs with overlapping byte ranges, in byte order.

        A group's first A token starts at its first B token, and its last A token ends at its last B token.
        Within a group, the last B token that one A token overlaps is the first that the next one overlaps.
        """
        first_b, last_b = np.empty((2, len(self.a.ids)), np.int64)
        interior = np.ones(len(self.a.ids), bool)
        interior[self.a_cuts[1:] - 1] = False
        interior = np.flatnonzero(interior)
        first_b[self.a_cuts[:-1]], last_b[self.a_cuts[1:] - 1] = (
            self.b_cuts[:-1],
            self.b_cuts[1:] - 1,
        )
        first_b[interior + 1] = last_b[interior] = np.searchsorted(
            self._b_ends, self._a_ends[interior]
        )
        counts = last_b - first_b + 1
        a_indices = np.repeat(np.arange(len(counts)), counts)
        return a_indices, np.arange(len(a_indices)) + (
            first_b - lengths_to_offsets(counts)[:-1]
        ).take(a_indices)

    def written_out(self, labels: pa.Array) -> pa.Array:
        """Format each text's groups as ``a1,a2|b1;a3|b2,b3``, using ``labels`` from :func:`id_labels`."""
        a_sizes = np.diff(self.a_cuts)
        b_sizes = np.diff(self.b_cuts)
        is_a = np.repeat(
            np.tile([True, False], len(a_sizes)),
            np.column_stack([a_sizes, b_sizes]).ravel(),
        )
        label_indices = np.empty(len(is_a), np.int32)
        bounds = self.a.bounds + self.b.bounds
        label_indices[is_a], label_indices[~is_a] = self.a.ids, self.b.ids
        label_indices *= len(_ID_SUFFIXES)
        label_indices[self.a_cuts[1:] + self.b_cuts[:-1] - 1] += _ID_SUFFIXES.index("|")
        label_indices[self.a_cuts[1:] + self.b_cuts[1:] - 1] += _ID_SUFFIXES.index(";")
        label_indices[bounds[1:][np.diff(bounds) > 0] - 1] += _ID_SUFFIXES.index(
            ""
        ) - _ID_SUFFIXES.index(";")
        _, offsets, data = labels.take(label_indices).buffers()
        offsets = pa.py_buffer(
            np.frombuffer(offsets, np.int32, len(label_indices) + 1)[bounds]
        )
        return pa.StringArray.from_buffers(len(bounds) - 1, offsets, data)


_ID_SUFFIXES = (",", "|", ";", "")


def id_labels(vocab_size: int) -> pa.Array:
    """Build a lookup table of every decimal token id with each suffix it can have in a formatted group list."""
    return pa.array(
        [
            f"{token_id}{suffix}"
            for token_id in range(vocab_size)
            for suffix in _ID_SUFFIXES
        ]
    )


def _split_words(
    text_bytes: bytes, text_bounds: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that follows a word. Return the words and each text's first word index.

    Skipping a split is always safe, so none is made after possible non-ASCII whitespace (lead byte C2 or
    E1 to E3) or before the last byte of a text.
    """
    data = np.frombuffer(text_bytes, np.uint8)
    spaces = np.flatnonzero(data == 32)
    last, second_last, third_last = (
        data.take(spaces - lag, mode="clip") for lag in (1, 2, 3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = (
        (last > 32)
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
    is_boundary[text_bounds - 1] = False
    is_boundary[text_bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(text_bytes)]
    words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return words, np.searchsorted(boundaries, text_bounds)
