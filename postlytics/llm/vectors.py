"""Helpers for working with embedding columns as NumPy matrices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# SQL predicate: ``embedding`` has no null, infinite or NaN components. Evaluates to null for a null embedding.
IS_FINITE = "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"


def most_common_dimension(vectors: DataFrame) -> int:
    """Return the most common non-zero ``embedding`` length (the larger on ties), or 0 if there is none."""
    length_counts = (
        vectors.groupBy(F.size("embedding").alias("length"))
        .count()
        .filter("length > 0")
    )
    most_common = length_counts.orderBy(F.desc("count"), F.desc("length")).first()
    return most_common.length if most_common else 0


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length numeric lists to a float64 matrix with one row per list."""
    values = pa.chunked_array(lists).combine_chunks().flatten()
    return values.to_numpy().astype(np.float64).reshape(len(lists), -1)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision. Rows must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def row_slices(
    batches: Iterable[pa.RecordBatch], max_rows: int = 2_048
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of at most ``max_rows`` rows."""
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )
