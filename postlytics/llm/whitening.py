"""PCA whitening: project embeddings onto their principal axes and scale each axis to unit variance.

Each task sums the outer products of its centred vectors, and Spark aggregates the partial sums element-wise.
Vectors are never shuffled, and only the covariance matrix, whose size depends only on the dimension, is
collected to the driver. Its eigenvectors are computed by :mod:`.eigen_refinement`.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.arrays import list_array, lengths_to_offsets
from postlytics.llm.eigen_refinement import compute_eigenpairs
from postlytics.llm.vectors import (
    IS_FINITE,
    as_matrix,
    most_common_dimension,
    row_slices,
)
from postlytics.sources.stored import StoredTable


@dataclass(frozen=True)
class WhiteningModel:
    """The ``mean``, principal ``axes`` (as columns) and per-axis ``variances`` fitted on ``count`` vectors."""

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.total_variance

    def leading(self, num_components: int) -> Self:
        """Return a copy of the model truncated to its first ``num_components`` axes."""
        return replace(
            self,
            axes=self.axes[:, :num_components],
            variances=self.variances[:num_components],
        )

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of each row."""
        return (vectors - self.mean) @ self.axes / np.sqrt(self.variances)

    def save(self, table: StoredTable) -> None:
        """Write one row per ``component``, numbered from 1. Component 0 holds the mean and total variance."""
        vectors = np.vstack([self.mean, self.axes.T])
        columns = {
            "component": np.arange(len(vectors)),
            "count": np.full(len(vectors), self.count),
            "variance": np.append(self.total_variance, self.variances),
            "vector": list_array(
                np.full(len(vectors), len(self.mean)), vectors.ravel()
            ),
        }
        table.replace(table.folder.spark.createDataFrame(pa.table(columns)).coalesce(1))

    @classmethod
    def load(cls, table: StoredTable) -> Self:
        """Load a bit-exact copy of the model most recently saved to the table."""
        rows = table.read().toArrow().sort_by("component")
        vectors = as_matrix(rows["vector"])
        variances = rows["variance"].to_numpy()
        return cls(
            rows["count"][0].as_py(),
            vectors[0],
            vectors[1:].T,
            variances[1:],
            float(variances[0]),
        )


def fit_whitening(df: DataFrame) -> WhiteningModel:
    """Fit a whitening model on ``embedding``, including duplicates, using the population covariance.

    Vectors are excluded if they are null, contain a null or non-finite component, or differ from the most
    common length. Axes are sorted by descending variance; tied axes form an arbitrary basis of their
    eigenspace. Axes whose variance is within rounding error cannot be scaled and are dropped, so empty or
    constant input gives a model with no axes. Other columns are ignored. ``df`` is scanned three times.
    """
    finite_vectors = df.select("embedding").filter(IS_FINITE)
    if not (dimensions := most_common_dimension(finite_vectors)):
        return WhiteningModel(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    vectors = finite_vectors.filter(F.size("embedding") == dimensions)
    count, *sums = _sum_over_blocks(
        vectors, lambda block: np.append(len(block), block.sum(axis=0))
    )
    approx_mean = np.array(sums) / count
    correction, covariance = _compute_moments(
        vectors, dimensions, lambda block: block - approx_mean
    )
    variances, axes = compute_eigenpairs(covariance)
    has_variance = variances > dimensions * np.finfo(float).eps * max(
        variances[0], correction @ correction
    )
    return WhiteningModel(
        int(count),
        approx_mean + correction,
        axes[:, has_variance],
        variances[has_variance],
        float(np.trace(covariance)),
    )


def whiten(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add ``whitened``: each ``embedding`` projected onto the model's axes, in standard deviations.

    The result is null for vectors that fitting would exclude. Rows are transformed independently. Other
    columns pass through, but an existing ``whitened`` column is overwritten.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def whiten_batch(vectors: pa.Array) -> pa.Array:
        null_mask = vectors.is_null()
        valid_vectors = vectors.drop_null()
        values = (
            broadcast_model.value.apply(as_matrix(valid_vectors))
            if len(valid_vectors)
            else np.zeros((0, 0))
        )
        lengths = np.where(null_mask.to_numpy(zero_copy_only=False), 0, values.shape[1])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), values.ravel(), mask=null_mask
        )

    return df.withColumn(
        "whitened",
        whiten_batch(F.expr(f"if({_valid_embedding_sql(model)}, embedding, NULL)")),
    )


def identity_error(df: DataFrame, model: WhiteningModel) -> float | None:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    On the training data this checks numerical accuracy; on other data it measures drift. Returns ``None``
    if the model has no axes or no row can be whitened.
    """
    vectors = df.select("embedding").filter(_valid_embedding_sql(model))
    num_components = len(model.variances)
    if not num_components or vectors.isEmpty():
        return None
    _, covariance = _compute_moments(vectors, num_components, model.apply)
    return float(np.abs(covariance - np.eye(num_components)).max())


def _valid_embedding_sql(model: WhiteningModel) -> str:
    return (
        f"size(embedding) = {len(model.mean)} AND size(embedding) > 0 AND {IS_FINITE}"
    )


def _compute_moments(
    vectors: DataFrame, dimensions: int, transform: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors' mean and covariance after ``transform``, which should approximately centre them."""

    def sum_outer_products(block: np.ndarray) -> np.ndarray:
        # Prepend a column of ones so the first row of the Gram matrix holds the count and the column sums.
        augmented = np.column_stack([np.ones(len(block)), transform(block)])
        return (augmented.T @ augmented)[np.triu_indices(dimensions + 1)]

    upper_indices = np.triu_indices(dimensions + 1)
    sums = np.zeros((dimensions + 1, dimensions + 1))
    sums[upper_indices] = sums.T[upper_indices] = _sum_over_blocks(
        vectors, sum_outer_products
    )
    mean = sums[0, 1:] / sums[0, 0]
    return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)


def _sum_over_blocks(
    vectors: DataFrame, aggregate_block: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``aggregate_block`` to each block of vectors and sum the resulting 1-D arrays element-wise."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            aggregate_block(as_matrix(batch["embedding"]))
            for batch in row_slices(batches)
        )
        if np.ndim(total):
            yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    partial_sums = vectors.mapInArrow(sum_partition, "cell bigint, value double")
    return (
        partial_sums.groupBy("cell")
        .sum("value")
        .toArrow()
        .sort_by("cell")[1]
        .to_numpy()
    )
